"""A hidden Markov language model over words, trained and evaluated on whole corpora.

Latent states emit words, each state every word with a probability of its own.
State 0 emits only the end of a text, so every text starts in it and ends in it.

Training is Baum-Welch: each task adds up the expected counts of its texts, and
their sums over all tasks give the next parameters. The first iterations find out
what the states stand for. In them only the most frequent words are symbols of
their own, and all others share symbols by their endings. The last iteration counts
how often each state emits each word of the corpus. These counts are a table with a
row per word, which grows with the corpus and is joined to the texts to score.

The probability of a text is exact, by the scaled forward recursion. To run fast, texts are seen as blocks of
tokens: the recursion over a block is a product of small matrices, computed for
all blocks at once, and the blocks of a text are then linked in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.words import row_slices, word_and_ending_hashes
from clickweave.plans.lineage import cut

STATES = 6
FREQUENT = 2_000
ENDINGS = 500
ENDING_BYTES = 3
ITERATIONS = 3
# How much likelier a state is at first to go on than to change to any one other.
STAY = 300
BLOCK = 64
# Expected counts of words are added up in this part of one, as whole numbers: these take less room
# than fractions, and their sums are the same in any order.
COUNT_PARTS = 1 << 12
# Words are looked up for groups of texts of about this size together.
GROUP_BYTES = 24 << 20
END = 0


@dataclass
class Model:
    """The moves between states, and how likely each state emits each symbol; neither grows with the corpus."""

    moves: np.ndarray
    emits: np.ndarray
    frequent: np.ndarray
    symbols: np.ndarray
    tokens: int
    words: int


@dataclass
class WordModel:
    """A :class:`Model` with every word of the corpus.

    ``by_word`` has a row per word with its count ``n`` and how often each state but
    the first is expected to emit it, ``e1``, ``e2`` and so on. One more count, for words
    that never occurred, is shared among the states as ``lean`` has it for the word's
    symbol. ``totals`` are the sums of all these counts by state.
    """

    states: Model
    by_word: DataFrame
    lean: np.ndarray
    totals: np.ndarray


class _Blocks:
    """Symbols of some texts cut into blocks, longest first, and the link of each block to its text."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
        sizes = np.diff(bounds)
        per_text = -(-sizes // BLOCK)
        self.first = np.concatenate(([0], np.cumsum(per_text)))
        text = np.repeat(np.arange(len(sizes)), per_text)
        start = bounds[:-1][text] + (np.arange(len(text)) - self.first[:-1][text]) * BLOCK
        length = np.minimum(BLOCK, bounds[1:][text] - start)
        order = np.argsort(-length, kind="stable")
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.per_text, self.start = per_text, start[order]
        self.live = [int(n) for n in np.searchsorted(-length[order], -np.arange(BLOCK), side="left")]
        self.symbols, self.moves = symbols, moves
        self.emission = np.ascontiguousarray(emits.T)

    def at(self, step: int) -> np.ndarray:
        """The symbols at one step, of the blocks that are that long."""
        return self.symbols[self.start[: self.live[step]] + step]

    def products(self) -> tuple[np.ndarray, np.ndarray]:
        """Per block the product of its steps' matrices, scaled, and the logarithm of the scale."""
        s = len(self.moves)
        out = np.broadcast_to(np.eye(s), (len(self.start), s, s)).copy()
        scale = np.zeros(len(out))
        for step in range(BLOCK):
            n = self.live[step]
            if not n:
                break
            out[:n] = (out[:n].reshape(-1, s) @ self.moves).reshape(n, s, s)
            out[:n] *= self.emission[self.at(step)][:, None, :]
            if step % 16 == 15 or step == BLOCK - 1:
                size = out.max(axis=(1, 2))
                out /= size[:, None, None]
                scale += np.log(size)
        return out, scale

    def link(self, backward: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihood per text; and per block the state weights before it and, if asked for, after it."""
        product, scale = self.products()
        s = product.shape[1]
        before, after = np.zeros((len(product), s)), np.ones((len(product), s))
        weights = np.zeros((len(self.per_text), s))
        weights[:, 0] = 1
        likelihood = np.zeros(len(weights))
        order = np.argsort(-self.per_text, kind="stable")
        count = -self.per_text[order]
        steps = range(int(self.per_text.max(initial=0)))
        for k in steps:
            text = order[: np.searchsorted(count, -k, side="left")]
            block = self.place[self.first[text] + k]
            before[block] = weights[text]
            new = np.einsum("ns,nst->nt", weights[text], product[block])
            size = new.sum(axis=1)
            weights[text] = new / size[:, None]
            likelihood[text] += np.log(size) + scale[block]
        if backward:
            weights[:] = 1
            for k in reversed(steps):
                text = order[: np.searchsorted(count, -k, side="left")]
                block = self.place[self.first[text] + k]
                after[block] = weights[text]
                new = np.einsum("nst,nt->ns", product[block], weights[text])
                weights[text] = new / new.sum(axis=1, keepdims=True)
        return likelihood, before, after

    def expected(self) -> tuple[np.ndarray, np.ndarray]:
        """How often the texts are expected to take each move, and the share of each state in every token."""
        _, before, after = self.link(backward=True)
        moves, shares = self.moves, np.zeros((len(self.symbols), len(self.moves)))
        forward = [before]
        for step in range(BLOCK):
            n = self.live[step]
            new = (forward[-1][:n] @ moves) * self.emission[self.at(step)]
            forward.append(new / new.sum(axis=1, keepdims=True))
        taken = np.zeros_like(moves)
        for step in reversed(range(BLOCK)):
            n = self.live[step]
            if not n:
                continue
            onward = self.emission[self.at(step)] * after[:n]
            both = forward[step][:n] @ moves * onward
            total = both.sum(axis=1, keepdims=True)
            taken += moves * ((forward[step][:n] / total).T @ onward)
            shares[self.start[:n] + step] = both / total
            back = onward @ moves.T
            after[:n] = back / back.sum(axis=1, keepdims=True)
        return taken, shares


def _sums(shares: np.ndarray, units: np.ndarray, size: int) -> np.ndarray:
    """The shares of all tokens, added up by state and by the unit of each token."""
    return np.stack([np.bincount(units, share, minlength=size) for share in shares.T])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and ending symbol of every token, and the bounds of each text; the last token is its end.

    The end has hash 0 and symbol 0. A-Z count as a-z.
    """
    words, endings, bounds = word_and_ending_hashes(texts, ENDING_BYTES)
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    is_word = np.ones(len(words) + len(ends), bool)
    is_word[ends] = False
    hashes, shared = np.zeros(len(is_word), np.int64), np.zeros(len(is_word), np.int64)
    hashes[is_word] = np.where(words == 0, 1, words).astype(np.int64)
    shared[is_word] = 1 + FREQUENT + ((endings >> np.uint64(20)) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, shared, bounds + np.arange(len(bounds))


def _symbols(hashes: np.ndarray, shared: np.ndarray, model: Model) -> np.ndarray:
    """Symbol of every token: its own for a frequent word, else that of its ending."""
    if not len(model.frequent):
        return shared
    near = np.minimum(np.searchsorted(model.frequent, hashes), len(model.frequent) - 1)
    return np.where(model.frequent[near] == hashes, model.symbols[near], shared)


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, shared, n``: how often each token occurs, by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, shared, _ = tokens(batch.column(0))
            words, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(shared[at]), pa.array(n)], ["word", "shared", "n"])

    found = texts.select(text_col).mapInArrow(count, "word long, shared long, n long")
    return found.groupBy("word").agg(F.first("shared").alias("shared"), F.sum("n").alias("n"))


def _start(counts: DataFrame) -> Model:
    """A model that follows the word counts, its states different by chance."""
    top = counts.where("word != 0").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    hashes = np.array([r.word for r in top], np.int64)
    order = np.argsort(hashes)
    size = 1 + FREQUENT + ENDINGS
    seen, different = np.zeros(size), np.zeros(size)
    for r in counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        seen[r.shared], different[r.shared] = r.n, r.words
    total, words = int(seen.sum()), int(different.sum())
    for i, r in enumerate(top):
        seen[r.shared] -= r.n
        different[r.shared] -= 1
        seen[i + 1] = r.n
    rng = np.random.default_rng(0)
    emits = (seen + 1) * rng.uniform(0.1, 1.9, (STATES, size))
    # Texts mostly stay in one state, as they do in one language or subject; else all states stay alike.
    moves = rng.uniform(0.5, 1.5, (STATES, STATES)) + STAY * np.eye(STATES)
    moves[:, 0] = moves[:, 1:].sum(axis=1) * (seen[END] + 1) / (total + 2)
    return Model(*_normal(moves, emits), hashes[order], order + 1, total, words)


def _normal(moves: np.ndarray, emits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts to probabilities; only state 0 emits the end of a text, and nothing else."""
    emits = emits.copy()
    emits[:, END] = 0
    emits[0] = 0
    emits[0, END] = 1
    return moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True)


def fit(texts: DataFrame, counts: DataFrame, *, text_col: str = "text", iterations: int = ITERATIONS) -> WordModel:
    """Train on every text; ``counts`` are the :func:`word_counts` of the same texts."""
    model = _start(counts)
    states = len(model.moves)
    for _ in range(iterations - 1):

        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states * states + model.emits.size)
            for batch in batches:
                for part in row_slices(batch.column(0)):
                    hashes, shared, bounds = tokens(part)
                    symbols = _symbols(hashes, shared, model)
                    taken, shares = _Blocks(symbols, bounds, model.moves, model.emits).expected()
                    total += np.concatenate([taken.ravel(), _sums(shares, symbols, model.emits.shape[1]).ravel()])
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

        # A share of one count for what never occurred keeps every text possible.
        total = np.full(states * states + model.emits.size, 0.1)
        expected = texts.select(text_col).mapInArrow(expect, "cell long, n double")
        for r in expected.groupBy("cell").agg(F.sum("n").alias("n")).collect():
            total[r.cell] += r.n
        moves, emits = total[: states * states].reshape(states, states), total[states * states :]
        model.moves, model.emits = _normal(moves, emits.reshape(states, -1))
    return _with_words(texts.select(text_col), model)


def _with_words(texts: DataFrame, model: Model) -> WordModel:
    """Count how often each state emits each word of the corpus; the moves stay as they are."""
    columns = [f"e{i}" for i in range(1, len(model.moves))]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch.column(0)):
                hashes, shared, bounds = tokens(part)
                symbols = _symbols(hashes, shared, model)
                words, first, units, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                _, shares = _Blocks(symbols, bounds, model.moves, model.emits).expected()
                # Rounding the running sums over states keeps their total at the word's count.
                upto = np.rint(np.cumsum(_sums(shares[:, 1:], units, len(words)), axis=0) * COUNT_PARTS)
                values = [words, symbols[first], n, *np.diff(upto, axis=0, prepend=0).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["word", "symbol", "n", *columns])

    found = texts.mapInArrow(expect, "word long, symbol long, n long, " + ", ".join(f"{c} long" for c in columns))
    counted = [(F.sum(c) / COUNT_PARTS).alias(c) for c in columns]
    by_word = cut(found.groupBy("word").agg(F.first("symbol").alias("symbol"), F.sum("n").alias("n"), *counted))

    words, seen = np.zeros(model.emits.shape[1]), np.full((model.emits.shape[1], len(columns)), 0.1)
    sums = [F.sum(c).alias(c) for c in columns]
    for r in by_word.where("word != 0").groupBy("symbol").agg(F.count(F.lit(1)).alias("words"), *sums).collect():
        words[r.symbol] = r.words
        seen[r.symbol] += [r[c] for c in columns]
    lean = seen / seen.sum(axis=1, keepdims=True)
    # One more word that never occurred has at most a whole count in each state.
    totals = (seen - 0.1).sum(axis=0) + words @ lean + 1
    return WordModel(model, by_word.drop("symbol"), lean, totals)


def _emissions(
    hashes: np.ndarray, symbols: np.ndarray, words: np.ndarray, expected: np.ndarray, lean: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A number for each token, equal for equal words, and how likely each state emits each number.

    ``words`` are sorted, with their ``expected`` counts beside them. Unknown words count by their symbols.
    """
    near = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    known = words[near] == hashes if len(words) else np.zeros(len(hashes), bool)
    used, first, units = np.unique(np.where(known, near, len(words) + symbols), return_index=True, return_inverse=True)
    counts = lean[symbols[first]]
    counts[known[first]] += expected[near[first][known[first]]]
    emits = np.zeros((len(totals) + 1, len(used)))
    emits[1:] = (counts / totals).T
    emits[:, hashes[first] == 0] = np.eye(len(emits))[:, :1]
    return units, emits


def score(docs: DataFrame, model: WordModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row; scores are base-10 logarithms.

    ``base_score`` is the probability under the word counts alone, with one added
    to each count; ``score`` is that of the model. ``n_known`` tokens occur in the
    training texts. A null or empty text is just its end. Repeated rows score alike.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    grouped = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def different(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        words = [np.unique(tokens(x)[0]) for x in row_slices(group.column("text").combine_chunks())]
        words = np.unique(np.concatenate(words))
        return pa.table({"part": np.full(len(words), part, np.int64), "word": words})

    wanted = grouped.groupBy("part").applyInArrow(different, "part long, word long")
    known = wanted.join(model.by_word, "word")
    states, lean, totals = model.states, model.lean, model.totals
    base_total = math.log10(states.tokens + states.words + 1)

    def evaluate(group: pa.Table, table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("word").to_numpy())
        words, n = (table.column(c).to_numpy()[order] for c in ("word", "n"))
        columns = [table.column(f"e{i}").to_numpy()[order] for i in range(1, len(states.moves))]
        expected, n = np.stack(columns, axis=1), np.append(n, 0)
        rows = []
        for part in row_slices(group.column("text").combine_chunks()):
            hashes, shared, bounds = tokens(part)
            near = np.searchsorted(words, hashes)
            count = np.where(np.append(words, -1)[near] == hashes, n[near], 0)
            units, emits = _emissions(hashes, _symbols(hashes, shared, states), words, expected, lean, totals)
            # Scaled to 1 at most, however rare words are in a large corpus.
            most = emits.max(axis=0)
            likelihood, _, _ = _Blocks(units, bounds, states.moves, emits / most).link()
            at = bounds[:-1]
            rows.append(
                [
                    np.diff(bounds),
                    np.add.reduceat(count > 0, at, dtype=np.int64),
                    np.add.reduceat(np.log10(count + 1) - base_total, at),
                    likelihood / math.log(10) + np.add.reduceat(np.log10(most)[units], at),
                ]
            )
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [[], [], [], []]
        return pa.table([group.column("doc_id"), *map(pa.array, columns)], names=names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    return grouped.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(evaluate, schema)


def corpus_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """:func:`word_counts`, written to the shared folder once, as they are read several times."""
    return cut(word_counts(texts, text_col))
