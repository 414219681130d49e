import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from clickweave.llm import hidden_markov as hm
from clickweave.llm.queries import language_model_scores
from tests.llm.data import documents, odd_documents, prose


def forward_backward(symbols, model):
    """Likelihood and expected counts of one sequence, step by step."""
    a, e = model.moves, model.emits
    alpha = [np.eye(len(a))[0]]
    for s in symbols:
        alpha.append(alpha[-1] @ a * e[:, s])
    total = alpha[-1].sum()
    beta, moves, emits = np.ones(len(a)), np.zeros_like(a), np.zeros_like(e)
    for t in range(len(symbols) - 1, -1, -1):
        s = symbols[t]
        emits[:, s] += alpha[t + 1] * beta / total
        moves += np.outer(alpha[t], e[:, s] * beta) * a / total
        beta = a @ (e[:, s] * beta)
    return math.log(total), moves, emits


def random_model(states=4, symbols=9):
    rng = np.random.default_rng(1)
    moves, emits = hm._normal(rng.random((states, states)), rng.random((states, symbols)))
    return hm.Model(moves, emits, np.zeros(0), np.zeros(0), 0, 0)


def test_blocks_give_the_same_as_step_by_step():
    model, rng = random_model(), np.random.default_rng(2)
    texts = [[*rng.integers(1, 9, n), 0] for n in (0, 1, 5, 63, 64, 65, 130)]
    bounds = np.cumsum([0] + [len(t) for t in texts])
    symbols = np.concatenate(texts).astype(np.int64)
    blocks = hm._Blocks(symbols, bounds, model.moves, model.emits)
    want = [forward_backward(t, model) for t in texts]
    assert np.allclose(blocks.link()[0], [w[0] for w in want])
    moves, shares = blocks.expected()
    assert np.allclose(moves, sum(w[1] for w in want))
    assert np.allclose(hm._sums(shares, symbols, 9), sum(w[2] for w in want))


def test_scores_over_the_whole_table(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {k: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), None] for k, t in texts.items()}
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(w for k, ws in words.items() if not held[k] for w in ws)
    total = sum(counts.values())
    rows = language_model_scores(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.held_out, r.train_tokens) == (held[r.doc_id], total)
        assert (r.n_tokens, r.n_known) == (len(ws), sum(w in counts for w in ws))
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_every_word_has_its_own_part_in_the_score(spark):
    texts = [prose(i, n) for i, n in enumerate([3, 40, 200, 500] * 3)]
    training = documents(spark, texts[:9])
    model = hm.fit(training, hm.corpus_counts(training))
    table = {r.word: r for r in model.by_word.collect()}
    states = range(1, hm.STATES)
    assert all(math.isclose(sum(r[f"e{s}"] for s in states), r.n) for w, r in table.items() if w)
    chances = {}
    for text in texts:
        hashes, shared, _ = hm.tokens(pa.array([text]))
        for word, symbol in zip(hashes.tolist(), hm._symbols(hashes, shared, model.states)):
            seen = [table[word][f"e{s}"] if word in table else 0 for s in states]
            chances[word] = np.array([0, *(seen + model.lean[symbol]) / model.totals]) if word else np.eye(hm.STATES)[0]
    # What is left of each state's probability is for words that never occurred.
    known = sum(chances[w] for w in table if w)
    assert (known[1:] < 1).all() and (known[1:] > 0.5).all()
    scores = {r.doc_id: r.score for r in hm.score(documents(spark, texts), model).collect()}
    for i, text in enumerate(texts):
        weights, log = np.eye(hm.STATES)[0], 0.0
        for word in hm.tokens(pa.array([text]))[0].tolist():
            weights = weights @ model.states.moves * chances[word]
            log, weights = log + math.log10(weights.sum()), weights / weights.sum()
        assert math.isclose(scores[i], log, rel_tol=1e-9)


def test_odd_rows_and_empty_tables(spark):
    for training, docs in ((odd_documents(spark), odd_documents(spark)), (documents(spark, [prose(1, 9)]).limit(0), odd_documents(spark))):
        counts = hm.corpus_counts(training)
        rows = hm.score(docs, hm.fit(training, counts)).collect()
        assert len(rows) == 9
        assert all(math.isfinite(r.score) and r.score <= 0 for r in rows)
        assert sorted(r.n_tokens for r in rows) == [1, 1, 1, 2, 3, 3, 3, 5, 30_001]
    assert hm.score(docs.limit(0), hm.fit(training, counts)).count() == 0


def test_the_end_is_a_token():
    hashes, shared, bounds = hm.tokens(pa.array(["A b", None, "a"]))
    assert bounds.tolist() == [0, 3, 4, 6]
    assert (hashes == 0).tolist() == [False, False, True, True, False, True]
    assert hashes[0] == hashes[4] and shared[0] == shared[4]
