"""Near-duplicate documents by DartMinHash over five-word shingles.

A text is a weighted set: its shingles, each as heavy as it is frequent. Every
unit of weight is a region at which hashed darts arrive, the same ones in every
text that has the region, each with a rank and a coordinate. A text keeps, for
every coordinate, its earliest dart, so two texts agree on a coordinate with
exactly the probability of their weighted Jaccard similarity. Only about
``k ln k`` darts are thrown per text, however long it is.

Texts that agree on a whole band of coordinates become candidates. Within a
band, each text is first compared with two hubs: the text that meets most texts
over all bands, which lies in the middle of a group of copies, and one picked by
hash. Similarities near the limit are checked exactly. That joins most texts of a
band into one group. Those outside it are then compared exactly with every text of
the band that is in another group, in blocks of bounded size, so that no link
between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.bits import bit_filter, may_contain
from clickweave.llm.graph import components
from clickweave.llm.rows import text_key
from clickweave.llm.words import mix, row_slices, shingle_hashes
from clickweave.plans.lineage import cut

SIMILARITY = 0.8
BANDS = 21
ROWS = 6
COORDINATES = BANDS * ROWS
# Share of equal coordinates below which a pair is not similar, and above which it surely is:
# four standard deviations of the estimate from the limit, and three.
UNLIKE = 0.65
ALIKE = 0.91
# Texts of a band are compared in blocks of about this size, in which a text counts as TEXT_BYTES or more.
BLOCK_BYTES = 1 << 20
TEXT_BYTES = 1 << 11
# Units of weight that a block's texts are looked up for at a time.
BLOCK_UNITS = 1 << 12

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64((1 << 64) - 1)


def weight_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every unit of weight, sorted by row, and the units of each row.

    The first, second, ... occurrence of a shingle are different units, equal
    across texts.
    """
    shingles, bounds = shingle_hashes(texts)
    counts = np.diff(bounds)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((row << np.uint64(44)) | (shingles >> np.uint64(20)))
    at = np.arange(len(keys))
    fresh = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
    copy = at - np.maximum.accumulate(np.where(fresh, at, 0))
    units = mix((keys & np.uint64((1 << 44) - 1)) + (copy.astype(np.uint64) << np.uint64(44)) + _STEP)
    return (keys >> np.uint64(44)).astype(np.int64), units, counts


def dart_signatures(texts: pa.Array, k: int = COORDINATES) -> np.ndarray:
    """A row of ``k`` 32-bit values per text; all zero for a text without words."""
    row, units, weight = weight_units(texts)
    out = np.zeros((len(weight), k), np.uint32)
    todo, darts = weight > 0, k * math.log(k) + 2 * k
    while todo.any():
        reach = darts / np.maximum(weight, 1)
        best = np.full(len(weight) * k, _NONE)
        live = todo[row]
        at, dart, rank = row[live], units[live], np.zeros(int(live.sum()))
        while len(at):
            # The next dart at each region arrives after an exponential gap.
            dart = mix(dart + _STEP)
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            hit = rank <= reach[at]
            at, dart, rank = at[hit], dart[hit], rank[hit]
            early = (rank / reach[at] * (2.0**32 - 2)).astype(np.uint64)
            coordinate = ((dart >> np.uint64(32)) % np.uint64(k)).astype(np.int64)
            np.minimum.at(best, at * k + coordinate, (early << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF)))
        best = best.reshape(-1, k)
        full = todo & (best != _NONE).all(axis=1)
        out[full] = (best[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        # A coordinate without a dart needs later ones; the earlier darts stay the same.
        todo, darts = todo & ~full, darts * 2
    return out


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit value per band of ``ROWS`` coordinates, different between bands."""
    parts = signatures.reshape(len(signatures), signatures.shape[1] // ROWS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, parts.shape[1] + 1, dtype=np.uint64) * _STEP, parts.shape[:2])
    for i in range(ROWS):
        out = mix(out + parts[:, :, i])
    return out


def _sketches(texts: DataFrame) -> DataFrame:
    """``key, size, signature, bands`` once per different text that has words; ``size`` is in bytes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in row_slices(batch.column(1)):
                signatures = dart_signatures(part)
                has = np.flatnonzero(signatures.any(axis=1))
                bands = band_hashes(signatures[has]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[at : at + len(part)].take(pa.array(has)),
                        pc.binary_length(part.take(pa.array(has))).cast(pa.int64()),
                        pa.array([x.tobytes() for x in signatures[has]], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(has) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())
                        ),
                    ],
                    ["key", "size", "signature", "bands"],
                )
                at += len(part)

    found = texts.mapInArrow(sketch, "key binary, size long, signature binary, bands array<long>")
    return found.groupBy("key").agg(*[F.first(c).alias(c) for c in ("size", "signature", "bands")])


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal coordinates of two signature columns."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(len(c), COORDINATES) for c in (a, b))
    return pa.array((x == y).mean(axis=1))


def similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of two text columns, row by row; 0 without words."""
    out, at = [np.zeros(0)], 0
    for part in row_slices(a):
        out.append(_similarities(part, b[at : at + len(part)]))
        at += len(part)
    return np.concatenate(out)


def _similarities(a: pa.Array, b: pa.Array) -> np.ndarray:
    (row_a, unit_a, n_a), (row_b, unit_b, n_b) = weight_units(a), weight_units(b)
    # With its row mixed in, a unit only ever equals units of the same pair of texts.
    mine, theirs = (mix(u + r.astype(np.uint64) * _STEP) for r, u in ((row_a, unit_a), (row_b, unit_b)))
    common = np.bincount(row_a[np.isin(mine, theirs)], minlength=len(n_a))
    return common / np.maximum(n_a + n_b - common, 1)


def linked(a: pa.Array, b: pa.Array, similarity: float = SIMILARITY) -> np.ndarray:
    """Whether each text of ``a`` is similar to each text of ``b``, exactly, as a matrix."""
    sides = [weight_units(x) for x in (a, b)]
    shared = np.intersect1d(sides[0][1], sides[1][1])
    found = []
    for row, units, _ in sides:
        at = np.searchsorted(shared, units)
        has = at < len(shared)
        has[has] = shared[at[has]] == units[has]
        order = np.argsort(at[has], kind="stable")
        found.append((row[has][order], at[has][order]))
    common = np.zeros((len(a), len(b)))
    for start in range(0, len(shared), BLOCK_UNITS):
        parts = []
        for size, (row, at) in zip(common.shape, found):
            some = slice(*np.searchsorted(at, (start, start + BLOCK_UNITS)))
            part = np.zeros((size, BLOCK_UNITS), np.float32)
            part[row[some], at[some] - start] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    every = np.maximum(sides[0][2][:, None] + sides[1][2] - common, 1)
    return common / every >= similarity


def _band_members(sketches: DataFrame) -> DataFrame:
    """``band, key, size, n``: the texts of every band value that ``n > 1`` texts share."""
    members = sketches.select("key", "size", F.explode("bands").alias("band"))
    return members.join(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band")


def _hub_pairs(crowded: DataFrame) -> DataFrame:
    """``a, b``: each text with the hubs of every band value that it shares."""
    meets = crowded.groupBy("key").agg(F.sum("n").alias("meets"))
    weighed = crowded.join(meets, "key").select("band", "key", "meets")
    hubs = weighed.groupBy("band").agg(
        F.max(F.struct("meets", "key"))["key"].alias("central"),
        F.min(F.struct(F.xxhash64("key", "band").alias("h"), "key"))["key"].alias("other"),
    )
    joined = crowded.join(hubs, "band")
    pairs = joined.select("key", F.explode(F.array("central", "other")).alias("hub")).where("key != hub")
    return pairs.select(F.greatest("key", "hub").alias("a"), F.least("key", "hub").alias("b")).distinct()


def _texts_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, text`` for the given different keys; a filter keeps most other texts out of the join."""
    bits = bit_filter(keys.select(F.xxhash64("key").alias("k")), "k")
    maybe = F.arrow_udf(lambda k: pa.array(may_contain(bits, k.to_numpy(zero_copy_only=False))), "boolean")
    # Spark applies a deterministic filter to the other side of the join too, where it finds every key.
    wanted = texts.where(maybe.asNondeterministic()(F.xxhash64("key"))).join(keys, "key")
    return cut(wanted.groupBy("key").agg(F.first("text").alias("text")))


def _hub_links(texts: DataFrame, sketches: DataFrame, crowded: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: keys of texts and hubs that are similar."""
    # Spark repeats a deterministic function for the filter below, with a second Python worker in every task.
    agree = F.arrow_udf(lambda a, b: _agreement(a, b), "double").asNondeterministic()
    one, two = (sketches.select(F.col("key").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab")
    pairs = _hub_pairs(crowded).join(one, "a").join(two, "b").select("a", "b", agree("sa", "sb").alias("share"))
    pairs = cut(pairs.where(F.col("share") >= UNLIKE))

    unsure = pairs.where(F.col("share") < ALIKE).select("a", "b")
    wanted = _texts_of(texts, unsure.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    exact = F.arrow_udf(lambda a, b: pa.array(similarities(a, b)), "double")
    one, two = (wanted.select(F.col("key").alias(c), F.col("text").alias(f"t{c}")) for c in "ab")
    checked = unsure.join(one, "a").join(two, "b").where(exact("ta", "tb") >= similarity)
    return pairs.where(F.col("share") >= ALIKE).select("a", "b").unionByName(checked.select("a", "b"))


def _group_links(texts: DataFrame, crowded: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: roots of different groups that have similar texts in a common band.

    In each band, the texts outside its largest group meet all texts of other groups.
    The work is that number times the band's size, dealt in pairs of blocks.
    """
    rooted = crowded.where("n > 2").join(roots.withColumnRenamed("node", "key"), "key", "left")
    rooted = rooted.select("band", "key", F.coalesce("root", "key").alias("root"), F.greatest("size", F.lit(TEXT_BYTES)).alias("size"))
    groups = rooted.groupBy("band", "root").agg(F.sum("size").alias("size"))
    bands = groups.groupBy("band").agg(
        F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("total"), F.count(F.lit(1)).alias("groups")
    )
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    bands = bands.where("groups > 1").select(
        "band",
        F.col("main.root").alias("main"),
        blocks(F.col("total")).alias("blocks"),
        blocks(F.col("total") - F.col("main.size")).alias("outer_blocks"),
    )
    open_members = cut(rooted.join(bands, "band"))
    members = open_members.join(_texts_of(texts, open_members.select("key").distinct()), "key")

    def dealt(rows: DataFrame, parts: str, block: str, names: tuple[str, str]) -> DataFrame:
        kept = rows.withColumn(block, F.pmod(F.xxhash64("key"), F.col(parts)))
        member = F.collect_list(F.struct("root", "text"))
        return kept.groupBy("band", "blocks", block).agg(member.alias("m")).select(
            "band", "blocks", block, *[F.col(f"m.{c}").alias(name) for c, name in zip(("root", "text"), names)]
        )

    every = dealt(members, "blocks", "block", ("roots_b", "texts_b")).drop("blocks")
    outer = dealt(members.where("root != main"), "outer_blocks", "outer", ("roots_a", "texts_a"))
    outer = outer.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for roots_a, texts_a, roots_b, texts_b in zip(*batch.columns):
                one, two = linked(texts_a.values, texts_b.values, similarity).nonzero()
                a, b = roots_a.values.take(pa.array(one)).to_pylist(), roots_b.values.take(pa.array(two)).to_pylist()
                found.update((max(p), min(p)) for p in zip(a, b) if p[0] != p[1])
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    pairs = outer.join(every, ["band", "block"]).select("roots_a", "texts_a", "roots_b", "texts_b")
    return pairs.mapInArrow(compare, "a binary, b binary")


def duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``key, group_id, first_key``, one row per different text.

    ``group_id`` is the least document id of the group, which joins equal texts and
    all that are connected by similar ones; ``first_key`` is the text of that
    document. Null and empty texts are one group, as are equal texts without
    words; documents without an id come last in a group and leave it a null
    ``group_id`` only if no member has an id.
    """
    rows = docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    texts = rows.select("key", "text")
    sketches = cut(_sketches(texts))
    crowded = cut(_band_members(sketches))
    roots = components(_hub_links(texts, sketches, crowded, similarity))
    merged = components(_group_links(texts, crowded, roots, similarity))

    firsts = rows.groupBy("key").agg(F.min("id").alias("id"))
    rooted = firsts.join(roots.withColumnRenamed("node", "key"), "key", "left")
    rooted = cut(rooted.select("key", "id", F.coalesce("root", "key").alias("root")))
    heads = rooted.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("head"))
    # Groups that were linked later share the least of their heads.
    heads = heads.join(merged.select(F.col("node").alias("root"), F.col("root").alias("whole")), "root", "left")
    heads = heads.select("root", "head", F.coalesce("whole", "root").alias("whole"))
    least = heads.groupBy("whole").agg(F.min("head").alias("head"))
    heads = heads.select("root", "whole").join(least, "whole")
    return rooted.join(heads, "root").select(
        "key", F.col("head.id").alias("group_id"), F.col("head.key").alias("first_key")
    )
