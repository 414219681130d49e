"""A fixed-size filter of keys, to leave most rows out before a join.

Each key sets two of the filter's ``SIZE`` bits. The size is the same whatever the
number of keys, so the filter can be sent to every task. It never leaves out a key that was put in; with more keys than bits
it lets nearly all rows through, and the join after it still gives the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE_BITS = 23
SIZE = 1 << SIZE_BITS


def bit_filter(keys: DataFrame, key_col: str) -> np.ndarray:
    """The filter of a BIGINT column, as bytes of 8 bits each."""
    probes = F.array(*[F.pmod(F.shiftright(key_col, SIZE_BITS * i), F.lit(SIZE)) + 1 for i in (0, 1)])
    at = F.col("at")
    parts = (
        keys.select(F.explode(probes).alias("at"))
        .select(F.bitmap_bucket_number(at).alias("part"), F.bitmap_bit_position(at).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    out = np.zeros(SIZE // 8, np.uint8)
    for part, bits in parts:
        start = (part - 1) * len(bits)
        out[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not in the filter."""
    out = np.ones(len(keys), bool)
    for i in (0, 1):
        at = (keys.astype(np.uint64) >> np.uint64(SIZE_BITS * i)) & np.uint64(SIZE - 1)
        out &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out
