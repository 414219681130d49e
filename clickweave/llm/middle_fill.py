"""Fill-in-the-middle examples: a text's middle moved to its end, behind marks.

A text is cut into units, a run of ASCII letters or one other character each, so
that no word and no character is torn. Two hashed numbers say how many units come
before the first and the second cut.

The units are counted without decoding the text. Its UTF-8 bytes are viewed as
64-bit words; a few additions and shifts mark, in each word, the bytes that end a
unit. A population count per word and its running sum then say in which word the
k-th unit ends, and the place inside that word follows from the sums of its marks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.llm.words import row_slices, text_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
# Of 100 texts, these many stay as they are, and these many of the others put the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _each(byte: int) -> np.uint64:
    """A 64-bit word with the same value in all eight bytes."""
    return np.uint64(byte * 0x0101010101010101)


_TOP = _each(0x80)
_BYTE = np.uint64(8)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """The marks of the following byte, across word borders."""
    after = np.append(marks[1:], np.uint64(0))
    return (marks >> _BYTE) | (after << np.uint64(56))


def unit_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of eight bytes whose top bits mark the bytes that end a unit; ``bounds`` part the texts."""
    size = len(data)
    padded = np.zeros(size // 8 * 8 + 8, np.uint8)
    padded[:size] = data
    x = padded.view("<u8").astype(np.uint64, copy=False)
    # Adding to seven bits carries into the top one exactly from a limit on, and never into the next byte.
    low = (x | _each(0x20)) & _each(0x7F)
    letter = (low + _each(0x80 - ord("a"))) & ~(low + _each(0x7F - ord("z"))) & ~x & _TOP
    inside = x & ~(x << np.uint64(1)) & _TOP
    ends = _TOP & ~_next_byte(inside) & ~(letter & _next_byte(letter))
    flags = ends.astype("<u8", copy=False).view(np.uint8)
    flags[bounds[1:][np.diff(bounds) > 0] - 1] = 0x80
    flags[size:] = 0
    return flags.view("<u8").astype(np.uint64, copy=False)


def _select(word: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Index of the byte with the ``k``-th mark, from 1 on, in each word."""
    sums = (word >> np.uint64(7)) * _each(1)
    reached = ((sums | _TOP) - k.astype(np.uint64) * _each(1)) & _TOP
    return 8 - np.bitwise_count(reached).astype(np.int64)


def cut_places(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the bytes before its two cuts, the earlier one first.

    The cuts come after ``first`` and ``second`` units, both modulo the units plus one.
    """
    data, bounds = text_buffer(texts)
    marks = unit_ends(data, bounds)
    sums = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))
    word, byte = bounds >> 3, (bounds & 7).astype(np.uint64)
    below = marks[word] & ((np.uint64(1) << (byte * _BYTE)) - np.uint64(1))
    before = sums[word] + np.bitwise_count(below)
    units = np.diff(before)
    cuts = []
    for k in np.sort(np.stack([first % (units + 1), second % (units + 1)]), axis=0):
        rank = before[:-1] + k
        at = np.searchsorted(sums, rank, side="left") - 1
        end = np.where(k > 0, at * 8 + _select(marks[at], rank - sums[at]) + 1, bounds[:-1])
        cuts.append(end - bounds[:-1])
    return units, cuts[0], cuts[1]


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    columns, at = [[np.zeros(0, np.int64)] * 3], 0
    for part in row_slices(texts):
        numbers = [x[at : at + len(part)].to_numpy(zero_copy_only=False) for x in (first, second)]
        columns.append(cut_places(part, *numbers))
        at += len(part)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], ["n", "first", "second"])


def hashed_numbers(id_col: Column, seed: int = 1) -> Column:
    """Four numbers below 2**32 that follow from a document's id; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def rearranged(text: Column, numbers: Column) -> Column:
    """A struct of ``n`` units, ``form``, ``prefix``, ``middle`` and the ``output`` for a text column.

    ``numbers`` (see :func:`hashed_numbers`) place the two cuts, keep a text plain
    and choose the order of the parts. A null, empty or already marked text is
    always ``plain``: its output is the text, with a null prefix and middle. Equal
    texts with equal numbers give equal results.
    """
    text = F.coalesce(text, F.lit(""))
    cuts = F.arrow_udf(_cuts, "n long, first long, second long")(text, numbers[0], numbers[1])
    plain = (text == "") | text.rlike(MARKS) | (numbers[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(numbers[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")

    def parts(cut: Column) -> Column:
        data = text.cast("binary")
        first, second = cut["first"].cast("int"), cut["second"].cast("int")
        piece = lambda start, size: F.substr(data, start + 1, size).cast("string")
        prefix, middle = piece(F.lit(0), first), piece(first, second - first)
        suffix = piece(second, F.octet_length(text) - second)
        moved = F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        moved = moved.when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        return F.struct(
            cut["n"].alias("n"),
            form.alias("form"),
            F.when(form != "plain", prefix).alias("prefix"),
            F.when(form != "plain", middle).alias("middle"),
            moved.otherwise(text).alias("output"),
        )

    return F.transform(F.array(cuts), parts)[0]


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearranged` was given, from its output and form alone."""
    part = F.split(output, MARKS)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
