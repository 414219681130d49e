"""Credentials in texts: certain ones by their form, weak ones by the parts found beside them.

Some parts of a credential are telling by themselves: an assignment to a name
such as ``token``, an access identifier, a long run of hex digits. Others are
common in harmless text: a user name, a short password, the address of a
service. These weak ones are reported only where complementary parts occur
within the same scope, found by an interval join over the positions of all
parts. All of it is built from DataFrame functions.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.rows import document_key

# Parts lie in one scope when at most this many characters are between them.
SCOPE = 200
MIN_ASSIGNED = 12
MIN_WEAK = 4
MASK = "[SECRET]"

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Kinds in the order in which they are listed, and the pattern of each.
PATTERNS = {
    "assign": r"((?i:password|passwd|secret|token|api_?key))" + _VALUE,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "user": r"\b(?i:user(?:_?name)?|login|account|client_?id)" + _VALUE,
    "endpoint": r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+",
}
BASE = ("assign", "access", "hex")
# Short assigned values come out of the first pattern and are a kind of their own.
KINDS = (*PATTERNS, "short")
SECRETS = ("assign", "hex", "short")


def _parts(text: Column) -> Column:
    """Per kind that occurs, the lengths of the texts before its matches, and the matches."""
    found = [
        F.when(
            text.rlike(pattern),
            F.struct(
                F.lit(kind).alias("kind"),
                F.arrays_zip(
                    F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                ).alias("matches"),
            ),
        )
        for kind, pattern in PATTERNS.items()
    ]
    return F.array_compact(F.array(*found))


def _positions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key, kind, start, end`` of every part, weak or not."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(document_key(id_col, text_col).alias("key"), _parts(text).alias("kinds"))
    found = found.where(F.size("kinds") > 0).dropDuplicates(["key"])
    rows = found.select("key", F.explode("kinds").alias("k")).select(
        "key", F.col("k.kind").alias("kind"), F.posexplode("k.matches").alias("n", "part")
    )
    upto = Window.partitionBy("key", "kind").orderBy("n")
    size = F.coalesce(F.length("part.match"), F.lit(0))
    rows = rows.select("key", "kind", "part.match", F.sum(F.col("part.gap") + size).over(upto).alias("end"))
    value = F.length(F.regexp_extract("match", PATTERNS["assign"], 2))
    kind = F.when((F.col("kind") != "assign") | (value >= MIN_ASSIGNED), F.col("kind")).when(value >= MIN_WEAK, "short")
    rows = rows.where(F.col("match").isNotNull()).withColumn("kind", kind).where(F.col("kind").isNotNull())
    return rows.select("key", "kind", (F.col("end") - F.length("match")).alias("start"), "end")


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts that have a complementary part in their scope: a secret and something else.

    Parts that overlap are in one scope, as a password within an address. Places
    are cut into bins as long as a scope; a part is in every bin that it covers,
    and is compared with those in the same bins and the ones beside them.
    """
    place = lambda c: F.floor(F.col(c) / SCOPE)
    secret = F.col("kind").isin(*SECRETS)
    side = lambda name, rows, beside: rows.select(
        "key",
        F.explode(F.sequence(place("start") - beside, place("end") + beside)).alias("bin"),
        *[F.col(c).alias(f"{name}_{c}") for c in ("kind", "start", "end")],
    )
    gap = F.greatest("a_start", "b_start") - F.least("a_end", "b_end")
    pairs = side("a", parts.where(secret), 1).join(side("b", parts.where(~secret), 0), ["key", "bin"]).where(gap <= SCOPE)
    ends = F.array(*[F.struct(*[F.col(f"{s}_{c}").alias(c) for c in ("kind", "start", "end")]) for s in "ab"])
    return pairs.select("key", F.explode(ends).alias("s")).select("key", "s.*").where(~F.col("kind").isin(*BASE)).distinct()


def credential_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, spans`` for each document with findings; spans are structs of ``start, rank, end, kind``.

    ``key`` is the document's :func:`clickweave.llm.rows.document_key`, and
    ``rank`` the place of the kind in ``KINDS``. Spans are in order of start and
    rank. Repeated rows have one result; null and empty texts have none.
    """
    parts = _positions(docs, id_col, text_col)
    found = parts.where(F.col("kind").isin(*BASE)).unionByName(_linked(parts))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return found.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; empty for null."""
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.coalesce(F.array_join(one, ","), F.lit(""))


def masks(found: DataFrame) -> DataFrame:
    """``key, masks`` from the result of :func:`credential_spans`: where the clear text before each mask lies.

    Overlapping spans are one mask. An address by itself opens nothing and stays. The
    last item is the text after all masks, without an end.
    """
    rows = found.select("key", F.explode("spans").alias("s")).where(F.col("s.kind") != "endpoint")
    earlier = Window.partitionBy("key").orderBy("s.start", "s.rank").rowsBetween(Window.unboundedPreceding, -1)
    clear = rows.select("key", F.coalesce(F.max("s.end").over(earlier), F.lit(0)).alias("start"), F.col("s.start").alias("end"), F.col("s.end").alias("until"))
    pieces = F.collect_list(F.when(F.col("start") <= F.col("end"), F.struct("start", "end")))
    last = F.struct(F.max("until").alias("start"), F.lit(None).cast("long").alias("end"))
    return clear.groupBy("key").agg(F.array_append(F.array_sort(pieces), last).alias("masks"))


def redacted(text: Column, masks: Column) -> Column:
    """``text`` with a mask in place of each credential; the text itself if there are none (null).

    The text is cut in an encoding of four bytes a character, where each place is
    found at once, so that a text with very many credentials takes no longer than its length.
    """
    place = lambda c: (c * 4).cast("int")
    # Spelled out before each piece, as a mark of the byte order within the text would be taken for this one.
    order = F.lit(bytearray(b"\x00\x00\xfe\xff"))

    def clear(wide: Column) -> Column:
        def piece(m: Column) -> Column:
            size = F.coalesce(place(m["end"]), F.octet_length(wide)) - place(m["start"])
            return F.decode(F.concat(order, F.substr(wide, place(m["start"]) + 1, size)), "UTF-32")

        return F.array_join(F.transform(masks, piece), MASK)

    # As an item of an array, the encoded text is made once and not for every piece.
    return F.coalesce(F.transform(F.array(F.encode(text, "UTF-32")), clear)[0], text)
