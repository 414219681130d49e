"""Text renderings of records, in the layouts the jobs print.

Date-times are UTC ``yyyy-MM-dd HH:mm:ss`` followed by a dot and the milliseconds
with trailing zeros removed (at least one digit). Doubles are printed with the
fewest digits that read back exactly: plain with at least one fraction digit for
magnitudes from 0.001 up to 10^7, otherwise in ``d.dddE<exp>`` form.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def datetime_millis(ms: Column) -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.f`` in UTC (needs a UTC session)."""
    frac = F.regexp_replace(F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0"), "0+$", "")
    frac = F.when(frac == F.lit(""), F.lit("0")).otherwise(frac)
    return F.concat(F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def _null_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def click_line(user: Column, url: Column, ts: Column) -> Column:
    """``Event[user='<user>', url='<url>', timestamp=<date-time>]``."""
    return F.concat(
        F.lit("Event[user='"),
        _null_text(user),
        F.lit("', url='"),
        _null_text(url),
        F.lit("', timestamp="),
        datetime_millis(ts),
        F.lit("]"),
    )


def java_double(x: float | None) -> str:
    """Shortest round-trip text of a double, laid out as the JVM prints doubles."""
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        # Shortest round-trip digits; in this range repr is already plain with a fraction digit.
        return repr(x)
    sign = "-" if x < 0 else ""
    digits_tuple = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(str(d) for d in digits_tuple.digits).rstrip("0") or "0"
    # Position of the decimal exponent of the first significant digit.
    exp10 = len("".join(str(d) for d in digits_tuple.digits)) + digits_tuple.exponent - 1
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exp10}"


# Arrow columns tell null from not-a-number, which pandas columns do not.
@F.arrow_udf(T.StringType())
def double_text(values: pa.Array) -> pa.Array:
    """:func:`java_double` over a DOUBLE column; null stays null."""
    return pa.array([None if v is None else java_double(v) for v in values.to_pylist()], pa.string())


@F.arrow_udf(T.StringType())
def double_list_text(values: pa.Array) -> pa.Array:
    """``[a, b, c]`` for an ARRAY<DOUBLE>; null elements print as ``null``; a null list stays null."""
    texts = [None if v is None else "[" + ", ".join(map(java_double, v)) + "]" for v in values.to_pylist()]
    return pa.array(texts, pa.string())


def reading_line(key_id: Column, ts: Column, num: Column, value_list: Column) -> Column:
    """``MyData{keyId=<k>, timestamp=<ts>, num=<num>, valueList= <list>}``."""
    return F.concat(
        F.lit("MyData{keyId="),
        _null_text(key_id),
        F.lit(", timestamp="),
        _null_text(ts),
        F.lit(", num="),
        _null_text(num),
        F.lit(", valueList= "),
        F.coalesce(double_list_text(value_list), F.lit("null")),
        F.lit("}"),
    )
