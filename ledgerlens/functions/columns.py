"""Column expressions shared by the jobs.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so it neither poisons sums nor sorts above every number."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def revenue(quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price") -> Column:
    """quantity × unit_price as a double; NULL when either is NULL or the price is NaN."""
    return col(quantity).cast("double") * missing_to_null(col(unit_price).cast("double"))


# Money is summed as an exact decimal and converted back to double at the end, so the
# total does not depend on how rows were split across partitions or in which order the
# partial sums were merged.
MONEY_SUM_TYPE = "decimal(38,6)"


def money_sum(c: ColumnOrName) -> Column:
    """Exact, order-independent sum of a money column; 0 when there is no non-null value."""
    return F.coalesce(F.sum(col(c).cast(MONEY_SUM_TYPE)), F.lit(0).cast(MONEY_SUM_TYPE)).cast("double")


def month_key(c: ColumnOrName) -> Column:
    """Timestamp or date → ``yyyy-MM`` text."""
    return F.date_format(col(c), "yyyy-MM")


def first_token(c: ColumnOrName) -> Column:
    """First white-space-separated word (the product category); NULL for NULL or blank text."""
    return F.nullif(F.regexp_extract(col(c), r"(?U)\S+", 0), F.lit(""))


def clip(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL and NaN stay missing (as NULL)."""
    x = missing_to_null(col(c).cast("double"))
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole elapsed days from ``earlier`` to ``later``, rounded down (a 26-hour gap is 1 day)."""
    # Wall-clock times without a zone, so a clock change in the session's zone has no effect.
    a, b = (col(c).cast("timestamp_ntz") for c in (later, earlier))
    of_day = lambda t: t - t.cast("date").cast("timestamp_ntz")
    return (F.date_diff(a.cast("date"), b.cast("date")) - (of_day(a) < of_day(b)).cast("int")).cast("bigint")


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def rule_score(terms: list[tuple[Column, float]], bias: float = 0.0, link: str | None = None) -> Column:
    """Weighted sum of conditions (true counts 1) and numbers, optionally through a sigmoid."""
    z = F.lit(float(bias))
    for term, weight in terms:
        z = z + term.cast("double") * F.lit(float(weight))
    return sigmoid(z) if link == "sigmoid" else z


def rupees(c: ColumnOrName) -> Column:
    """Money as text with thousands separators and two decimals, prefixed with the rupee sign."""
    return F.concat(F.lit("₹"), F.format_number(col(c).cast("double"), 2))


@lru_cache(maxsize=1)
def unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit other than 0-9, and its ASCII digit, built from the Unicode tables."""
    src, dst = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def ascii_digits(c: ColumnOrName) -> Column:
    """Replace Unicode decimal digits (fullwidth and other scripts) by their ASCII digits."""
    src, dst = unicode_digit_table()
    return F.translate(col(c), src, dst)


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def round_money(c: ColumnOrName) -> Column:
    """Two decimals, half to even on the scaled double (1.015 gives 1.01, as the binary value is below)."""
    return F.rint(col(c).cast("double") * 100.0) / 100.0


def zero_padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Identifier such as ``CUST_0007``: a prefix and a zero-padded number."""
    text = col(number).cast("string")
    return F.concat(F.lit(prefix), F.lpad(text, F.greatest(F.lit(width), F.length(text)), F.lit("0")))


def to_order_date(c: ColumnOrName) -> Column:
    """ISO date or timestamp text, or epoch seconds, to a calendar date (UTC in every session zone); anything else NULL."""
    text = F.trim(col(c).cast("string"))
    return F.coalesce(parse_iso_timestamp(text).cast("date"), parse_date(text, "epoch"))


# ISO date, optionally with a time; Spark's parser alone would also accept shortened ones.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def parse_iso_timestamp(c: ColumnOrName) -> Column:
    """ISO date or date-time text to the timestamp it states, whatever the session's time zone; anything else NULL."""
    text = F.trim(col(c))
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp_ntz"))


# English month names as dates write them.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Ways to write a date; of two that fit all values of a file, the first counts.
DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "d MMM yyyy", "epoch"]


def parse_date(c: ColumnOrName, date_format: str) -> Column:
    """Text in one of :data:`DATE_FORMATS` (``epoch``: seconds since 1970 in UTC) to a date; anything else NULL."""
    text = col(c)
    if date_format == "epoch":
        return F.when(text.rlike(r"^-?\d{1,12}\z"), F.date_add(F.lit("1970-01-01").cast("date"), F.floor(text.try_cast("bigint") / 86400).cast("int")))
    if date_format == "d MMM yyyy":
        part = lambda i: F.regexp_extract(text, r"^(\d{1,2}) ([A-Z][a-z]{2}) (\d{4})\z", i)
        month = F.array_position(F.array(*map(F.lit, MONTHS)), part(2))
        return F.concat_ws("-", part(3), month.cast("string"), part(1)).try_cast("date")
    pattern, iso = {
        "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})\z", "$1-$2-$3"),
        "MM/dd/yyyy": (r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$1-$2"),
        "dd/MM/yyyy": (r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1"),
    }[date_format]
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, iso).try_cast("date"))
