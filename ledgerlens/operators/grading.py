"""Validation of typed marks and letter grades.

A mark is read like a decimal floating-point literal after removing
surrounding white space: optional sign, digits with an optional fraction and
exponent, or ``inf``/``infinity`` in any case. Unicode decimal digits (for
example fullwidth ``８５``) count as digits. ``nan`` is not a number. Valid marks
lie in [0, 100], both ends included, and are graded without rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ascii_digits, col, strip_whitespace
from ledgerlens.operators.ordered import running_sums

OK = "ok"
OUT_OF_RANGE = "out_of_range"
NOT_A_NUMBER = "not_a_number"

# Letter grades: lowest mark of each band, highest band first; below the last band is F.
GRADE_BANDS = [(90.0, "A+"), (80.0, "A"), (70.0, "B"), (60.0, "C"), (50.0, "D")]
LOWEST_GRADE = "F"

# The message shown with each grade, and with each kind of invalid mark.
GRADE_MESSAGES = {
    "A+": "Excellent: among the best marks.",
    "A": "Very good: the subject is well understood.",
    "B": "Good: a solid result with a few gaps.",
    "C": "Fair: some topics need another look.",
    "D": "Passed: more practice will help.",
    "F": "Not passed: plan a repeat with your teacher.",
}
STATUS_MESSAGES = {
    "out_of_range": "A mark lies between 0 and 100.",
    "not_a_number": "A mark is a number, such as 72.5.",
}

_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_INFINITY = r"^[+-]?(?i)(inf|infinity)$"


def parse_mark(raw: Column | str) -> tuple[Column, Column]:
    """(status, value) of a typed mark; value is NULL unless the status is ``ok``."""
    text = ascii_digits(strip_whitespace(col(raw)))
    is_number = F.coalesce(text.rlike(_NUMBER), F.lit(False))
    is_infinity = F.coalesce(text.rlike(_INFINITY), F.lit(False))
    number = F.when(is_number, text.try_cast("double"))
    in_range = (number >= 0.0) & (number <= 100.0)
    status = (
        F.when(is_infinity, F.lit(OUT_OF_RANGE))
        .when(number.isNull(), F.lit(NOT_A_NUMBER))
        .when(in_range, F.lit(OK))
        .otherwise(F.lit(OUT_OF_RANGE))
    )
    return status, F.when(status == OK, number)


def grade(mark: Column) -> Column:
    """Letter grade of a valid mark (NULL stays NULL)."""
    out = None
    for lower, letter in GRADE_BANDS:
        out = F.when(mark >= lower, F.lit(letter)) if out is None else out.when(mark >= lower, F.lit(letter))
    return F.when(mark.isNotNull(), out.otherwise(F.lit(LOWEST_GRADE)))


def grade_message(letter: Column, status: Column) -> Column:
    """The message shown with a grade, or with the reason a mark is invalid."""
    grades = F.create_map(*[x for k, v in GRADE_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    statuses = F.create_map(*[x for k, v in STATUS_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(grades[letter], statuses[status])


def grade_marks(marks: DataFrame, raw: str = "raw", keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate every mark: ``status``, the numeric ``mark`` and its ``grade`` when valid."""
    status, value = parse_mark(raw)
    return marks.select(*keep, status.alias("status"), value.alias("mark"), grade(value).alias("grade"))


def grade_distribution(graded: DataFrame, by: str = "subject") -> DataFrame:
    """Count per group and outcome, the outcome being the grade for valid marks, else the status."""
    outcome = F.coalesce(F.col("grade"), F.col("status"))
    return graded.groupBy(by, outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("count"))


def final_marks(marks: DataFrame) -> DataFrame:
    """Per student and subject: the valid mark entered last, and how many entries there were and were invalid."""
    status, value = parse_mark("raw")
    entries = marks.select("student_id", "subject", "entered_at", "entry_id", status.alias("status"), value.alias("mark"))
    valid = F.col("status") == OK
    return entries.groupBy("student_id", "subject").agg(
        F.max(F.when(valid, F.struct("entered_at", "entry_id", "mark")))["mark"].alias("mark"),
        F.count(F.lit(1)).alias("entries"), F.count_if(~valid).alias("invalid_entries"))


def with_position(final: DataFrame) -> DataFrame:
    """Add the grade and the place within the subject: 1 + the number of students with a higher mark.

    Students are counted per mark before marks are ordered, so a subject that everyone takes is
    no larger than its different marks.
    """
    counts = final.where("mark IS NOT NULL").groupBy("subject", "mark").agg(F.count(F.lit(1)).alias("_n"))
    upto = running_sums(counts, [F.col("mark").desc()], {"_upto": "_n"}, ["subject"])
    places = upto.select("subject", "mark", (F.col("_upto") - F.col("_n") + 1).alias("position"))
    return final.join(places, ["subject", "mark"], "left").select(
        "student_id", "subject", "mark", grade(F.col("mark")).alias("grade"), "position", "entries", "invalid_entries")
