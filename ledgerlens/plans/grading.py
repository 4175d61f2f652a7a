"""Grading jobs over the marks typed into the grading form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.columns import unicode_digit_table
from ledgerlens.operators import grading as G
from ledgerlens.operators.ordered import materialize
from ledgerlens.sources.tables import read_table


def grade_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Status, numeric mark and letter grade of every typed mark."""
    marks = read_table(spark, folder, "marks")
    return G.grade_marks(marks, "raw", ("entry_id", "student_id", "subject"))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Marks per subject and outcome (grade, or the reason the mark is invalid)."""
    return G.grade_distribution(grade_marks(spark, folder), "subject")


def grade_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed mark with its status, grade and the message the grade calculator shows."""
    graded = grade_marks(spark, folder)
    return graded.select("entry_id", "status", "grade",
                         G.grade_message(graded["grade"], graded["status"]).alias("message"))


def final_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every student's latest valid mark per subject, its grade and the student's place in the class."""
    marks = read_table(spark, folder, "marks")
    return G.with_position(materialize(G.final_marks(marks), "final-marks"))


_SRC, _DST = unicode_digit_table()

GRADED_MARKS_SQL_BODY = f"""
t AS (
    SELECT entry_id, student_id, subject,
           translate(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '{_SRC}', '{_DST}') AS s
    FROM marks
),
n AS (
    SELECT *, CASE WHEN regexp_full_match(s, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?')
                   THEN TRY_CAST(s AS DOUBLE) END AS v,
              regexp_full_match(s, '(?i)[+-]?(inf|infinity)') AS is_inf
    FROM t
),
g AS (
    SELECT entry_id, student_id, subject,
           CASE WHEN coalesce(is_inf, false) THEN 'out_of_range'
                WHEN v IS NULL THEN 'not_a_number'
                WHEN v >= 0 AND v <= 100 THEN 'ok' ELSE 'out_of_range' END AS status, v
    FROM n
)"""

GRADE_MARKS_SQL = "WITH " + GRADED_MARKS_SQL_BODY + """
SELECT entry_id, student_id, subject, status, CASE WHEN status = 'ok' THEN v END AS mark,
       CASE WHEN status <> 'ok' THEN NULL WHEN v >= 90 THEN 'A+' WHEN v >= 80 THEN 'A' WHEN v >= 70 THEN 'B'
            WHEN v >= 60 THEN 'C' WHEN v >= 50 THEN 'D' ELSE 'F' END AS grade
FROM g
"""

GRADE_DISTRIBUTION_SQL = "WITH " + GRADED_MARKS_SQL_BODY + """,
o AS (
    SELECT subject, CASE WHEN status <> 'ok' THEN status WHEN v >= 90 THEN 'A+' WHEN v >= 80 THEN 'A'
                         WHEN v >= 70 THEN 'B' WHEN v >= 60 THEN 'C' WHEN v >= 50 THEN 'D' ELSE 'F' END AS outcome
    FROM g
)
SELECT subject, outcome, count(*) AS count FROM o GROUP BY ALL
"""

_MESSAGES_CASE = " ".join(
    f"WHEN grade = '{k}' THEN '{v.replace(chr(39), chr(39) * 2)}'" for k, v in G.GRADE_MESSAGES.items()
) + " " + " ".join(
    f"WHEN status = '{k}' THEN '{v.replace(chr(39), chr(39) * 2)}'" for k, v in G.STATUS_MESSAGES.items()
)

GRADE_MESSAGES_SQL = "WITH " + GRADED_MARKS_SQL_BODY + f""",
r AS (
    SELECT entry_id, status,
           CASE WHEN status <> 'ok' THEN NULL WHEN v >= 90 THEN 'A+' WHEN v >= 80 THEN 'A' WHEN v >= 70 THEN 'B'
                WHEN v >= 60 THEN 'C' WHEN v >= 50 THEN 'D' ELSE 'F' END AS grade
    FROM g
)
SELECT entry_id, status, grade, CASE {_MESSAGES_CASE} END AS message FROM r
"""

FINAL_GRADES_SQL = "WITH " + GRADED_MARKS_SQL_BODY + """,
e AS (SELECT g.*, m.entered_at FROM g JOIN marks m USING (entry_id)),
f AS (
    SELECT student_id, subject, arg_max(v, (entered_at, entry_id)) FILTER (WHERE status = 'ok') AS mark,
           count(*) AS entries, count(*) FILTER (WHERE status <> 'ok') AS invalid_entries
    FROM e GROUP BY 1, 2
)
SELECT student_id, subject, mark,
       CASE WHEN mark IS NULL THEN NULL WHEN mark >= 90 THEN 'A+' WHEN mark >= 80 THEN 'A' WHEN mark >= 70 THEN 'B'
            WHEN mark >= 60 THEN 'C' WHEN mark >= 50 THEN 'D' ELSE 'F' END AS grade,
       CASE WHEN mark IS NOT NULL THEN rank() OVER (PARTITION BY subject ORDER BY mark DESC NULLS LAST) END AS position,
       entries, invalid_entries
FROM f
"""
