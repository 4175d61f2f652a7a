"""Statistics reports over the student score sheet and the marketing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import stats as ST
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table, write_tables

STUDENT_COLUMNS = ["Student_ID", "Math_Score", "Science_Score", "Study_Hours"]
SUBJECT_COLUMNS = ["Math_Score", "Science_Score"]
SALES_BENCHMARK = 60000.0
SPEND_TO_PREDICT = 30000.0


def _students(spark: SparkSession, folder: str) -> DataFrame:
    # Rows with the same Student_ID are exact repeats; keep one.
    return read_table(spark, folder, "student_scores").dropDuplicates(["Student_ID"])


def _markets(spark: SparkSession, folder: str) -> DataFrame:
    # Rows with the same (market, Month) are exact repeats; keep one.
    return read_table(spark, folder, "marketing_spend").dropDuplicates(["market", "Month"])


def student_score_summary(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric column of the score sheet.

    The averages and the points of study hours against maths are written as tables
    ``subject_means`` and ``study_vs_math`` to the folder ``report``, by default a new one
    under the checkpoint folder.
    """
    students = _students(spark, folder)
    write_tables({
        "subject_means": ST.column_means(students, SUBJECT_COLUMNS),
        "study_vs_math": students.select("Student_ID", "Study_Hours", "Math_Score")
        .where(F.col("Study_Hours").isNotNull() & F.col("Math_Score").isNotNull()),
    }, report or work_dir(spark, "student-scores"))
    return ST.describe(students, STUDENT_COLUMNS)


STUDENT_SCORE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM student_scores),
l AS (
    SELECT 'Student_ID' AS column_name, CAST(Student_ID AS DOUBLE) AS v FROM s
    UNION ALL SELECT 'Math_Score', Math_Score FROM s
    UNION ALL SELECT 'Science_Score', Science_Score FROM s
    UNION ALL SELECT 'Study_Hours', Study_Hours FROM s
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY column_name
"""


def subject_means(spark: SparkSession, folder: str) -> DataFrame:
    """Average Math and Science score, one row per subject column."""
    return ST.column_means(_students(spark, folder), SUBJECT_COLUMNS)


SUBJECT_MEANS_SQL = """
WITH s AS (SELECT DISTINCT * FROM student_scores)
SELECT 'Math_Score' AS column_name, avg(Math_Score) AS mean, count(Math_Score) AS count FROM s
UNION ALL SELECT 'Science_Score', avg(Science_Score), count(Science_Score) FROM s
"""


def marketing_stats_report(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Means, deviations, correlation, one-sample t-test against 60,000, OLS line and a prediction.

    The tables behind the report's charts are written as ``summary``, ``histogram`` and
    ``trendline`` to the folder ``report``, by default a new one under the checkpoint folder.
    """
    m = _markets(spark, folder)
    write_tables({
        "summary": ST.describe(m, ["Sales", "Marketing_Spend"]),
        "histogram": ST.equal_width_histogram(m, "Sales", 6),
        "trendline": sales_trendline(spark, folder),
    }, report or work_dir(spark, "marketing"))
    sales = F.col("Sales").cast("double")
    spend = F.col("Marketing_Spend").cast("double")
    slope, intercept = ST.ols(sales, spend)
    pairs = m.agg(F.avg(spend).alias("spend_mean"), F.stddev_samp(spend).alias("spend_std"),
                  ST.pearson(spend, sales).alias("pearson_r"), slope.alias("slope"), intercept.alias("intercept"))
    test = ST.one_sample_ttest(m.select(sales.alias("Sales")), "Sales", SALES_BENCHMARK)
    out = test.withColumnsRenamed({"n": "n_rows", "mean": "sales_mean", "std": "sales_std"}).crossJoin(F.broadcast(pairs))
    out = out.withColumn("predicted_sales", F.col("intercept") + F.col("slope") * F.lit(SPEND_TO_PREDICT))
    return out.select(
        "n_rows", "sales_mean", "sales_std", "spend_mean", "spend_std", "pearson_r", "t_stat", "p_value",
        "reject_h0", "slope", "intercept", "predicted_sales",
    )


def sales_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Six equal-width bins of monthly market sales with counts."""
    return ST.equal_width_histogram(_markets(spark, folder), "Sales", 6)


SALES_HISTOGRAM_SQL = """
WITH m AS (SELECT DISTINCT * FROM marketing_spend),
b AS (SELECT CASE WHEN min(Sales) = max(Sales) THEN min(Sales) - 0.5 ELSE min(Sales) END AS lo,
             CASE WHEN min(Sales) = max(Sales) THEN max(Sales) + 0.5 ELSE max(Sales) END AS hi
      FROM m HAVING count(Sales) > 0),
c AS (SELECT least(6, CAST(floor((Sales - lo) * 6 / (hi - lo)) AS INTEGER) + 1) AS bin, count(*) AS n
      FROM m, b WHERE Sales IS NOT NULL GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 6 AS lower, lo + g.bin * (hi - lo) / 6 AS upper,
       coalesce(c.n, 0) AS count
FROM b, (SELECT unnest(range(1, 7)) AS bin) g LEFT JOIN c ON c.bin = g.bin
"""


def sales_trendline(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted sales for every market-month from one least-squares line of sales on spend."""
    m = _markets(spark, folder).where(F.col("Marketing_Spend").isNotNull())
    slope, intercept = ST.ols(F.col("Sales").cast("double"), F.col("Marketing_Spend").cast("double"))
    fit = m.agg(slope.alias("_slope"), intercept.alias("_intercept"))
    return m.crossJoin(F.broadcast(fit)).select(
        "market", "Month", "Sales", "Marketing_Spend",
        (F.col("_intercept") + F.col("_slope") * F.col("Marketing_Spend")).alias("fitted"),
    )


SALES_TRENDLINE_SQL = """
WITH m AS (SELECT DISTINCT * FROM marketing_spend WHERE Marketing_Spend IS NOT NULL),
f AS (SELECT regr_slope(Sales, Marketing_Spend) AS slope, regr_intercept(Sales, Marketing_Spend) AS intercept FROM m)
SELECT market, Month, Sales, Marketing_Spend, intercept + slope * Marketing_Spend AS fitted FROM m, f
"""


def market_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: correlation and least-squares line of sales on spend, and the fit at 30,000."""
    m = _markets(spark, folder)
    sales = F.col("Sales").cast("double")
    spend = F.col("Marketing_Spend").cast("double")
    slope, intercept = ST.ols(sales, spend)
    out = m.groupBy("market").agg(
        F.count("Marketing_Spend").alias("n"),
        ST.pearson(spend, sales).alias("pearson_r"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )
    return out.withColumn("predicted_at_30000", F.col("intercept") + F.col("slope") * F.lit(SPEND_TO_PREDICT))


MARKET_REGRESSIONS_SQL = """
WITH m AS (SELECT DISTINCT * FROM marketing_spend)
SELECT market, count(Marketing_Spend) AS n,
       CASE WHEN stddev_samp(CASE WHEN Marketing_Spend IS NOT NULL THEN Sales END) = 0
              OR stddev_samp(Marketing_Spend) = 0 THEN NULL
            ELSE corr(Sales, Marketing_Spend) END AS pearson_r,
       regr_slope(Sales, Marketing_Spend) AS slope, regr_intercept(Sales, Marketing_Spend) AS intercept,
       regr_intercept(Sales, Marketing_Spend) + regr_slope(Sales, Marketing_Spend) * 30000 AS predicted_at_30000
FROM m GROUP BY market
"""

