"""Evaluation jobs over the churn scores of several model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as E
from ledgerlens.operators.ordered import materialize, row_numbers, running_sums
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table

VERSION = ["model_version"]
CONTACT_COST = 50.0
RETENTION_GAIN = 500.0


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def score_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per model version at p > 0.5."""
    return E.binary_metrics(_scores(spark, folder), VERSION, 0.5)


SCORED_SQL = "s AS (SELECT model_version, p, label FROM model_scores WHERE p IS NOT NULL AND label IS NOT NULL)"

SCORE_METRICS_SQL = f"""
WITH {SCORED_SQL},
c AS (
    SELECT model_version, count(*) AS n,
           count(*) FILTER (WHERE p > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND label <> 1) AS fp,
           count(*) FILTER (WHERE p <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE p <= 0.5 AND label <> 1) AS tn
    FROM s GROUP BY 1
),
m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT model_version, n, (tp + tn) / n AS accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted class per model version at p > 0.5, empty cells included."""
    return E.confusion_matrix(_scores(spark, folder), VERSION, 0.5)


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_SQL},
cells AS (SELECT DISTINCT model_version, a.actual, b.predicted FROM s,
          (SELECT unnest([0, 1]) AS actual) a, (SELECT unnest([0, 1]) AS predicted) b),
c AS (SELECT model_version, CAST(label AS INTEGER) AS actual, CAST(p > 0.5 AS INTEGER) AS predicted, count(*) AS n
      FROM s GROUP BY ALL)
SELECT cells.model_version, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       coalesce(c.n, 0) AS count
FROM cells LEFT JOIN c USING (model_version, actual, predicted)
"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model version."""
    return E.classification_report(_scores(spark, folder), VERSION, 0.5)


CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_SQL},
c AS (
    SELECT model_version, count(*) AS n,
           count(*) FILTER (WHERE p > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND label <> 1) AS fp,
           count(*) FILTER (WHERE p <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE p <= 0.5 AND label <> 1) AS tn
    FROM s GROUP BY 1
),
k AS (
    SELECT model_version, n,
           CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0, tn + fp AS s0,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1, tp + fn AS s1,
           (tp + tn) / n AS acc
    FROM c
),
f AS (
    SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
              CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k
)
SELECT model_version, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f
"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area per model version, with the label counts."""
    return E.roc_auc(_scores(spark, folder), VERSION)


ROC_AUC_SQL = f"""
WITH {SCORED_SQL},
c AS (SELECT model_version, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT model_version,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM r GROUP BY 1
"""


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area per model version from fine score bins, one map-side-combined pass."""
    return E.approx_roc_auc(_scores(spark, folder), VERSION)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points per model version with collinear intermediate points dropped."""
    return E.roc_curve(_scores(spark, folder), VERSION)


ROC_CURVE_SQL = f"""
WITH {SCORED_SQL},
c AS (SELECT model_version, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY 1, 2),
t AS (SELECT model_version, sum(pos) AS n_pos, sum(neg) AS n_neg, count(*) AS k FROM c GROUP BY 1),
r AS (SELECT model_version, p,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             row_number() OVER (PARTITION BY model_version ORDER BY p DESC) AS i
      FROM c WINDOW w AS (PARTITION BY model_version ORDER BY p DESC ROWS UNBOUNDED PRECEDING)),
b AS (SELECT *, lag(tp) OVER o AS tp0, lead(tp) OVER o AS tp2, lag(fp) OVER o AS fp0, lead(fp) OVER o AS fp2
      FROM r WINDOW o AS (PARTITION BY model_version ORDER BY i)),
kept AS (SELECT b.*, t.n_pos, t.n_neg FROM b JOIN t USING (model_version)
         WHERE i = 1 OR i = t.k OR tp0 - 2 * tp + tp2 <> 0 OR fp0 - 2 * fp + fp2 <> 0)
SELECT model_version, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN n_neg > 0 THEN 0.0 END AS fpr, CASE WHEN n_pos > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT model_version, CAST(row_number() OVER (PARTITION BY model_version ORDER BY i) AS INTEGER), p,
       CASE WHEN n_neg > 0 THEN fp / n_neg END, CASE WHEN n_pos > 0 THEN tp / n_pos END FROM kept
"""


def cost_threshold_report(spark: SparkSession, folder: str, flags_path: str | None = None) -> DataFrame:
    """Contact decisions at p ≥ cost ÷ gain (0.1): confusion counts and quality per version.

    The contact flag of every scored row is written first (to ``flags_path``, or a new folder
    under the checkpoint folder); the report is aggregated from that table.
    """
    t = E.cost_threshold(CONTACT_COST, RETENTION_GAIN)
    flags = write_contact_flags(spark, folder, flags_path or work_dir(spark, "contact-flags"))
    return E.contact_report(flags, VERSION, t)


def write_contact_flags(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write every scored row with its contact flag at the break-even threshold to a new folder
    ``out_path`` (an existing folder is an error, never overwritten); return the table."""
    t = E.cost_threshold(CONTACT_COST, RETENTION_GAIN)
    rows = E.scored_rows(_scores(spark, folder))
    E.contact_flags(rows, t).select("score_id", "model_version", "customerID", "p", "label", "contact") \
        .write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


COST_THRESHOLD_REPORT_SQL = f"""
WITH {SCORED_SQL},
c AS (
    SELECT model_version,
           count(*) FILTER (WHERE p >= 0.1 AND label = 1) AS tp, count(*) FILTER (WHERE p >= 0.1 AND label <> 1) AS fp,
           count(*) FILTER (WHERE p < 0.1 AND label = 1) AS fn, count(*) FILTER (WHERE p < 0.1 AND label <> 1) AS tn
    FROM s GROUP BY 1
),
m AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT model_version, 0.1 AS threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def platt_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Sigmoid calibration parameters a, b and row count per model version."""
    return E.platt_fit(_scores(spark, folder), VERSION)


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every score with a non-null p calibrated by its version's fit, and the contact flag."""
    scores = _scores(spark, folder)
    fit = E.platt_fit(scores, VERSION)
    cal = E.apply_calibration(scores.where(F.col("p").isNotNull()), fit, VERSION)
    t = E.cost_threshold(CONTACT_COST, RETENTION_GAIN)
    return cal.select("score_id", "model_version", "p_cal", (F.col("p_cal") >= F.lit(t)).alias("contact"))


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration check of every model version: per tenth of the calibrated probability, the
    rows, their mean calibrated probability and the observed churn share.

    Scores are calibrated by their version's sigmoid fit (as ``calibrated_scores``)
    and only rows with a known label are counted. A version whose bins show churn
    shares far from the mean probability needs refitting before its contact flags
    are trusted.
    """
    scores = _scores(spark, folder)
    fit = E.platt_fit(scores, VERSION)
    cal = E.apply_calibration(E.scored_rows(scores), fit, VERSION)
    return E.calibration_curve(cal, VERSION, score="p_cal").withColumnRenamed("mean_score", "mean_p_cal")


def contact_profit_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Net gain of a retention campaign at every possible threshold, the best one of each version marked."""
    return E.contact_profit_curve(_scores(spark, folder), VERSION, CONTACT_COST, RETENTION_GAIN)


CONTACT_PROFIT_CURVE_SQL = """
WITH c AS (
    SELECT model_version, p AS threshold, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
    FROM model_scores WHERE p IS NOT NULL AND NOT isnan(p) AND label IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT model_version, threshold, CAST(sum(n) OVER w AS BIGINT) AS contacted, CAST(sum(pos) OVER w AS BIGINT) AS churners
    FROM c WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC)
),
g AS (SELECT *, 450 * churners - 50 * (contacted - churners) AS net_gain FROM r)
SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY net_gain DESC, threshold DESC) = 1 AS best FROM g
"""


def retention_contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers worth a call by their newest score, the best expected gain first."""
    worth = F.col("p") >= E.cost_threshold(CONTACT_COST, RETENTION_GAIN)
    newest = E.newest_scores(_scores(spark, folder), "customerID").where(worth)
    subscribers = read_table(spark, folder, "subscribers").select("customerID", "Contract", "MonthlyCharges")
    ranked = row_numbers(subscribers.join(newest, "customerID"), [F.col("p").desc(), F.col("customerID").asc()], "position")
    gain = F.col("p") * RETENTION_GAIN - CONTACT_COST
    return ranked.select("position", "customerID", "model_version", "p", gain.alias("expected_gain"), "Contract", "MonthlyCharges")


RETENTION_CONTACT_LIST_SQL = """
WITH s AS (
    SELECT customerID, model_version, p FROM model_scores WHERE p IS NOT NULL AND NOT isnan(p)
    QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY p DESC, customerID) AS position, customerID, model_version, p,
       500 * p - 50 AS expected_gain, Contract, MonthlyCharges
FROM s JOIN subscribers USING (customerID) WHERE p >= 0.1
"""


def model_health_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How each model version's scores, calibration and ranking quality develop by month.

    ``score_shift`` is the largest distance between the month's score distribution and that of the version's
    first month. Scores are counted per distinct value first. One ordered pass over these counts then gives
    both the distance and the area under the ROC curve.
    """
    month, label = ["model_version", "month"], F.col("label")
    scores = _scores(spark, folder).where("p IS NOT NULL AND NOT isnan(p)").withColumn("month", F.date_format("scored_at", "yyyy-MM"))
    counts = materialize(scores.groupBy(*month, "p").agg(
        F.count("*").alias("n"), F.count_if(label == 1).alias("churned"), F.count_if(label != 1).alias("stayed")), "monthly-scores")
    months = counts.groupBy(*month).agg(
        F.sum("n").alias("n"), F.sum("churned").alias("all_churned"), F.sum("stayed").alias("all_stayed"),
        F.sum(F.col("p") * (F.col("churned") + F.col("stayed"))).alias("sum_p"))
    first = months.groupBy("model_version").agg(F.min_by(F.struct("month", "n"), "month").alias("first"))
    months = months.join(first, "model_version").select("*", F.col("first.n").alias("first_n")).drop("first")
    # Every month is compared at its own values and at those of the first month.
    base = counts.join(first, "model_version").where("month = first.month").select("model_version", "p", F.col("n").alias("base"))
    both = (counts.withColumn("base", F.lit(0)).unionByName(months.select(*month).join(base, "model_version"), allowMissingColumns=True)
            .groupBy(*month, "p").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "base", "churned", "stayed")]))
    placed = running_sums(both, ["p"], {"n_upto": "n", "base_upto": "base", "stayed_upto": "stayed"}, month)
    found = placed.drop("n").join(months, month).groupBy(*month).agg(
        F.max(F.abs(F.col("n_upto") / F.col("n") - F.col("base_upto") / F.col("first_n"))).alias("score_shift"),
        F.sum(F.col("churned") * (2 * F.col("stayed_upto") - F.col("stayed"))).alias("twice_won"))
    labelled = F.col("all_churned") + F.col("all_stayed")
    return months.join(found, month).select(
        *month, "n", "score_shift", F.try_divide("sum_p", labelled).alias("mean_p"), F.try_divide("all_churned", labelled).alias("churn_share"),
        F.try_divide(F.col("twice_won") / 2, F.col("all_churned").cast("double") * F.col("all_stayed")).alias("auc"))


MODEL_HEALTH_MONTHLY_SQL = """
WITH s AS (SELECT model_version, strftime(scored_at, '%Y-%m') AS month, p, label FROM model_scores WHERE p IS NOT NULL AND NOT isnan(p)),
f AS (SELECT model_version, min(month) AS month FROM s GROUP BY 1),
m AS (
    SELECT model_version, month, count(*) AS n, avg(p) FILTER (WHERE label IS NOT NULL) AS mean_p,
           avg(CASE WHEN label = 1 THEN 1 WHEN label IS NOT NULL THEN 0 END) AS churn_share FROM s GROUP BY 1, 2
),
x AS (SELECT DISTINCT model_version, p AS x FROM s),
d AS (
    SELECT m.model_version, m.month, x.x,
           (SELECT count(*) FROM s WHERE s.model_version = m.model_version AND s.month = m.month AND s.p <= x.x) / m.n AS own,
           (SELECT count(*) FROM s JOIN f USING (model_version, month) WHERE s.model_version = m.model_version AND s.p <= x.x)
           / (SELECT count(*) FROM s JOIN f USING (model_version, month) WHERE s.model_version = m.model_version) AS base
    FROM m JOIN x USING (model_version)
),
k AS (SELECT model_version, month, max(abs(own - base)) AS score_shift FROM d GROUP BY 1, 2),
a AS (
    SELECT model_version, month, avg(CASE WHEN c.p > o.p THEN 1.0 WHEN c.p = o.p THEN 0.5 ELSE 0.0 END) AS auc
    FROM s c JOIN s o USING (model_version, month) WHERE c.label = 1 AND o.label <> 1 GROUP BY 1, 2
)
SELECT model_version, month, n, score_shift, mean_p, churn_share, auc
FROM m JOIN k USING (model_version, month) LEFT JOIN a USING (model_version, month)
"""
