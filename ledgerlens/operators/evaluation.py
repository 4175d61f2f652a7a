"""Evaluation of churn scores: metrics at a cut, confusion matrix, classification
report, ROC curve, exact and approximate ROC area, cost-based contact threshold
and sigmoid (Platt) calibration.

Inputs are scored rows with a group column (such as ``model_version``), a score
``p`` and a 0/1 ``label``; rows with a NULL score or label are ignored. Every
metric is computed for all groups in the same pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import sigmoid
from ledgerlens.operators.ordered import row_numbers, running_sums


def _ratio(num: Column, den: Column) -> Column:
    """num ÷ den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def scored_rows(df: DataFrame, score: str = "p", label: str = "label") -> DataFrame:
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def confusion_counts(df: DataFrame, group_by: Sequence[str], predicted: Column, label: str = "label") -> DataFrame:
    """tp, fp, fn, tn per group for a 0/1 ``predicted`` column."""
    y = F.col(label) == 1
    return df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(predicted & y).alias("tp"),
        F.count_if(predicted & ~y).alias("fp"),
        F.count_if(~predicted & y).alias("fn"),
        F.count_if(~predicted & ~y).alias("tn"),
    )


def binary_metrics(df: DataFrame, group_by: Sequence[str], cut: float = 0.5, score: str = "p",
                   label: str = "label") -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1 with prediction ``p > cut``."""
    counts = confusion_counts(scored_rows(df, score, label), group_by, F.col(score) > cut, label)
    return _quality(counts, group_by).select(*group_by, "n", "accuracy", "precision", "recall", "f1")


def _quality(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", precision).withColumn("recall", recall)
    out = out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return out.withColumn("accuracy", _ratio(F.col("tp") + F.col("tn"), F.col("n")))


def confusion_matrix(df: DataFrame, group_by: Sequence[str], cut: float = 0.5, score: str = "p",
                     label: str = "label", inclusive: bool = False) -> DataFrame:
    """Counts of (actual, predicted) per group, all four cells present (0 when empty)."""
    rows = scored_rows(df, score, label)
    pred = (F.col(score) >= cut) if inclusive else (F.col(score) > cut)
    counts = rows.groupBy(*group_by, F.col(label).cast("int").alias("actual"), pred.cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    cells = rows.select(*group_by).distinct().crossJoin(
        F.broadcast(df.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int"))
    )
    return cells.join(counts, [*group_by, "actual", "predicted"], "left").select(
        *group_by, "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def classification_report(df: DataFrame, group_by: Sequence[str], cut: float = 0.5, score: str = "p",
                          label: str = "label") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    counts = confusion_counts(scored_rows(df, score, label), group_by, F.col(score) > cut, label)
    c = {k: F.col(k) for k in ("tp", "fp", "fn", "tn", "n")}
    p1, r1 = _ratio(c["tp"], c["tp"] + c["fp"]), _ratio(c["tp"], c["tp"] + c["fn"])
    p0, r0 = _ratio(c["tn"], c["tn"] + c["fn"]), _ratio(c["tn"], c["tn"] + c["fp"])
    wide = counts.select(
        *group_by, "n",
        p0.alias("p0"), r0.alias("r0"), (c["tn"] + c["fp"]).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), (c["tp"] + c["fn"]).alias("s1"),
        _ratio(c["tp"] + c["tn"], c["n"]).alias("acc"),
    )
    wide = wide.withColumn("f0", _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
    wide = wide.withColumn("f1", _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
    n = F.col("n").cast("double")

    def w(a: str, b: str) -> Column:
        return F.when(F.col("n") == 0, F.lit(0.0)).otherwise((F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / n)

    nul = F.lit(None).cast("double")

    def row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("row_name"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", nul, nul, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    )
    return wide.select(*group_by, F.explode(rows).alias("r")).select(
        *group_by, "r.row_name", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support")
    )


def score_counts(df: DataFrame, group_by: Sequence[str], score: str = "p", label: str = "label") -> DataFrame:
    """Positive and negative counts per distinct score and group (map-side combined)."""
    return scored_rows(df, score, label).groupBy(*group_by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def roc_auc(df: DataFrame, group_by: Sequence[str], score: str = "p", label: str = "label") -> DataFrame:
    """Exact ROC area per group: the share of (positive, negative) pairs ranked correctly, ties half.

    Computed from per-score counts and a distributed running sum of negatives
    in ascending score order; NULL when a group lacks either class.
    """
    counts = score_counts(df, group_by, score, label)
    cum = running_sums(counts, [F.col("score").asc()], {"_neg_le": F.col("neg")}, group_by)
    twice = F.col("pos").cast("decimal(38,0)") * (2 * (F.col("_neg_le") - F.col("neg")) + F.col("neg")).cast("decimal(38,0)")
    agg = cum.groupBy(*group_by).agg(
        F.sum(twice).alias("_twice"), F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")
    )
    den = F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * 2.0
    return agg.select(
        *group_by,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_twice").cast("double") / den).alias("auc"),
        F.col("n_pos").cast("bigint").alias("n_pos"), F.col("n_neg").cast("bigint").alias("n_neg"),
    )


def approx_roc_auc(df: DataFrame, group_by: Sequence[str], bins: int = 100_000, score: str = "p",
                   label: str = "label") -> DataFrame:
    """ROC area from score bins of width 1/``bins``: scores sharing a bin count as ties.

    One aggregation with map-side combining reduces any number of rows to at
    most ``bins + 1`` rows per group for scores in [0, 1]; the error is bounded
    by the share of positive-negative pairs that fall into one bin.
    """
    binned = scored_rows(df, score, label).withColumn("_bin", F.floor(F.col(score) * bins))
    counts = binned.groupBy(*group_by, "_bin").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    w = Window.partitionBy(*group_by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    twice = F.col("pos").cast("decimal(38,0)") * (2 * F.col("_below") + F.col("neg")).cast("decimal(38,0)")
    agg = cum.groupBy(*group_by).agg(F.sum(twice).alias("_twice"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(
        *group_by,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_twice").cast("double") / (F.col("_p").cast("double") * F.col("_n").cast("double") * 2.0))
        .alias("auc"),
    )


def roc_curve(df: DataFrame, group_by: Sequence[str], score: str = "p", label: str = "label") -> DataFrame:
    """ROC points per group in descending threshold, collinear intermediate points dropped.

    Point 0 is (0, 0) with a NULL threshold. The other points are the distinct
    scores that start or end the curve or where the slope changes (a non-zero
    second difference of TP or FP counts).
    """
    counts = score_counts(df, group_by, score, label)
    cum = running_sums(
        counts, [F.col("score").desc()],
        {"tp": F.col("pos"), "fp": F.col("neg"), "_i": F.lit(1).cast("bigint")}, group_by,
    )
    totals = counts.groupBy(*group_by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.count(F.lit(1)).alias("_k"))
    pts = cum.select(*group_by, "_i", "score", "tp", "fp")
    prev = pts.select(*group_by, (F.col("_i") + 1).alias("_i"), F.col("tp").alias("_tp_prev"), F.col("fp").alias("_fp_prev"))
    nxt = pts.select(*group_by, (F.col("_i") - 1).alias("_i"), F.col("tp").alias("_tp_next"), F.col("fp").alias("_fp_next"))
    keys = [*group_by, "_i"]
    joined = pts.join(prev, keys, "left").join(nxt, keys, "left").join(totals, list(group_by), "inner")
    bend = (
        (F.col("_tp_prev") - 2 * F.col("tp") + F.col("_tp_next") != 0)
        | (F.col("_fp_prev") - 2 * F.col("fp") + F.col("_fp_next") != 0)
    )
    kept = joined.where((F.col("_i") == 1) | (F.col("_i") == F.col("_k")) | bend)
    numbered = row_numbers(kept, [F.col("_i").asc()], "point", group_by)
    points = numbered.select(
        *group_by, F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )
    origin = totals.select(
        *group_by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def cost_threshold(cost: float = 50.0, gain: float = 500.0) -> float:
    """Break-even churn probability for contacting a customer: contact cost over retention gain."""
    return cost / gain


def contact_report(df: DataFrame, group_by: Sequence[str], threshold: float, score: str = "p",
                   label: str = "label") -> DataFrame:
    """Confusion counts and quality per group when contacting every row with ``p ≥ threshold``."""
    counts = confusion_counts(scored_rows(df, score, label), group_by, F.col(score) >= threshold, label)
    out = _quality(counts, group_by)
    return out.select(*group_by, F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
                      "precision", "recall", "f1")


def contact_flags(df: DataFrame, threshold: float, score: str = "p") -> DataFrame:
    """Add ``contact = p ≥ threshold`` to every scored row."""
    return df.withColumn("contact", F.col(score) >= F.lit(float(threshold)))


def _newton_step(r: dict) -> dict[str, float]:
    """Newton's step in both parameters, or in ``b`` alone where all scores are equal.

    The small ridge keeps the step defined where the curve is flat. A step that moves the logits by up to
    ``d`` is shortened to log(1 + d) / d of itself, which always lowers a logistic loss (Bach, 2010).
    """
    if r["least"] == r["most"]:
        da, db = 0.0, r["gb"] / r["hbb"] if r["hbb"] > 0 else 0.0
    else:
        haa, hbb = r["haa"] + 1e-12, r["hbb"] + 1e-12
        det = haa * hbb - r["hab"] ** 2
        da, db = (hbb * r["ga"] - r["hab"] * r["gb"]) / det, (haa * r["gb"] - r["hab"] * r["ga"]) / det
    moved = max(abs(da * r["least"] + db), abs(da * r["most"] + db))
    part = math.log1p(moved) / moved if moved else 1.0
    return {"da": da * part, "db": db * part}


def platt_fit(df: DataFrame, group_by: Sequence[str], score: str = "p", label: str = "label",
              max_iter: int = 200, tol: float = 1e-10) -> DataFrame:
    """Sigmoid calibration per group: a, b minimising the cross-entropy of σ(a·p + b).

    Targets are smoothed as in Platt (1999): (N₁ + 1)/(N₁ + 2) for positives and
    1/(N₀ + 2) for negatives. The rows are first reduced to counts per distinct
    (group, score, label); Newton's method then runs on that table for every
    group at once, one aggregation per step, until the largest step is below
    ``tol``. Only the small parameter table (one row per group) passes through
    the driver between steps.
    """
    spark = df.sparkSession
    rows = scored_rows(df, score, label)
    compact = rows.groupBy(*group_by, F.col(score).cast("double").alias("x"), (F.col(label) == 1).alias("y")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    priors = compact.groupBy(*group_by).agg(
        F.sum(F.when(F.col("y"), F.col("w")).otherwise(0.0)).alias("n1"),
        F.sum(F.when(~F.col("y"), F.col("w")).otherwise(0.0)).alias("n0"),
    )
    data = compact.join(priors, list(group_by)).select(
        *group_by, "x", "w",
        F.when(F.col("y"), (F.col("n1") + 1) / (F.col("n1") + 2)).otherwise(1 / (F.col("n0") + 2)).alias("t"),
    ).persist()
    params = priors.select(
        *group_by, F.lit(0.0).alias("a"), F.log((F.col("n1") + 1) / (F.col("n0") + 1)).alias("b"),
        (F.col("n1") + F.col("n0")).cast("bigint").alias("n"),
    )
    best: dict[tuple, dict] = {}
    trial = [r.asDict() for r in params.collect()]
    for _ in range(max_iter):
        if not trial:
            break
        current = spark.createDataFrame([tuple(r[c] for c in params.columns) for r in trial], params.schema)
        z = F.col("a") * F.col("x") + F.col("b")
        q, w = sigmoid(z), F.col("w")
        measured = data.join(current, list(group_by)).groupBy(*group_by).agg(
            F.first("a").alias("a"), F.first("b").alias("b"), F.first("n").alias("n"),
            F.min("x").alias("least"), F.max("x").alias("most"),
            F.sum(w * (F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - F.col("t") * z)).alias("loss"),
            F.sum(w * (q - F.col("t")) * F.col("x")).alias("ga"), F.sum(w * (q - F.col("t"))).alias("gb"),
            F.sum(w * q * (1 - q) * F.col("x") * F.col("x")).alias("haa"),
            F.sum(w * q * (1 - q) * F.col("x")).alias("hab"), F.sum(w * q * (1 - q)).alias("hbb"),
        ).collect()
        trial = []
        for row in measured:
            key, r = tuple(row[g] for g in group_by), row.asDict()
            kept = best.get(key)
            if kept and r["loss"] > kept["loss"] + 1e-12 * abs(kept["loss"]):
                kept["da"], kept["db"] = kept["da"] / 2, kept["db"] / 2  # the step went too far: halve it
            else:
                kept = best[key] = {**r, **_newton_step(r)}
            if max(abs(kept["da"]), abs(kept["db"])) >= tol * max(1.0, abs(kept["a"]), abs(kept["b"])):
                trial.append({**kept, "a": kept["a"] - kept["da"], "b": kept["b"] - kept["db"]})
    if trial:
        raise ArithmeticError(f"the calibration of {len(trial)} groups did not converge in {max_iter} steps")
    rows_p, schema = [tuple(r[c] for c in params.columns) for r in best.values()], params.schema
    data.unpersist()
    return spark.createDataFrame(rows_p, schema).select(*group_by, "a", "b", "n")


def apply_calibration(df: DataFrame, fit: DataFrame, group_by: Sequence[str], score: str = "p",
                      name: str = "p_cal") -> DataFrame:
    """σ(a·p + b) with each row's group parameters."""
    joined = df.join(fit.select(*group_by, "a", "b"), list(group_by), "left")
    return joined.withColumn(name, sigmoid(F.col("a") * F.col(score) + F.col("b"))).drop("a", "b")


def calibration_curve(df: DataFrame, group_by: Sequence[str], score: str = "p", label: str = "label",
                      bins: int = 10) -> DataFrame:
    """Reliability table: per group and equal-width score bin, rows, mean score and churn share.

    Bin k holds scores in [k/bins, (k+1)/bins); a score of exactly 1 falls in the
    last bin. ``gap`` is the observed share minus the mean score, so a
    well-calibrated model has gaps near zero in every populated bin. One
    aggregation with map-side partial sums; the output has at most ``bins`` rows
    per group whatever the input size.
    """
    rows = scored_rows(df, score, label)
    k = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    out = rows.groupBy(*group_by, k.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(score).cast("double")).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("churn_share"),
    )
    return out.select(
        *group_by, "bin", (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"), "n", "mean_score", "churn_share",
        (F.col("churn_share") - F.col("mean_score")).alias("gap"),
    )


def contact_profit_curve(df: DataFrame, group_by: Sequence[str], cost: float, gain: float, score: str = "p",
                         label: str = "label") -> DataFrame:
    """Net gain of contacting everyone at or above each score; ``best`` marks the most profitable one per group.

    Scores are counted per distinct value first, so ties and large groups cost one row each.
    """
    rows = scored_rows(df, score, label).where(~F.isnan(score))
    counts = rows.groupBy(*group_by, F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_churners"))
    curve = running_sums(counts, [F.col("threshold").desc()], {"contacted": "_n", "churners": "_churners"}, group_by)
    net = (F.col("churners") * F.lit(gain) - F.col("contacted") * F.lit(cost)).cast("bigint")
    curve = curve.select(*group_by, "threshold", "contacted", "churners", net.alias("net_gain"))
    top = curve.groupBy(*[F.col(g).alias(f"_{g}") for g in group_by]).agg(F.max(F.struct("net_gain", "threshold")).alias("_top"))
    same = F.lit(True)
    for g in group_by:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    best = F.struct("net_gain", "threshold") == F.col("_top")
    return curve.join(top, same).select(*group_by, "threshold", "contacted", "churners", "net_gain", best.alias("best"))


def newest_scores(df: DataFrame, key: str, score: str = "p") -> DataFrame:
    """The latest usable score of every ``key``, ties going to the greatest ``score_id``."""
    latest = F.max(F.struct("scored_at", "score_id", "model_version", score)).alias("_s")
    usable = df.where(F.col(score).isNotNull() & ~F.isnan(score))
    return usable.groupBy(key).agg(latest).select(key, "_s.model_version", f"_s.{score}")
