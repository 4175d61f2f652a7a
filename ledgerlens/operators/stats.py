"""Classical statistics as aggregations: summaries, exact quantiles, correlation,
one-sample t-test, least squares and equal-width histograms.

Undefined results (too few rows, zero variance) are NULL rather than NaN or an
error, so the operators also run with ANSI mode on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import missing_to_null


def long_format(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column) with the column's name and its value as a double (NaN as NULL)."""
    return df.select(
        *keep,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias(name), missing_to_null(F.col(c).cast("double")).alias(value)) for c in columns
        ])).alias("_kv"),
    ).select(*keep, f"_kv.{name}", f"_kv.{value}")


#: Bins into which a range of values is cut to find a position in it.
_BINS = 1024


def exact_quantiles(long_df: DataFrame, qs: Sequence[float], group: str = "column_name",
                    value: str = "value", prefix: str = "q") -> DataFrame:
    """Linearly interpolated quantiles per group: quantile q sits at position q × (n − 1).

    Values are counted in equal-width bins, then only those of the bins that hold a wanted position, until such
    a bin holds a single value. Nothing is sorted and only counts are shuffled. ``group`` has few values (column
    names): a few ranges per group, with their bins, are all that reaches the driver.
    """
    spark, kind = long_df.sparkSession, long_df.schema[group].dataType.simpleString()
    values = long_df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where("v IS NOT NULL")
    whole = values.groupBy("g").agg(F.count("v"), F.min("v"), F.max("v")).collect()
    sizes = {g: n for g, n, _, _ in whole}
    wanted = {g: {at for q in qs for at in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))} for g, n in sizes.items()}
    ranges, found = [(g, lo, hi, 0, wanted[g]) for g, _, lo, hi in whole], {}
    while ranges:
        found |= {(g, at): lo for g, lo, hi, _, places in ranges if lo == hi for at in places}
        ranges = [r for r in ranges if r[1] < r[2]]
        if not ranges:
            break
        cut = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(ranges)], f"i int, _g {kind}, lo double, hi double")
        # Halves can't overflow. The ends have bins of their own, so every round narrows a range, whatever its values.
        part = (F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        place = F.when(F.col("v") == F.col("lo"), -1).when(F.col("v") == F.col("hi"), _BINS + 1).otherwise(
            F.floor(F.nanvl(part, F.lit(0.0)) * _BINS).cast("int"))
        inside = values.join(F.broadcast(cut), F.col("g").eqNullSafe(F.col("_g")) & F.col("v").between(F.col("lo"), F.col("hi")))
        bins = inside.groupBy("i", place.alias("bin")).agg(F.count("v"), F.min("v"), F.max("v")).collect()
        narrower = []
        for i, rows in groupby(sorted(bins), key=lambda r: r[0]):
            g, _, _, before, places = ranges[i]
            for _, _, n, lo, hi in rows:
                held = {at for at in places if before <= at < before + n}
                if held:
                    narrower.append((g, lo, hi, before, held))
                before += n
        ranges = narrower

    def quantile(g, q: float) -> float:
        at = q * (sizes[g] - 1)
        low, high = found[g, math.floor(at)], found[g, math.ceil(at)]
        return low + (at - math.floor(at)) * (high - low) if high != low else low
    columns = ", ".join(f"{prefix}{_label(q)} double" for q in qs)
    return spark.createDataFrame([(g, *[quantile(g, q) for q in qs]) for g in sizes], f"{group} {kind}, {columns}")


def _label(q: float) -> str:
    return str(int(round(q * 100)))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column."""
    long_df = long_format(df, columns)
    moments = long_df.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long_df, [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _ord int")
    out = F.broadcast(names).join(moments, "column_name", "left").join(quartiles, "column_name", "left")
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and non-null count of each column, one row per column."""
    stats = df.agg(*[x for c in columns for x in (
        F.avg(missing_to_null(F.col(c).cast("double"))).alias(f"_m_{c}"),
        F.count(missing_to_null(F.col(c).cast("double"))).alias(f"_n_{c}"),
    )])
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m_{c}").alias("mean"), F.col(f"_n_{c}").alias("count"))
        for c in columns
    ])).alias("s")).select("s.*")


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; NULL for fewer than two pairs or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))


def ols(y: Column, x: Column) -> tuple[Column, Column]:
    """Least-squares slope and intercept of y on x over complete pairs; NULL when undefined."""
    return F.regr_slope(y, x), F.regr_intercept(y, x)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: the regularized incomplete beta I(ν/(ν+t²); ν/2, 1/2).

    Evaluated in the JVM by Apache Commons Math, which ships with Spark.
    """
    x = (dof / (dof + t * t)).cast("double")
    beta = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x, (dof / 2.0).cast("double"), F.lit(0.5).cast("double"),
    ).cast("double")
    return F.when(t.isNotNull() & (dof > 0), beta)


def one_sample_ttest(df: DataFrame, column: str, mu: float, alpha: float = 0.05) -> DataFrame:
    """t = (mean − mu) ÷ (s ÷ √n) with a two-sided p-value on n − 1 degrees of freedom."""
    agg = df.agg(F.count(column).alias("n"), F.avg(column).alias("mean"), F.stddev_samp(column).alias("std"))
    t = F.try_divide(F.col("mean") - F.lit(float(mu)), F.col("std") / F.sqrt(F.col("n")))
    out = agg.withColumn("t_stat", t)
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), (F.col("n") - 1).cast("double")))
    return out.withColumn("reject_h0", F.col("p_value") < F.lit(alpha))


def equal_width_histogram(df: DataFrame, column: str, bins: int = 6) -> DataFrame:
    """``bins`` equal-width bins over [min, max], the maximum in the last bin, empty bins kept.

    When min = max the range widens to [min − 0.5, max + 0.5]. No rows without values.
    """
    values = df.select(missing_to_null(F.col(column).cast("double")).alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("_min"), F.max("v").alias("_max")).where(F.col("_min").isNotNull())
    bounds = bounds.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    )
    b = F.broadcast(bounds)
    binned = values.crossJoin(b).select(
        F.least(F.lit(bins), (F.floor((F.col("v") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1))
        .cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(b)
    width = (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def ols_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row with the least-squares slope and intercept of ``y`` on ``x``."""
    slope, intercept = ols(F.col(y).cast("double"), F.col(x).cast("double"))
    return df.agg(slope.alias("slope"), intercept.alias("intercept"))


def ols_predict(df: DataFrame, fit: DataFrame, x: str, name: str = "fitted") -> DataFrame:
    """intercept + slope × x for every row, with the one-row fit broadcast."""
    return df.crossJoin(F.broadcast(fit.select("slope", "intercept"))).withColumn(
        name, F.col("intercept") + F.col("slope") * F.col(x).cast("double")).drop("slope", "intercept")
