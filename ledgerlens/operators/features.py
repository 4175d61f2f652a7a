"""Feature preparation for churn modelling.

Column roles come from the schema: the target, identifier columns to drop,
numeric features (integers and floating point) and categorical features
(strings and booleans). Numeric gaps take the column median, categorical gaps
the level ``Missing``; two derived features follow. Category levels become one
0/1 indicator each, in ascending ordinal order, after the numeric columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import clip, missing_to_null, rule_score
from ledgerlens.operators.ordered import row_numbers
from ledgerlens.operators.stats import exact_quantiles, long_format

MISSING_LEVEL = "Missing"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_CATEGORICAL = (T.StringType, T.BooleanType)


def is_identifier(name: str) -> bool:
    """Identifier columns are dropped: lower-cased name starts with 'customerid' or ends with 'id'."""
    low = name.lower()
    return low.startswith("customerid") or low.endswith("id")


def column_role(name: str, dtype: T.DataType, target: str) -> str:
    if name == target:
        return "target"
    if is_identifier(name):
        return "dropped"
    if isinstance(dtype, _NUMERIC):
        return "numeric"
    if isinstance(dtype, _CATEGORICAL):
        return "categorical"
    return "other"


def column_roles(df: DataFrame, target: str) -> DataFrame:
    """One row per column with its 1-based position and role (read from the schema only)."""
    rows = [(f.name, i + 1, column_role(f.name, f.dataType, target)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, role string")


def columns_by_role(df: DataFrame, target: str, role: str) -> list[str]:
    return [f.name for f in df.schema.fields if column_role(f.name, f.dataType, target) == role]


def yes_no_label(c: str = "Churn") -> F.Column:
    """1 for exactly 'Yes', 0 for exactly 'No', NULL for anything else."""
    return F.when(F.col(c) == "Yes", F.lit(1)).when(F.col(c) == "No", F.lit(0)).cast("int")


def labelled(df: DataFrame, target: str = "Churn", name: str = "label") -> DataFrame:
    """Rows whose target is exactly Yes or No, with the 1/0 label."""
    return df.withColumn(name, yes_no_label(target)).where(F.col(name).isNotNull())


# ---------------------------------------------------------------- imputation and derived features

def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-missing values (mean of the two middle ones).

    Only one number per column reaches the driver: the fitted parameters.
    """
    med = exact_quantiles(long_format(df, columns), [0.5]).collect()
    found = {r["column_name"]: r["q50"] for r in med}
    return {c: found.get(c) for c in columns}


@dataclass
class Imputation:
    """Fitted imputation: medians for numeric columns, ``Missing`` for categorical ones."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None]

    def numeric_expr(self, c: str) -> str:
        m = self.medians.get(c)
        value = "CAST(NULL AS DOUBLE)" if m is None or (isinstance(m, float) and math.isnan(m)) else repr(float(m))
        return f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), {value})"

    def categorical_expr(self, c: str) -> str:
        return f"coalesce(CAST(`{c}` AS STRING), '{MISSING_LEVEL}')"

    def statement(self, keep: Sequence[str] = ()) -> str:
        """A SQL statement that imputes and adds the derived churn features (for ``SQLTransformer``)."""
        parts = [f"`{k}`" for k in keep]
        parts += [f"{self.numeric_expr(c)} AS `{c}`" for c in self.numeric]
        parts += [f"{self.categorical_expr(c)} AS `{c}`" for c in self.categorical]
        derived = derived_feature_sql(self.numeric, self.categorical, self)
        parts += [f"{expr} AS `{name}`" for name, expr in derived]
        return "SELECT " + ", ".join(parts) + " FROM __THIS__"

    def model_statement(self, prefix: str = "_f_") -> str:
        """Like :meth:`statement` but keeping every input column and naming the features ``prefix + name``."""
        parts = [f"{self.numeric_expr(c)} AS `{prefix}{c}`" for c in self.numeric]
        parts += [f"{self.categorical_expr(c)} AS `{prefix}{c}`" for c in self.categorical]
        parts += [f"{expr} AS `{prefix}{name}`" for name, expr in derived_feature_sql(self.numeric, self.categorical, self)]
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def derived_feature_sql(numeric: Sequence[str], categorical: Sequence[str], imp: Imputation) -> list[tuple[str, str]]:
    """Monthly charge per month of tenure (tenure 0 counts as 1) and an internet-service flag.

    Each is added only when its inputs exist; both use the imputed values.
    """
    out = []
    if "MonthlyCharges" in numeric and "tenure_months" in numeric:
        charges = imp.numeric_expr("MonthlyCharges")
        tenure = imp.numeric_expr("tenure_months")
        out.append(("charge_per_month_of_tenure",
                    f"{charges} / CASE WHEN {tenure} = 0 THEN 1.0 ELSE {tenure} END"))
    if "InternetService" in categorical:
        out.append(("has_internet", f"CASE WHEN {imp.categorical_expr('InternetService')} = 'No' THEN 0 ELSE 1 END"))
    return out


def fit_imputation(df: DataFrame, target: str = "Churn") -> Imputation:
    numeric = columns_by_role(df, target, "numeric")
    categorical = columns_by_role(df, target, "categorical")
    return Imputation(numeric, categorical, fit_medians(df, numeric))


def numeric_feature_names(imp: Imputation) -> list[str]:
    return [*imp.numeric, *[name for name, _ in derived_feature_sql(imp.numeric, imp.categorical, imp)]]


# ---------------------------------------------------------------- encoding

def encoding_stages(imp: Imputation, features_col: str = "features", prefix: str = "_f_") -> list:
    """Indexers (levels in ascending order), one-hot encoder and the assembler.

    The indexers keep unseen levels under an extra last index; the encoder drops
    the last slot, so there is exactly one slot per seen level and an unseen
    level encodes as all zeros.
    """
    idx_cols = [f"_idx_{c}" for c in imp.categorical]
    ohe_cols = [f"_ohe_{c}" for c in imp.categorical]
    indexer = StringIndexer(inputCols=[f"{prefix}{c}" for c in imp.categorical], outputCols=idx_cols,
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=ohe_cols, dropLast=True, handleInvalid="error")
    numeric = [f"{prefix}{c}" for c in numeric_feature_names(imp)]
    assembler = VectorAssembler(inputCols=[*numeric, *ohe_cols], outputCol=features_col,
                                handleInvalid="keep")
    return [indexer, encoder, assembler]


def feature_pipeline(imp: Imputation) -> Pipeline:
    """Imputation and derived features as SQL, then encoding: built-in stages only, so it saves and loads.

    Every input column passes through, so keys and labels stay next to the vector.
    """
    return Pipeline(stages=[SQLTransformer(statement=imp.model_statement()), *encoding_stages(imp)])


def feature_names(model: PipelineModel, imp: Imputation) -> list[str]:
    """Name of every vector position: numeric names, then ``column_level`` per indicator."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = numeric_feature_names(imp)
    for c, labels in zip(imp.categorical, indexer.labelsArray):
        names += [f"{c}_{v}" for v in labels]
    return names


def assemble(df: DataFrame, target: str = "Churn", key: str = "customerID") -> tuple[DataFrame, PipelineModel, Imputation]:
    """Fit imputation and encoding on ``df`` and return (rows with key and features array, model, imputation)."""
    imp = fit_imputation(df, target)
    model = feature_pipeline(imp).fit(df)
    out = model.transform(df).select(key, vector_to_array("features").alias("features"))
    return out, model, imp


def standardise(df: DataFrame, vec: str = "features", name: str = "scaled", keep: Sequence[str] = ()) -> DataFrame:
    """Centre every position of an array and divide by its population deviation (0 where it is constant).

    One pass over whole vectors finds the moments of all positions; they are one row, broadcast back.
    """
    moments = df.select(Summarizer.metrics("count", "mean", "std").summary(array_to_vector(vec)).alias("_m")).select(
        vector_to_array("_m.mean").alias("_mean"), vector_to_array("_m.std").alias("_std"),
        F.sqrt((F.col("_m.count") - 1) / F.col("_m.count")).alias("_whole"))  # from the sample to the population
    scaled = F.transform(
        F.col(vec),
        lambda x, i: F.when(F.get("_std", i) == 0, F.lit(0.0)).otherwise((x - F.get("_mean", i)) / (F.get("_std", i) * F.col("_whole"))),
    )
    return df.crossJoin(F.broadcast(moments)).select(*keep, scaled.alias(name))


# ---------------------------------------------------------------- split and weights

def _largest_remainder(sizes: dict, total: int) -> dict:
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    exact = {k: v * total / n for k, v in sizes.items()}
    base = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(base.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - base[k]), k))
    for k in order[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str = "label", key: str = "customerID", test_share: float = 0.2,
                     seed: int = 42, name: str = "split") -> DataFrame:
    """Exactly ⌈test_share × n⌉ test rows, shared between classes by largest remainder.

    Within each class the rows with the smallest seeded hash of ``key`` are the
    test rows; the hash does not depend on partitioning or row order, so the
    split repeats on every run. Class counts (two numbers) are the only values
    that reach the driver. ``key`` must be unique.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    quota = _largest_remainder(counts, math.ceil(test_share * n))
    quota_df = df.sparkSession.createDataFrame([(k, int(v)) for k, v in quota.items()], f"{label} int, _quota bigint")
    keys = df.select(key, label).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = row_numbers(keys, [F.col("_h").asc(), F.col(key).asc()], "_rank", [label])
    flags = ranked.join(F.broadcast(quota_df), label, "left").select(
        key, F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train").alias(name)
    )
    return df.join(flags, key, "inner")


def stratified_folds(df: DataFrame, label: str = "label", key: str = "customerID", folds: int = 3,
                     seed: int = 42, name: str = "fold") -> DataFrame:
    """Assign fold 0..folds-1 round-robin over each class's rows in seeded hash order."""
    keys = df.select(key, label).withColumn("_h", F.xxhash64(F.lit(seed + 1), F.col(key)))
    ranked = row_numbers(keys, [F.col("_h").asc(), F.col(key).asc()], "_rank", [label])
    folds_df = ranked.select(key, ((F.col("_rank") - 1) % folds).cast("int").alias(name))
    return df.join(folds_df, key, "inner")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n ÷ (2 × class count) of a two-class label, one row per label present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.agg(F.sum("count").alias("_n"))
    return counts.crossJoin(F.broadcast(totals)).select(
        F.col(label).cast("int").alias(label), "count",
        (F.col("_n") / (2 * F.col("count"))).alias("weight"),
    )


# ---------------------------------------------------------------- simple per-row features

def churn_rule_risk(df: DataFrame) -> DataFrame:
    """Rule-based churn risk σ(z − 0.4) from contract, payment, charges and tenure."""
    charges = missing_to_null(F.col("MonthlyCharges").cast("double"))
    z = rule_score([
        (F.coalesce(F.col("Contract") == "Month-to-month", F.lit(False)), 0.25),
        (F.coalesce(F.col("PaymentMethod") == "Electronic check", F.lit(False)), 0.15),
        (charges, 0.002),
        (F.col("tenure_months").cast("double"), -0.003),
    ], bias=-0.4, link="sigmoid")
    return df.select("customerID", F.when(charges.isNotNull(), z).alias("risk"))


def clip_monthly_charges(df: DataFrame, lo: float = 18.0, hi: float = 200.0) -> DataFrame:
    return df.select("customerID", clip("MonthlyCharges", lo, hi).alias("monthly_charges"))


def churn_rate_by(df: DataFrame, by: str, target: str = "Churn") -> DataFrame:
    """Labelled subscribers, churned and churn rate per value of ``by``."""
    rows = labelled(df, target)
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("label").cast("bigint").alias("churned")
    ).withColumn("churn_rate", F.col("churned") / F.col("subscribers"))
