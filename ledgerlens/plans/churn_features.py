"""Churn data preparation jobs over the subscriber table: profile, labels, features, split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import missing_to_null, round_money
from ledgerlens.operators import features as FE
from ledgerlens.operators import profiling as PR
from ledgerlens.sources.tables import read_table

TARGET = "Churn"
KEY = "customerID"


def _subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscribers")


def subscriber_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL or NaN) per subscriber column."""
    return PR.null_counts(_subscribers(spark, folder))


def churn_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each churn value as stored, largest first."""
    return PR.value_shares(_subscribers(spark, folder), TARGET, "churn")


def churn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """1 for 'Yes', 0 for 'No', NULL otherwise, per subscriber."""
    return _subscribers(spark, folder).select(KEY, FE.yes_no_label(TARGET).alias("label"))


def churn_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every subscriber column before modelling."""
    return FE.column_roles(_subscribers(spark, folder), TARGET)


def churn_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed charges and gender plus the two derived features, fitted on all subscribers."""
    subs = _subscribers(spark, folder)
    imp = FE.fit_imputation(subs, TARGET)
    from pyspark.ml.feature import SQLTransformer

    prepared = SQLTransformer(statement=imp.statement([KEY])).transform(subs)
    return prepared.select(KEY, "MonthlyCharges", "TotalCharges", "gender", "charge_per_month_of_tenure",
                           F.col("has_internet").cast("int").alias("has_internet"))


def assembled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber's feature vector: imputed numerics, derived features, then indicators."""
    out, _, _ = FE.assemble(_subscribers(spark, folder), TARGET, KEY)
    return out


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature vector standardised per position (mean 0, population deviation 1)."""
    out, _, _ = FE.assemble(_subscribers(spark, folder), TARGET, KEY)
    return FE.standardise(out, "features", "scaled", [KEY])


def feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Position and name of every feature vector slot."""
    subs = _subscribers(spark, folder)
    _, model, imp = FE.assemble(subs, TARGET, KEY)
    names = FE.feature_names(model, imp)
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


def churn_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable stratified 80/20 split of labelled subscribers."""
    rows = FE.labelled(_subscribers(spark, folder).select(KEY, TARGET), TARGET)
    return FE.stratified_split(rows, "label", KEY).select(KEY, "label", "split")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the churn label."""
    return FE.class_weights(FE.labelled(_subscribers(spark, folder).select(TARGET), TARGET))


def churn_rule_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based churn risk per subscriber."""
    return FE.churn_rule_risk(_subscribers(spark, folder))


def churn_rate_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate of labelled subscribers per contract type."""
    return FE.churn_rate_by(_subscribers(spark, folder), "Contract", TARGET)


def clip_monthly_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly charge clamped to 18-200, missing kept missing."""
    return FE.clip_monthly_charges(_subscribers(spark, folder))

def billed_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers' charges, a missing one worked out from the other and the tenure, to two decimals."""
    monthly, total = (missing_to_null(c) for c in ("MonthlyCharges", "TotalCharges"))
    months = F.nullif("tenure_months", F.lit(0))
    filled = F.when(total.isNull() & monthly.isNotNull(), "TotalCharges").when(monthly.isNull() & (total / months).isNotNull(), "MonthlyCharges")
    return read_table(spark, folder, "subscribers").select(
        "customerID", F.coalesce(monthly, round_money(total / months)).alias("MonthlyCharges"),
        F.coalesce(total, round_money(monthly * F.col("tenure_months"))).alias("TotalCharges"), filled.alias("filled"))


BILLED_CHARGES_SQL = """
WITH s AS (
    SELECT customerID, tenure_months, CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END AS m,
           CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END AS t
    FROM subscribers
)
SELECT customerID,
       coalesce(m, round_even(t / nullif(tenure_months, 0) * 100, 0) / 100) AS MonthlyCharges,
       coalesce(t, round_even(m * tenure_months * 100, 0) / 100) AS TotalCharges,
       CASE WHEN t IS NULL AND m IS NOT NULL THEN 'TotalCharges'
            WHEN m IS NULL AND t IS NOT NULL AND tenure_months <> 0 THEN 'MonthlyCharges' END AS filled
FROM s
"""


SUBSCRIBER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure_months", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges",
    "TotalCharges", "Churn",
]

SUBSCRIBER_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c in ("MonthlyCharges", "TotalCharges") else "")
    + ") AS missing FROM subscribers"
    for c in SUBSCRIBER_COLUMNS
)

CHURN_SHARES_SQL = """
WITH c AS (SELECT Churn AS churn, count(*) AS count FROM subscribers WHERE Churn IS NOT NULL GROUP BY 1)
SELECT churn, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, churn) AS INTEGER) AS rank
FROM c
"""

CHURN_LABELS_SQL = """
SELECT customerID, CAST(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS INTEGER) AS label
FROM subscribers
"""

_MEDIANS_SQL = """
med AS (SELECT quantile_cont(CAST(SeniorCitizen AS DOUBLE), 0.5) AS sc, quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) AS tm,
               quantile_cont(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END, 0.5) AS mc,
               quantile_cont(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END, 0.5) AS tc
        FROM subscribers),
imp AS (
    SELECT customerID,
           coalesce(CASE WHEN NOT isnan(MonthlyCharges) THEN MonthlyCharges END, med.mc) AS MonthlyCharges,
           coalesce(CASE WHEN NOT isnan(TotalCharges) THEN TotalCharges END, med.tc) AS TotalCharges,
           coalesce(CAST(tenure_months AS DOUBLE), med.tm) AS tenure,
           coalesce(gender, 'Missing') AS gender, coalesce(InternetService, 'Missing') AS internet
    FROM subscribers, med
)"""

CHURN_FEATURE_TABLE_SQL = "WITH " + _MEDIANS_SQL + """
SELECT customerID, MonthlyCharges, TotalCharges, gender,
       MonthlyCharges / CASE WHEN tenure = 0 THEN 1.0 ELSE tenure END AS charge_per_month_of_tenure,
       CAST(CASE WHEN internet = 'No' THEN 0 ELSE 1 END AS INTEGER) AS has_internet
FROM imp
"""

CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS label FROM subscribers),
c AS (SELECT label, count(*) AS count FROM l WHERE label IS NOT NULL GROUP BY 1)
SELECT CAST(label AS INTEGER) AS label, count, sum(count) OVER () / (count(*) OVER () * count) AS weight FROM c
"""

CHURN_RULE_RISK_SQL = """
SELECT customerID,
       CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN NULL
            ELSE 1 / (1 + exp(-((CASE WHEN Contract = 'Month-to-month' THEN 0.25 ELSE 0 END)
                                + (CASE WHEN PaymentMethod = 'Electronic check' THEN 0.15 ELSE 0 END)
                                + 0.002 * MonthlyCharges - 0.003 * tenure_months - 0.4))) END AS risk
FROM subscribers
"""

CHURN_RATE_BY_CONTRACT_SQL = """
SELECT Contract, count(*) AS subscribers, CAST(sum(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churned,
       sum(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) / count(*) AS churn_rate
FROM subscribers WHERE Churn IN ('Yes', 'No') GROUP BY 1
"""

CLIP_MONTHLY_CHARGES_SQL = """
SELECT customerID, CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) THEN NULL
                        WHEN MonthlyCharges < 18 THEN 18.0 WHEN MonthlyCharges > 200 THEN 200.0
                        ELSE MonthlyCharges END AS monthly_charges
FROM subscribers
"""

CHURN_COLUMN_ROLES_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN column_name = 'Churn' THEN 'target'
            WHEN lower(column_name) LIKE 'customerid%' OR lower(column_name) LIKE '%id' THEN 'dropped'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN data_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical' ELSE 'other' END AS role
FROM information_schema.columns WHERE table_name = 'subscribers'
"""

_NUMERIC_FEATURES = ["SeniorCitizen", "tenure_months", "MonthlyCharges", "TotalCharges",
                     "charge_per_month_of_tenure", "has_internet"]
_CATEGORICAL_FEATURES = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
                         "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
                         "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod"]

FEATURE_NAMES_SQL = "WITH levels AS (\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT {k} AS k, '{c}' AS col, coalesce(\"{c}\", 'Missing') AS v FROM subscribers"
    for k, c in enumerate(_CATEGORICAL_FEATURES)
) + f""")
SELECT CAST(p AS INTEGER) AS position, f AS feature
FROM (SELECT unnest(range({len(_NUMERIC_FEATURES)})) AS p,
             unnest({_NUMERIC_FEATURES!r}) AS f)
UNION ALL
SELECT CAST({len(_NUMERIC_FEATURES) - 1} + row_number() OVER (ORDER BY k, v) AS INTEGER), col || '_' || v FROM levels
"""

_ASSEMBLED_BODY = "WITH " + _MEDIANS_SQL.replace(
    "imp AS (\n    SELECT customerID,",
    "imp0 AS (\n    SELECT customerID,",
) + ",\n" + f"""
imp AS (
    SELECT s.customerID, CAST(coalesce(CAST(s.SeniorCitizen AS DOUBLE), med.sc) AS DOUBLE) AS f0,
           coalesce(CAST(s.tenure_months AS DOUBLE), med.tm) AS f1, i.MonthlyCharges AS f2, i.TotalCharges AS f3,
           i.MonthlyCharges / CASE WHEN i.tenure = 0 THEN 1.0 ELSE i.tenure END AS f4,
           CASE WHEN i.internet = 'No' THEN 0.0 ELSE 1.0 END AS f5,
           {", ".join(f'coalesce(s."{c}", \'Missing\') AS "{c}"' for c in _CATEGORICAL_FEATURES)}
    FROM subscribers s JOIN imp0 i USING (customerID), med
),
levels AS (
    SELECT k, col, v, CAST({len(_NUMERIC_FEATURES) - 1} + row_number() OVER (ORDER BY k, v) AS INTEGER) AS position
    FROM ({" UNION ALL ".join(f"SELECT DISTINCT {k} AS k, '{c}' AS col, coalesce(\"{c}\", 'Missing') AS v FROM subscribers"
                               for k, c in enumerate(_CATEGORICAL_FEATURES))})
),
cells AS (
    SELECT customerID, unnest(range(6)) AS p, unnest([f0, f1, f2, f3, f4, f5]) AS x FROM imp
    UNION ALL
    SELECT i.customerID, l.position,
           CASE WHEN (CASE l.col {" ".join(f"WHEN '{c}' THEN i.\"{c}\"" for c in _CATEGORICAL_FEATURES)} END) = l.v
                THEN 1.0 ELSE 0.0 END
    FROM imp i, levels l
)"""

ASSEMBLED_FEATURES_SQL = _ASSEMBLED_BODY + """
SELECT customerID, list(x ORDER BY p) AS features FROM cells GROUP BY customerID
"""

SCALED_FEATURES_SQL = _ASSEMBLED_BODY + """,
m AS (SELECT p, avg(x) AS mu, stddev_pop(x) AS sd FROM cells GROUP BY p)
SELECT customerID, list(CASE WHEN m.sd = 0 THEN 0.0 ELSE (x - m.mu) / m.sd END ORDER BY cells.p) AS scaled
FROM cells JOIN m USING (p) GROUP BY customerID
"""
