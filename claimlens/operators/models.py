"""Learned views of providers: practice-mix clusters, spend forecasts and an
exclusion-risk model.

Features are built with DataFrame aggregations; fitting uses Spark MLlib,
whose estimators distribute over the executors. Nothing is collected except
the fitted models' small parameter vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import month_key, ratio
from claimlens.functions.frames import merge_single_rows
from claimlens.functions.ranking import counted_values
from claimlens.operators.exclusions import with_exclusion_flag

@F.udf(VectorUDT())
def _sparse(size, positions, values):
    return Vectors.sparse(size, positions, values)


def code_shares(provider_procedure: DataFrame) -> DataFrame:
    """Per billing provider: its share of paid in every procedure code, as a sparse vector.

    A share is the code's paid over the provider's summed absolute paid, so a
    code with more taken back than paid counts against the others. Codes are
    numbered in code order; a provider's vector has one entry per code it bills.
    Columns: npi, features, dominant_code (ties: smallest code), dominant_share.
    """
    codes = provider_procedure.select("hcpcs_code").distinct()
    numbers = codes.withColumn("_at", F.row_number().over(Window.orderBy("hcpcs_code")) - 1)
    paid = F.col("total_paid").cast("double")
    per = (provider_procedure.select("npi", "hcpcs_code", paid.alias("_paid")).join(numbers, "hcpcs_code")
           .groupBy("npi").agg(F.sum(F.abs("_paid")).alias("_total"), F.sort_array(F.collect_list(F.struct("_at", "_paid", "hcpcs_code"))).alias("_codes")))
    share = F.transform("_codes", lambda c: F.coalesce(F.try_divide(c["_paid"], F.col("_total")), F.lit(0.0)))
    best = F.array_max(F.col("_shares"))
    return per.withColumn("_shares", share).select(
        "npi", _sparse(codes.agg(F.count(F.lit(1)).cast("int")).scalar(), F.col("_codes._at"), F.col("_shares")).alias("features"),
        F.get(F.col("_codes.hcpcs_code"), F.array_position("_shares", best).cast("int") - 1).alias("dominant_code"),
        best.alias("dominant_share"))


def provider_mix_clusters(shares: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 30) -> tuple[DataFrame, object]:
    """Cluster billing providers by their shares of paid over all procedure codes (k-means).

    Returns (assignments, fitted model). Assignments: npi, cluster,
    cluster_size, dominant_code, dominant_share.
    """
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(shares)
    assigned = model.transform(shares).drop("features")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster").select("npi", "cluster", "cluster_size", "dominant_code", "dominant_share"), model


def _month_index(c: str | F.Column = "month") -> F.Column:
    """Months since year 0 of a 'YYYY-MM' text (null when malformed)."""
    key = month_key(c)
    return F.floor(key / 100).cast("int") * 12 + (key % 100) - 1


def _month_text(idx: F.Column) -> F.Column:
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


# The weight of a month halves with each year of age. The chance that a silent
# provider bills again halves with every three months of silence.
HALF_WEIGHT_MONTHS = 12
HALF_RETURN_MONTHS = 3


def trend_fit(provider_monthly: DataFrame, until_month: str | None = None) -> DataFrame:
    """Per provider a weighted least-squares line of monthly paid, from sums over its whole history.

    ``x`` counts months from the last month of the data (or ``until_month``), so
    all providers are forecast for the same months. One aggregation, no Python.
    Providers with fewer than three months get their weighted mean.
    """
    pm = provider_monthly if until_month is None else provider_monthly.filter(F.col("month") <= until_month)
    end = pm.select(F.max(_month_index())).scalar() if until_month is None else _month_index(F.lit(until_month))
    base = (pm.select("npi", _month_index().alias("x_abs"), end.alias("end"), F.col("total_paid").cast("double").alias("y"))
            .withColumn("x", (F.col("x_abs") - F.col("end")).cast("double"))
            .withColumn("w", F.pow(F.lit(2.0), F.col("x") / HALF_WEIGHT_MONTHS)))
    x, y, w = F.col("x"), F.col("y"), F.col("w")
    s = base.groupBy("npi", "end").agg(
        F.count("x").alias("n"), F.max("x").alias("last_x"), F.sum(w).alias("sw"), F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"), F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"))
    trend = F.col("n") >= 3
    slope = F.when(trend, F.try_divide(F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy"),
                                       F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")))
    return (s.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
            .withColumn("intercept", F.coalesce(F.try_divide(F.col("sy") - F.col("slope") * F.col("sx"), F.col("sw")), F.lit(0.0)))
            .withColumn("method", F.when(trend, F.lit("trend")).otherwise(F.lit("mean"))))


def provider_spend_forecast(provider_monthly: DataFrame, horizon: int = 12, until_month: str | None = None) -> DataFrame:
    """Forecast every billing provider's monthly paid for the ``horizon`` months after the data ends.

    The provider's trend, lowered by how long it has been silent and floored at
    0. Columns: npi, month, step, forecast_paid, method, history_months.
    """
    steps = trend_fit(provider_monthly, until_month).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    returns = F.pow(F.lit(2.0), F.coalesce("last_x", F.lit(0.0)) / HALF_RETURN_MONTHS)
    paid = (F.col("intercept") + F.col("slope") * F.least(F.col("step"), F.col("last_x") + F.col("step"))) * returns
    return steps.select("npi", _month_text(F.col("end") + F.col("step")).alias("month"), F.col("step").cast("int").alias("step"),
                        F.greatest(paid, F.lit(0.0)).alias("forecast_paid"), "method", F.col("n").alias("history_months"))


def forecast_backtest(provider_monthly: DataFrame, cutoff_month: str, horizon: int = 12) -> DataFrame:
    """Held-out accuracy: fit on months up to ``cutoff_month``, compare with every provider-month of the next ``horizon``.

    One row: providers, held-out months, those of providers that first billed
    after the cut-off (forecast as 0), and the mean absolute error of the
    forecast and of a flat last-year mean.
    """
    fc = provider_spend_forecast(provider_monthly, horizon, cutoff_month).select("npi", "month", "forecast_paid")
    ahead = _month_index() - _month_index(F.lit(cutoff_month))
    actual = provider_monthly.filter((ahead > 0) & (ahead <= horizon)).select(
        "npi", "month", F.col("total_paid").cast("double").alias("actual"))
    hist = provider_monthly.filter(F.col("month") <= cutoff_month)
    recent = (hist.select("npi", _month_index().alias("_i"), F.col("total_paid").cast("double").alias("y"))
              .join(hist.groupBy("npi").agg(F.max(_month_index()).alias("_last")), "npi")
              .filter(F.col("_i") > F.col("_last") - 12)
              .groupBy("npi").agg(F.avg("y").alias("baseline")))
    joined = actual.join(fc, ["npi", "month"], "left").join(recent, "npi", "left")
    return joined.agg(
        F.countDistinct("npi").alias("providers"), F.count(F.lit(1)).alias("held_out_months"),
        F.count_if(F.col("forecast_paid").isNull()).alias("new_provider_months"),
        F.avg(F.abs(F.coalesce("forecast_paid", F.lit(0.0)) - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.coalesce("baseline", F.lit(0.0)) - F.col("actual"))).alias("baseline_mae"))


FEATURES = ("log_paid", "log_claims", "log_per_claim", "unique_procedures", "active_months", "procs_10x",
            "max_ratio", "max_yoy", "rare_share")


def exclusion_features(directory: DataFrame, provider_monthly: DataFrame, outliers: DataFrame,
                       growth: DataFrame, mix: DataFrame) -> DataFrame:
    """Billing features per directory provider (risk signals absent count as 0)."""
    months = provider_monthly.groupBy("npi").agg(F.count(F.lit(1)).alias("active_months"))
    d = (directory.select("npi", "total_paid", "total_claims", "unique_procedures")
         .join(months, "npi", "left")
         .join(outliers.select("npi", "procs_10x", "max_ratio"), "npi", "left")
         .join(growth.select("npi", "max_yoy"), "npi", "left")
         .join(mix.select("npi", ratio("rare_procs", "total_procs").alias("rare_share")), "npi", "left"))
    paid = F.greatest(F.col("total_paid").cast("double"), F.lit(0.0))
    claims = F.greatest(F.col("total_claims").cast("double"), F.lit(0.0))
    return d.select(
        "npi",
        F.log1p(paid).alias("log_paid"), F.log1p(claims).alias("log_claims"),
        F.log1p(F.coalesce(ratio(paid, claims), F.lit(0.0))).alias("log_per_claim"),
        F.col("unique_procedures").cast("double").alias("unique_procedures"),
        F.coalesce(F.col("active_months"), F.lit(0)).cast("double").alias("active_months"),
        F.coalesce(F.col("procs_10x"), F.lit(0)).cast("double").alias("procs_10x"),
        F.coalesce(F.col("max_ratio"), F.lit(0.0)).alias("max_ratio"),
        F.coalesce(F.col("max_yoy"), F.lit(0.0)).alias("max_yoy"),
        F.coalesce(F.col("rare_share"), F.lit(0.0)).alias("rare_share"),
    )


def labelled_features(features: DataFrame, exclusions: DataFrame | None, holdout_share: int = 5) -> DataFrame:
    """``features`` with ``is_excluded`` and ``in_holdout``: one provider in ``holdout_share``, by the hash of its NPI."""
    return with_exclusion_flag(features, exclusions).withColumn(
        "in_holdout", F.pmod(F.xxhash64("npi"), F.lit(holdout_share)) == 0)


def exclusion_risk_model(labelled: DataFrame) -> DataFrame:
    """Learn from billing features which providers are listed; score every provider.

    Providers in the hold-out are never learned from. Listed providers are rare,
    so the classes are weighted to balance. Columns: npi, is_excluded,
    in_holdout, score. Where the training part has one class only, every score
    is that class.
    """
    n, listed = labelled.filter(~F.col("in_holdout")).agg(F.count(F.lit(1)), F.count_if("is_excluded")).first()
    if listed in (0, n):
        return labelled.select("npi", "is_excluded", "in_holdout", F.lit(float(listed > 0)).alias("score"))
    rows = labelled.withColumns({
        "label": F.col("is_excluded").cast("double"),
        "weight": F.when(F.col("is_excluded"), F.lit((n - listed) / listed)).otherwise(F.lit(1.0))})
    steps = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(weightCol="weight", maxIter=50, regParam=0.01)])
    scored = steps.fit(rows.filter(~F.col("in_holdout"))).transform(rows)
    return scored.select("npi", "is_excluded", "in_holdout", vector_to_array("probability")[1].alias("score"))


def exclusion_model_report(scores: DataFrame) -> DataFrame:
    """One row: class counts, hold-out area under the ROC curve, its standard error, and ``has_skill``.

    The area is the share of (listed, unlisted) hold-out pairs in which the
    listed provider scores higher, equal scores counting half; it is taken from
    the places of the listed providers among all, less the pairs of two listed ones. The model has skill if the area lies more than
    two standard errors of a random ranking above one half.
    """
    # Scaled by a power of two, which keeps order and ties, scores fall into many ranges instead of a few dozen.
    scaled = scores.filter("in_holdout").withColumn("score", F.col("score") * (1 << 20))
    places = counted_values(scaled, [], "score").select("score", (F.col("before") + F.col("count") / 2).alias("place"))
    held = scaled.groupBy("score").agg(
        F.count_if("is_excluded").alias("listed"), F.count_if(~F.col("is_excluded")).alias("unlisted"))
    wins = held.join(places, "score").agg(
        (F.sum(F.col("listed") * F.col("place")) - F.pow(F.sum("listed"), F.lit(2)) / 2).alias("wins"), F.coalesce(F.sum("listed"), F.lit(0)).alias("holdout_listed"),
        F.coalesce(F.sum("unlisted"), F.lit(0)).alias("holdout_unlisted"))
    train = scores.filter("not in_holdout").agg(F.count(F.lit(1)).alias("train_rows"), F.count_if("is_excluded").alias("train_listed"))
    pairs = F.col("holdout_listed").cast("double") * F.col("holdout_unlisted")
    spread = F.sqrt(F.try_divide(F.col("holdout_listed") + F.col("holdout_unlisted") + 1, 12 * pairs))
    return merge_single_rows(train, wins).select(
        "train_rows", "train_listed", "holdout_listed", "holdout_unlisted", F.try_divide("wins", pairs).alias("auc_holdout"),
        spread.alias("auc_error"),
        F.coalesce(F.try_divide("wins", pairs) > 0.5 + 2 * spread, F.lit(False)).alias("has_skill"))
