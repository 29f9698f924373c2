"""Billing-risk scores kept up to date with deliveries of payment lines.

Beside the scores, what they follow from is stored: the lines of the first build and
what each delivery changed in them; totals per provider and code and per provider
and year; the rate of every peer group; and which codes are rare in which state. A
delivery passes through these in turn, and each step redoes only what the step
before it changed:

    months -> provider and code -> peer rates, rare codes -> providers of changed groups -> scores

Sums are brought up to date by adding what came and subtracting what went, so a
delivery reads no earlier months but those it replaces. A first build has nothing
to compare with and works everything out. All tables of a delivery are
committed at once, so a stop on the way changes nothing, and applying a delivery
again finds no difference and leaves the scores as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import year_of_month
from claimlens.operators import risk
from claimlens.plans.marts import Build
from claimlens.session import stored
from claimlens.sources import sinks

SCHEMAS = {
    "risk_codes": "npi string, hcpcs_code string, lines bigint, total_claims bigint, total_paid decimal(18,2)",
    "risk_years": "npi string, year int, lines bigint, total_paid decimal(18,2)",
    "risk_providers": "npi string, state string",
    "risk_peer_rates": "state string, hcpcs_code string, _rate double",
    "risk_rare_codes": "state string, hcpcs_code string, _rare boolean",
    "risk_scores": "npi string, composite_score double, billing_score double, growth_score double, mix_score double, procs_10x bigint, "
                   "max_ratio double, outlier_spend double, max_yoy double, years_3x bigint, total_procs bigint, rare_procs bigint",
}

MONTHS = "risk_months_"
MONTHS_SCHEMA = "npi string, hcpcs_code string, month string, lines bigint, total_claims bigint, total_paid decimal(18,2)"


def _current(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables under ``out``, empty before the first build."""
    versions = sinks.current_versions(spark, out)
    return {name: spark.read.schema(schema).parquet(sinks.table_folder(out, name, versions[name])) if name in versions
            else spark.createDataFrame([], schema).limit(0) for name, schema in SCHEMAS.items()}


def _differing(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """The keys of rows that only one of two tables has, values included."""
    rows = before.unionByName(after)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).filter("_n = 1").select(*keys).distinct()


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose values in the columns of ``keys`` occur there."""
    return rows.join(keys, keys.columns, "left_semi")


def _earlier(spark: SparkSession, out: str) -> DataFrame:
    """What all deliveries so far changed; its sums per month are those of the current lines."""
    folders = [sinks.table_folder(out, name, version) for name, version in sinks.current_versions(spark, out).items() if name.startswith(MONTHS)]
    return spark.read.schema(MONTHS_SCHEMA).parquet(*folders)


def _change(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to add to sums over ``before`` for those over ``after``, per provider, code and month where they differ."""
    amounts = ["lines", "total_claims", "total_paid"]
    gone = before.withColumns({name: (-F.col(name)).cast(before.schema[name].dataType) for name in amounts})
    sums = [F.sum(name).cast(before.schema[name].dataType).alias(name) for name in amounts]
    return (after.unionByName(gone).groupBy("npi", "hcpcs_code", "month").agg(*sums)
            .filter("lines <> 0 or total_claims <> 0 or total_paid <> 0"))


def _added(totals: DataFrame, change: DataFrame, *keys: str) -> DataFrame:
    """``totals`` per ``keys`` with the change added; keys without a line left are gone."""
    return (totals.unionByName(change.select(totals.columns)).groupBy(*keys)
            .agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals.schema if f.name not in keys]).filter("lines > 0"))


def _replaced(before: DataFrame, changed: DataFrame, fresh: DataFrame) -> DataFrame:
    """``before`` with all rows of the ``changed`` keys replaced by ``fresh``."""
    return before.join(changed, changed.columns, "left_anti").select(before.columns).unionByName(fresh.select(before.columns))


def refresh_risk_scores(spark: SparkSession, registry: DataFrame, out: str, delivery: DataFrame) -> DataFrame:
    """Apply delivered lines to the scores under ``out``; returns whose score changed.

    ``delivery`` holds cleaned lines, which replace all earlier lines of the
    months they cover. The registry must be that of the first build: another one
    needs a new folder. Returns npi, old_score, new_score and change (``new``,
    ``dropped``, ``changed`` or ``same``) of every provider scored before or after.
    """
    first = "risk_scores" not in sinks.current_versions(spark, out)
    old, build = _current(spark, out), Build(spark, out)

    def write(name: str, df: DataFrame) -> DataFrame:
        return build.write(name, lambda: df.select(old[name].columns))

    # Which totals of the delivered months are really different
    change = delivery.select("npi", "hcpcs_code", "month", F.lit(1).cast("bigint").alias("lines"), "total_claims", "total_paid")
    if not first:
        months = stored(delivery.select("month").distinct(), "months")
        change = _change(_only(_earlier(spark, out), months), change)
    changed = build.write(MONTHS + build.version, lambda: change)

    # Totals of the providers and codes concerned, and their peer groups
    codes = write("risk_codes", _added(old["risk_codes"], changed, "npi", "hcpcs_code"))
    years = write("risk_years", _added(old["risk_years"], changed.withColumn("year", year_of_month("month")), "npi", "year"))
    states = registry.select("npi", F.col("practice_state").alias("state"))
    providers = write("risk_providers", years.select("npi").distinct().join(states, "npi"))
    placed = stored(codes.join(providers.filter("state is not null"), "npi"), "placed-codes")
    if first:
        rates = write("risk_peer_rates", risk.peer_rates(placed, providers))
        rarity = write("risk_rare_codes", risk.code_rarity(placed, providers))
        own, scored_years, concerned = placed, years, None
    else:
        pairs = changed.select("npi", "hcpcs_code").distinct()
        groups = stored(pairs.join(states.filter("state is not null"), "npi").select("state", "hcpcs_code").distinct(), "changed-groups")
        rates = write("risk_peer_rates", _replaced(old["risk_peer_rates"], groups, risk.peer_rates(_only(placed, groups), providers)))
        # A state with more or fewer providers weighs all of its codes anew.
        sizes = [table.groupBy("state").agg(F.count("npi").alias("size")) for table in (old["risk_providers"], providers)]
        resized = _differing(*sizes, "state").filter("state is not null")
        weighed = stored(_only(placed, resized).select("state", "hcpcs_code")
                         .unionByName(_only(old["risk_rare_codes"], resized).select("state", "hcpcs_code"))
                         .unionByName(groups).distinct(), "weighed-groups")
        rarity = write("risk_rare_codes", _replaced(old["risk_rare_codes"], weighed, risk.code_rarity(_only(placed, weighed), providers)))

        # Providers with other totals, or in a group whose rate or rarity is now another
        moved = (_differing(old["risk_peer_rates"], rates, "state", "hcpcs_code")
                 .unionByName(_differing(old["risk_rare_codes"], rarity, "state", "hcpcs_code")).distinct())
        concerned = stored(_only(placed, moved).select("npi").unionByName(changed.select("npi")).distinct(), "concerned-providers")
        own, scored_years = _only(placed, concerned), _only(years, concerned)
    scores = risk.risk_scores(risk.billing_outliers(own, providers, rates=rates), risk.yoy_growth(scored_years.withColumnRenamed("total_paid", "paid")),
                              risk.rare_procedure_mix(own, providers, rarity=rarity))
    after = write("risk_scores", scores if first else _replaced(old["risk_scores"], concerned, scores))
    build.commit()
    return score_changes(old["risk_scores"], after)


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(npi, old_score, new_score, change) of every provider in either table of scores."""
    old, new = (table.select("npi", F.col("composite_score").alias(name)) for table, name in ((before, "old_score"), (after, "new_score")))
    change = (F.when(F.col("old_score").isNull(), "new").when(F.col("new_score").isNull(), "dropped")
              .when(F.col("old_score") != F.col("new_score"), "changed").otherwise("same"))
    return old.join(new, "npi", "full").withColumn("change", change)


def stored_scores(spark: SparkSession, out: str) -> DataFrame:
    """The current scores under ``out``, with the columns of ``risk.risk_scores``."""
    return _current(spark, out)["risk_scores"]
