"""Three-signal billing-risk scoring.

Signals, each one row per provider:

* billing outliers: codes billed at ten times or more the paid-per-claim of
  same-state, same-code peers (rows with at least 10 claims, peer groups of at
  least 5 providers and a positive group rate);
* year-over-year growth: paid in year Y over exactly year Y-1, counted only
  where Y-1 paid is above 10,000 and Y paid above 50,000;
* rare procedure mix: codes (at least 5 claims) billed by fewer than 2% of the
  directory providers of the provider's state, for providers with at least 3
  such codes.

The three populations differ (10 claims, 5 claims, and every directory
provider for the state size), so each signal filters its own frame.

Peer groups are formed with ``groupBy`` and joined back instead of a window
over (state, code): a common code in a large state would otherwise put all of
that state's providers in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import ratio, round_hundredth, round_tenth, sum_long, sum_money
from claimlens.functions.frames import attach_total
from claimlens.functions.ranking import desc, top_page
from claimlens.sources.sql_inputs import with_inputs

SIGNAL_COLUMNS = ("procs_10x", "max_ratio", "outlier_spend", "max_yoy", "years_3x", "total_procs", "rare_procs")


def _stated(directory: DataFrame) -> DataFrame:
    return directory.filter(F.col("state").isNotNull()).select("npi", "state")


def _with_state(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows of directory providers with a state; rows that carry it already are not joined again."""
    return rows.filter(F.col("state").isNotNull()) if "state" in rows.columns else rows.join(_stated(directory), "npi")


def _eligible(provider_procedure: DataFrame, directory: DataFrame, min_claims: int) -> DataFrame:
    return (_with_state(provider_procedure.filter(F.col("total_claims") >= min_claims), directory)
            .select("npi", "hcpcs_code", "total_claims", "total_paid", "state"))


def peer_rates(provider_procedure: DataFrame, directory: DataFrame, min_claims: int = 10, min_peers: int = 5) -> DataFrame:
    """(state, hcpcs_code, _rate): paid per claim of every peer group that is large enough."""
    return (_eligible(provider_procedure, directory, min_claims).groupBy("state", "hcpcs_code")
            .agg(F.count("npi").alias("_peers"), sum_money("total_paid").alias("_gp"),
                 sum_long("total_claims").alias("_gc"))
            .withColumn("_rate", ratio("_gp", "_gc"))
            .filter((F.col("_peers") >= min_peers) & (F.col("_rate") > 0))
            .select("state", "hcpcs_code", "_rate"))


def outlier_ratios(provider_procedure: DataFrame, directory: DataFrame, min_claims: int = 10,
                   min_peers: int = 5, rates: DataFrame | None = None) -> DataFrame:
    """Eligible (npi, code) rows in a peer group, with their ratio to the group rate.

    ``rates`` are the groups' rates where they are known already.
    """
    groups = rates if rates is not None else peer_rates(provider_procedure, directory, min_claims, min_peers)
    return (_eligible(provider_procedure, directory, min_claims).join(groups, ["state", "hcpcs_code"])
            .withColumn("ratio", ratio("total_paid", "total_claims") / F.col("_rate"))
            .select("npi", "state", "hcpcs_code", "total_paid", "ratio"))


def billing_outliers(provider_procedure: DataFrame, directory: DataFrame, min_claims: int = 10,
                     min_peers: int = 5, ratio_threshold: float = 10.0, rates: DataFrame | None = None) -> DataFrame:
    """Per provider: outlying codes, the largest ratio, and paid on outlying codes."""
    rows = outlier_ratios(provider_procedure, directory, min_claims, min_peers, rates)
    hit = F.col("ratio") >= ratio_threshold
    return rows.groupBy("npi").agg(
        F.count_if(hit).alias("procs_10x"),
        F.max("ratio").alias("max_ratio"),
        F.coalesce(F.sum(F.when(hit, F.col("total_paid"))).cast("double"), F.lit(0.0)).alias("outlier_spend"),
    )


def yoy_growth(yearly: DataFrame, min_prior: float = 10000, min_current: float = 50000,
               growth_threshold: float = 3.0) -> DataFrame:
    """Per provider: largest growth between adjacent years and the pairs that reach the threshold.

    ``yearly`` has one row per provider and calendar year. A range window finds
    the paid of exactly the year before, so missing years are never bridged;
    the thresholds apply to the paired values.
    """
    year_before = Window.partitionBy("npi").orderBy("year").rangeBetween(-1, -1)
    pairs = (yearly.filter(F.col("year").isNotNull()).withColumn("prior", F.max("paid").over(year_before))
             .filter((F.col("prior") > min_prior) & (F.col("paid") > min_current))
             .withColumn("growth", ratio("paid", "prior")))
    return pairs.groupBy("npi").agg(
        F.max("growth").alias("max_yoy"),
        F.count_if(F.col("growth") >= growth_threshold).alias("years_3x"),
    )


def _billed(provider_procedure: DataFrame, directory: DataFrame, min_claims: int) -> DataFrame:
    return _with_state(provider_procedure.filter(F.col("total_claims") >= min_claims), directory).select("npi", "hcpcs_code", "state")


def code_rarity(provider_procedure: DataFrame, directory: DataFrame, min_claims: int = 5,
                rare_share: float = 0.02) -> DataFrame:
    """(state, hcpcs_code, _rare): whether few of the state's directory providers bill the code."""
    providers = _stated(directory)
    # One row per state: two-letter codes bound this side to a few hundred rows.
    sizes = providers.groupBy("state").agg(F.count("npi").alias("_size"))
    return (_billed(provider_procedure, directory, min_claims).groupBy("state", "hcpcs_code").agg(F.count("npi").alias("_n"))
            .join(sizes, "state")
            .withColumn("_rare", ratio("_n", "_size") < rare_share)
            .select("state", "hcpcs_code", "_rare"))


def rare_procedure_mix(provider_procedure: DataFrame, directory: DataFrame, min_claims: int = 5,
                       rare_share: float = 0.02, min_codes: int = 3, rarity: DataFrame | None = None) -> DataFrame:
    """Per provider with at least ``min_codes`` billed codes: codes billed and rare ones.

    ``rarity`` says which codes are rare where that is known already.
    """
    counts = rarity if rarity is not None else code_rarity(provider_procedure, directory, min_claims, rare_share)
    return (_billed(provider_procedure, directory, min_claims).join(counts, ["state", "hcpcs_code"])
            .groupBy("npi")
            .agg(F.count(F.lit(1)).alias("total_procs"), F.count_if(F.col("_rare")).alias("rare_procs"))
            .filter(F.col("total_procs") >= min_codes))


def merged_signals(outliers: DataFrame, growth: DataFrame, mix: DataFrame) -> DataFrame:
    """Every provider in any signal, absent values 0.

    The three frames are stacked and folded per npi, one shuffle in place of
    two full outer joins.
    """
    stacked = (outliers.select("npi", "procs_10x", "max_ratio", "outlier_spend")
               .unionByName(growth.select("npi", "max_yoy", "years_3x"), allowMissingColumns=True)
               .unionByName(mix.select("npi", "total_procs", "rare_procs"), allowMissingColumns=True))
    merged = stacked.groupBy("npi").agg(*[F.max(c).alias(c) for c in SIGNAL_COLUMNS])
    zeros = {"procs_10x": 0, "max_ratio": 0.0, "outlier_spend": 0.0, "max_yoy": 0.0, "years_3x": 0,
             "total_procs": 0, "rare_procs": 0}
    return merged.fillna(zeros)


def score(merged: DataFrame, weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """Add the three scores and the unrounded composite."""
    wb, wg, wm = weights
    billing = F.least(F.col("procs_10x").cast("double") * 20.0, F.lit(100.0))
    growth = F.when(F.col("max_yoy") > 1, F.least((F.col("max_yoy") - 1.0) * 10.0, F.lit(100.0))).otherwise(0.0)
    mix = F.when(F.col("total_procs") > 0,
                 F.least(F.col("rare_procs").cast("double") / F.col("total_procs").cast("double") * 200.0,
                         F.lit(100.0))).otherwise(0.0)
    return (merged.withColumn("billing_score", billing)
            .withColumn("growth_score", growth)
            .withColumn("mix_score", mix)
            .withColumn("composite", F.col("billing_score") * wb + F.col("growth_score") * wg
                        + F.col("mix_score") * wm)
            .withColumn("active_signals", (F.col("billing_score") > 0).cast("int")
                        + (F.col("growth_score") > 0).cast("int") + (F.col("mix_score") > 0).cast("int")))


def risk_scores(outliers: DataFrame, growth: DataFrame, mix: DataFrame, min_signals: int = 2,
                min_composite: float = 20.0, weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """Providers flagged by at least two signals with an unrounded composite of at least 20."""
    scored = score(merged_signals(outliers, growth, mix), weights)
    flagged = scored.filter((F.col("active_signals") >= min_signals) & (F.col("composite") >= min_composite))
    return flagged.select(
        "npi",
        round_tenth("composite").alias("composite_score"),
        round_tenth("billing_score").alias("billing_score"),
        round_tenth("growth_score").alias("growth_score"),
        round_tenth("mix_score").alias("mix_score"),
        F.col("procs_10x").cast("bigint").alias("procs_10x"),
        round_tenth("max_ratio").alias("max_ratio"),
        round_hundredth("outlier_spend").alias("outlier_spend"),
        round_tenth("max_yoy").alias("max_yoy"),
        F.col("years_3x").cast("bigint").alias("years_3x"),
        F.col("total_procs").cast("bigint").alias("total_procs"),
        F.col("rare_procs").cast("bigint").alias("rare_procs"),
    )


def risk_ranking(scores: DataFrame, directory: DataFrame, limit: int = 10) -> DataFrame:
    """Top flagged providers by rounded composite, then npi, with directory details.

    The directory is joined after the limit, so it meets only ``limit`` rows.
    """
    page = top_page(scores, [desc("composite_score"), "npi"], limit)
    d = directory.select("npi", F.col("name").alias("_name"), "state", "city", "total_paid", "total_claims")
    out = page.join(d, "npi", "left").select(
        "rank", "npi", F.coalesce(F.col("_name"), F.col("npi")).alias("name"), "state", "city", "total_paid",
        "total_claims", "composite_score", "billing_score", "growth_score", "mix_score")
    total = scores.agg(F.count(F.lit(1)).alias("total_flagged"))
    return attach_total(out, total, "total_flagged")


# Grid for the sensitivity study: outlier ratio thresholds, composite cut-offs
# and weight sets (billing, growth, mix). The first entry of each is the default.
RATIO_THRESHOLDS = (10.0, 5.0, 20.0)
COMPOSITE_CUTOFFS = (20.0, 10.0, 30.0)
WEIGHT_SETS = ((0.4, 0.3, 0.3), (1 / 3, 1 / 3, 1 / 3), (0.5, 0.25, 0.25), (0.2, 0.4, 0.4))


def risk_signal_sensitivity(provider_procedure: DataFrame, directory: DataFrame, yearly: DataFrame,
                            ratio_thresholds=RATIO_THRESHOLDS, cutoffs=COMPOSITE_CUTOFFS,
                            weight_sets=WEIGHT_SETS, min_signals: int = 2) -> DataFrame:
    """How many providers are flagged at each grid point, and how many of the
    default-flagged providers stay flagged there.

    Ratios, growth and mix are computed once; each provider's outlying-code
    count is taken for every threshold in the same aggregation, and the grid
    (a literal array) is exploded per provider, so the work is one pass per
    signal plus a per-provider fan-out of the grid size.
    """
    rows = outlier_ratios(provider_procedure, directory)
    outl = rows.groupBy("npi").agg(
        *[F.count_if(F.col("ratio") >= t).alias(f"_n{i}") for i, t in enumerate(ratio_thresholds)])
    growth = yoy_growth(yearly).select("npi", "max_yoy")
    mix = rare_procedure_mix(provider_procedure, directory).select("npi", "total_procs", "rare_procs")
    stacked = (outl.unionByName(growth, allowMissingColumns=True)
               .unionByName(mix, allowMissingColumns=True))
    cols = [f"_n{i}" for i in range(len(ratio_thresholds))] + ["max_yoy", "total_procs", "rare_procs"]
    merged = stacked.groupBy("npi").agg(*[F.max(c).alias(c) for c in cols]).fillna(0)
    grid = F.array(*[
        F.struct(F.lit(float(t)).alias("ratio_threshold"), F.lit(i).alias("_ti"), F.lit(float(c)).alias("min_composite"),
                 F.lit(float(w[0])).alias("w_billing"), F.lit(float(w[1])).alias("w_growth"),
                 F.lit(float(w[2])).alias("w_mix"))
        for i, t in enumerate(ratio_thresholds) for c in cutoffs for w in weight_sets])
    exploded = merged.select("*", F.explode(grid).alias("g")).select("*", "g.*").drop("g")
    n_hit = F.element_at(F.array(*[F.col(f"_n{i}") for i in range(len(ratio_thresholds))]), F.col("_ti") + 1)
    billing = F.least(n_hit.cast("double") * 20.0, F.lit(100.0))
    growth_s = F.when(F.col("max_yoy") > 1, F.least((F.col("max_yoy") - 1.0) * 10.0, F.lit(100.0))).otherwise(0.0)
    mix_s = F.when(F.col("total_procs") > 0,
                   F.least(F.col("rare_procs").cast("double") / F.col("total_procs").cast("double") * 200.0,
                           F.lit(100.0))).otherwise(0.0)
    composite = billing * F.col("w_billing") + growth_s * F.col("w_growth") + mix_s * F.col("w_mix")
    active = (billing > 0).cast("int") + (growth_s > 0).cast("int") + (mix_s > 0).cast("int")
    flagged = (active >= min_signals) & (composite >= F.col("min_composite"))
    default_billing = F.least(F.col("_n0").cast("double") * 20.0, F.lit(100.0))
    d_w = weight_sets[0]
    default_composite = default_billing * d_w[0] + growth_s * d_w[1] + mix_s * d_w[2]
    default_active = (default_billing > 0).cast("int") + (growth_s > 0).cast("int") + (mix_s > 0).cast("int")
    default_flag = (default_active >= min_signals) & (default_composite >= float(cutoffs[0]))
    return (exploded.groupBy("ratio_threshold", "min_composite", "w_billing", "w_growth", "w_mix")
            .agg(F.count_if(flagged).alias("flagged"),
                 F.count_if(flagged & default_flag).alias("still_flagged"),
                 F.count_if(default_flag).alias("default_flagged")))


# Reference SQL (DuckDB) stating what each signal and the ranking return with
# the default thresholds, used by the tests.
SIGNAL_CTES = """
elig AS (SELECT pp.npi, d.state, pp.hcpcs_code, pp.total_claims, pp.total_paid
         FROM pp JOIN directory d ON d.npi = pp.npi WHERE pp.total_claims >= 10 AND d.state IS NOT NULL),
grp AS (SELECT state, hcpcs_code, count(*) AS peers,
               CAST(sum(total_paid) AS DOUBLE) / NULLIF(CAST(sum(total_claims) AS DOUBLE), 0) AS rate
        FROM elig GROUP BY state, hcpcs_code),
rat AS (SELECT e.npi, e.total_paid,
               (CAST(e.total_paid AS DOUBLE) / CAST(e.total_claims AS DOUBLE)) / g.rate AS ratio
        FROM elig e JOIN grp g ON g.state = e.state AND g.hcpcs_code = e.hcpcs_code
        WHERE g.peers >= 5 AND g.rate > 0),
bo AS (SELECT npi, count(*) FILTER (WHERE ratio >= 10) AS procs_10x, max(ratio) AS max_ratio,
              coalesce(CAST(sum(total_paid) FILTER (WHERE ratio >= 10) AS DOUBLE), 0.0) AS outlier_spend
       FROM rat GROUP BY npi),
yearly AS (SELECT npi, CAST(substr(month, 1, 4) AS INTEGER) AS year,
                  CAST(sum(total_paid) AS DECIMAL(18,2)) AS paid
           FROM lines GROUP BY npi, CAST(substr(month, 1, 4) AS INTEGER)),
pairs AS (SELECT y.npi, CAST(y.paid AS DOUBLE) / NULLIF(CAST(p.paid AS DOUBLE), 0) AS growth
          FROM yearly y JOIN yearly p ON p.npi = y.npi AND p.year = y.year - 1
          WHERE p.paid > 10000 AND y.paid > 50000),
yy AS (SELECT npi, max(growth) AS max_yoy, count(*) FILTER (WHERE growth >= 3) AS years_3x
       FROM pairs GROUP BY npi),
prov AS (SELECT npi, state FROM directory WHERE state IS NOT NULL),
sizes AS (SELECT state, count(*) AS size FROM prov GROUP BY state),
billed AS (SELECT pp.npi, p.state, pp.hcpcs_code FROM pp JOIN prov p ON p.npi = pp.npi WHERE pp.total_claims >= 5),
cnt AS (SELECT b.state, b.hcpcs_code, CAST(count(*) AS DOUBLE) / CAST(s.size AS DOUBLE) < 0.02 AS rare
        FROM billed b JOIN sizes s ON s.state = b.state GROUP BY b.state, b.hcpcs_code, s.size),
mx AS (SELECT b.npi, count(*) AS total_procs, count(*) FILTER (WHERE c.rare) AS rare_procs
       FROM billed b JOIN cnt c ON c.state = b.state AND c.hcpcs_code = b.hcpcs_code
       GROUP BY b.npi HAVING count(*) >= 3),
allnpi AS (SELECT npi FROM bo UNION SELECT npi FROM yy UNION SELECT npi FROM mx),
merged AS (SELECT a.npi, coalesce(bo.procs_10x, 0) AS procs_10x, coalesce(bo.max_ratio, 0.0) AS max_ratio,
                  coalesce(bo.outlier_spend, 0.0) AS outlier_spend, coalesce(yy.max_yoy, 0.0) AS max_yoy,
                  coalesce(yy.years_3x, 0) AS years_3x, coalesce(mx.total_procs, 0) AS total_procs,
                  coalesce(mx.rare_procs, 0) AS rare_procs
           FROM allnpi a LEFT JOIN bo ON bo.npi = a.npi LEFT JOIN yy ON yy.npi = a.npi LEFT JOIN mx ON mx.npi = a.npi),
scored AS (SELECT *, least(CAST(procs_10x AS DOUBLE) * 20.0, 100.0) AS billing_score,
                  CASE WHEN max_yoy > 1 THEN least((max_yoy - 1.0) * 10.0, 100.0) ELSE 0.0 END AS growth_score,
                  CASE WHEN total_procs > 0
                       THEN least(CAST(rare_procs AS DOUBLE) / CAST(total_procs AS DOUBLE) * 200.0, 100.0)
                       ELSE 0.0 END AS mix_score
           FROM merged),
flagged AS (SELECT *, billing_score * CAST(0.4 AS DOUBLE) + growth_score * CAST(0.3 AS DOUBLE)
                      + mix_score * CAST(0.3 AS DOUBLE) AS composite
            FROM scored),
risk AS (SELECT npi, round_even(composite * 10.0, 0) / 10.0 AS composite_score,
                round_even(billing_score * 10.0, 0) / 10.0 AS billing_score,
                round_even(growth_score * 10.0, 0) / 10.0 AS growth_score,
                round_even(mix_score * 10.0, 0) / 10.0 AS mix_score, procs_10x,
                round_even(max_ratio * 10.0, 0) / 10.0 AS max_ratio,
                round_even(outlier_spend * 100.0, 0) / 100.0 AS outlier_spend,
                round_even(max_yoy * 10.0, 0) / 10.0 AS max_yoy, years_3x, total_procs, rare_procs
         FROM flagged
         WHERE (CAST(billing_score > 0 AS INTEGER) + CAST(growth_score > 0 AS INTEGER)
                + CAST(mix_score > 0 AS INTEGER)) >= 2 AND composite >= 20)"""

BILLING_OUTLIERS_SQL = with_inputs(["lines", "pp", "directory"], SIGNAL_CTES, "SELECT * FROM bo")
YOY_GROWTH_SQL = with_inputs(["lines", "pp", "directory"], SIGNAL_CTES, "SELECT * FROM yy")
RARE_PROCEDURE_MIX_SQL = with_inputs(["lines", "pp", "directory"], SIGNAL_CTES, "SELECT * FROM mx")
RISK_SCORES_SQL = with_inputs(["lines", "pp", "directory"], SIGNAL_CTES, "SELECT * FROM risk")
RISK_RANKING_SQL = with_inputs(["lines", "pp", "directory"], SIGNAL_CTES, """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY r.composite_score DESC, r.npi) AS INTEGER) AS rank, r.npi,
         coalesce(d.name, r.npi) AS name, d.state, d.city, d.total_paid, d.total_claims, r.composite_score,
         r.billing_score, r.growth_score, r.mix_score, (SELECT count(*) FROM risk) AS total_flagged
  FROM risk r LEFT JOIN directory d ON d.npi = r.npi) t WHERE rank <= 10""")
