"""Market-structure and rate analytics over the rollups.

Concentration, rate spread (exact and approximate), heavy-hitter codes per
state, billing/servicing links, provider networks and a state scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import per_claim, ratio, sum_long, sum_money
from claimlens.functions.ranking import counted_values, desc, top_per_key
from claimlens.operators.exclusions import with_exclusion_flag
from claimlens.operators.risk import SIGNAL_CTES
from claimlens.sources.sql_inputs import with_inputs

QUARTILES = (0.25, 0.5, 0.75)


def procedure_concentration(provider_procedure: DataFrame) -> DataFrame:
    """Per code with positive total paid: providers, total, top provider share and HHI.

    HHI is sum(p_i^2) / T^2, which equals the sum of squared shares and needs
    a single aggregation per code instead of a join back to the code totals.
    """
    paid = F.col("total_paid").cast("double")
    agg = provider_procedure.groupBy("hcpcs_code").agg(
        F.count("npi").alias("providers"),
        sum_money("total_paid").alias("total_paid"),
        F.max("total_paid").alias("_top"),
        F.sum(paid * paid).alias("_sq"),
    )
    total = F.col("total_paid").cast("double")
    return (agg.filter(F.col("total_paid") > 0)
            .select("hcpcs_code", "providers", "total_paid",
                    ratio("_top", "total_paid").alias("top_provider_share"),
                    (F.col("_sq") / (total * total)).alias("hhi")))


def provider_rates(provider_procedure: DataFrame) -> DataFrame:
    """One paid-per-claim rate per (npi, code) row with claims above 0."""
    return (provider_procedure.filter(F.col("total_claims") > 0)
            .select("hcpcs_code", "npi", per_claim().alias("rate")))


def procedure_rate_dispersion(provider_procedure: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation at 1 + p(n - 1)) of providers' rates per code.

    A rate with b smaller ones that occurs c times takes the positions b + 1 to
    b + c, which finds the two rates around each quartile without sorting a
    code's rates in one task.
    """
    rates = counted_values(provider_rates(provider_procedure), ["hcpcs_code"], "rate")

    def at(position):
        here = (F.col("before") < position) & (position <= F.col("before") + F.col("count"))
        return F.max(F.when(here, F.col("rate")))

    quartiles = []
    for p, name in zip(QUARTILES, ("p25", "median", "p75"), strict=True):
        position = 1 + F.lit(p) * (F.col("total") - 1)
        share = F.max(position - F.floor(position))
        quartiles.append(((1 - share) * at(F.floor(position)) + share * at(F.ceil(position))).alias(name))
    return (rates.groupBy("hcpcs_code")
            .agg(F.max("total").cast("bigint").alias("providers"), F.min("rate").alias("min_rate"), *quartiles,
                 F.max("rate").alias("max_rate")))


def approx_procedure_rate_quantiles(provider_procedure: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles per code from a bounded-size quantile sketch (rank error 1/accuracy)."""
    rates = provider_rates(provider_procedure)
    agg = rates.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("providers"),
        F.percentile_approx("rate", list(QUARTILES), accuracy).alias("_q"))
    return agg.select("hcpcs_code", "providers", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"))


def approx_national_monthly(lines: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """National monthly rollup with HyperLogLog distinct provider counts.

    The sketch keeps exact lists while a month has few providers and about
    1.6% relative standard error at 2^12 buckets beyond that; sketches of
    partial months can be merged, so the count extends to streamed lines.
    """
    return lines.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("npi", lg_config_k)).alias("approx_providers"),
        sum_long("total_beneficiaries").alias("total_beneficiaries"),
        sum_long("total_claims").alias("total_claims"),
        sum_money("total_paid").alias("total_paid"),
    )


def top_codes_by_state(lines: DataFrame, registry: DataFrame, k: int = 20) -> DataFrame:
    """Up to k codes per practice state by lines billed, with their line counts.

    Lines are counted per (npi, code) map-side first, so the registry join
    meets one row per provider and code, not every line. Counts are exact,
    which satisfies any heavy-hitter error bound: every code above 1/k of a
    state's lines is among its top k.
    """
    per_pair = lines.groupBy("npi", "hcpcs_code").agg(F.count(F.lit(1)).alias("_n"))
    states = registry.filter(F.col("practice_state").isNotNull()).select("npi", F.col("practice_state").alias("state"))
    counts = (per_pair.join(states, "npi").groupBy("state", "hcpcs_code")
              .agg(F.sum("_n").cast("bigint").alias("est_lines")))
    return top_per_key(counts, ["state"], [desc("est_lines"), "hcpcs_code"], k).select(
        "state", "hcpcs_code", "est_lines")


def servicing_provider_links(lines: DataFrame) -> DataFrame:
    """Per (billing, servicing) pair: lines, distinct months and codes, claims and paid."""
    linked = lines.filter(F.col("servicing_npi").isNotNull() & (F.col("servicing_npi") != ""))
    # Sets of months and codes are small and keep this to one exchange; two distinct counts would repeat the lines for each.
    return (linked.groupBy("npi", "servicing_npi")
            .agg(F.count(F.lit(1)).alias("lines"), F.size(F.collect_set("month")).cast("bigint").alias("months"),
                 F.size(F.collect_set("hcpcs_code")).cast("bigint").alias("codes"), sum_long("total_claims").alias("total_claims"),
                 sum_money("total_paid").alias("total_paid"))
            .select(F.col("npi").alias("billing_npi"), "servicing_npi",
                    (F.col("npi") == F.col("servicing_npi")).alias("self_billed"), "lines", "months", "codes",
                    "total_claims", "total_paid"))


def servicing_share(lines: DataFrame) -> DataFrame:
    """Per billing provider: how much of its paid was rendered by others, and by whom most.

    Lines are folded to (billing, servicing) pairs map-side; the largest
    servicing provider per billing NPI is then picked with a top-1 window
    over those pairs (at most one row per servicing provider, never the
    lines). Lines without a servicing NPI count as rendered by the billing
    provider itself.
    """
    serv = F.coalesce(F.col("servicing_npi"), F.col("npi"))
    pairs = (lines.select("npi", serv.alias("servicing_npi"), "total_paid")
             .groupBy("npi", "servicing_npi").agg(sum_money("total_paid").alias("paid")))
    totals = pairs.groupBy("npi").agg(
        sum_money("paid").alias("total_paid"),
        F.count(F.lit(1)).alias("servicing_providers"),
        sum_money(F.when(F.col("servicing_npi") != F.col("npi"), F.col("paid"))).alias("paid_by_others"))
    top = top_per_key(pairs, ["npi"], [desc("paid"), "servicing_npi"], 1).select(
        "npi", F.col("servicing_npi").alias("top_servicing_npi"), F.col("paid").alias("top_paid"))
    return (totals.join(top, "npi")
            .select("npi", "servicing_providers", "total_paid",
                    F.coalesce(F.col("paid_by_others"), F.lit(0).cast("decimal(18,2)")).alias("paid_by_others"),
                    ratio(F.coalesce(F.col("paid_by_others"), F.lit(0)), "total_paid").alias("share_by_others"),
                    "top_servicing_npi", ratio("top_paid", "total_paid").alias("top_servicing_share")))


def state_scorecard(directory: DataFrame, exclusions: DataFrame | None, risk_scores: DataFrame) -> DataFrame:
    """Per practice state (null state its own row): providers, paid, rate, located, listed, flagged."""
    d = with_exclusion_flag(directory.select("npi", "state", "total_paid", "total_claims", "lat"), exclusions)
    flagged = risk_scores.select("npi", F.lit(True).alias("_flagged"))
    d = d.join(flagged, "npi", "left")
    agg = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("providers"), sum_money("total_paid").alias("total_paid"),
        sum_long("total_claims").alias("total_claims"), F.count("lat").alias("located"),
        F.count_if(F.col("is_excluded")).alias("excluded"), F.count_if(F.col("_flagged")).alias("flagged"))
    return agg.select("state", "providers", "total_paid", "total_claims",
                      ratio("total_paid", "total_claims").alias("per_claim"), "located", "excluded", "flagged")


# Reference SQL (DuckDB) stating what each exact query returns, used by the tests.
PROCEDURE_CONCENTRATION_SQL = with_inputs(["pp"], "", """
SELECT hcpcs_code, count(*) AS providers, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid,
       CAST(max(total_paid) AS DOUBLE) / CAST(sum(total_paid) AS DOUBLE) AS top_provider_share,
       sum(CAST(total_paid AS DOUBLE) * CAST(total_paid AS DOUBLE))
         / (CAST(sum(total_paid) AS DOUBLE) * CAST(sum(total_paid) AS DOUBLE)) AS hhi
FROM pp GROUP BY hcpcs_code HAVING sum(total_paid) > 0""")
PROCEDURE_RATE_DISPERSION_SQL = with_inputs(["pp"], """
rates AS (SELECT hcpcs_code, CAST(total_paid AS DOUBLE) / CAST(total_claims AS DOUBLE) AS rate
          FROM pp WHERE total_claims > 0)""", """
SELECT hcpcs_code, count(*) AS providers, min(rate) AS min_rate, quantile_cont(rate, 0.25) AS p25,
       quantile_cont(rate, 0.5) AS median, quantile_cont(rate, 0.75) AS p75, max(rate) AS max_rate
FROM rates GROUP BY hcpcs_code""")
SERVICING_PROVIDER_LINKS_SQL = with_inputs(["lines"], "", """
SELECT npi AS billing_npi, servicing_npi, npi = servicing_npi AS self_billed, count(*) AS lines,
       count(DISTINCT month) AS months, count(DISTINCT hcpcs_code) AS codes,
       CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
FROM lines WHERE servicing_npi IS NOT NULL AND servicing_npi <> ''
GROUP BY npi, servicing_npi""")
STATE_SCORECARD_SQL = with_inputs(["lines", "pp", "directory", "excl"], SIGNAL_CTES, """
SELECT d.state, count(*) AS providers, CAST(sum(d.total_paid) AS DECIMAL(18,2)) AS total_paid,
       CAST(sum(d.total_claims) AS BIGINT) AS total_claims,
       CAST(sum(d.total_paid) AS DOUBLE) / NULLIF(CAST(sum(d.total_claims) AS DOUBLE), 0) AS per_claim,
       count(d.lat) AS located, count(*) FILTER (WHERE d.npi IN (SELECT npi FROM excl)) AS excluded,
       count(*) FILTER (WHERE d.npi IN (SELECT npi FROM risk)) AS flagged
FROM directory d GROUP BY d.state""")
SERVICING_SHARE_SQL = with_inputs(["lines"], """
pairs AS (SELECT npi, coalesce(servicing_npi, npi) AS servicing_npi, CAST(sum(total_paid) AS DECIMAL(18,2)) AS paid
          FROM lines GROUP BY npi, coalesce(servicing_npi, npi)),
totals AS (SELECT npi, CAST(sum(paid) AS DECIMAL(18,2)) AS total_paid, count(*) AS servicing_providers,
                  CAST(coalesce(sum(paid) FILTER (WHERE servicing_npi <> npi), 0) AS DECIMAL(18,2)) AS paid_by_others
           FROM pairs GROUP BY npi),
top AS (SELECT * FROM (
          SELECT npi, servicing_npi AS top_servicing_npi, paid AS top_paid,
                 row_number() OVER (PARTITION BY npi ORDER BY paid DESC NULLS LAST, servicing_npi) AS pos
          FROM pairs) t WHERE pos = 1)""", """
SELECT t.npi, t.servicing_providers, t.total_paid, t.paid_by_others,
       CAST(t.paid_by_others AS DOUBLE) / NULLIF(CAST(t.total_paid AS DOUBLE), 0) AS share_by_others,
       p.top_servicing_npi, CAST(p.top_paid AS DOUBLE) / NULLIF(CAST(t.total_paid AS DOUBLE), 0) AS top_servicing_share
FROM totals t JOIN top p ON p.npi = t.npi""")
