"""Paid-per-claim benchmarks: national and per-state rates beside providers' own.

A benchmark is always a ratio of sums (summed paid over summed claims),
never a mean of provider rates. Sums stay decimal until the final division,
which is done in doubles and is null when the claim sum is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import given, per_claim, ratio, sum_long, sum_money
from claimlens.functions.ranking import counted_values, desc, top_page, top_per_key
from claimlens.operators.rankings import procedure_providers, provider_procedures
from claimlens.sources.sql_inputs import with_inputs


def parse_codes(codes: str) -> list[str]:
    """Split a request on commas, trim each part, drop empty parts; order and repeats kept."""
    return [p.strip() for p in codes.split(",") if p.strip()]


def national_rates(provider_procedure: DataFrame) -> DataFrame:
    """Per code: summed paid over summed claims across all provider rows."""
    return (provider_procedure.groupBy("hcpcs_code")
            .agg(sum_money("total_paid").alias("_paid"), sum_long("total_claims").alias("_claims"))
            .select("hcpcs_code", ratio("_paid", "_claims").alias("national_per_claim")))


def state_rates(provider_procedure: DataFrame, directory: DataFrame) -> DataFrame:
    """Per (state, code) over directory providers with a non-null state."""
    states = directory.filter(F.col("state").isNotNull()).select("npi", "state")
    return (provider_procedure.join(states, "npi")
            .groupBy("state", "hcpcs_code")
            .agg(F.count("npi").alias("providers"), sum_long("total_claims").alias("total_claims"),
                 sum_money("total_paid").alias("total_paid"))
            .withColumn("state_per_claim", ratio("total_paid", "total_claims")))


def procedure_benchmarks(spark: SparkSession, provider_procedure: DataFrame, directory: DataFrame,
                         codes: str | None = None, state: str | None = None) -> DataFrame:
    """National and state rates for requested codes, in request order.

    ``codes`` is one text split on commas. Without it every billed code is
    answered, positioned in code order. Unknown codes get null rates; without
    a state the state rate is null.
    """
    pp = provider_procedure.select("npi", "hcpcs_code", "total_claims", "total_paid")
    if codes is not None:
        wanted = parse_codes(codes)
        request = spark.createDataFrame([(i + 1, c) for i, c in enumerate(wanted)],
                                        "position int, hcpcs_code string")
        pp = pp.filter(F.col("hcpcs_code").isin(sorted(set(wanted))))
    else:
        request = None
    if given(state):
        in_state = directory.filter(F.col("state") == state).select("npi", F.lit(True).alias("_in"))
        pp = pp.join(in_state, "npi", "left")
        s_paid = sum_money(F.when(F.col("_in"), F.col("total_paid")))
        s_claims = sum_long(F.when(F.col("_in"), F.col("total_claims")))
    else:
        s_paid = F.lit(None).cast("decimal(18,2)")
        s_claims = F.lit(None).cast("bigint")
    stats = (pp.groupBy("hcpcs_code")
             .agg(sum_money("total_paid").alias("_paid"), sum_long("total_claims").alias("_claims"),
                  s_paid.alias("_s_paid"), s_claims.alias("_s_claims"))
             .select("hcpcs_code", ratio("_paid", "_claims").alias("national_per_claim"),
                     ratio("_s_paid", "_s_claims").alias("state_per_claim")))
    if request is None:
        # Every billed code, numbered in code order: one sort of the distinct
        # codes (about 11,000 at full scale), not of provider rows.
        out = stats.withColumn("position", F.row_number().over(Window.orderBy("hcpcs_code")).cast("int"))
    else:
        out = request.join(stats, "hcpcs_code", "left")
    return out.select("position", "hcpcs_code", "national_per_claim", "state_per_claim")


def avg_reimbursement(provider_procedure: DataFrame, directory: DataFrame, code: str | None = None,
                      state: str | None = None, limit: int = 50) -> DataFrame:
    """A code's providers with the highest paid per claim, beside national and state rates.

    Only rows with claims above 0 count. The state narrows the provider list
    and the state rate, never the national rate. Without a code every code is
    answered at once, with ``hcpcs_code`` first.
    """
    rows = provider_procedure.filter(F.col("total_claims") > 0)
    if code is not None:
        rows = rows.filter(F.col("hcpcs_code") == code)
    d = directory.select("npi", F.col("name").alias("_name"), F.col("state").alias("_state"))
    rows = rows.select("npi", "hcpcs_code", "total_claims", "total_paid").join(d, "npi", "left")
    in_state = (F.col("_state") == state) if given(state) else F.lit(False)
    rates = (rows.groupBy("hcpcs_code")
             .agg(sum_money("total_paid").alias("_p"), sum_long("total_claims").alias("_c"),
                  sum_money(F.when(in_state, F.col("total_paid"))).alias("_sp"),
                  sum_long(F.when(in_state, F.col("total_claims"))).alias("_sc"))
             .select("hcpcs_code", ratio("_p", "_c").alias("national_avg"),
                     (ratio("_sp", "_sc") if given(state) else F.lit(None).cast("double")).alias("state_avg")))
    listed = rows.filter(F.col("_state") == state) if given(state) else rows
    listed = listed.withColumn("avg_per_claim", per_claim())
    order = [desc("avg_per_claim"), "npi"]
    ranked = top_page(listed, order, limit) if code is not None else top_per_key(listed, ["hcpcs_code"], order,
                                                                                  limit)
    out = ranked.join(rates, "hcpcs_code", "left")
    cols = [F.col("rank"), F.col("npi"), F.coalesce(F.col("_name"), F.col("npi")).alias("name"),
            F.col("_state").alias("state"), F.col("total_claims"), F.col("total_paid"), F.col("avg_per_claim"),
            F.col("national_avg"), F.col("state_avg")]
    return out.select(*cols) if code is not None else out.select(F.col("hcpcs_code"), *cols)


def provider_vs_benchmarks(provider_procedure: DataFrame, directory: DataFrame, code_labels: DataFrame,
                           npi: str | None = None, limit: int = 150, sort_by: str = "total_paid") -> DataFrame:
    """A provider's ranked codes with its own rate, the national rate and its own state's rate."""
    rows = provider_procedures(provider_procedure, code_labels, npi, limit, 0, sort_by)
    own_state = directory.select("npi", F.col("state").alias("_state"))
    st = state_rates(provider_procedure, directory).select(
        F.col("state").alias("_state"), "hcpcs_code", "state_per_claim")
    out = (rows.join(national_rates(provider_procedure), "hcpcs_code", "left")
           .join(own_state, "npi", "left")
           .join(st, ["_state", "hcpcs_code"], "left"))
    return out.select("npi", "rank", "hcpcs_code", "description", "total_claims", "total_paid", "per_claim",
                      "national_per_claim", "state_per_claim")


def procedure_vs_benchmarks(provider_procedure: DataFrame, directory: DataFrame, code: str | None = None,
                            state: str | None = None, limit: int = 150, sort_by: str = "total_paid") -> DataFrame:
    """A code's ranked providers with their own rate beside the national and chosen-state rates.

    The state chooses the benchmark only; it does not filter the rows.
    """
    rows = procedure_providers(provider_procedure, directory, code, limit, 0, sort_by)
    nat = national_rates(provider_procedure if code is None
                         else provider_procedure.filter(F.col("hcpcs_code") == code))
    out = rows.join(nat, "hcpcs_code", "left")
    if given(state):
        st = (state_rates(provider_procedure, directory.filter(F.col("state") == state))
              .select("hcpcs_code", "state_per_claim"))
        out = out.join(st, "hcpcs_code", "left")
    else:
        out = out.withColumn("state_per_claim", F.lit(None).cast("double"))
    own = F.when(F.col("total_claims") > 0, per_claim())
    return out.select("hcpcs_code", "rank", "npi", "name", "state", "total_claims", "total_paid",
                      own.alias("own_per_claim"), "national_per_claim", "state_per_claim")


def provider_peer_percentile(provider_procedure: DataFrame, directory: DataFrame, min_claims: int = 1) -> DataFrame:
    """Each provider's paid-per-claim among same-state, same-code peers.

    Rows: provider/code totals with at least ``min_claims`` claims of
    directory providers with a state. Per row: its rate, the peer count and
    group rate (a ratio of sums) of its (state, code) group, its rate over
    the group rate, and its percentile, the percent rank of its rate in the
    group (0 lowest, 1 highest, 0 alone). No task sorts a whole group.
    """
    rows = (provider_procedure.filter(F.col("total_claims") >= min_claims)
            .select("npi", "hcpcs_code", "total_claims", "total_paid")
            .join(directory.filter(F.col("state").isNotNull()).select("npi", "state"), "npi")
            .withColumn("rate", per_claim()))
    groups = (rows.groupBy("state", "hcpcs_code")
              .agg(F.count("npi").alias("peers"), sum_money("total_paid").alias("_gp"),
                   sum_long("total_claims").alias("_gc"))
              .select("state", "hcpcs_code", "peers", ratio("_gp", "_gc").alias("group_rate")))
    places = counted_values(rows, ["state", "hcpcs_code"], "rate").select(
        "state", "hcpcs_code", "rate", F.coalesce(ratio("before", F.col("total") - 1), F.lit(0.0)).alias("percentile"))
    return (rows.join(places, ["state", "hcpcs_code", "rate"]).join(groups, ["state", "hcpcs_code"])
            .select("npi", "state", "hcpcs_code", "total_claims", "total_paid", "rate", "peers", "group_rate",
                    F.try_divide(F.col("rate"), F.col("group_rate")).alias("ratio_to_group"), "percentile"))


def state_code_benchmarks(provider_procedure: DataFrame, directory: DataFrame) -> DataFrame:
    """Every (state, code) rate beside the national rate for the code."""
    return (state_rates(provider_procedure, directory)
            .join(national_rates(provider_procedure), "hcpcs_code", "left")
            .select("state", "hcpcs_code", "providers", "total_claims", "total_paid", "state_per_claim",
                    "national_per_claim"))


# Reference SQL (DuckDB) stating what each query returns with its default
# arguments, used by the tests.
_RATE = "CAST(sum({p}) AS DOUBLE) / NULLIF(CAST(sum({c}) AS DOUBLE), 0)"
_NATIONAL = f"""
national AS (SELECT hcpcs_code, {_RATE.format(p='total_paid', c='total_claims')} AS national_per_claim
             FROM pp GROUP BY hcpcs_code)"""
_STATE = f"""
state_rate AS (SELECT d.state, pp.hcpcs_code, count(*) AS providers,
                      CAST(sum(pp.total_claims) AS BIGINT) AS total_claims,
                      CAST(sum(pp.total_paid) AS DECIMAL(18,2)) AS total_paid,
                      {_RATE.format(p='pp.total_paid', c='pp.total_claims')} AS state_per_claim
               FROM pp JOIN directory d ON d.npi = pp.npi WHERE d.state IS NOT NULL
               GROUP BY d.state, pp.hcpcs_code)"""

PROCEDURE_BENCHMARKS_SQL = with_inputs(["pp"], _NATIONAL, """
SELECT CAST(row_number() OVER (ORDER BY hcpcs_code) AS INTEGER) AS position, hcpcs_code, national_per_claim,
       CAST(NULL AS DOUBLE) AS state_per_claim
FROM national""")
AVG_REIMBURSEMENT_SQL = with_inputs(["pp", "directory", "busiest_code"], f"""
rows AS (SELECT pp.npi, pp.total_claims, pp.total_paid, d.name, d.state FROM pp LEFT JOIN directory d ON d.npi = pp.npi
         WHERE pp.total_claims > 0 AND pp.hcpcs_code = (SELECT hcpcs_code FROM busiest_code)),
rate AS (SELECT {_RATE.format(p='total_paid', c='total_claims')} AS national_avg FROM rows)""", """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CAST(total_paid AS DOUBLE) / CAST(total_claims AS DOUBLE) DESC, npi)
              AS INTEGER) AS rank,
         npi, coalesce(name, npi) AS name, state, total_claims, total_paid,
         CAST(total_paid AS DOUBLE) / CAST(total_claims AS DOUBLE) AS avg_per_claim,
         (SELECT national_avg FROM rate) AS national_avg, CAST(NULL AS DOUBLE) AS state_avg
  FROM rows) t WHERE rank <= 50""")
PROVIDER_VS_BENCHMARKS_SQL = with_inputs(["pp", "labels", "directory"], _NATIONAL + "," + _STATE, """
SELECT t.npi, t.rank, t.hcpcs_code, t.description, t.total_claims, t.total_paid, t.per_claim,
       n.national_per_claim, s.state_per_claim
FROM (
  SELECT pp.npi, CAST(row_number() OVER (PARTITION BY pp.npi ORDER BY pp.total_paid DESC NULLS LAST, pp.hcpcs_code)
                      AS INTEGER) AS rank,
         pp.hcpcs_code, coalesce(l.description, pp.hcpcs_code) AS description, pp.total_claims, pp.total_paid,
         CAST(pp.total_paid AS DOUBLE) / NULLIF(CAST(pp.total_claims AS DOUBLE), 0) AS per_claim
  FROM pp LEFT JOIN labels l ON l.hcpcs_code = pp.hcpcs_code) t
LEFT JOIN national n ON n.hcpcs_code = t.hcpcs_code
LEFT JOIN directory d ON d.npi = t.npi
LEFT JOIN state_rate s ON s.state = d.state AND s.hcpcs_code = t.hcpcs_code
WHERE t.rank <= 150""")
PROCEDURE_VS_BENCHMARKS_SQL = with_inputs(["pp", "directory"], _NATIONAL, """
SELECT t.hcpcs_code, t.rank, t.npi, t.name, t.state, t.total_claims, t.total_paid,
       CASE WHEN t.total_claims > 0 THEN CAST(t.total_paid AS DOUBLE) / CAST(t.total_claims AS DOUBLE) END
         AS own_per_claim,
       n.national_per_claim, CAST(NULL AS DOUBLE) AS state_per_claim
FROM (
  SELECT pp.hcpcs_code, CAST(row_number() OVER (PARTITION BY pp.hcpcs_code ORDER BY pp.total_paid DESC NULLS LAST,
                                                pp.npi) AS INTEGER) AS rank,
         pp.npi, coalesce(d.name, pp.npi) AS name, d.state, pp.total_claims, pp.total_paid
  FROM pp LEFT JOIN directory d ON d.npi = pp.npi) t
LEFT JOIN national n ON n.hcpcs_code = t.hcpcs_code
WHERE t.rank <= 150""")
STATE_CODE_BENCHMARKS_SQL = with_inputs(["pp", "directory"], _NATIONAL + "," + _STATE, """
SELECT s.state, s.hcpcs_code, s.providers, s.total_claims, s.total_paid, s.state_per_claim, n.national_per_claim
FROM state_rate s LEFT JOIN national n ON n.hcpcs_code = s.hcpcs_code""")
PROVIDER_PEER_PERCENTILE_SQL = with_inputs(["pp", "directory"], f"""
rows AS (SELECT pp.npi, d.state, pp.hcpcs_code, pp.total_claims, pp.total_paid,
                CAST(pp.total_paid AS DOUBLE) / CAST(pp.total_claims AS DOUBLE) AS rate
         FROM pp JOIN directory d ON d.npi = pp.npi WHERE pp.total_claims >= 1 AND d.state IS NOT NULL),
grp AS (SELECT state, hcpcs_code, count(*) AS peers, {_RATE.format(p='total_paid', c='total_claims')} AS group_rate
        FROM rows GROUP BY state, hcpcs_code)""", """
SELECT r.npi, r.state, r.hcpcs_code, r.total_claims, r.total_paid, r.rate, g.peers, g.group_rate,
       r.rate / NULLIF(g.group_rate, 0) AS ratio_to_group,
       percent_rank() OVER (PARTITION BY r.state, r.hcpcs_code ORDER BY r.rate) AS percentile
FROM rows r JOIN grp g ON g.state = r.state AND g.hcpcs_code = r.hcpcs_code""")
