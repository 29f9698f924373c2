"""Monthly and yearly series. Months without lines are absent, never zero-filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import MEASURES, month_key, month_text, ratio, sum_long, sum_money, year_of_month
from claimlens.functions.ranking import desc, top_per_key
from claimlens.sources.sql_inputs import with_inputs

M3 = list(MEASURES)


def national_timeseries(national_monthly: DataFrame) -> DataFrame:
    return national_monthly.select("month", "unique_providers", *M3).orderBy("month")


def state_timeseries(state_monthly: DataFrame, state: str | None = None) -> DataFrame:
    """One state's series (exact, case-sensitive), or all states with the null state last."""
    rows = state_monthly if not state else state_monthly.filter(F.col("state") == state)
    return rows.select("state", "month", "unique_providers", *M3).orderBy(
        F.col("state").asc_nulls_last(), F.col("month").asc_nulls_last())


def provider_timeseries(provider_monthly: DataFrame, npi: str | None = None) -> DataFrame:
    rows = provider_monthly if npi is None else provider_monthly.filter(F.col("npi") == npi)
    return rows.select("npi", "month", *M3).orderBy("npi", "month")


def procedure_timeseries(procedure_monthly: DataFrame, code: str | None = None) -> DataFrame:
    rows = procedure_monthly if code is None else procedure_monthly.filter(F.col("hcpcs_code") == code)
    return rows.select("hcpcs_code", "month", *M3).orderBy("hcpcs_code", "month")


def provider_procedure_timeseries(provider_procedure: DataFrame, provider_procedure_monthly: DataFrame,
                                  code_labels: DataFrame, npi: str | None = None, limit: int = 4) -> DataFrame:
    """Monthly paid of each provider's top codes (by all-time paid, then code), in long form.

    One row per (npi, month, code) that has a monthly row; a month without a
    top code has no cell for it. The top codes are picked per provider with a
    bounded window, described, and joined back on (npi, code). Descriptions are
    looked up before the months come in: that join deals rows by code alone, and
    a common code would bring all its providers' months to one task.
    """
    pp = provider_procedure if npi is None else provider_procedure.filter(F.col("npi") == npi)
    top = (top_per_key(pp.select("npi", "hcpcs_code", "total_paid"), ["npi"], [desc("total_paid"), "hcpcs_code"],
                       limit, rank_col="code_rank")
           .join(code_labels, "hcpcs_code", "left")
           .select("npi", "hcpcs_code", "code_rank", F.coalesce("description", "hcpcs_code").alias("description")))
    ppm = provider_procedure_monthly if npi is None else provider_procedure_monthly.filter(F.col("npi") == npi)
    rows = ppm.select("npi", "hcpcs_code", "month", "total_paid").join(top, ["npi", "hcpcs_code"])
    return rows.select("npi", "month", "hcpcs_code", "code_rank", "description", "total_paid")


def provider_procedure_series_wide(long_rows: DataFrame, limit: int = 4) -> DataFrame:
    """Chart table of the long series: one row per provider and month, three columns per top code.

    ``code_n`` and ``description_n`` name the provider's code ranked n on all its
    rows; ``paid_n`` is null in months without a line for it. A provider's rows are
    brought together once, for its months and for the names they share.
    """
    def ranked(name: str, prefix: str) -> list[Column]:
        return [F.max(F.when(F.col("code_rank") == n, F.col(name))).alias(f"{prefix}_{n}") for n in range(1, limit + 1)]

    months = long_rows.repartition("npi").groupBy("npi", "month").agg(
        *ranked("hcpcs_code", "code"), *ranked("description", "description"), *ranked("total_paid", "paid"))
    provider = Window.partitionBy("npi")
    return months.select("npi", "month", *[column for n in range(1, limit + 1) for column in (
        F.max(f"code_{n}").over(provider).alias(f"code_{n}"),
        F.max(f"description_{n}").over(provider).alias(f"description_{n}"), f"paid_{n}")])


def spending_growth_drivers(yearly: DataFrame) -> DataFrame:
    """Each code's change in paid from the year before, split into four parts that add up to it.

    The parts are paid to providers new to the code, paid lost with providers
    that left it, and for the others the effect of claim volume (at last year's
    price per claim) and of price. ``yearly`` has one row per provider, code and
    year. Every row counts in its own year and, as the prior value, in the next,
    so providers meet their prior year in one aggregation instead of a self join.
    """
    rows = yearly.filter(F.col("year").isNotNull()).select("npi", "hcpcs_code", "year", "total_claims", "total_paid")
    years = rows.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    now = F.col("_ahead") == 0
    both = (rows.withColumn("_ahead", F.explode(F.array(F.lit(0), F.lit(1))))
            .groupBy("npi", "hcpcs_code", (F.col("year") + F.col("_ahead")).alias("year"))
            .agg(F.max(F.when(now, F.col("total_paid"))).alias("paid"), F.max(F.when(now, F.col("total_claims"))).alias("claims"),
                 F.max(F.when(~now, F.col("total_paid"))).alias("prior_paid"),
                 F.max(F.when(~now, F.col("total_claims"))).alias("prior_claims"),
                 F.count_if(now).alias("_now"), F.count_if(~now).alias("_before"))
            .join(compared, "year"))
    zero = F.lit(0).cast("decimal(18,2)")
    paid, prior = F.coalesce("paid", zero), F.coalesce("prior_paid", zero)
    stayed = (F.col("_now") > 0) & (F.col("_before") > 0)
    volume = F.try_divide((F.col("claims") - F.col("prior_claims")) * prior.cast("double"), F.col("prior_claims"))
    parts = both.groupBy("year", "hcpcs_code").agg(
        sum_money(prior).alias("prior_paid"), sum_money(paid).alias("total_paid"),
        sum_money(F.when(F.col("_before") == 0, paid).otherwise(zero)).alias("entered_paid"),
        sum_money(F.when(F.col("_now") == 0, -prior).otherwise(zero)).alias("left_paid"),
        F.coalesce(F.sum(F.when(stayed, volume)), F.lit(0.0)).alias("volume_effect"),
        sum_money(F.when(stayed, paid - prior).otherwise(zero)).cast("double").alias("_change"))
    return parts.withColumn("price_effect", F.col("_change") - F.col("volume_effect")).drop("_change")


def yearly_provider_totals(lines: DataFrame) -> DataFrame:
    """Per provider and calendar year: totals and change against exactly the year before."""
    yearly = (lines.groupBy("npi", year_of_month("month").alias("year"))
              .agg(F.count_distinct("month").alias("months"), sum_long("total_claims").alias("total_claims"),
                   sum_money("total_paid").alias("total_paid")))
    prior = yearly.select("npi", (F.col("year") + 1).alias("year"), F.col("total_paid").alias("prior_paid"))
    return (yearly.join(prior, ["npi", "year"], "left")
            .select("npi", F.col("year").cast("int").alias("year"), F.col("months").cast("bigint").alias("months"),
                    "total_claims", "total_paid", "prior_paid",
                    ratio("total_paid", "prior_paid").alias("growth")))


def code_adoption(lines: DataFrame) -> DataFrame:
    """Per code and month: providers billing the code for the first time, and the running total.

    Each (provider, code) pair's first month comes from one map-side-combined
    aggregation; the running total is a window per code over its months
    (at most one row per month).
    """
    first = (lines.groupBy("npi", "hcpcs_code")
             .agg(month_text(F.min(month_key("month"))).alias("month")))
    new = first.groupBy("hcpcs_code", "month").agg(F.count("npi").alias("new_providers"))
    w = Window.partitionBy("hcpcs_code").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new.select("hcpcs_code", "month", "new_providers",
                      F.sum("new_providers").over(w).cast("bigint").alias("providers_to_date"))


def provider_cohorts(provider_monthly: DataFrame) -> DataFrame:
    """Per first billing month and later calendar year: cohort size, active members, their paid.

    Each provider has one row per year. The one that holds its first month also
    counts it as a member of the cohort, so neither step reads the months again.
    """
    active = (provider_monthly.filter(F.col("npi").isNotNull()).groupBy("npi", year_of_month("month").alias("year"))
              .agg(sum_money("total_paid").alias("paid"), F.min("month").alias("_first"))
              .withColumn("cohort_month", F.min("_first").over(Window.partitionBy("npi"))))
    years = active.filter(F.col("cohort_month").isNotNull()).groupBy("cohort_month", "year").agg(
        F.count_if(F.col("_first") == F.col("cohort_month")).alias("_joined"),
        F.count("npi").alias("active_providers"), sum_money("paid").alias("total_paid"))
    return (years.withColumn("cohort_size", F.sum("_joined").over(Window.partitionBy("cohort_month")))
            .filter(F.col("year") >= year_of_month("cohort_month"))
            .select("cohort_month", F.col("year").cast("int").alias("year"), "cohort_size", "active_providers",
                    "total_paid"))


# Reference SQL (DuckDB) stating what each series returns, used by the tests.
_M3 = ("CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries, "
       "CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid")

NATIONAL_TIMESERIES_SQL = with_inputs(["lines"], "", f"""
SELECT month, count(DISTINCT npi) AS unique_providers, {_M3} FROM lines GROUP BY month ORDER BY month""")
STATE_TIMESERIES_SQL = with_inputs(["lines", "registry"], "", f"""
SELECT r.practice_state AS state, l.month, count(DISTINCT l.npi) AS unique_providers, {_M3}
FROM lines l JOIN registry r ON r.npi = l.npi GROUP BY r.practice_state, l.month
ORDER BY state NULLS LAST, month""")
PROVIDER_TIMESERIES_SQL = with_inputs(["pm"], "", "SELECT * FROM pm ORDER BY npi, month")
PROCEDURE_TIMESERIES_SQL = with_inputs(["lines"], "", f"""
SELECT hcpcs_code, month, {_M3} FROM lines GROUP BY hcpcs_code, month ORDER BY hcpcs_code, month""")
PROVIDER_PROCEDURE_TIMESERIES_SQL = with_inputs(["lines", "pp", "labels"], f"""
top AS (SELECT * FROM (
          SELECT npi, hcpcs_code, CAST(row_number() OVER (PARTITION BY npi ORDER BY total_paid DESC NULLS LAST,
                                                          hcpcs_code) AS INTEGER) AS code_rank
          FROM pp) t WHERE code_rank <= 4),
ppm AS (SELECT npi, hcpcs_code, month, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
        FROM lines GROUP BY npi, hcpcs_code, month)""", """
SELECT m.npi, m.month, m.hcpcs_code, t.code_rank, coalesce(l.description, m.hcpcs_code) AS description, m.total_paid
FROM ppm m JOIN top t ON t.npi = m.npi AND t.hcpcs_code = m.hcpcs_code
LEFT JOIN labels l ON l.hcpcs_code = m.hcpcs_code""")
PROVIDER_PROCEDURE_SERIES_WIDE_SQL = with_inputs(["lines", "pp", "labels"], """
top AS (SELECT * FROM (
          SELECT p.npi, p.hcpcs_code, coalesce(l.description, p.hcpcs_code) AS description,
                 row_number() OVER (PARTITION BY p.npi ORDER BY p.total_paid DESC NULLS LAST, p.hcpcs_code) AS n
          FROM pp p LEFT JOIN labels l ON l.hcpcs_code = p.hcpcs_code) t WHERE n <= 4),
ppm AS (SELECT npi, hcpcs_code, month, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
        FROM lines GROUP BY npi, hcpcs_code, month),
months AS (SELECT DISTINCT m.npi, m.month FROM ppm m JOIN top t ON t.npi = m.npi AND t.hcpcs_code = m.hcpcs_code)""", f"""
SELECT m.npi, m.month, {", ".join(f"t{n}.hcpcs_code AS code_{n}, t{n}.description AS description_{n}, p{n}.total_paid AS paid_{n}" for n in range(1, 5))}
FROM months m {" ".join(f"LEFT JOIN top t{n} ON t{n}.npi = m.npi AND t{n}.n = {n} LEFT JOIN ppm p{n} ON p{n}.npi = m.npi AND p{n}.month = m.month AND p{n}.hcpcs_code = t{n}.hcpcs_code" for n in range(1, 5))}""")
SPENDING_GROWTH_DRIVERS_SQL = with_inputs(["lines"], """
y AS (SELECT npi, hcpcs_code, CAST(substr(month, 1, 4) AS INTEGER) AS year, sum(total_claims) AS claims, sum(total_paid) AS paid
      FROM lines GROUP BY ALL),
pairs AS (SELECT coalesce(c.year, p.year + 1) AS year, coalesce(c.hcpcs_code, p.hcpcs_code) AS hcpcs_code, c.npi AS now,
                 p.npi AS before, c.claims, p.claims AS prior_claims, coalesce(c.paid, 0) AS paid, coalesce(p.paid, 0) AS prior
          FROM y c FULL JOIN y p ON p.npi = c.npi AND p.hcpcs_code = c.hcpcs_code AND p.year = c.year - 1),
parts AS (SELECT year, hcpcs_code, sum(prior) AS prior_paid, sum(paid) AS total_paid,
                 coalesce(sum(paid) FILTER (WHERE before IS NULL), 0) AS entered_paid,
                 coalesce(-sum(prior) FILTER (WHERE now IS NULL), 0) AS left_paid,
                 coalesce(sum(CASE WHEN prior_claims <> 0 THEN (claims - prior_claims) * CAST(prior AS DOUBLE) / prior_claims END)
                          FILTER (WHERE now IS NOT NULL AND before IS NOT NULL), 0) AS volume_effect,
                 coalesce(sum(paid - prior) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL), 0) AS change
          FROM pairs WHERE year IN (SELECT year FROM y) AND year - 1 IN (SELECT year FROM y) GROUP BY year, hcpcs_code)""", """
SELECT year, hcpcs_code, CAST(prior_paid AS DECIMAL(18,2)) AS prior_paid, CAST(total_paid AS DECIMAL(18,2)) AS total_paid,
       CAST(entered_paid AS DECIMAL(18,2)) AS entered_paid, CAST(left_paid AS DECIMAL(18,2)) AS left_paid, volume_effect,
       CAST(change AS DOUBLE) - volume_effect AS price_effect FROM parts""")
YEARLY_PROVIDER_TOTALS_SQL = with_inputs(["lines"], """
yearly AS (SELECT npi, CAST(substr(month, 1, 4) AS INTEGER) AS year, count(DISTINCT month) AS months,
                  CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
           FROM lines GROUP BY npi, CAST(substr(month, 1, 4) AS INTEGER))""", """
SELECT y.npi, y.year, y.months, y.total_claims, y.total_paid, p.total_paid AS prior_paid,
       CAST(y.total_paid AS DOUBLE) / NULLIF(CAST(p.total_paid AS DOUBLE), 0) AS growth
FROM yearly y LEFT JOIN yearly p ON p.npi = y.npi AND p.year = y.year - 1""")
PROVIDER_COHORTS_SQL = with_inputs(["summary", "pm"], """
active AS (SELECT npi, CAST(substr(month, 1, 4) AS INTEGER) AS year, sum(total_paid) AS paid
           FROM pm GROUP BY npi, CAST(substr(month, 1, 4) AS INTEGER)),
sizes AS (SELECT first_month AS cohort_month, count(*) AS cohort_size FROM summary GROUP BY first_month)""", """
SELECT s.first_month AS cohort_month, a.year, z.cohort_size, count(*) AS active_providers,
       CAST(sum(a.paid) AS DECIMAL(18,2)) AS total_paid
FROM active a JOIN summary s ON s.npi = a.npi JOIN sizes z ON z.cohort_month = s.first_month
WHERE a.year >= CAST(substr(s.first_month, 1, 4) AS INTEGER)
GROUP BY s.first_month, a.year, z.cohort_size""")
CODE_ADOPTION_SQL = with_inputs(["lines"], """
first AS (SELECT npi, hcpcs_code, min(month) AS month FROM lines GROUP BY npi, hcpcs_code),
new AS (SELECT hcpcs_code, month, count(*) AS new_providers FROM first GROUP BY hcpcs_code, month)""", """
SELECT hcpcs_code, month, new_providers,
       CAST(sum(new_providers) OVER (PARTITION BY hcpcs_code ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS providers_to_date
FROM new""")
