"""Rollups of the payment lines: national, provider, procedure and state.

Each rollup is one ``groupBy`` whose partial aggregation runs before the
shuffle, so even a billing NPI that holds a third of all lines ships one
partial row per task. Exact distinct counts are taken as ``count`` over a
parent frame that is already unique on the counted key, which avoids Spark's
row-expanding distinct-aggregate rewrite.

Lines are all payment rows, repeats included; NPIs and codes are exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import MEASURES, measure_sums, sum_long, sum_money, year_of_month
from claimlens.functions.frames import merge_single_rows
from claimlens.sources.sql_inputs import with_inputs

M3 = list(MEASURES)


def provider_procedure_monthly(lines: DataFrame) -> DataFrame:
    """Per billing NPI, code and month: measure totals over servicing providers."""
    return lines.groupBy("npi", "hcpcs_code", "month").agg(*measure_sums())


def provider_monthly(lines: DataFrame) -> DataFrame:
    """Per billing NPI and month: measure totals."""
    return lines.groupBy("npi", "month").agg(*measure_sums())


def yearly_paid(lines: DataFrame) -> DataFrame:
    """Per billing NPI and calendar year: summed paid, from lines or the monthly rollup."""
    return lines.groupBy("npi", year_of_month("month").alias("year")).agg(sum_money("total_paid").alias("paid"))


def provider_procedure(lines: DataFrame) -> DataFrame:
    """Per billing NPI and code: measure totals over all months."""
    return lines.groupBy("npi", "hcpcs_code").agg(*measure_sums())


def procedure_monthly(lines: DataFrame) -> DataFrame:
    """Per code and month: measure totals."""
    return lines.groupBy("hcpcs_code", "month").agg(*measure_sums())


def national_from_provider_monthly(pm: DataFrame) -> DataFrame:
    """National monthly rollup from the (npi, month) rollup, unique on its key."""
    return pm.groupBy("month").agg(
        F.count("npi").alias("unique_providers"),
        *measure_sums(),
    ).select("month", "unique_providers", *M3)


def national_monthly(lines: DataFrame) -> DataFrame:
    """Per month: distinct billing providers and measure totals."""
    return national_from_provider_monthly(provider_monthly(lines))


def month_span() -> list[Column]:
    """First and last month as the full text given.

    A minimum of texts makes Spark sort its rows, so take it of a monthly
    rollup and not of the payment lines.
    """
    return [F.min("month").alias("first_month"), F.max("month").alias("last_month")]


def summary_from_provider_procedure_monthly(ppm: DataFrame) -> DataFrame:
    """Provider summary from the (npi, code, month) rollup, unique on its key."""
    span = ppm.groupBy("npi", "hcpcs_code").agg(*month_span(), *measure_sums())
    return span.groupBy("npi").agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.count("hcpcs_code").alias("unique_procedures"),
        *measure_sums(),
    ).select("npi", "first_month", "last_month", "unique_procedures", *M3)


def provider_summary(lines: DataFrame) -> DataFrame:
    """Per billing NPI: first and last month, distinct codes and measure totals."""
    return summary_from_provider_procedure_monthly(provider_procedure_monthly(lines))


def totals_from_provider_procedure(pp: DataFrame) -> DataFrame:
    """Per billing NPI: distinct codes and measure totals, without months."""
    return pp.groupBy("npi").agg(F.count("hcpcs_code").alias("unique_procedures"), *measure_sums())


def provider_procedure_yearly(lines: DataFrame) -> DataFrame:
    """Per billing NPI, code and calendar year: measure totals."""
    return lines.groupBy("npi", "hcpcs_code", year_of_month("month").alias("year")).agg(*measure_sums())


def procedure_summary_from_provider_procedure(pp: DataFrame) -> DataFrame:
    return pp.groupBy("hcpcs_code").agg(
        F.count("npi").alias("unique_providers"), *measure_sums()
    ).select("hcpcs_code", "unique_providers", *M3)


def procedure_summary(lines: DataFrame) -> DataFrame:
    """Per code: distinct billing providers and measure totals."""
    return procedure_summary_from_provider_procedure(provider_procedure(lines))


def state_from_provider_monthly(pm: DataFrame, registry: DataFrame) -> DataFrame:
    """Join the registry state after aggregating to (npi, month).

    Joining after the aggregation means the registry meets one row per
    provider and month instead of every payment line. Unregistered providers
    drop out; a null state is its own group.
    """
    states = registry.select("npi", F.col("practice_state").alias("state"))
    return (pm.join(states, "npi", "inner")
            .groupBy("state", "month")
            .agg(F.count("npi").alias("unique_providers"), *measure_sums())
            .select("state", "month", "unique_providers", *M3))


def state_monthly(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per practice state and month: distinct registered billing providers and totals."""
    return state_from_provider_monthly(provider_monthly(lines), registry)


def overview(summary: DataFrame) -> DataFrame:
    """One headline row from the provider summary."""
    return summary.agg(
        sum_money("total_paid").alias("total_paid"),
        sum_long("total_claims").alias("total_claims"),
        sum_long("total_beneficiaries").alias("total_beneficiaries"),
        F.count("npi").alias("total_providers"),
        F.min("first_month").alias("earliest_month"),
        F.max("last_month").alias("latest_month"),
    )


def spending_profile(lines: DataFrame) -> DataFrame:
    """One data-quality profile row of the whole payment file.

    The measures are summed by month, so the months come with them. Providers
    and codes are counted apart: each of these two scans reads one column and
    costs less than grouping every line three times in a single scan.
    """
    blank = F.col("servicing_npi").isNull()
    counts = ["row_count", "blank_servicing_rows", "negative_paid_rows", "zero_claim_rows"]
    months = lines.groupBy("month").agg(
        *measure_sums(),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(blank).alias("blank_servicing_rows"),
        F.count_if(F.col("total_paid") < 0).alias("negative_paid_rows"),
        F.count_if(F.col("total_claims") == 0).alias("zero_claim_rows"),
    )
    base = months.agg(*month_span(), F.count("month").alias("month_count"), *measure_sums(),
                      *[F.coalesce(sum_long(c), F.lit(0)).alias(c) for c in counts])
    npis = lines.select("npi").distinct().agg(F.count("npi").alias("distinct_providers"))
    codes = lines.select("hcpcs_code").distinct().agg(F.count("hcpcs_code").alias("distinct_codes"))
    row = merge_single_rows(base, npis, codes)
    return row.select(
        "row_count", "first_month", "last_month", "month_count", "distinct_providers", "distinct_codes",
        *M3, "blank_servicing_rows",
        F.try_divide(F.col("blank_servicing_rows").cast("double"), F.col("row_count").cast("double"))
        .alias("blank_servicing_share"),
        "negative_paid_rows", "zero_claim_rows",
    )


# Reference SQL (DuckDB) stating what each rollup returns, used by the tests.
M3_SQL = ("CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries, "
          "CAST(sum(total_claims) AS BIGINT) AS total_claims, "
          "CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid")

READ_SPENDING_SQL = with_inputs(["lines"], "", "SELECT * FROM lines")
NATIONAL_MONTHLY_SQL = with_inputs(["lines"], "", f"""
SELECT month, count(DISTINCT npi) AS unique_providers, {M3_SQL} FROM lines GROUP BY month""")
PROVIDER_SUMMARY_SQL = with_inputs(["summary"], "", "SELECT * FROM summary")
PROVIDER_MONTHLY_SQL = with_inputs(["pm"], "", "SELECT * FROM pm")
PROVIDER_PROCEDURE_SQL = with_inputs(["pp"], "", "SELECT * FROM pp")
PROCEDURE_SUMMARY_SQL = with_inputs(["psum"], "", "SELECT * FROM psum")
PROCEDURE_MONTHLY_SQL = with_inputs(["lines"], "", f"""
SELECT hcpcs_code, month, {M3_SQL} FROM lines GROUP BY hcpcs_code, month""")
PROVIDER_PROCEDURE_MONTHLY_SQL = with_inputs(["lines"], "", f"""
SELECT npi, hcpcs_code, month, {M3_SQL} FROM lines GROUP BY npi, hcpcs_code, month""")
STATE_MONTHLY_SQL = with_inputs(["lines", "registry"], "", f"""
SELECT r.practice_state AS state, l.month, count(DISTINCT l.npi) AS unique_providers, {M3_SQL}
FROM lines l JOIN registry r ON r.npi = l.npi GROUP BY r.practice_state, l.month""")
OVERVIEW_SQL = with_inputs(["summary"], "", """
SELECT CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid, CAST(sum(total_claims) AS BIGINT) AS total_claims,
       CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries, count(*) AS total_providers,
       min(first_month) AS earliest_month, max(last_month) AS latest_month
FROM summary""")
SPENDING_PROFILE_SQL = with_inputs(["lines"], "", f"""
SELECT count(*) AS row_count, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month) AS month_count, count(DISTINCT npi) AS distinct_providers,
       count(DISTINCT hcpcs_code) AS distinct_codes, {M3_SQL},
       count(*) FILTER (WHERE servicing_npi IS NULL) AS blank_servicing_rows,
       CAST(count(*) FILTER (WHERE servicing_npi IS NULL) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)
         AS blank_servicing_share,
       count(*) FILTER (WHERE total_paid < 0) AS negative_paid_rows,
       count(*) FILTER (WHERE total_claims = 0) AS zero_claim_rows
FROM lines""")
