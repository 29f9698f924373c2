"""Ranked lists: providers, procedures, a provider's codes, a code's providers, map points.

Every sort is descending with nulls last and ends with the key column, so
pages are stable. Where a single key (npi, code, state) is optional, leaving
it out ranks every key in one job with the limit applied per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import (
    SORT_KEYS_CODE_ROWS,
    SORT_KEYS_PROCEDURE,
    SORT_KEYS_PROVIDER,
    given,
    measure_sums,
    per_claim,
    pick_sort,
    sum_long,
    sum_money,
)
from claimlens.functions.ranking import desc, top_page, top_per_key
from claimlens.operators.exclusions import with_exclusion_flag
from claimlens.sources.sql_inputs import with_inputs

MAP_COLUMNS = ("rank", "npi", "name", "state", "city", "lat", "lng", "total_paid", "total_claims",
               "total_beneficiaries")


def _state_filter(df: DataFrame, state: str | None, column: str = "state") -> DataFrame:
    # An empty state means no filter.
    return df.filter(F.col(column) == state) if given(state) else df


def top_providers(directory: DataFrame, exclusions: DataFrame | None, state: str | None = None, limit: int = 25,
                  offset: int = 0, sort_by: str = "total_paid", excluded_only: bool = False) -> DataFrame:
    """Directory providers ranked by paid, claims, beneficiaries or paid per claim."""
    key = pick_sort(sort_by, SORT_KEYS_PROVIDER)
    d = _state_filter(directory, state).select("npi", "name", "state", "city", "total_beneficiaries",
                                               "total_claims", "total_paid")
    d = d.withColumn("per_claim", per_claim())
    flagged = with_exclusion_flag(d, exclusions, excluded_only)
    page = top_page(flagged, [desc(key), "npi"], limit, offset)
    return page.select("rank", "npi", "name", "state", "city", "total_beneficiaries", "total_claims", "total_paid",
                       "per_claim", "is_excluded")


def top_providers_by_state(directory: DataFrame, limit: int = 25) -> DataFrame:
    """For every non-null practice state at once, its providers ranked by total paid."""
    d = directory.filter(F.col("state").isNotNull()).select(
        "state", "npi", "name", "city", "total_paid", "total_claims", "total_beneficiaries")
    ranked = top_per_key(d, ["state"], [desc("total_paid"), "npi"], limit)
    return ranked.select("state", "rank", "npi", "name", "city", "total_paid", "total_claims",
                         "total_beneficiaries")


def top_procedures(catalog: DataFrame, procedure_summary: DataFrame, limit: int = 25, offset: int = 0,
                   sort_by: str = "total_paid") -> DataFrame:
    """Billed codes ranked by total paid, provider count or claims; raw description."""
    key = pick_sort(sort_by, SORT_KEYS_PROCEDURE)
    rows = catalog.select("hcpcs_code", F.col("short_description").alias("description")).join(
        procedure_summary.select("hcpcs_code", "unique_providers", "total_claims", "total_paid"), "hcpcs_code")
    page = top_page(rows, [desc(key), "hcpcs_code"], limit, offset)
    return page.select("rank", "hcpcs_code", "description", "unique_providers", "total_claims", "total_paid")


def top_procedures_in_state(provider_procedure: DataFrame, directory: DataFrame, code_labels: DataFrame,
                            state: str | None = None, limit: int = 25, offset: int = 0,
                            sort_by: str = "total_paid") -> DataFrame:
    """Codes ranked within a practice state, re-aggregated over its directory providers.

    Without a state every non-null state is ranked at once (one row set per state,
    with a ``state`` column first).
    """
    key = pick_sort(sort_by, SORT_KEYS_PROCEDURE)
    providers = directory.select("npi", "state")
    providers = providers.filter(F.col("state") == state) if given(state) else providers.filter(
        F.col("state").isNotNull())
    rows = (provider_procedure.select("npi", "hcpcs_code", "total_claims", "total_paid")
            .join(providers, "npi")
            .groupBy("state", "hcpcs_code")
            .agg(F.count("npi").alias("unique_providers"), sum_long("total_claims").alias("total_claims"),
                 sum_money("total_paid").alias("total_paid")))
    order = [desc(key), "hcpcs_code"]
    if given(state):
        ranked = top_page(rows, order, limit, offset)
    else:
        ranked = top_per_key(rows, ["state"], order, limit, offset)
    out = ranked.join(code_labels, "hcpcs_code", "left").withColumn(
        "description", F.coalesce(F.col("description"), F.col("hcpcs_code")))
    cols = ["rank", "hcpcs_code", "description", "unique_providers", "total_claims", "total_paid"]
    return out.select(*cols) if given(state) else out.select("state", *cols)


def provider_procedures(provider_procedure: DataFrame, code_labels: DataFrame, npi: str | None = None,
                        limit: int = 20, offset: int = 0, sort_by: str = "total_paid") -> DataFrame:
    """Each provider's codes ranked by paid, claims or paid per claim, then code."""
    key = pick_sort(sort_by, SORT_KEYS_CODE_ROWS)
    rows = provider_procedure if npi is None else provider_procedure.filter(F.col("npi") == npi)
    rows = rows.withColumn("per_claim", per_claim())
    ranked = top_per_key(rows, ["npi"], [desc(key), "hcpcs_code"], limit, offset)
    out = ranked.join(code_labels, "hcpcs_code", "left").withColumn(
        "description", F.coalesce(F.col("description"), F.col("hcpcs_code")))
    return out.select("npi", "rank", "hcpcs_code", "description", "total_beneficiaries", "total_claims",
                      "total_paid", "per_claim")


def procedure_providers(provider_procedure: DataFrame, directory: DataFrame, code: str | None = None,
                        limit: int = 25, offset: int = 0, sort_by: str = "total_paid") -> DataFrame:
    """Each code's billing providers ranked, unregistered providers included (named by NPI)."""
    key = pick_sort(sort_by, SORT_KEYS_CODE_ROWS)
    rows = provider_procedure if code is None else provider_procedure.filter(F.col("hcpcs_code") == code)
    rows = rows.withColumn("per_claim", per_claim())
    ranked = top_per_key(rows, ["hcpcs_code"], [desc(key), "npi"], limit, offset)
    names = directory.select("npi", F.col("name").alias("_name"), "state", "city")
    out = ranked.join(names, "npi", "left")
    return out.select("hcpcs_code", "rank", "npi", F.coalesce(F.col("_name"), F.col("npi")).alias("name"),
                      "state", "city", "total_beneficiaries", "total_claims", "total_paid", "per_claim")


def _located(directory: DataFrame, state: str | None) -> DataFrame:
    return _state_filter(directory.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()), state)


def map_points(directory: DataFrame, exclusions: DataFrame | None, state: str | None = None, limit: int = 5000,
               excluded_only: bool = False) -> DataFrame:
    """Located providers with the largest all-time paid."""
    d = _located(directory, state).select("npi", "name", "state", "city", "lat", "lng", "total_paid",
                                          "total_claims", "total_beneficiaries")
    if excluded_only and exclusions is not None:
        d = with_exclusion_flag(d, exclusions, True)
    return top_page(d, [desc("total_paid"), "npi"], limit).select(*MAP_COLUMNS)


def map_points_in_period(provider_monthly: DataFrame, directory: DataFrame, exclusions: DataFrame | None,
                         month_from: str | None = None, month_to: str | None = None, state: str | None = None,
                         limit: int = 5000, excluded_only: bool = False) -> DataFrame:
    """Located providers ranked by their paid within an inclusive month range."""
    pm = provider_monthly
    if month_from:
        pm = pm.filter(F.col("month") >= month_from)
    if month_to:
        pm = pm.filter(F.col("month") <= month_to)
    period = pm.groupBy("npi").agg(*measure_sums())
    d = _located(directory, state).select("npi", "name", "state", "city", "lat", "lng")
    if excluded_only and exclusions is not None:
        d = with_exclusion_flag(d, exclusions, True)
    rows = period.join(d, "npi")
    return top_page(rows, [desc("total_paid"), "npi"], limit).select(*MAP_COLUMNS)


def map_points_for_procedure(provider_procedure: DataFrame, directory: DataFrame, code: str | None = None,
                             state: str | None = None, limit: int = 2000) -> DataFrame:
    """Located providers of a code, ranked by and showing that code's totals.

    Without a code every code is ranked at once, with ``hcpcs_code`` first.
    """
    rows = provider_procedure if code is None else provider_procedure.filter(F.col("hcpcs_code") == code)
    d = _located(directory, state).select("npi", "name", "state", "city", "lat", "lng")
    joined = rows.select("npi", "hcpcs_code", "total_paid", "total_claims", "total_beneficiaries").join(d, "npi")
    if code is not None:
        return top_page(joined, [desc("total_paid"), "npi"], limit).select(*MAP_COLUMNS)
    ranked = top_per_key(joined, ["hcpcs_code"], [desc("total_paid"), "npi"], limit)
    return ranked.select("hcpcs_code", *MAP_COLUMNS)


# Reference SQL (DuckDB) stating what each query returns with its default
# arguments, used by the tests.
def _ranked(order: str, partition: str = "") -> str:
    over = f"PARTITION BY {partition} ORDER BY {order}" if partition else f"ORDER BY {order}"
    return f"CAST(row_number() OVER ({over}) AS INTEGER)"


_PER_CLAIM = "CAST(total_paid AS DOUBLE) / NULLIF(CAST(total_claims AS DOUBLE), 0)"

TOP_PROVIDERS_SQL = with_inputs(["directory", "excl"], "", f"""
SELECT * FROM (
  SELECT {_ranked('total_paid DESC NULLS LAST, npi')} AS rank, npi, name, state, city, total_beneficiaries,
         total_claims, total_paid, {_PER_CLAIM} AS per_claim, npi IN (SELECT npi FROM excl) AS is_excluded
  FROM directory) t WHERE rank <= 25""")
TOP_PROVIDERS_BY_STATE_SQL = with_inputs(["directory"], "", f"""
SELECT * FROM (
  SELECT state, {_ranked('total_paid DESC NULLS LAST, npi', 'state')} AS rank, npi, name, city, total_paid,
         total_claims, total_beneficiaries
  FROM directory WHERE state IS NOT NULL) t WHERE rank <= 25""")
TOP_PROCEDURES_SQL = with_inputs(["catalog", "psum"], "", f"""
SELECT * FROM (
  SELECT {_ranked('p.total_paid DESC NULLS LAST, p.hcpcs_code')} AS rank, p.hcpcs_code,
         c.short_description AS description, p.unique_providers, p.total_claims, p.total_paid
  FROM catalog c JOIN psum p ON p.hcpcs_code = c.hcpcs_code) t WHERE rank <= 25""")
TOP_PROCEDURES_IN_STATE_SQL = with_inputs(["pp", "directory", "labels", "largest_state"], """
agg AS (
  SELECT pp.hcpcs_code, count(DISTINCT pp.npi) AS unique_providers, CAST(sum(pp.total_claims) AS BIGINT) AS total_claims,
         CAST(sum(pp.total_paid) AS DECIMAL(18,2)) AS total_paid
  FROM pp JOIN directory d ON d.npi = pp.npi
  WHERE d.state = (SELECT state FROM largest_state) GROUP BY pp.hcpcs_code)""", f"""
SELECT * FROM (
  SELECT {_ranked('a.total_paid DESC NULLS LAST, a.hcpcs_code')} AS rank, a.hcpcs_code,
         coalesce(l.description, a.hcpcs_code) AS description, a.unique_providers, a.total_claims, a.total_paid
  FROM agg a LEFT JOIN labels l ON l.hcpcs_code = a.hcpcs_code) t WHERE rank <= 25""")
PROVIDER_PROCEDURES_SQL = with_inputs(["pp", "labels"], "", f"""
SELECT * FROM (
  SELECT pp.npi, {_ranked('pp.total_paid DESC NULLS LAST, pp.hcpcs_code', 'pp.npi')} AS rank, pp.hcpcs_code,
         coalesce(l.description, pp.hcpcs_code) AS description, pp.total_beneficiaries, pp.total_claims,
         pp.total_paid, CAST(pp.total_paid AS DOUBLE) / NULLIF(CAST(pp.total_claims AS DOUBLE), 0) AS per_claim
  FROM pp LEFT JOIN labels l ON l.hcpcs_code = pp.hcpcs_code) t WHERE rank <= 20""")
PROCEDURE_PROVIDERS_SQL = with_inputs(["pp", "directory"], "", f"""
SELECT * FROM (
  SELECT pp.hcpcs_code, {_ranked('pp.total_paid DESC NULLS LAST, pp.npi', 'pp.hcpcs_code')} AS rank, pp.npi,
         coalesce(d.name, pp.npi) AS name, d.state, d.city, pp.total_beneficiaries, pp.total_claims,
         pp.total_paid, CAST(pp.total_paid AS DOUBLE) / NULLIF(CAST(pp.total_claims AS DOUBLE), 0) AS per_claim
  FROM pp LEFT JOIN directory d ON d.npi = pp.npi) t WHERE rank <= 25""")
MAP_POINTS_SQL = with_inputs(["directory"], "", f"""
SELECT * FROM (
  SELECT {_ranked('total_paid DESC NULLS LAST, npi')} AS rank, npi, name, state, city, lat, lng, total_paid,
         total_claims, total_beneficiaries
  FROM directory WHERE lat IS NOT NULL AND lng IS NOT NULL) t WHERE rank <= 5000""")
MAP_POINTS_IN_PERIOD_SQL = with_inputs(["pm", "directory"], """
period AS (
  SELECT npi, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid, CAST(sum(total_claims) AS BIGINT) AS total_claims,
         CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries
  FROM pm GROUP BY npi)""", f"""
SELECT * FROM (
  SELECT {_ranked('p.total_paid DESC NULLS LAST, p.npi')} AS rank, p.npi, d.name, d.state, d.city, d.lat, d.lng,
         p.total_paid, p.total_claims, p.total_beneficiaries
  FROM period p JOIN directory d ON d.npi = p.npi WHERE d.lat IS NOT NULL AND d.lng IS NOT NULL) t
WHERE rank <= 5000""")
MAP_POINTS_FOR_PROCEDURE_SQL = with_inputs(["pp", "directory", "busiest_code"], "", f"""
SELECT * FROM (
  SELECT {_ranked('pp.total_paid DESC NULLS LAST, pp.npi')} AS rank, pp.npi, d.name, d.state, d.city, d.lat, d.lng,
         pp.total_paid, pp.total_claims, pp.total_beneficiaries
  FROM pp JOIN directory d ON d.npi = pp.npi
  WHERE pp.hcpcs_code = (SELECT hcpcs_code FROM busiest_code) AND d.lat IS NOT NULL AND d.lng IS NOT NULL) t
WHERE rank <= 2000""")
