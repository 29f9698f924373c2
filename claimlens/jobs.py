"""Ready-to-run jobs: each takes a session and a folder of input tables.

The folder holds the six Parquet inputs (``provider_spending``,
``provider_registry``, ``zip_gazetteer``, ``exclusion_list``,
``procedure_codes``, ``exclusion_types``). Every job plans its work from those
tables and returns a DataFrame without collecting it. Pass ``marts=`` to read
the stored rollups and directory of a previous ``build_marts`` run instead of
re-aggregating the payment lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import month_key, month_text, sum_money
from claimlens.operators import analytics, code_sets, dense_groups
from claimlens.operators import benchmarks as bench_ops
from claimlens.operators import directory as dir_ops
from claimlens.operators import exclusions as excl_ops
from claimlens.operators import levels, maps, models, name_matches, network, periods, quality
from claimlens.operators import rankings, reappearing, views
from claimlens.operators import risk as risk_ops
from claimlens.operators import rollups
from claimlens.operators import search as search_ops
from claimlens.operators import similar
from claimlens.operators import timeseries as ts_ops
from claimlens.plans import marts as mart_plans
from claimlens.session import scratch_path, stored
from claimlens.sources import readers
from claimlens.streaming import alerts
from claimlens.streaming import rollups as streaming
from claimlens.streaming import screening
from claimlens.workspace import Workspace


def _ws(spark: SparkSession, data_dir: str, marts: str | None = None, with_exclusions: bool = True) -> Workspace:
    return Workspace(spark, data_dir, marts=marts, with_exclusions=with_exclusions)


def _or_empty(df: DataFrame | None, spark: SparkSession, schema: str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


# -- sources -------------------------------------------------------------------

def read_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines with snake-case names, every row kept; an empty servicing NPI becomes null."""
    return _ws(spark, data_dir).lines


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry columns in use, the numeric NPI written as text."""
    return _ws(spark, data_dir).registry


def read_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit ZIP centroids (leading zeros restored) from the gazetteer."""
    return readers.clean_zip_centroids(_ws(spark, data_dir).raw("zip_gazetteer"))


def read_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusion entries with nine fields trimmed, kept when the NPI is usable."""
    return _ws(spark, data_dir).exclusions


# -- rollups -------------------------------------------------------------------

def national_monthly(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per month: distinct billing providers and summed beneficiaries, claims and paid."""
    return _ws(spark, data_dir, marts).national_monthly


def provider_summary(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per billing NPI: first and last month, distinct codes and measure totals."""
    return _ws(spark, data_dir, marts).provider_summary


def provider_monthly(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per billing NPI and month: measure totals."""
    return _ws(spark, data_dir, marts).provider_monthly


def provider_procedure(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per billing NPI and code: measure totals over all months."""
    return _ws(spark, data_dir, marts).provider_procedure


def state_monthly(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per practice state and month: distinct registered billing providers and totals."""
    return _ws(spark, data_dir, marts).state_monthly


def procedure_summary(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per code: distinct billing providers and measure totals."""
    return _ws(spark, data_dir, marts).procedure_summary


def procedure_monthly(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per code and month: measure totals."""
    return _ws(spark, data_dir, marts).procedure_monthly


def provider_procedure_monthly(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per billing NPI, code and month: totals summed over servicing providers."""
    return _ws(spark, data_dir, marts).provider_procedure_monthly


def overview(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """One headline row: totals, provider count and the covered months."""
    return rollups.overview(_ws(spark, data_dir, marts).provider_summary)


def spending_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-quality profile row of the whole payment file."""
    return rollups.spending_profile(_ws(spark, data_dir).lines)


# -- directory, catalog, exclusions -----------------------------------------------

def provider_directory(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Registered billing providers with name, place, ZIP centroid and all-time totals."""
    return _ws(spark, data_dir, marts).directory


def geocode_coverage(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Directory rows, located rows and the located share as a whole percentage."""
    return dir_ops.geocode_coverage(_ws(spark, data_dir, marts).directory)


def code_catalog(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Every billed code with descriptions, provider count and total paid."""
    return _ws(spark, data_dir, marts).catalog


def procedure_detail(spark: SparkSession, data_dir: str, code: str | None = None,
                     marts: str | None = None) -> DataFrame:
    """Per billed code (or one code): description and measure totals."""
    ws = _ws(spark, data_dir, marts)
    return dir_ops.procedure_detail(ws.procedure_summary, ws.codes, code)


def exclusion_matches(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Each cleaned exclusion entry joined to the paid, registered provider with its NPI."""
    return _ws(spark, data_dir, marts).matches


def flag_excluded(spark: SparkSession, data_dir: str, excluded_only: bool = False,
                  marts: str | None = None) -> DataFrame:
    """Directory providers flagged as listed or not; optionally only listed ones."""
    ws = _ws(spark, data_dir, marts)
    return excl_ops.flag_excluded(ws.directory, ws.exclusions, excluded_only)


def provider_detail(spark: SparkSession, data_dir: str, npi: str | None = None,
                    marts: str | None = None) -> DataFrame:
    """Per directory provider (or one NPI): directory row, flag, chosen entry, registry fields."""
    ws = _ws(spark, data_dir, marts)
    return excl_ops.provider_detail(ws.directory, ws.registry, ws.exclusions, npi)


def decode_exclusions(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Matched entries with readable type labels and real dates beside the raw text."""
    ws = _ws(spark, data_dir, marts)
    return excl_ops.decode_exclusions(ws.matches, ws.exclusion_types)


EXCLUDED_PROVIDERS_SCHEMA = ("rank int, npi string, name string, state string, city string, "
                             "total_paid decimal(18,2), total_claims bigint, exclusion_type string, "
                             "exclusion_date string, reinstatement_date string, business_name string, "
                             "specialty string, total bigint")


def excluded_providers(spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 0,
                       marts: str | None = None, with_exclusions: bool = True) -> DataFrame:
    """Matched entries ranked by the provider's total paid, with the count of all matches."""
    ws = _ws(spark, data_dir, marts, with_exclusions)
    return _or_empty(excl_ops.excluded_providers(ws.matches, limit, offset), spark, EXCLUDED_PROVIDERS_SCHEMA)


def exclusion_totals(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Valid and matched entries, matched providers, and paid per entry and per provider."""
    ws = _ws(spark, data_dir, marts)
    return excl_ops.exclusion_totals(ws.exclusions, ws.matches)


def paid_during_exclusion(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per matched entry: months and amount paid between exclusion and reinstatement."""
    ws = _ws(spark, data_dir, marts)
    decoded = excl_ops.decode_exclusions(ws.matches, ws.exclusion_types)
    return excl_ops.paid_during_exclusion(decoded, ws.provider_monthly)


def reappearing_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid providers who share a name, address or phone with a listed one, with the evidence."""
    ws = _ws(spark, data_dir)
    paid = ws.lines.groupBy("npi").agg(sum_money("total_paid").alias("total_paid"))
    return reappearing.reappearing_providers(paid, ws.registry, ws.raw("exclusion_list"))


# -- rankings ----------------------------------------------------------------------

def top_providers(spark: SparkSession, data_dir: str, state: str | None = None, limit: int = 25, offset: int = 0,
                  sort_by: str = "total_paid", excluded_only: bool = False, marts: str | None = None) -> DataFrame:
    """Directory providers ranked by paid, claims, beneficiaries or paid per claim."""
    ws = _ws(spark, data_dir, marts)
    return rankings.top_providers(ws.directory, ws.exclusions, state, limit, offset, sort_by, excluded_only)


def top_providers_by_state(spark: SparkSession, data_dir: str, limit: int = 25,
                           marts: str | None = None) -> DataFrame:
    """For every practice state, its providers ranked by total paid."""
    return rankings.top_providers_by_state(_ws(spark, data_dir, marts).directory, limit)


def top_procedures(spark: SparkSession, data_dir: str, limit: int = 25, offset: int = 0,
                   sort_by: str = "total_paid", marts: str | None = None) -> DataFrame:
    """Billed codes ranked by total paid, provider count or claims."""
    ws = _ws(spark, data_dir, marts)
    return rankings.top_procedures(ws.catalog, ws.procedure_summary, limit, offset, sort_by)


def top_procedures_in_state(spark: SparkSession, data_dir: str, state: str | None = None, limit: int = 25,
                            offset: int = 0, sort_by: str = "total_paid", marts: str | None = None) -> DataFrame:
    """Codes ranked within one practice state, re-aggregated over its directory providers.

    Without a state, the state with the most directory providers is ranked."""
    ws = _ws(spark, data_dir, marts).condensed()
    state = state if state else ws.largest_state()
    return rankings.top_procedures_in_state(ws.provider_procedure, ws.directory, ws.code_labels, state, limit,
                                            offset, sort_by)


def provider_procedures(spark: SparkSession, data_dir: str, npi: str | None = None, limit: int = 20,
                        offset: int = 0, sort_by: str = "total_paid", marts: str | None = None) -> DataFrame:
    """Each provider's (or one provider's) codes ranked by paid, claims or paid per claim."""
    ws = _ws(spark, data_dir, marts)
    return rankings.provider_procedures(ws.provider_procedure, ws.code_labels, npi, limit, offset, sort_by)


def procedure_providers(spark: SparkSession, data_dir: str, code: str | None = None, limit: int = 25,
                        offset: int = 0, sort_by: str = "total_paid", marts: str | None = None) -> DataFrame:
    """Each code's (or one code's) providers ranked, unregistered ones named by NPI."""
    ws = _ws(spark, data_dir, marts)
    return rankings.procedure_providers(ws.provider_procedure, ws.directory, code, limit, offset, sort_by)


def map_points(spark: SparkSession, data_dir: str, state: str | None = None, limit: int = 5000,
               excluded_only: bool = False, marts: str | None = None) -> DataFrame:
    """Located providers with the largest all-time paid, optionally by state or listed only."""
    ws = _ws(spark, data_dir, marts)
    return rankings.map_points(ws.directory, ws.exclusions, state, limit, excluded_only)


def map_points_in_period(spark: SparkSession, data_dir: str, month_from: str | None = None,
                         month_to: str | None = None, state: str | None = None, limit: int = 5000,
                         excluded_only: bool = False, marts: str | None = None) -> DataFrame:
    """Located providers ranked by what they were paid within an inclusive month range."""
    ws = _ws(spark, data_dir, marts)
    return rankings.map_points_in_period(ws.provider_monthly, ws.directory, ws.exclusions, month_from, month_to,
                                         state, limit, excluded_only)


def map_points_for_procedure(spark: SparkSession, data_dir: str, code: str | None = None,
                             state: str | None = None, limit: int = 2000, marts: str | None = None) -> DataFrame:
    """Located providers of one code, ranked by and showing that code's totals.

    Without a code, the code billed by the most providers is mapped."""
    ws = _ws(spark, data_dir, marts).condensed()
    code = code if code is not None else ws.busiest_code()
    return rankings.map_points_for_procedure(ws.provider_procedure, ws.directory, code, state, limit)


def providers_in_view(spark: SparkSession, data_dir: str, south: float = views.VIEW[0], west: float = views.VIEW[1],
                      north: float = views.VIEW[2], east: float = views.VIEW[3], out: str | None = None) -> DataFrame:
    """All located providers in a map rectangle, read from a table laid out by place.

    ``out`` is the table's folder: it is written on first use and serves all later views."""
    return mart_plans.providers_in_view(spark, data_dir, out or scratch_path(spark, "by-place"), south, west, north, east)


# -- benchmarks ----------------------------------------------------------------------

def procedure_benchmarks(spark: SparkSession, data_dir: str, codes: str | None = None, state: str | None = None,
                         marts: str | None = None) -> DataFrame:
    """National and state paid-per-claim rates for requested codes, in request order."""
    ws = _ws(spark, data_dir, marts)
    return bench_ops.procedure_benchmarks(spark, ws.provider_procedure, ws.directory, codes, state)


def avg_reimbursement(spark: SparkSession, data_dir: str, code: str | None = None, state: str | None = None,
                      limit: int = 50, marts: str | None = None) -> DataFrame:
    """A code's providers with the highest paid per claim, beside the national and state rates.

    Without a code, the code billed by the most providers is answered."""
    ws = _ws(spark, data_dir, marts).condensed()
    code = code if code is not None else ws.busiest_code()
    return bench_ops.avg_reimbursement(ws.provider_procedure, ws.directory, code, state, limit)


def provider_vs_benchmarks(spark: SparkSession, data_dir: str, npi: str | None = None, limit: int = 150,
                           sort_by: str = "total_paid", marts: str | None = None) -> DataFrame:
    """Each provider's codes with its own rate, the national rate and its state's rate."""
    ws = _ws(spark, data_dir, marts).condensed()
    return bench_ops.provider_vs_benchmarks(ws.provider_procedure, ws.directory, ws.code_labels, npi, limit,
                                            sort_by)


def procedure_vs_benchmarks(spark: SparkSession, data_dir: str, code: str | None = None, state: str | None = None,
                            limit: int = 150, sort_by: str = "total_paid", marts: str | None = None) -> DataFrame:
    """Each code's providers with their own rate beside national and chosen-state rates."""
    ws = _ws(spark, data_dir, marts).condensed()
    return bench_ops.procedure_vs_benchmarks(ws.provider_procedure, ws.directory, code, state, limit, sort_by)


def provider_peer_percentile(spark: SparkSession, data_dir: str, min_claims: int = 1,
                             marts: str | None = None) -> DataFrame:
    """Each provider's paid-per-claim percentile among same-state, same-code peers."""
    ws = _ws(spark, data_dir, marts).condensed()
    return bench_ops.provider_peer_percentile(ws.provider_procedure, ws.directory, min_claims)


def state_code_benchmarks(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Paid-per-claim rate of every (state, code) pair beside the code's national rate."""
    ws = _ws(spark, data_dir, marts).condensed()
    return bench_ops.state_code_benchmarks(ws.provider_procedure, ws.directory)


# -- risk -----------------------------------------------------------------------------

def billing_outliers(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per provider: codes billed at ten times or more the rate of same-state peers."""
    ws = _ws(spark, data_dir, marts).condensed()
    return risk_ops.billing_outliers(ws.provider_procedure, ws.provider_states)


def yoy_growth(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per provider: largest growth between adjacent years and the years that tripled."""
    return risk_ops.yoy_growth(_ws(spark, data_dir, marts).yearly_paid)


def rare_procedure_mix(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per provider: codes billed and those few providers in its state bill."""
    ws = _ws(spark, data_dir, marts).condensed()
    return risk_ops.rare_procedure_mix(ws.provider_procedure, ws.provider_states)


def _risk_signals(ws: Workspace) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (risk_ops.billing_outliers(ws.provider_procedure, ws.provider_states),
            risk_ops.yoy_growth(ws.yearly_paid),
            risk_ops.rare_procedure_mix(ws.provider_procedure, ws.provider_states))


def risk_scores(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Providers flagged by at least two risk signals, with their scores."""
    return risk_ops.risk_scores(*_risk_signals(_ws(spark, data_dir, marts).condensed(yearly=True)))


def risk_ranking(spark: SparkSession, data_dir: str, limit: int = 10, marts: str | None = None) -> DataFrame:
    """The highest-scoring flagged providers with name, place and totals.

    The scores are written once, then counted and ranked.
    """
    ws = _ws(spark, data_dir, marts).condensed(yearly=True)
    scores = stored(risk_ops.risk_scores(*_risk_signals(ws)), "risk-scores")
    return risk_ops.risk_ranking(scores, ws.directory, limit)


def risk_signal_sensitivity(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Flagged-provider counts over a grid of thresholds and weights."""
    ws = _ws(spark, data_dir, marts).condensed(yearly=True)
    return risk_ops.risk_signal_sensitivity(ws.provider_procedure, ws.provider_states, ws.yearly_paid)


# -- time series -------------------------------------------------------------------------

def national_timeseries(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """National monthly series in month order."""
    return ts_ops.national_timeseries(_ws(spark, data_dir, marts).national_monthly)


def state_timeseries(spark: SparkSession, data_dir: str, state: str | None = None,
                     marts: str | None = None) -> DataFrame:
    """Monthly series of one practice state, or of all states."""
    return ts_ops.state_timeseries(_ws(spark, data_dir, marts).state_monthly, state)


def provider_timeseries(spark: SparkSession, data_dir: str, npi: str | None = None,
                        marts: str | None = None) -> DataFrame:
    """Monthly totals of one provider, or of every provider, in month order."""
    return ts_ops.provider_timeseries(_ws(spark, data_dir, marts).provider_monthly, npi)


def procedure_timeseries(spark: SparkSession, data_dir: str, code: str | None = None,
                         marts: str | None = None) -> DataFrame:
    """Monthly totals of one code, or of every code, in month order."""
    return ts_ops.procedure_timeseries(_ws(spark, data_dir, marts).procedure_monthly, code)


def provider_procedure_timeseries(spark: SparkSession, data_dir: str, npi: str | None = None, limit: int = 4,
                                  marts: str | None = None) -> DataFrame:
    """Monthly paid of each provider's top codes, one row per provider, month, code."""
    ws = _ws(spark, data_dir, marts)
    return ts_ops.provider_procedure_timeseries(ws.provider_procedure, ws.provider_procedure_monthly,
                                                ws.code_labels, npi, limit)


def provider_procedure_series_wide(spark: SparkSession, data_dir: str, npi: str | None = None,
                                   marts: str | None = None) -> DataFrame:
    """Chart table: per provider and month, the paid of its four largest codes side by side."""
    return ts_ops.provider_procedure_series_wide(provider_procedure_timeseries(spark, data_dir, npi, 4, marts))


def spending_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and year: change in paid by providers entering and leaving, claim volume and price."""
    return ts_ops.spending_growth_drivers(_ws(spark, data_dir).condensed(yearly=True).provider_procedure_yearly)


def yearly_provider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and calendar year: totals and change against the year before."""
    return ts_ops.yearly_provider_totals(_ws(spark, data_dir).lines)


def code_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code and month: providers billing the code for the first time, and the running total."""
    return ts_ops.code_adoption(_ws(spark, data_dir).lines)


def provider_cohorts(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per first billing month: cohort size and members still billing in later years."""
    return ts_ops.provider_cohorts(_ws(spark, data_dir, marts).provider_monthly)


def unique_providers_in_period(spark: SparkSession, data_dir: str, month_from: str | None = periods.MONTH_FROM,
                               month_to: str | None = periods.MONTH_TO, out: str | None = None) -> DataFrame:
    """Per code and state: the different providers with a line in a range of months.

    ``out`` is the folder of a small table that answers every range; it is written on first use."""
    return mart_plans.unique_providers_in_period(spark, data_dir, out or scratch_path(spark, "returns"), month_from, month_to)


def billing_level_shifts(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per provider: the levels of its monthly paid and the months in which it moved."""
    return levels.billing_level_shifts(_ws(spark, data_dir, marts).provider_monthly)


# -- search --------------------------------------------------------------------------------

# Example search terms used when a job is run without one: a common word of
# organisation names, and a common fragment of code descriptions.
DEFAULT_PROVIDER_QUERY = "health"
DEFAULT_PROCEDURE_QUERY = "ra"

SEARCH_ALL_SCHEMA = "position int, kind string, id string, label string, total_paid decimal(18,2)"


def search_providers(spark: SparkSession, data_dir: str, q: str = DEFAULT_PROVIDER_QUERY, limit: int = 20,
                     offset: int = 0, marts: str | None = None) -> DataFrame:
    """Directory providers matching a search, largest paid first."""
    return search_ops.search_providers(_ws(spark, data_dir, marts).directory, q, limit, offset)


def search_procedures(spark: SparkSession, data_dir: str, q: str = DEFAULT_PROCEDURE_QUERY, limit: int = 20,
                      marts: str | None = None) -> DataFrame:
    """Billed codes whose code or short description contains the query."""
    return search_ops.search_procedures(_ws(spark, data_dir, marts).catalog, q, limit)


def search_all(spark: SparkSession, data_dir: str, q: str = DEFAULT_PROVIDER_QUERY,
               marts: str | None = None) -> DataFrame:
    """Up to five procedures, then up to ten providers, for a search box."""
    ws = _ws(spark, data_dir, marts)
    return _or_empty(search_ops.search_all(ws.catalog, ws.directory, q), spark, SEARCH_ALL_SCHEMA)


# -- quality ---------------------------------------------------------------------------------

def spending_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: counts of repeated, shared-key, blank-servicing, negative and zero-claim lines."""
    return quality.spending_quality_report(quality.spending_as_given(_ws(spark, data_dir).raw("provider_spending")))


def registry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with identifier, name, state or ZIP problems."""
    ws = _ws(spark, data_dir)
    return quality.registry_quality_report(ws.registry, ws.centroids)


def exclusion_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exclusion entries counted by why they cannot be used or may mislead."""
    ws = _ws(spark, data_dir)
    return quality.exclusion_list_quality(ws.raw("exclusion_list"), ws.exclusion_types)


def rollup_reconciliation(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Measure totals of the lines and of every rollup, and whether they agree.

    The lines are read twice: once for the rollups, and their measures once more,
    so that what the rollups are held against does not come from one of them.
    """
    ws = _ws(spark, data_dir, marts).condensed_monthly()
    return quality.rollup_reconciliation({
        "lines": ws.lines, "national_monthly": ws.national_monthly, "provider_summary": ws.provider_summary,
        "provider_monthly": ws.provider_monthly, "provider_procedure": ws.provider_procedure,
        "state_monthly": ws.state_monthly, "procedure_summary": ws.procedure_summary,
        "procedure_monthly": ws.procedure_monthly, "provider_procedure_monthly": ws.provider_procedure_monthly,
    })


# -- analytics -------------------------------------------------------------------------------

def procedure_concentration(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per code: provider count, total, top provider share and HHI of payments."""
    return analytics.procedure_concentration(_ws(spark, data_dir, marts).provider_procedure)


def procedure_rate_dispersion(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per code: exact quartiles of providers' paid-per-claim rates."""
    return analytics.procedure_rate_dispersion(_ws(spark, data_dir, marts).provider_procedure)


def approx_procedure_rate_quantiles(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per code: quartiles of providers' rates from a bounded sketch."""
    return analytics.approx_procedure_rate_quantiles(_ws(spark, data_dir, marts).provider_procedure)


def approx_national_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """National monthly rollup with sketched distinct provider counts."""
    return analytics.approx_national_monthly(_ws(spark, data_dir).lines).select(
        "month", "approx_providers", "total_beneficiaries", "total_claims", "total_paid")


def approx_top_codes_by_state(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per state: the codes billed on the most lines, up to k."""
    ws = _ws(spark, data_dir)
    return analytics.top_codes_by_state(ws.lines, ws.registry, k)


def servicing_provider_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing and servicing pair: lines, months, codes, claims and paid."""
    return analytics.servicing_provider_links(_ws(spark, data_dir).lines)


def servicing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing provider: paid rendered by others and its largest servicing provider's share."""
    return analytics.servicing_share(_ws(spark, data_dir).lines)


def provider_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of providers linked by billing for one another."""
    return network.provider_network_components(_ws(spark, data_dir).lines)


def dense_billing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: its billing partners and how deep in a tightly knit group it is."""
    return dense_groups.dense_billing_groups(_ws(spark, data_dir).lines)


def unusual_code_sets(spark: SparkSession, data_dir: str, min_share: float = code_sets.MIN_SHARE,
                      min_lift: float = code_sets.MIN_LIFT, out: str | None = None) -> DataFrame:
    """Codes that providers bill together far more often than chance; ``out`` gets the sets and who bills them."""
    return mart_plans.unusual_code_sets(spark, data_dir, out or scratch_path(spark, "code-sets"), min_share, min_lift)


def state_scorecard(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per practice state: providers, paid, rate, located, listed and flagged providers."""
    ws = _ws(spark, data_dir, marts).condensed(yearly=True)
    return analytics.state_scorecard(ws.directory, ws.exclusions, risk_ops.risk_scores(*_risk_signals(ws)))


def procedure_access(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Per code and year: how much of the country lies near a provider billing it."""
    ws = _ws(spark, data_dir).condensed(yearly=True)
    return maps.procedure_access(ws.provider_procedure_yearly, ws.directory, ws.centroids, radius_km)


def exclusion_name_matches(spark: SparkSession, data_dir: str, max_distance: int = 2,
                           marts: str | None = None) -> DataFrame:
    """Exclusion entries without an NPI and the paid providers of their state with a similar name."""
    ws = _ws(spark, data_dir, marts).condensed()
    return name_matches.exclusion_name_matches(ws.raw("exclusion_list"), ws.directory, max_distance)


def similar_providers(spark: SparkSession, data_dir: str, k: int = similar.PEERS, min_similarity: float = similar.MIN_SIMILARITY,
                      marts: str | None = None) -> DataFrame:
    """Per provider: the others with the most similar mix of procedure codes."""
    return similar.similar_providers(_ws(spark, data_dir, marts).provider_procedure, k, min_similarity)


def provider_mix_clusters(spark: SparkSession, data_dir: str, k: int = 8, marts: str | None = None) -> DataFrame:
    """Billing providers clustered by their share of paid across procedure codes."""
    shares = stored(models.code_shares(_ws(spark, data_dir, marts).provider_procedure), "code-shares")
    assigned, _ = models.provider_mix_clusters(shares, k)
    return assigned


def provider_spend_forecast(spark: SparkSession, data_dir: str, horizon: int = 12,
                            marts: str | None = None) -> DataFrame:
    """Each provider's monthly paid forecast for the next months."""
    return models.provider_spend_forecast(_ws(spark, data_dir, marts).provider_monthly, horizon)


def _exclusion_features(spark: SparkSession, data_dir: str, marts: str | None) -> DataFrame:
    """Labelled billing features, written once: fitting and scoring read them many times."""
    ws = _ws(spark, data_dir, marts)
    months = ws.provider_monthly
    ws = ws.condensed(yearly=True)
    features = models.exclusion_features(ws.directory, months, *_risk_signals(ws))
    return stored(models.labelled_features(features, ws.exclusions), "exclusion-features")


def exclusion_risk_model(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Per directory provider: how much its billing resembles that of listed providers, from 0 to 1.

    The score ranks providers and is not a probability; ``exclusion_model_report``
    says whether the ranking has any skill on these tables.
    """
    return models.exclusion_risk_model(_exclusion_features(spark, data_dir, marts))


# -- builds ----------------------------------------------------------------------------------
# Each build writes under ``out``; without one, a new folder under the
# session's shared checkpoint folder is used.

def build_marts(spark: SparkSession, data_dir: str, out: str | None = None, with_exclusions: bool = True,
                formats: str | dict[str, str] = "parquet") -> DataFrame:
    """Write every mart in one run; returns (table_name, row_count).

    ``formats=readers.PUBLISHED_FORMATS`` reads the text files as published.
    """
    return mart_plans.build_marts(spark, data_dir, out or scratch_path(spark, "marts"), with_exclusions, formats)


def build_map_tiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write all located providers summed up in map cells per zoom level; returns the cells."""
    return mart_plans.build_map_tiles(spark, data_dir, out or scratch_path(spark, "map-tiles"))


def build_rollups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the eight rollups from one aggregation of the lines; returns row counts."""
    return mart_plans.build_rollups(spark, data_dir, out or scratch_path(spark, "rollups"))


def build_provider_directory(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write ZIP centroids and the directory; returns counts and located share."""
    return mart_plans.build_provider_directory(spark, data_dir, out or scratch_path(spark, "directory"))


def build_code_catalog(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the code catalog; returns its row count."""
    return mart_plans.build_code_catalog(spark, data_dir, out or scratch_path(spark, "catalog"))


def load_exclusion_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the cleaned list and its matches; returns entry counts and matched paid."""
    return mart_plans.load_exclusion_list(spark, data_dir, out or scratch_path(spark, "exclusions"))


def export_map_points(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write located providers as Arrow IPC files; returns the exported rows."""
    return mart_plans.export_map_points(spark, data_dir, out or scratch_path(spark, "map-export"))


def validate_spending_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store good and bad lines in one pass; returns bad lines with their reason."""
    return mart_plans.validate_spending_file(spark, data_dir, out or scratch_path(spark, "validated"))


# -- streaming -------------------------------------------------------------------------------
# The payment-line table is consumed as a stream until no input is left
# (available-now trigger); state, outputs and the stream checkpoint live
# under ``out`` (default: a new folder under the shared checkpoint folder).

def _stream_paths(spark: SparkSession, data_dir: str, out: str | None, name: str) -> tuple[str, str, str]:
    root = out or scratch_path(spark, name)
    return readers.table_path(data_dir, "provider_spending"), root, f"{root}/_stream_checkpoint"


def stream_national_monthly(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep the national monthly series current from streamed lines."""
    source, root, ckpt = _stream_paths(spark, data_dir, out, "stream-national")
    return streaming.stream_national_monthly(spark, source, root, ckpt)


def stream_provider_summary(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Keep per-provider totals current from streamed lines."""
    source, root, ckpt = _stream_paths(spark, data_dir, out, "stream-summary")
    return streaming.stream_provider_summary(spark, source, root, ckpt)


def stream_spending_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate streamed lines; returns the quarantined ones."""
    source, root, ckpt = _stream_paths(spark, data_dir, out, "stream-quarantine")
    return streaming.stream_spending_quarantine(spark, source, root, ckpt)


def stream_exclusion_screen(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hold streamed lines billed or served by a provider barred in that month; returns the held ones."""
    source, root, ckpt = _stream_paths(spark, data_dir, out, "stream-screen")
    return screening.stream_exclusion_screen(spark, source, _ws(spark, data_dir).exclusions, root, ckpt)


def growth_alerts_stream(spark: SparkSession, data_dir: str, min_growth: float = alerts.MIN_GROWTH, out: str | None = None) -> DataFrame:
    """Raise and withdraw alerts on yearly growth from streamed lines; returns those that stand."""
    source, root, ckpt = _stream_paths(spark, data_dir, out, "stream-alerts")
    return alerts.growth_alerts_stream(spark, source, root, ckpt, min_growth)


# -- model checks ----------------------------------------------------------------------------

def forecast_backtest(spark: SparkSession, data_dir: str, cutoff_month: str | None = None, horizon: int = 12,
                      marts: str | None = None) -> DataFrame:
    """Held-out error of the spend forecast; by default the last twelve months are held out."""
    pm = _ws(spark, data_dir, marts).provider_monthly
    cutoff = cutoff_month or pm.select(month_text(F.max(month_key("month")) - 100)).scalar()
    return models.forecast_backtest(pm, cutoff, horizon)


def exclusion_model_report(spark: SparkSession, data_dir: str, marts: str | None = None) -> DataFrame:
    """Class counts, hold-out area under the ROC curve and skill of the exclusion-risk model."""
    return models.exclusion_model_report(models.exclusion_risk_model(_exclusion_features(spark, data_dir, marts)))
