"""Hand-worked cases for each threshold and each documented quirk.

All inputs are made up for the tests and small enough to check by hand.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimlens.operators import benchmarks, directory, exclusions, rankings, risk, rollups, search, timeseries
from claimlens.sources import readers
from tests import builders as b


def _dir(spark, lines, reg, cents=None):
    summary = rollups.provider_summary(lines)
    cents = cents if cents is not None else b.centroids(spark, [(601, 18.0, -66.0)])
    return directory.provider_directory(summary, reg, cents)


def test_zip_keeps_leading_zeros(spark):
    rows = b.centroids(spark, [(601, 18.0, -66.0), (12345, 40.0, -70.0)]).orderBy("zip").collect()
    assert [r["zip"] for r in rows] == ["00601", "12345"]


def test_exclusion_cleaning_keeps_only_usable_npis(spark):
    raw = b.exclusions_raw(spark, [{"npi": None}, {"npi": " "}, {"npi": "0000000000"}, {"npi": "  123  "}])
    cleaned = readers.clean_exclusions(raw).collect()
    assert [r["npi"] for r in cleaned] == ["123"]


def test_servicing_providers_fold_into_one_row(spark):
    raw = b.spending_raw(spark, [("1000000001", "2000000001", "99213", "2020-01", 1, 1, "100.00"),
                                 ("1000000001", "2000000002", "99213", "2020-01", 1, 1, "-30.00")])
    lines = readers.clean_spending(raw)
    ppm = rollups.provider_procedure_monthly(lines).collect()
    assert len(ppm) == 1 and ppm[0]["total_paid"] == Decimal("70.00")
    nat = rollups.national_monthly(lines).collect()
    assert nat[0]["unique_providers"] == 1 and nat[0]["total_paid"] == Decimal("70.00")


def test_directory_name_and_zip_fallbacks(spark):
    lines = b.lines(spark, [("1", "A", "2020-01", 1, 1), ("2", "A", "2020-01", 1, 1)])
    reg = b.registry(spark, [
        {"npi": 1, "last_name": "DOE", "first_name": None, "practice_zip": "999990000", "mailing_zip": "00601"},
        {"npi": 2, "org_name": "ACME CLINIC", "practice_zip": None, "mailing_zip": "00601"},
    ])
    rows = {r["npi"]: r for r in _dir(spark, lines, reg).collect()}
    assert rows["1"]["name"] == "DOE, "
    assert rows["1"]["zip"] == "99999" and rows["1"]["lat"] == 18.0 and rows["1"]["lng"] == -66.0
    assert rows["2"]["name"] == "ACME CLINIC" and rows["2"]["zip"] == "00601"


def test_unregistered_provider_counts_nationally_not_in_states(spark):
    lines = b.lines(spark, [("1", "A", "2020-01", 10, 100), ("9", "A", "2020-01", 10, 50)])
    reg = b.registry(spark, [{"npi": 1, "practice_state": "CA", "org_name": "ONE"}])
    assert rollups.overview(rollups.provider_summary(lines)).first()["total_providers"] == 2
    states = rollups.state_monthly(lines, reg).collect()
    assert len(states) == 1 and states[0]["total_paid"] == Decimal("100.00")
    d = _dir(spark, lines, reg)
    assert [r["npi"] for r in d.collect()] == ["1"]
    pp = rollups.provider_procedure(lines)
    named = {r["npi"]: r["name"] for r in rankings.procedure_providers(pp, d, "A").collect()}
    assert named == {"1": "ONE", "9": "9"}
    assert [r["npi"] for r in rankings.top_providers(d, None).collect()] == ["1"]


def test_null_state_is_a_group_but_never_a_peer_group(spark):
    rows = [(str(i), code, "2020-01", 10, 100) for i in range(1, 6) for code in ("A", "B", "C")]
    lines = b.lines(spark, rows)
    reg = b.registry(spark, [{"npi": i, "org_name": f"P{i}"} for i in range(1, 6)])
    states = rollups.state_monthly(lines, reg).collect()
    assert len(states) == 1 and states[0]["state"] is None and states[0]["unique_providers"] == 5
    d = _dir(spark, lines, reg)
    pp = rollups.provider_procedure(lines)
    assert risk.billing_outliers(pp, d).count() == 0
    assert risk.rare_procedure_mix(pp, d).count() == 0


def test_listed_twice_counts_twice_in_matches_once_in_flags(spark):
    lines = b.lines(spark, [("1000000001", "A", "2020-01", 5, 500)])
    reg = b.registry(spark, [{"npi": 1000000001, "org_name": "ONE", "practice_state": "CA"}])
    d = _dir(spark, lines, reg)
    ex = b.exclusions(spark, [{"npi": "1000000001", "excltype": "A1"}, {"npi": " 1000000001", "excltype": "B1"}])
    matches = exclusions.exclusion_matches(ex, d)
    assert matches.count() == 2
    totals = exclusions.exclusion_totals(ex, matches).first()
    assert totals["matched_total_paid"] == Decimal("1000.00")
    assert totals["matched_provider_total_paid"] == Decimal("500.00") and totals["matched_providers"] == 1
    top = rankings.top_providers(d, ex).collect()
    assert len(top) == 1 and top[0]["is_excluded"] is True


def test_all_zero_reinstatement_is_null_in_detail_but_kept_in_ranking(spark):
    lines = b.lines(spark, [("1000000001", "A", "2020-01", 5, 500)])
    reg = b.registry(spark, [{"npi": 1000000001, "org_name": "ONE"}])
    d = _dir(spark, lines, reg)
    ex = b.exclusions(spark, [{"npi": "1000000001", "reindate": "00000000"}])
    detail = exclusions.provider_detail(d, reg, ex).first()
    assert detail["is_excluded"] and detail["reinstatement_date"] is None
    ranked = exclusions.excluded_providers(exclusions.exclusion_matches(ex, d)).first()
    assert ranked["reinstatement_date"] == "00000000" and ranked["total"] == 1


def test_without_a_list_flags_are_false_and_nothing_is_filtered(spark):
    lines = b.lines(spark, [("1", "A", "2020-01", 5, 500), ("2", "A", "2020-01", 5, 50)])
    reg = b.registry(spark, [{"npi": 1, "org_name": "ONE"}, {"npi": 2, "org_name": "TWO"}])
    d = _dir(spark, lines, reg)
    top = rankings.top_providers(d, None, excluded_only=True).collect()
    assert len(top) == 2 and not any(r["is_excluded"] for r in top)
    assert exclusions.excluded_providers(None) is None


def test_benchmarks_count_zero_claim_rows_but_reimbursement_drops_them(spark):
    lines = b.lines(spark, [("1", "X", "2020-01", 10, 100), ("2", "X", "2020-01", 30, 900),
                            ("3", "X", "2020-01", 0, 200)])
    reg = b.registry(spark, [{"npi": i, "org_name": f"P{i}", "practice_state": "CA"} for i in (1, 2, 3)])
    d = _dir(spark, lines, reg)
    pp = rollups.provider_procedure(lines)
    bm = benchmarks.procedure_benchmarks(spark, pp, d, "X", "CA").first()
    assert bm["national_per_claim"] == pytest.approx(30.0) and bm["state_per_claim"] == pytest.approx(30.0)
    avg = benchmarks.avg_reimbursement(pp, d, "X").collect()
    assert len(avg) == 2 and avg[0]["national_avg"] == pytest.approx(25.0)
    assert [r["npi"] for r in avg] == ["2", "1"]


def test_benchmark_request_keeps_order_and_repeats(spark):
    lines = b.lines(spark, [("1", "A", "2020-01", 10, 100), ("1", "B", "2020-01", 10, 300)])
    reg = b.registry(spark, [{"npi": 1, "org_name": "ONE", "practice_state": "CA"}])
    pp = rollups.provider_procedure(lines)
    rows = benchmarks.procedure_benchmarks(spark, pp, _dir(spark, lines, reg), "B, ,A,B,ZZ").orderBy(
        "position").collect()
    assert [r["hcpcs_code"] for r in rows] == ["B", "A", "B", "ZZ"]
    assert rows[0]["national_per_claim"] == pytest.approx(30.0)
    assert rows[3]["national_per_claim"] is None and rows[3]["state_per_claim"] is None


def test_provider_search_words_and_wildcards(spark):
    lines = b.lines(spark, [("1", "A", "2020-01", 1, 1)])
    reg = b.registry(spark, [{"npi": 1, "last_name": "DOE", "first_name": "JAMIE"}])
    d = _dir(spark, lines, reg)
    assert search.search_providers(d, "jamie doe").count() == 1
    assert search.search_providers(d, "d_e").count() == 1
    assert search.search_providers(d, "jamie roe").count() == 0
    assert search.search_providers(d, "JAMIE DOE").count() == 1
    with pytest.raises(ValueError):
        search.search_providers(d, "  ")


def test_per_claim_ties_break_by_npi_and_zero_claims_sort_last(spark):
    lines = b.lines(spark, [("3", "A", "2020-01", 10, 100), ("2", "A", "2020-01", 20, 200),
                            ("1", "A", "2020-01", 0, 900)])
    reg = b.registry(spark, [{"npi": i, "org_name": f"P{i}"} for i in (1, 2, 3)])
    d = _dir(spark, lines, reg)
    rows = rankings.top_providers(d, None, sort_by="per_claim").orderBy("rank").collect()
    assert [r["npi"] for r in rows] == ["2", "3", "1"]
    assert rows[2]["per_claim"] is None


def test_paging_concatenates_to_the_whole_list(spark):
    lines = b.lines(spark, [(str(i), "A", "2020-01", 1, i) for i in range(1, 8)])
    reg = b.registry(spark, [{"npi": i, "org_name": f"P{i}"} for i in range(1, 8)])
    d = _dir(spark, lines, reg)
    whole = [r["npi"] for r in rankings.top_providers(d, None, limit=7).orderBy("rank").collect()]
    pages = []
    for off in (0, 3, 6):
        page = rankings.top_providers(d, None, limit=3, offset=off).orderBy("rank").collect()
        assert [r["rank"] for r in page] == list(range(off + 1, off + 1 + len(page)))
        pages += [r["npi"] for r in page]
    assert pages == whole


def test_period_map_sums_only_the_range(spark):
    lines = b.lines(spark, [("1", "A", m, 1, p) for m, p in
                            (("2020-01", 1), ("2020-02", 2), ("2020-03", 4), ("2020-04", 8))])
    reg = b.registry(spark, [{"npi": 1, "org_name": "ONE", "practice_zip": "00601"}])
    d = _dir(spark, lines, reg)
    pm = rollups.provider_monthly(lines)
    row = rankings.map_points_in_period(pm, d, None, "2020-02", "2020-03").first()
    assert row["total_paid"] == Decimal("6.00")


def test_top_code_series_leaves_missing_months_out(spark):
    lines = b.lines(spark, [("1", "A", "2020-01", 1, 50), ("1", "A", "2020-02", 1, 50), ("1", "B", "2020-01", 1, 60),
                            ("1", "C", "2020-03", 1, 10)])
    pp, ppm = rollups.provider_procedure(lines), rollups.provider_procedure_monthly(lines)
    labels = spark.createDataFrame([], "hcpcs_code string, description string")
    rows = timeseries.provider_procedure_timeseries(pp, ppm, labels, limit=2).collect()
    got = sorted((r["month"], r["hcpcs_code"], r["code_rank"]) for r in rows)
    assert got == [("2020-01", "A", 1), ("2020-01", "B", 2), ("2020-02", "A", 1)]


def _outlier_case(spark, outlier_claims=10, peers=10):
    rows = [(str(i), "X", "2020-01", 100, 1000) for i in range(1, peers + 1)]
    rows.append(("99", "X", "2020-01", outlier_claims, 2000))
    lines = b.lines(spark, rows)
    reg = b.registry(spark, [{"npi": int(r[0]), "org_name": f"P{r[0]}", "practice_state": "CA"} for r in rows])
    return rollups.provider_procedure(lines), _dir(spark, lines, reg)


def test_billing_outlier_ratio_against_peers(spark):
    pp, d = _outlier_case(spark)
    row = risk.billing_outliers(pp, d).filter("npi = '99'").first()
    assert row["max_ratio"] == pytest.approx((2000 / 10) / (12000 / 1010))
    assert round(row["max_ratio"], 2) == 16.83
    assert row["procs_10x"] == 1 and row["outlier_spend"] == pytest.approx(2000.0)
    assert risk.billing_outliers(pp, d).filter("npi = '1'").first()["procs_10x"] == 0


@pytest.mark.parametrize("claims, peers", [(9, 10), (10, 3)])
def test_billing_outlier_needs_claims_and_peers(spark, claims, peers):
    pp, d = _outlier_case(spark, claims, peers)
    assert risk.billing_outliers(pp, d).filter("npi = '99'").count() == 0


def test_growth_pairs_only_adjacent_years(spark):
    lines = b.lines(spark, [("1", "A", "2018-03", 1, 20000), ("1", "A", "2019-03", 1, 80000),
                            ("1", "A", "2021-03", 1, 900000)])
    row = risk.yoy_growth(rollups.yearly_paid(lines)).first()
    assert row["max_yoy"] == pytest.approx(4.0) and row["years_3x"] == 1


@pytest.mark.parametrize("prior, current", [(10000, 80000), (20000, 50000)])
def test_growth_thresholds_are_strict(spark, prior, current):
    lines = b.lines(spark, [("1", "A", "2018-03", 1, prior), ("1", "A", "2019-03", 1, current)])
    assert risk.yoy_growth(rollups.yearly_paid(lines)).count() == 0


@pytest.mark.parametrize("size, rare", [(51, 1), (50, 0)])
def test_rare_codes_need_a_large_enough_state(spark, size, rare):
    rows = [(str(i), c, "2020-01", 5, 10) for i in range(1, size + 1) for c in ("A", "B")]
    rows.append(("1", "C", "2020-01", 5, 10))
    lines = b.lines(spark, rows)
    reg = b.registry(spark, [{"npi": i, "org_name": f"P{i}", "practice_state": "TX"} for i in range(1, size + 1)])
    d = _dir(spark, lines, reg)
    row = risk.rare_procedure_mix(rollups.provider_procedure(lines), d).filter("npi = '1'").first()
    assert row["total_procs"] == 3 and row["rare_procs"] == rare


def _signals(spark, procs_10x, max_yoy, rare, total):
    o = spark.createDataFrame([("1", procs_10x, 12.0, 100.0)], "npi string, procs_10x bigint, max_ratio double, "
                              "outlier_spend double")
    g = spark.createDataFrame([("1", max_yoy, 1)] if max_yoy else [], "npi string, max_yoy double, years_3x bigint")
    m = spark.createDataFrame([("1", total, rare)] if total else [], "npi string, total_procs bigint, rare_procs bigint")
    return risk.risk_scores(o, g, m).collect()


def test_scores_combine_with_weights(spark):
    rows = _signals(spark, 1, 4.0, 1, 3)
    assert len(rows) == 1 and rows[0]["composite_score"] == 37.0
    rows = _signals(spark, 1, 5.0, 0, 0)
    assert len(rows) == 1 and rows[0]["composite_score"] == 20.0


def test_scores_need_two_signals_and_twenty_points(spark):
    assert _signals(spark, 1, 4.0, 0, 0) == []
    assert _signals(spark, 5, None, 0, 0) == []


def test_wide_series_names_every_top_code_on_all_rows(spark):
    lines = b.lines(spark, [("1", "A", "2020-01", 1, 50), ("1", "A", "2020-02", 1, 50), ("1", "B", "2020-01", 1, 60)])
    pp, ppm = rollups.provider_procedure(lines), rollups.provider_procedure_monthly(lines)
    labels = spark.createDataFrame([("A", "first code")], "hcpcs_code string, description string")
    long_rows = timeseries.provider_procedure_timeseries(pp, ppm, labels, limit=2)
    wide = [tuple(r) for r in timeseries.provider_procedure_series_wide(long_rows, limit=2).orderBy("month").collect()]
    assert wide == [("1", "2020-01", "A", "first code", Decimal("50.00"), "B", "B", Decimal("60.00")),
                    ("1", "2020-02", "A", "first code", Decimal("50.00"), "B", "B", None)]


def test_months_of_a_common_code_are_spread_over_tasks(spark):
    lines = b.lines(spark, [(str(i), "A", f"2020-0{m}", 1, 10) for i in range(40) for m in (1, 2, 3)])
    pp, ppm = rollups.provider_procedure(lines), rollups.provider_procedure_monthly(lines)
    labels = spark.createDataFrame([("A", "first code")], "hcpcs_code string, description string")
    # Partitions stay as they are dealt, as on tables too large to broadcast or coalesce.
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        long_rows = timeseries.provider_procedure_timeseries(pp, ppm, labels)
        sizes = [r["count"] for r in long_rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 120 and max(sizes) < 60


def test_growth_drivers_split_the_change_in_paid(spark):
    lines = b.lines(spark, [
        ("stays", "A", "2020-01", 10, 100), ("stays", "A", "2021-01", 15, 180),  # 5 more claims at 10, then 2 more on each of 15
        ("leaves", "A", "2020-05", 1, 30), ("enters", "A", "2021-05", 1, 7), ("enters", "B", "2023-05", 1, 7)])
    rows = timeseries.spending_growth_drivers(rollups.provider_procedure_yearly(lines)).collect()
    assert len(rows) == 1  # 2023 has no year before it
    assert rows[0].asDict() == {
        "year": 2021, "hcpcs_code": "A", "prior_paid": 130, "total_paid": 187, "entered_paid": 7, "left_paid": -30,
        "volume_effect": 50.0, "price_effect": 30.0}


def test_registry_with_its_own_column_names(spark):
    raw = b.registry_raw(spark, [{"npi": 7, "practice_zip": "00601"}]).withColumnRenamed("practice_zip", "zip5")
    row = readers.clean_registry(raw, {"practice_zip": "zip5"}).first()
    assert row["npi"] == "7" and row["practice_zip"] == "00601"
