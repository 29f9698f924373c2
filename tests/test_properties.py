"""Queries without a reference SQL statement, checked against brute force,
error bounds, exact round trips and held-out accuracy; plus invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.operators import analytics, models, network, rankings, rollups
from claimlens.workspace import Workspace
from tests import builders as b


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return Workspace(spark, sf001)


def test_approx_national_counts_within_bounds(spark, sf001, ws):
    approx = {r["month"]: r for r in jobs.approx_national_monthly(spark, sf001).collect()}
    exact = {r["month"]: r for r in ws.national_monthly.collect()}
    assert approx.keys() == exact.keys()
    for month, e in exact.items():
        a = approx[month]
        assert a["total_paid"] == e["total_paid"] and a["total_claims"] == e["total_claims"]
        if e["unique_providers"] < 100:
            assert a["approx_providers"] == e["unique_providers"]
        else:
            assert abs(a["approx_providers"] - e["unique_providers"]) <= 0.05 * e["unique_providers"]


def test_approx_quartiles_within_rank_bound(spark, ws):
    approx = analytics.approx_procedure_rate_quantiles(ws.provider_procedure).collect()
    rates = analytics.provider_rates(ws.provider_procedure).groupBy("hcpcs_code").agg(
        F.sort_array(F.collect_list("rate")).alias("r")).collect()
    by_code = {r["hcpcs_code"]: r["r"] for r in rates}
    for row in approx:
        values = by_code[row["hcpcs_code"]]
        n = len(values)
        assert row["providers"] == n
        for p, got in ((0.25, row["p25"]), (0.5, row["median"]), (0.75, row["p75"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate must be one of the rates"
            slack = max(1, math.ceil(0.01 * n))
            assert min(abs(k - target) for k in ranks) <= slack


def test_top_codes_meet_heavy_hitter_bounds(spark, sf001, ws):
    k = 20
    got = jobs.approx_top_codes_by_state(spark, sf001, k).collect()
    states = ws.registry.filter(F.col("practice_state").isNotNull()).select(
        "npi", F.col("practice_state").alias("state"))
    exact_rows = ws.lines.join(states, "npi").groupBy("state", "hcpcs_code").count().collect()
    exact = {(r["state"], r["hcpcs_code"]): r["count"] for r in exact_rows}
    totals: dict[str, int] = {}
    for (s, _), n in exact.items():
        totals[s] = totals.get(s, 0) + n
    reported = {(r["state"], r["hcpcs_code"]): r["est_lines"] for r in got}
    per_state: dict[str, int] = {}
    for (s, c), est in reported.items():
        per_state[s] = per_state.get(s, 0) + 1
        assert exact[(s, c)] <= est <= exact[(s, c)] + totals[s] / k
    assert max(per_state.values()) <= k
    for (s, c), n in exact.items():
        if n > totals[s] / k:
            assert (s, c) in reported


def _components_by_union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in edges:
        ra, rc = find(a), find(c)
        if ra != rc:
            parent[max(ra, rc)] = min(ra, rc)
    groups: dict[str, list[str]] = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        name = min(members)
        for m in members:
            out[m] = (name, len(members))
    return out


def test_network_components_match_union_find(spark):
    # Made-up links: a chain, a star, a self-billed line, blank and null servicing, a repeat.
    rows = [("A9", "B1"), ("B1", "C5"), ("C5", "D0"), ("D0", "E2"), ("E2", "F7"), ("H1", "H2"), ("H1", "H3"),
            ("H1", "H4"), ("K1", "K1"), ("L1", ""), ("M1", None), ("H2", "H1"), ("H2", "H1")]
    raw = b.spending_raw(spark, [(x, y, "99213", "2020-01", 1, 1, 1) for x, y in rows])
    from claimlens.sources import readers
    lines = readers.clean_spending(raw)
    got = {r["npi"]: (r["component"], r["component_size"])
           for r in network.provider_network_components(lines).collect()}
    nodes = {x for x, _ in rows} | {y for _, y in rows if y}
    expected = _components_by_union_find([(x, y) for x, y in rows if y], nodes)
    assert got == expected


def test_network_components_on_tables(spark, sf0001):
    w = Workspace(spark, sf0001)
    got = {r["npi"]: (r["component"], r["component_size"])
           for r in network.provider_network_components(w.lines).collect()}
    pairs = w.lines.select("npi", "servicing_npi").distinct().collect()
    nodes = {r["npi"] for r in pairs} | {r["servicing_npi"] for r in pairs if r["servicing_npi"]}
    expected = _components_by_union_find([(r["npi"], r["servicing_npi"]) for r in pairs if r["servicing_npi"]],
                                         nodes)
    assert got == expected


def test_clusters_assign_each_provider_to_its_nearest_center(spark, ws):
    shares = models.code_shares(ws.provider_procedure).cache()
    assigned, model = models.provider_mix_clusters(shares, k=5)
    centers = model.clusterCenters()
    rows = assigned.join(shares.select("npi", "features"), "npi").collect()
    assert len(rows) == ws.provider_summary.count()
    codes = ws.procedure_summary.count()
    for r in rows:
        assert r["features"].size == codes
        dist = [r["features"].squared_distance(c) for c in centers]
        assert dist[r["cluster"]] == pytest.approx(min(dist), abs=1e-9)


def test_code_shares_keep_every_code_and_sign(spark):
    pp = rollups.provider_procedure(b.lines(spark, [
        ("1", "A1", "2020-01", 1, 60), ("1", "A2", "2020-01", 1, 20), ("1", "B1", "2020-01", 1, -20), ("2", "A2", "2020-01", 1, 0)]))
    got = {r["npi"]: r for r in models.code_shares(pp).collect()}
    assert got["1"]["features"].toArray() == pytest.approx([0.6, 0.2, -0.2])
    assert (got["1"]["dominant_code"], got["1"]["dominant_share"]) == ("A1", pytest.approx(0.6))
    assert got["2"]["features"].toArray() == pytest.approx([0, 0, 0]) and got["2"]["dominant_code"] == "A2"


def test_forecast_recovers_a_linear_series(spark):
    lines = b.lines(spark, [("1", "A", f"2020-{m:02d}", 1, 100 + 10 * m) for m in range(1, 13)])
    pm = rollups.provider_monthly(lines)
    rows = models.provider_spend_forecast(pm, horizon=3).orderBy("step").collect()
    assert [r["month"] for r in rows] == ["2021-01", "2021-02", "2021-03"]
    assert [r["forecast_paid"] for r in rows] == pytest.approx([230.0, 240.0, 250.0])


def test_forecast_backtest_runs_on_held_out_months(spark, ws):
    row = models.forecast_backtest(ws.provider_monthly, "2023-12").first()
    assert row["held_out_months"] > 0 and row["forecast_mae"] >= 0 and row["baseline_mae"] >= 0


def test_exclusion_model_scores_every_directory_provider(spark, sf001, ws):
    scores = jobs.exclusion_risk_model(spark, sf001)
    assert scores.count() == ws.directory.count()
    bad = scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count()
    assert bad == 0


def test_exclusion_model_learns_a_planted_signal(spark):
    # Made-up features: listed providers have far higher rates than the rest.
    rows = [(f"{i:010d}", float(i % 7), 1.0 if i % 10 == 0 else 0.0) for i in range(400)]
    feats = spark.createDataFrame(rows, "npi string, noise double, flag double").select(
        "npi", *[F.lit(0.0).alias(c) for c in models.FEATURES if c not in ("log_per_claim", "max_ratio")],
        (F.col("flag") * 5 + F.col("noise") * 0.01).alias("log_per_claim"), F.col("noise").alias("max_ratio"))
    listed = spark.createDataFrame([(r[0],) for r in rows if r[2] == 1.0], "npi string")
    report = models.exclusion_model_report(models.exclusion_risk_model(models.labelled_features(feats, listed))).first()
    assert report["auc_holdout"] > 0.95 and report["has_skill"]


def test_exclusion_report_counts_pairs_and_admits_no_skill(spark):
    rows = [("1", True, True, 0.9), ("2", False, True, 0.9), ("3", False, True, 0.1), ("4", True, True, 0.1), ("5", True, False, 1.0)]
    report = models.exclusion_model_report(spark.createDataFrame(
        rows, "npi string, is_excluded boolean, in_holdout boolean, score double")).first()
    # Pairs: 0.9 against 0.9 and 0.1, 0.1 against 0.9 and 0.1
    assert report["auc_holdout"] == (0.5 + 1 + 0 + 0.5) / 4 and not report["has_skill"]
    assert (report["train_rows"], report["train_listed"], report["holdout_listed"]) == (1, 1, 2)


def test_exclusion_report_orders_scores_within_ranges_only(spark):
    rows = [(str(i), i % 3 == 0, True, (i * 37 % 101) / 101) for i in range(300)]
    report = models.exclusion_model_report(spark.createDataFrame(
        rows, "npi string, is_excluded boolean, in_holdout boolean, score double"))
    pairs = [(a[3], b[3]) for a in rows for b in rows if a[1] and not b[1]]
    assert abs(report.first()["auc_holdout"] - sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)) < 1e-12
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(score" not in plan


def test_sensitivity_default_point_matches_risk_scores(spark, sf001, ws):
    grid = jobs.risk_signal_sensitivity(spark, sf001)
    default = grid.filter((F.col("ratio_threshold") == 10.0) & (F.col("min_composite") == 20.0)
                          & (F.col("w_billing") == 0.4)).first()
    assert default["flagged"] == jobs.risk_scores(spark, sf001).count() == default["default_flagged"]
    assert default["still_flagged"] == default["flagged"]


def test_all_keys_form_equals_single_key_form(spark, ws):
    npi = ws.provider_summary.orderBy(F.col("unique_procedures").desc(), "npi").first()["npi"]
    every = rankings.provider_procedures(ws.provider_procedure, ws.code_labels).filter(F.col("npi") == npi)
    one = rankings.provider_procedures(ws.provider_procedure, ws.code_labels, npi)
    assert sorted(map(tuple, every.collect())) == sorted(map(tuple, one.collect()))


def test_results_survive_repartitioning(spark, ws):
    lines = ws.lines
    shuffled = lines.repartition(13, "month")
    a = sorted(map(tuple, rollups.provider_summary(lines).collect()))
    c = sorted(map(tuple, rollups.provider_summary(shuffled).collect()))
    assert a == c


def test_rollup_totals_agree(spark, sf001):
    rows = {r["table_name"]: r for r in jobs.rollup_reconciliation(spark, sf001).collect()}
    assert all(r["matches_lines"] for n, r in rows.items() if n != "state_monthly")


def test_every_job_returns_rows_at_small_scale(spark, sf0001):
    for name in ("risk_ranking", "billing_outliers", "yoy_growth", "rare_procedure_mix", "exclusion_matches",
                 "provider_procedure_timeseries", "search_providers", "top_procedures_in_state"):
        assert getattr(jobs, name)(spark, sf0001).limit(1).count() == 1, name


PLANNED_JOBS = (
    "national_monthly", "provider_summary", "provider_monthly", "provider_procedure", "state_monthly",
    "procedure_summary", "procedure_monthly", "provider_procedure_monthly", "overview", "spending_profile",
    "provider_directory", "geocode_coverage", "code_catalog", "procedure_detail", "exclusion_matches",
    "flag_excluded", "provider_detail", "decode_exclusions", "excluded_providers", "exclusion_totals",
    "paid_during_exclusion", "top_providers", "top_providers_by_state", "top_procedures", "top_procedures_in_state",
    "provider_procedures", "procedure_providers", "map_points", "map_points_in_period", "map_points_for_procedure",
    "procedure_benchmarks", "avg_reimbursement", "provider_vs_benchmarks", "procedure_vs_benchmarks",
    "state_code_benchmarks", "billing_outliers", "yoy_growth", "rare_procedure_mix", "risk_scores", "risk_ranking",
    "risk_signal_sensitivity", "national_timeseries", "state_timeseries", "provider_timeseries",
    "procedure_timeseries", "provider_procedure_timeseries", "provider_procedure_series_wide", "spending_growth_drivers", "yearly_provider_totals", "provider_cohorts",
    "search_providers", "search_procedures", "search_all", "spending_quality_report", "registry_quality_report",
    "exclusion_list_quality", "rollup_reconciliation", "procedure_concentration", "procedure_rate_dispersion",
    "approx_procedure_rate_quantiles", "approx_national_monthly", "approx_top_codes_by_state",
    "servicing_provider_links", "servicing_share", "state_scorecard", "provider_spend_forecast",
    "provider_peer_percentile", "code_adoption",
)


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plans_have_no_python_rows_or_pair_products(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for operator in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"



def test_odd_rows_keep_rollup_totals_and_bounds(spark, odd):
    rows = {r["table_name"]: r for r in jobs.rollup_reconciliation(spark, odd).collect()}
    assert all(r["matches_lines"] for n, r in rows.items() if n != "state_monthly")
    w = Workspace(spark, odd)
    exact = {r["month"]: r["unique_providers"] for r in w.national_monthly.collect()}
    for r in jobs.approx_national_monthly(spark, odd).collect():
        e = exact[r["month"]]
        assert r["approx_providers"] == e if e < 100 else abs(r["approx_providers"] - e) <= 0.05 * e


def test_odd_rows_network_matches_union_find(spark, odd):
    w = Workspace(spark, odd)
    got = {r["npi"]: (r["component"], r["component_size"])
           for r in network.provider_network_components(w.lines).collect()}
    pairs = w.lines.select("npi", "servicing_npi").distinct().collect()
    nodes = {r["npi"] for r in pairs} | {r["servicing_npi"] for r in pairs if r["servicing_npi"]}
    assert got == _components_by_union_find(
        [(r["npi"], r["servicing_npi"]) for r in pairs if r["servicing_npi"]], nodes)
