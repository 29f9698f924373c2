"""Provider queries without a plain SQL statement, against brute force and planted cases. All rows are made up."""

from __future__ import annotations

import math
import os
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens import jobs, session
from claimlens.functions.columns import sum_money
from claimlens.operators import code_sets, levels, periods, reappearing, views
from claimlens.plans import marts, risk_refresh
from claimlens.sources import readers, sinks
from claimlens.streaming import alerts
from tests import builders


# -- reappearing providers ---------------------------------------------------------

def test_planted_returns_are_found_with_their_evidence(spark):
    registry = builders.registry(spark, [
        {"npi": 1, "last_name": "Böhm", "first_name": "Ann", "practice_address_1": "9 OLD RD", "practice_zip": "123456789"},
        {"npi": 2, "org_name": "ACME  Care, Inc.", "practice_address_1": "5 Elm St.", "practice_zip": "00601", "practice_phone": "555-0100"},
        {"npi": 3, "org_name": "Other", "practice_address_1": "5 ELM ST", "practice_zip": "00602", "practice_phone": "5550100"},
        {"npi": 8, "org_name": "Listed", "practice_address_1": "1 NORTH", "practice_phone": "(555) 0100"},
        {"npi": 9, "last_name": "BÖHM", "first_name": "Bob", "practice_address_1": "7 SOUTH", "practice_zip": None}])
    entries = builders.exclusions_raw(spark, [
        {"npi": " 8 ", "busname": "Acme Care Inc", "address": "5 ELM ST", "zip": "00601", "lastname": " ", "firstname": " "},
        {"npi": " 8 ", "busname": "Acme Care Inc", "address": "5 ELM ST", "zip": "00601", "lastname": " ", "firstname": " "},
        {"npi": "9", "lastname": "bohm", "firstname": "ann"}, {"npi": "9", "lastname": "BÖHM", "firstname": "ann"},
        {"npi": "0000000000", "lastname": "BÖHM", "firstname": "ann"}])
    paid = spark.createDataFrame([(str(i), builders.money(i)) for i in (1, 2, 3, 8)], "npi string, total_paid decimal(18,2)")
    rows = reappearing.reappearing_providers(paid, registry, entries).collect()
    assert {tuple(r)[:5] for r in rows} == {("1", "9", True, False, False), ("2", "8", True, True, True), ("3", "8", False, False, True)}
    assert len(rows) == 3


def test_returns_in_the_tables_with_planted_copies(spark, sf0001):
    """Registry rows of listed providers under new numbers are all found again."""
    raw = readers.read_raw(spark, sf0001, "provider_registry")
    entries = readers.read_raw(spark, sf0001, "exclusion_list")
    listed = readers.clean_exclusions(entries).select("npi").distinct()
    of_listed = readers.clean_registry(raw).join(listed, "npi", "left_semi")
    again = of_listed.withColumn("npi", F.concat(F.lit("9"), "npi"))
    paid = again.select("npi", F.lit(1).cast("decimal(18,2)").alias("total_paid"))
    found = reappearing.reappearing_providers(paid, readers.clean_registry(raw).unionByName(again), entries)
    pairs = found.filter(F.col("npi") == F.concat(F.lit("9"), "listed_npi"))
    assert pairs.count() == again.count() > 0 and pairs.filter("not (same_name and same_address)").count() == 0


# -- providers of a period ------------------------------------------------------------

@pytest.mark.parametrize("month_from, month_to", [("", ""), ("2019-02", "2019-02"), ("2018-07", "2021-03"), ("2023-01", None), (None, "2018-03"), ("2030-01", "")])
def test_any_range_equals_an_exact_count(spark, sf0001, scratch, month_from, month_to):
    lines, registry = jobs.read_spending(spark, sf0001), jobs.read_registry(spark, sf0001)
    inside = F.lit(True) if not month_from else F.col("month") >= month_from
    inside = inside if not month_to else inside & (F.col("month") <= month_to)
    expected = (lines.filter(inside).join(registry.select("npi", F.col("practice_state").alias("state")), "npi", "left")
                .groupBy("hcpcs_code", "state").agg(F.count_distinct("npi").alias("n")).collect())
    returns = periods.billing_returns(lines, registry)
    assert sorted(map(str, map(tuple, periods.unique_providers(returns, month_from, month_to).collect()))) == sorted(map(str, map(tuple, expected)))


def test_later_ranges_do_not_read_the_lines(spark, sf0001, scratch):
    first = jobs.unique_providers_in_period(spark, sf0001, out=scratch)
    later = jobs.unique_providers_in_period(spark, "/nowhere", "2018-01", "2018-12", out=scratch)
    assert first.count() and later.count() and all("provider_spending" not in f for f in later.inputFiles())


# -- dense groups -----------------------------------------------------------------------

def peeled(links):
    """Depth of each node by taking away, again and again, the node with the fewest partners."""
    partners = {}
    for a, b in links:
        partners.setdefault(a, set()).add(b)
        partners.setdefault(b, set()).add(a)
    depths, depth = {}, 0
    while partners:
        node = min(partners, key=lambda n: len(partners[n]))
        depth = max(depth, len(partners[node]))
        depths[node] = depth
        for other in partners.pop(node):
            partners[other].discard(node)
    return depths


# -- code sets ------------------------------------------------------------------------------

def test_sets_equal_counting_all_of_them(spark, scratch):
    rng = np.random.default_rng(8)
    bills = {str(i): {c for c, share in zip("ABCDEFG", (0.6, 0.3, 0.2, 0.1, 0.1, 0.05, 0.01)) if rng.random() < share} for i in range(300)}
    for i in range(20):
        bills[str(i)] |= {"D", "E", "F"}
    bills = {npi: codes or {"A"} for npi, codes in bills.items()}
    billed = spark.createDataFrame([(npi, code) for npi, codes in bills.items() for code in codes], "npi string, hcpcs_code string")
    baskets, shares, total = code_sets.stored_baskets(billed)
    sets = code_sets.unusual_code_sets(baskets, shares, total)
    single = {c: sum(c in codes for codes in bills.values()) / 300 for c in "ABCDEFG"}
    expected = {}
    for size in range(2, 8):
        for group in combinations("ABCDEFG", size):
            holders = {npi for npi, codes in bills.items() if codes >= set(group)}
            share = len(holders) / 300
            if share >= 0.02 and share / math.prod(single[c] for c in group) >= 2:
                expected[",".join(group)] = holders
    assert {r["codes"]: r["providers"] for r in sets.collect()} == {name: len(holders) for name, holders in expected.items()}
    assert expected
    rows = code_sets.providers_of_sets(sets, baskets, shares).collect()
    assert sorted((r["codes"], r["npi"]) for r in rows) == sorted((name, npi) for name, holders in expected.items() for npi in holders)


# -- levels -----------------------------------------------------------------------------------

def plain_cost(series, cuts, penalty):
    edges = [0, *cuts, len(series)]
    return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * len(cuts)


def test_levels_have_the_least_cost():
    rng = np.random.default_rng(9)
    series = np.round(rng.normal(0, 10, (30, 12)) + np.repeat(rng.integers(0, 4, (30, 3)) * 40, 4, axis=1), 2)
    for own, starts in zip(series, levels.level_starts(series)):
        penalty = 3 * math.log(12) * (np.diff(own) ** 2).mean() / 2
        possible = [cuts for n in range(4) for cuts in combinations(range(3, 10), n) if all(b - a >= 3 for a, b in zip(cuts, cuts[1:]))]
        assert plain_cost(own, starts[1:], penalty) == pytest.approx(min(plain_cost(own, cuts, penalty) for cuts in possible))
    assert levels.level_starts(series * 2) == levels.level_starts(series)
    assert levels.level_starts(np.full((2, 84), 1234.56)) == [[0], [0]]


def test_planted_shifts_are_found_in_their_month(spark):
    months = [f"{year}-{month:02d}" for year in (2020, 2021) for month in range(1, 13)]
    rows = [("up", "C", m, 1, 100 + i % 2 if i < 9 else 900 + i % 2) for i, m in enumerate(months)]
    rows += [("flat", "C", m, 1, 50) for m in months] + [("gap", "C", m, 1, 50) for m in months[:6] + months[12:14]] + [("short", "C", months[3], 1, 5)]
    monthly = builders.lines(spark, rows).groupBy("npi", "month").agg(sum_money("total_paid").alias("total_paid"))
    found = {(r["npi"], r["level"]): r for r in levels.billing_level_shifts(monthly).collect()}
    assert (found["up", 2]["first_month"], found["up", 2]["months"], round(found["up", 2]["change"])) == ("2020-10", 15, 800)
    assert found["up", 1]["change"] is None and ("up", 3) not in found and ("flat", 2) not in found and found["short", 1]["months"] == 1
    assert sum(r["months"] for r in found.values() if r["npi"] == "gap") == 14


# -- map views -----------------------------------------------------------------------------------

def test_views_equal_a_plain_filter_and_read_few_folders(spark, scratch):
    rng = np.random.default_rng(10)
    places = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 3000), rng.uniform(-180, 180, 3000))] + [(90.0, 180.0), (-90.0, -180.0), (10.0, 20.0)] * 2
    directory = spark.createDataFrame([(str(i), "n", "s", "c", a, b, builders.money(1), 1, 1) for i, (a, b) in enumerate(places)] +
                                      [("none", "n", "s", "c", None, None, builders.money(1), 1, 1)], marts.MAP_EXPORT_SCHEMA)
    build = marts.Build(spark, scratch)
    marts.write_providers_by_place(build, directory)
    build.commit()
    for south, west, north, east in ((35, -100, 42, -85), (-90, -180, 90, 180), (10, 20, 10, 20), (-20, 170, 30, -160), (50, 0, 40, 10)):
        rows = jobs.providers_in_view(spark, "/nowhere", south, west, north, east, out=scratch)
        inside = {str(i) for i, (lat, lng) in enumerate(places) if south <= lat <= north and
                  (west <= lng <= east if west <= east else lng >= west or lng <= east)}
        assert sorted(r["npi"] for r in rows.collect()) == sorted(inside)
    ranges = views.covering_ranges(35, -100, 42, -85)
    share = sum(b - a + 1 for a, b in ranges) / 2 ** (2 * views.BITS)
    assert share < 0.02
    plan = jobs.providers_in_view(spark, "/nowhere", out=scratch)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "folder" in plan.split("PartitionFilters: [")[1].split("]")[0]


# -- alerts ------------------------------------------------------------------------------------------

def test_alerts_are_raised_and_withdrawn_once_across_restarts(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    deliveries = [[("a", "2019-05", 20_000), ("a", "2020-01", 40_000), ("b", "2020-02", 90_000)],
                  [("a", "2020-03", 30_000)],  # a: 70,000 after 20,000
                  [("b", "2019-12", 15_000), ("a", "2020-03", 1_000)],  # late: b has a year before
                  [("a", "2019-01", 50_000)]]  # late: a no longer grew so much
    for number, rows in enumerate(deliveries):
        lines = [(npi, None, "C", month, 1, 1, paid) for npi, month, paid in rows]
        builders.spending_raw(spark, lines).coalesce(1).write.mode("append").parquet(source)
        standing = alerts.growth_alerts_stream(spark, source, out, checkpoint)  # each call restarts the stream
        names = {r["npi"]: float(r["total_paid"]) for r in standing.collect()}
        assert names == [{}, {"a": 70_000}, {"a": 71_000, "b": 90_000}, {"b": 90_000}][number]
    log = sorted((r["batch"], r["event"], r["npi"]) for r in alerts.alert_log(spark, out).collect())
    assert [entry[1:] for entry in log] == [("raised", "a"), ("raised", "b"), ("withdrawn", "a")]
    # A batch that runs again writes the same entries.
    batch = spark.createDataFrame([("b", 2020, builders.money(15_000), builders.money(90_000))],
                                  "npi string, year int, prior_paid decimal(18,2), total_paid decimal(18,2)")
    alerts.alert_handler(out, 3.0)(batch, log[1][0])
    assert len(alerts.alert_log(spark, out).collect()) == 3


# -- similar providers -------------------------------------------------------------------------------


def test_provider_links_count_months_and_codes_without_repeating_the_lines(spark, sf0001):
    assert "Expand" not in jobs.servicing_provider_links(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


# -- refreshed scores --------------------------------------------------------------------------------

def test_refreshed_scores_equal_a_clean_run(spark, sf0001, scratch):
    lines, registry = jobs.read_spending(spark, sf0001), jobs.read_registry(spark, sf0001)
    late = F.col("month") >= "2022-01"
    wrong = lines.filter(late).withColumn("total_paid", (F.col("total_paid") * 7).cast("decimal(18,2)"))
    risk_refresh.refresh_risk_scores(spark, registry, scratch, lines.filter(~late).unionByName(wrong))
    changes = risk_refresh.refresh_risk_scores(spark, registry, scratch, lines.filter(late)).collect()
    expected, found = jobs.risk_scores(spark, sf0001), risk_refresh.stored_scores(spark, scratch)
    assert expected.exceptAll(found).count() == found.exceptAll(expected).count() == 0
    assert {r["npi"]: r["new_score"] for r in changes if r["new_score"] is not None} == {r["npi"]: r["composite_score"] for r in expected.collect()}
    again = risk_refresh.refresh_risk_scores(spark, registry, scratch, lines.filter(late))
    assert again.filter("change != 'same'").count() == 0


def test_a_delivery_stores_only_the_totals_that_it_changes(spark, scratch):
    schema = "npi string, hcpcs_code string, month string, total_claims bigint, total_paid decimal(18,2)"
    lines = spark.createDataFrame([(str(npi), "A", month, 10, Decimal(npi)) for npi in range(5) for month in ("2020-01", "2020-02")], schema)
    registry = spark.createDataFrame([(str(npi), "CA") for npi in range(5)], "npi string, practice_state string")
    risk_refresh.refresh_risk_scores(spark, registry, scratch, lines)
    before = sinks.current_versions(spark, scratch)
    paid = F.when(F.col("npi") == "3", 7).otherwise(F.col("total_paid")).cast("decimal(18,2)")
    risk_refresh.refresh_risk_scores(spark, registry, scratch, lines.filter("month = '2020-02'").withColumn("total_paid", paid))
    added = set(sinks.current_versions(spark, scratch)) - set(before)
    rows = [tuple(r) for name in added for r in sinks.read_table(spark, scratch, name).collect()]
    assert rows == [("3", "A", "2020-02", 0, 0, Decimal(4))]
    totals = {r["npi"]: (r["lines"], r["total_claims"], r["total_paid"]) for r in sinks.read_table(spark, scratch, "risk_codes").collect()}
    assert totals == {str(npi): (2, 20, 10 if npi == 3 else 2 * npi) for npi in range(5)}


def test_totals_of_other_months_are_not_moved_by_a_delivery(spark, sf0001):
    totals, lines = session.stored(jobs.provider_procedure_monthly(spark, sf0001), "totals"), jobs.read_spending(spark, sf0001)
    others = marts.without_months_of(totals, lines.filter("month >= '2020-01'"))
    assert "hashpartitioning" not in others._jdf.queryExecution().executedPlan().toString()
    assert 0 < others.count() == totals.filter("month < '2020-01'").count()


def test_validated_lines_open_by_name(spark, sf0001, scratch):
    bad = jobs.validate_spending_file(spark, sf0001, out=scratch)
    clean, quarantine = (sinks.read_table(spark, scratch, name) for name in ("spending_clean", "spending_quarantine"))
    assert len(clean.columns) == 7 and quarantine.columns == [*clean.columns, "reason"] == bad.columns
    assert clean.count() + quarantine.count() == jobs.read_spending(spark, sf0001).count()
    assert {r["table_name"] for r in marts.mart_totals(spark, scratch).collect()} == {"spending_clean", "spending_quarantine"}
