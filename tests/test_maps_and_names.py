"""Hand-worked cases of map cells, access to care, name matches and screening, and runs that replace marts."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from claimlens.operators import exclusions, maps, name_matches
from claimlens.plans import marts
from claimlens.sources import readers, sinks
from claimlens.streaming import rollups as streaming
from claimlens.workspace import Workspace
from tests import builders as b

DIRECTORY = ("npi string, name string, state string, lat double, lng double, total_beneficiaries bigint, "
             "total_claims bigint, total_paid decimal(18,2)")


def _directory(spark, rows):
    return spark.createDataFrame([(n, name, st, lat, lng, 1, 2, b.money(p)) for n, name, st, lat, lng, p in rows],
                                 DIRECTORY)


def test_map_cells_hold_every_located_provider_at_every_level(spark):
    d = _directory(spark, [("1", "A", "CA", 0.0, 0.0, 5), ("2", "B", "CA", 0.0, 179.9999999, 7),
                           ("3", "C", "CA", -90.0, -180.0, 1), ("4", "D", "CA", None, 3.0, 100)])
    listed = b.exclusions(spark, [{"npi": "1"}, {"npi": "1", "excltype": "B1"}])
    tiles = maps.map_tiles(d, listed).collect()
    at3 = {(r["x"], r["y"]): (r["providers"], r["excluded"], r["total_paid"]) for r in tiles if r["level"] == 3}
    assert at3 == {(4, 4): (1, 1, b.money(5)), (7, 4): (1, 0, b.money(7)), (0, 7): (1, 0, b.money(1))}
    for level in range(3, 12):
        assert sum(r["total_paid"] for r in tiles if r["level"] == level) == b.money(13)


def test_zips_in_reach_cross_the_date_line_and_count_once(spark):
    # One degree along the equator is 111.2 km.
    zips = b.centroids(spark, [(1, 0.0, 179.9), (2, 0.0, -179.8), (3, 0.0, -179.0), (4, 45.0, 0.0)])
    d = _directory(spark, [("1", "A", "CA", 0.0, 179.9, 5), ("2", "B", "CA", 0.0, 179.9, 5),
                           ("3", "C", "CA", None, None, 5)])
    yearly = spark.createDataFrame([("1", "X", 2020), ("2", "X", 2020), ("3", "X", 2020), ("3", "Y", 2020)],
                                   "npi string, hcpcs_code string, year int")
    got = {r["hcpcs_code"]: tuple(r)[2:] for r in maps.procedure_access(yearly, d, zips).collect()}
    assert got == {"X": (2, 2, 0.5), "Y": (0, 0, 0.0)}
    wider = {r["hcpcs_code"]: r["zips_in_reach"] for r in maps.procedure_access(yearly, d, zips, 130).collect()}
    assert wider == {"X": 3, "Y": 0}


def test_zips_of_a_place_are_merged_in_blocks(spark):
    # 200 ZIPs within 20 km of the first place; ZIP 7 comes twice, and one row has no ZIP.
    near = [(n, 40.0 + n / 2000, -90.0) for n in range(200)]
    zips = b.centroids(spark, [*near, (7, 41.5, -90.0), (None, 40.0, -90.0), (900, 41.5, -90.0), (901, None, None)])
    places = spark.createDataFrame([(40.0, -90.0), (41.5, -90.0)], "lat double, lng double")
    rows = maps.blocks_near(places, zips, 50.0).groupBy("lat").agg(F.count("block").alias("rows"), F.sum(F.bit_count("zips")).alias("zips"))
    found = {r["lat"]: (r["rows"], r["zips"]) for r in rows.collect()}
    assert found[40.0][0] <= 5 and found[40.0][1] == 200
    assert found[41.5][1] == 2

    d = _directory(spark, [("1", "A", "CA", 40.0, -90.0, 5), ("2", "B", "CA", 41.5, -90.0, 5)])
    yearly = spark.createDataFrame([("1", "X", 2020), ("2", "X", 2020), ("2", "X", 2021), ("1", None, None), ("9", "Y", 2020)],
                                   "npi string, hcpcs_code string, year int")
    got = {(r["hcpcs_code"], r["year"]): (r["located_providers"], r["zips_in_reach"], r["reach_share"])
           for r in maps.procedure_access(yearly, d, zips).collect()}
    assert got == {("X", 2020): (2, 201, 201 / 202), ("X", 2021): (1, 2, 2 / 202), (None, None): (1, 0, 0.0), ("Y", 2020): (0, 0, 0.0)}


def test_similar_names_match_within_two_edits_and_the_same_state(spark):
    # Names are made up for the test.
    d = _directory(spark, [("1", "Bright Care  Clinic", "CA", None, None, 5), ("2", "BRIGHT CARE CLINIC", "NY", None, None, 5),
                           ("3", "DOE, JANE", "CA", None, None, 5), ("4", ",", "CA", None, None, 5)])
    raw = b.exclusions_raw(spark, [
        {"npi": None, "busname": "brigt care clinics"}, {"npi": "0000000000", "busname": " BRIGT CARE CLINICS "},
        {"npi": " ", "lastname": "Do", "firstname": "Jan"}, {"npi": None, "lastname": "ROE", "firstname": "RICHARD"},
        {"npi": None, "lastname": "X", "firstname": ""}, {"npi": "1234567893", "lastname": "DOE", "firstname": "JANE"},
        {"npi": None, "lastname": " ", "firstname": None}, {"npi": None, "lastname": "DOE", "firstname": "JANE", "state": ""}])
    got = {(r["entry_name"], r["entry_state"], r["npi"], r["distance"])
           for r in name_matches.exclusion_name_matches(raw, d).collect()}
    assert got == {("BRIGT CARE CLINICS", "CA", "1", 2), ("DO, JAN", "CA", "3", 2), ("ROE, RICHARD", "CA", None, None),
                   ("X,", "CA", "4", 1), ("DOE, JANE", "", None, None)}


def test_keys_of_names_are_not_made_distinct_as_a_table(spark):
    frame = spark.createDataFrame([("CA", "AAAA"), ("CA", "AAAB")], "state string, name string")
    similar = name_matches.similar_names(frame, frame, 2)
    # One aggregation in two steps, which removes repeated pairs.
    assert similar._jdf.queryExecution().executedPlan().toString().count("HashAggregate") == 2
    assert sorted(tuple(r) for r in similar.collect()) == [("CA", "AAAA", "AAAA", 0), ("CA", "AAAA", "AAAB", 1), ("CA", "AAAB", "AAAA", 1), ("CA", "AAAB", "AAAB", 0)]


def test_every_pair_within_the_distance_shares_a_piece(spark):
    names = ["", "A", "AB", "BA", "ABC", "XABC", "ABCXY", "BCDEFG", "ABCDEFG", "ABDCEFG", "CDEFGAB", "ABCDEFGHI", "AACDEFFG"]
    frame = spark.createDataFrame([("CA", n) for n in names], "state string, name string")
    for k in (0, 1, 2, 3):
        got = {(r[1], r[2], r[3]) for r in name_matches.similar_names(frame, frame, k).collect()}
        pairs = frame.select(F.col("name").alias("l")).crossJoin(frame.select(F.col("name").alias("r")))
        expected = pairs.withColumn("d", F.levenshtein("l", "r")).filter(F.col("d") <= k)
        assert got == {tuple(r) for r in expected.collect()}


def test_lines_are_barred_only_in_months_of_an_exclusion(spark):
    listed = b.exclusions(spark, [
        {"npi": "1", "excldate": "20200315", "reindate": "20200601"}, {"npi": "1", "excldate": "20200301", "reindate": "20200501"},
        {"npi": "2", "excldate": "20210101", "reindate": "20219999"}, {"npi": "3", "excldate": "2020-01-01"}])
    lines = readers.clean_spending(b.spending_raw(spark, [
        (npi, served, "X", month, 1, 1, 1) for npi, served, month in [
            ("1", None, "2020-02"), ("1", None, "2020-03"), ("1", "2", "2020-05"), ("1", "", "2020-06"),
            ("9", "2", "2024-01"), ("3", "3", "2024-01"), ("9", "2", "2024-01")]]))
    flagged = exclusions.with_barred_flags(lines, exclusions.barred_periods(listed)).collect()
    got = sorted((r["npi"], r["month"], r["billing_excluded"], r["servicing_excluded"]) for r in flagged)
    assert got == [("1", "2020-02", False, False), ("1", "2020-03", True, False), ("1", "2020-05", True, False),
                   ("1", "2020-06", False, False), ("3", "2024-01", False, False), ("9", "2024-01", False, True),
                   ("9", "2024-01", False, True)]


def _tables(spark, out):
    return {tuple(r) for r in marts.mart_totals(spark, out).collect()}


def test_refreshed_marts_equal_a_clean_build_and_lists_can_be_withdrawn(spark, sf0001, scratch):
    clean, out = os.path.join(scratch, "clean"), os.path.join(scratch, "refreshed")
    marts.build_marts(spark, sf0001, clean)
    ws, old = Workspace(spark, sf0001), Workspace(spark, sf0001)
    months = ["2024-11", "2024-12"]
    old.lines = ws.lines.filter(~F.col("month").isin(months)).unionByName(
        ws.lines.limit(50).withColumn("month", F.lit("2024-11")))
    marts.write_marts(marts.Build(spark, out), old)
    delivery = ws.lines.filter(F.col("month").isin(months))
    for _ in range(2):
        marts.refresh_marts(spark, sf0001, out, delivery)
        assert _tables(spark, out) == _tables(spark, clean)
        for name in ("provider_summary", "provider_directory", "exclusion_matches"):
            left, right = sinks.read_table(spark, out, name), sinks.read_table(spark, clean, name)
            assert left.exceptAll(right).count() == right.exceptAll(left).count() == 0
    marts.build_marts(spark, sf0001, out, with_exclusions=False)
    assert sinks.read_table(spark, out, "exclusion_matches") is None
    with pytest.raises(FileNotFoundError):
        marts.refresh_marts(spark, sf0001, os.path.join(scratch, "nothing"), delivery)


def test_the_newest_table_wins_whether_a_stream_or_a_build_wrote_it(spark, scratch):
    row = spark.createDataFrame([("2020-01", 1, 1, 1, b.money(1))], "month string, unique_providers bigint, "
                                "total_beneficiaries bigint, total_claims bigint, total_paid decimal(18,2)")
    handle = streaming.upsert_handler(scratch, "national_monthly", ["month"], streaming.NATIONAL_COLUMNS)
    for n, write in enumerate([lambda df: handle(df, 0), lambda df: sinks.write_table(df, scratch, "national_monthly"),
                               lambda df: handle(df, 1)]):
        write(row.withColumn("unique_providers", F.lit(n).cast("bigint")))
        assert sinks.read_table(spark, scratch, "national_monthly").first()["unique_providers"] == n


def test_the_current_export_changes_only_with_a_commit(spark, scratch):
    rows = _directory(spark, [("1", "A", "CA", 1.0, 2.0, 5)]).withColumn("city", F.lit("TOWN"))
    marts.publish_map_export(spark, scratch, rows)
    marts.write_map_export(marts.Build(spark, scratch), rows.limit(0))  # stopped before its commit
    assert [r["npi"] for r in marts.read_map_export(spark, scratch).collect()] == ["1"]
    marts.publish_map_export(spark, scratch, rows.filter("lat > 5"))
    assert marts.read_map_export(spark, scratch).count() == 0


def test_text_files_keep_blanks_zeros_quotes_and_line_breaks(spark, scratch):
    fields = readers.RAW_SCHEMAS["exclusion_list"].fieldNames()
    made_up = {"lastname": " O\"Neil, ", "busname": "two\nlines", "npi": "0012345678", "city": "Zürich", "state": ""}
    with open(os.path.join(scratch, "exclusion_list.csv"), "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow([c.upper() for c in fields])
        writer.writerow([made_up.get(c, "") for c in fields])
    [row] = readers.read_raw(spark, scratch, "exclusion_list", "csv").collect()
    assert row.asDict() == {c: made_up.get(c) or None for c in fields}
    with open(os.path.join(scratch, "zip_gazetteer.txt"), "w", encoding="utf-8") as f:
        f.write("GEOID\tALAND\tAWATER\tALAND_SQMI\tAWATER_SQMI\tINTPTLAT\tINTPTLONG      \n601\t1\t2\t0.1\t0.2\t18.18\t-66.7   \n")
    zips = readers.clean_zip_centroids(readers.read_raw(spark, scratch, "zip_gazetteer", "tsv"))
    assert [tuple(r) for r in zips.collect()] == [("00601", 18.18, -66.7)]
