"""Round trips of the batch builds, the Arrow export and the streaming jobs."""

from __future__ import annotations

import glob
import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlens import jobs, session, workspace
from claimlens.operators import quality
from claimlens.plans import marts
from claimlens.sources import readers, sinks
from claimlens.streaming import rollups as streaming
from claimlens.workspace import Workspace
from tests import builders as b


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_build_marts_writes_every_table_and_reruns_identically(spark, sf0001, scratch):
    out = os.path.join(scratch, "marts")
    first = {r["table_name"]: r["row_count"] for r in marts.build_marts(spark, sf0001, out).collect()}
    assert set(first) == set(marts.ROLLUPS) | {"zip_centroids", "provider_directory", "code_catalog", "map_export",
                                               "exclusions", "exclusion_matches"}
    ws = Workspace(spark, sf0001)
    assert first["provider_directory"] == ws.directory.count()
    assert first["code_catalog"] == ws.lines.select("hcpcs_code").distinct().count()
    before = _rows(sinks.read_table(spark, out, "provider_directory"))
    second = {r["table_name"]: r["row_count"] for r in marts.build_marts(spark, sf0001, out).collect()}
    assert first == second
    assert _rows(sinks.read_table(spark, out, "provider_directory")) == before
    assert _rows(sinks.read_table(spark, out, "provider_directory")) == _rows(ws.directory)


def test_marts_answer_queries_like_the_raw_tables(spark, sf0001, scratch):
    out = os.path.join(scratch, "marts")
    marts.build_marts(spark, sf0001, out)
    for name in ("risk_ranking", "top_providers", "state_monthly", "provider_procedures"):
        raw = getattr(jobs, name)(spark, sf0001)
        stored = getattr(jobs, name)(spark, sf0001, marts=out)
        assert _rows(raw) == _rows(stored), name


def test_a_stopped_build_leaves_no_visible_half_table(spark, sf0001, scratch):
    out = os.path.join(scratch, "marts")
    marts.build_marts(spark, sf0001, out)
    good = _rows(sinks.read_table(spark, out, "code_catalog"))
    build = marts.Build(spark, out)
    with pytest.raises(marts.BuildError) as err:
        # A made-up failure in the middle of a table.
        build.write("code_catalog", lambda: Workspace(spark, sf0001).catalog.withColumn(
            "hcpcs_code", F.raise_error(F.lit("stopped"))))
    assert err.value.table == "code_catalog"
    assert _rows(sinks.read_table(spark, out, "code_catalog")) == good
    marts.build_marts(spark, sf0001, out)
    assert _rows(sinks.read_table(spark, out, "code_catalog")) == good


def test_duplicate_registry_npis_stop_the_build(spark, scratch):
    reg = b.registry(spark, [{"npi": 1}, {"npi": 1}])
    with pytest.raises(ValueError):
        marts.check_unique(reg, "npi", "provider registry")


def test_arrow_export_round_trip(spark, sf0001, scratch):
    out = os.path.join(scratch, "export")
    stored = jobs.export_map_points(spark, sf0001, out)
    files = glob.glob(os.path.join(out, "map_export", "v=*", "*.arrow"))
    assert files and not glob.glob(os.path.join(out, "map_export", "v=*", "_staging-*"))
    table = pa.concat_tables([pa.ipc.open_file(f).read_all() for f in files])
    expected = marts.map_export_rows(Workspace(spark, sf0001).directory)
    assert table.num_rows == expected.count() == stored.count()
    assert sorted(table.column("npi").to_pylist()) == sorted(r["npi"] for r in expected.collect())


def test_validation_splits_every_line_once(spark, sf001, scratch):
    out = os.path.join(scratch, "validated")
    bad = jobs.validate_spending_file(spark, sf001, out)
    raw = readers.read_raw(spark, sf001, "provider_spending")
    clean, quarantine = (sinks.read_table(spark, out, name) for name in ("spending_clean", "spending_quarantine"))
    assert clean.count() + quarantine.count() == raw.count()
    assert len(clean.columns) == len(raw.columns)
    assert bad.count() == quarantine.count()
    assert set(r["reason"] for r in bad.collect()) <= set(quality.VALIDATION_RULES)


def _split_lines(spark, src, dest, parts):
    """Write the payment lines as several files in file order, as a stream would deliver them."""
    raw = readers.read_raw(spark, src, "provider_spending").withColumn("_i", F.monotonically_increasing_id())
    n = raw.count()
    bounds = raw.select("_i").orderBy("_i").collect()
    ids = [r["_i"] for r in bounds]
    for k in range(parts):
        lo, hi = ids[k * n // parts], ids[min((k + 1) * n // parts, n) - 1]
        part = raw.filter((F.col("_i") >= lo) & (F.col("_i") <= hi)).drop("_i")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(dest, f"part{k:03d}"))
        for f in glob.glob(os.path.join(dest, f"part{k:03d}", "*.parquet")):
            os.replace(f, os.path.join(dest, f"lines-{k:03d}.parquet"))


@pytest.fixture
def landing(spark, sf0001, scratch):
    dest = os.path.join(scratch, "landing")
    _split_lines(spark, sf0001, dest, 4)
    return dest


def test_stream_national_monthly_equals_batch_with_restart(spark, sf0001, scratch, landing):
    root, ckpt = os.path.join(scratch, "stream"), os.path.join(scratch, "stream-ckpt")
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = sorted(glob.glob(os.path.join(landing, "lines-*.parquet")))
    for f in files[:2]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    streaming.stream_national_monthly(spark, staged, root, ckpt)
    for f in files[2:]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    got = streaming.stream_national_monthly(spark, staged, root, ckpt)
    assert _rows(got) == _rows(Workspace(spark, sf0001).national_monthly)


def test_stream_provider_summary_equals_batch(spark, sf0001, scratch, landing):
    root, ckpt = os.path.join(scratch, "stream"), os.path.join(scratch, "stream-ckpt")
    got = streaming.stream_provider_summary(spark, landing, root, ckpt)
    assert _rows(got) == _rows(Workspace(spark, sf0001).provider_summary)


def test_rerunning_a_batch_does_not_double_count(spark, scratch):
    root = os.path.join(scratch, "stream")
    handle = streaming.upsert_handler(root, "national_monthly", ["month"], streaming.NATIONAL_COLUMNS)
    first = spark.createDataFrame([("2020-01", 2, 3, 4, b.money(5)), ("2020-02", 1, 1, 1, b.money(1))],
                                  "month string, unique_providers bigint, total_beneficiaries bigint, "
                                  "total_claims bigint, total_paid decimal(18,2)")
    update = spark.createDataFrame([("2020-02", 3, 3, 3, b.money(7))], first.schema)
    handle(first, 0)
    handle(update, 1)
    handle(update, 1)
    got = _rows(sinks.read_table(spark, root, "national_monthly"))
    assert got == [("2020-01", 2, 3, 4, b.money(5)), ("2020-02", 3, 3, 3, b.money(7))]


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    handle = streaming.bucket_upsert_handler(scratch, "t", ["npi"], ["npi", "n"])
    first = [(str(i), i) for i in range(500)] + [(None, 1)]
    handle(spark.createDataFrame(first, "npi string, n long"), 0)
    update = spark.createDataFrame([("7", -7), (None, 2)], "npi string, n long")
    handle(update, 1)
    handle(update, 1)
    assert _rows(streaming.read_buckets(spark, scratch, "t")) == _rows(
        spark.createDataFrame([(k, {"7": -7, None: 2}.get(k, n)) for k, n in first], "npi string, n long"))
    written = sinks.committed_versions(spark, scratch).groupBy("version").count().orderBy("version").collect()
    assert [r["count"] for r in written] == [streaming.BUCKETS, 2, 2]


def test_stream_restart_after_more_files_arrive(spark, sf0001, scratch, landing):
    root, ckpt = os.path.join(scratch, "stream"), os.path.join(scratch, "stream-ckpt")
    staged = os.path.join(scratch, "staged-summary")
    os.makedirs(staged)
    files = sorted(glob.glob(os.path.join(landing, "lines-*.parquet")))
    os.link(files[0], os.path.join(staged, os.path.basename(files[0])))
    streaming.stream_provider_summary(spark, staged, root, ckpt)
    for f in files[1:]:
        os.link(f, os.path.join(staged, os.path.basename(f)))
    got = streaming.stream_provider_summary(spark, staged, root, ckpt)
    assert _rows(got) == _rows(Workspace(spark, sf0001).provider_summary)
    again = streaming.stream_provider_summary(spark, staged, root, ckpt)
    assert _rows(again) == _rows(got)


def test_stream_quarantine_equals_batch_validation(spark, sf0001, scratch, landing):
    root, ckpt = os.path.join(scratch, "stream"), os.path.join(scratch, "stream-ckpt")
    got = streaming.stream_spending_quarantine(spark, landing, root, ckpt)
    batch = quality.quarantined(quality.with_validation(quality.spending_as_given(
        readers.read_raw(spark, sf0001, "provider_spending"))))
    assert _rows(got) == _rows(batch)
    passed = streaming.passed_lines(spark, root)
    assert passed.count() + got.count() == readers.read_raw(spark, sf0001, "provider_spending").count()


@pytest.mark.parametrize("name", ["stream_national_monthly", "stream_spending_quarantine"])
def test_streams_without_any_file_yet_return_no_rows(spark, sf0001, scratch, name):
    os.makedirs(readers.table_path(scratch, "provider_spending"))
    got = getattr(jobs, name)(spark, scratch)
    assert got.collect() == [] and got.dtypes == getattr(jobs, name)(spark, sf0001).dtypes


@pytest.mark.parametrize("name", ["stream_exclusion_screen", "stream_national_monthly", "stream_spending_quarantine", "stream_provider_summary",
                                  "growth_alerts_stream"])
def test_streams_read_a_table_of_several_files(spark, sf0001, scratch, name):
    for table in ("provider_spending", "exclusion_list"):
        readers.read_raw(spark, sf0001, table).repartition(3).write.parquet(readers.table_path(scratch, table))
    got = _rows(getattr(jobs, name)(spark, scratch))
    assert got and got == _rows(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", [
    "risk_ranking", "risk_scores", "state_scorecard", "risk_signal_sensitivity", "billing_outliers", "rare_procedure_mix",
    "yoy_growth", "provider_vs_benchmarks", "avg_reimbursement", "state_code_benchmarks", "spending_growth_drivers",
    "provider_peer_percentile", "exclusion_name_matches", "procedure_access", "provider_cohorts"])
def test_payment_lines_are_scanned_once(spark, sf0001, monkeypatch, name):
    assert line_scans(spark, sf0001, monkeypatch, name) == 1


def test_reconciliation_reads_the_lines_once_more_than_its_rollups(spark, sf0001, monkeypatch):
    assert line_scans(spark, sf0001, monkeypatch, "rollup_reconciliation") == 2


def line_scans(spark, sf0001, monkeypatch, name):
    written = []

    def recorded(df, label):
        written.append(df)
        return session.stored(df, label)

    monkeypatch.setattr(workspace, "stored", recorded)
    monkeypatch.setattr(jobs, "stored", recorded)
    result = getattr(jobs, name)(spark, sf0001)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in [*written, result]]
    return sum(len(re.findall(r"FileScan parquet.*provider_spending\.parquet", plan)) for plan in plans)
