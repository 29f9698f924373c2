"""Batch builds that write the marts: rollups, directory, catalog, exclusions, map export.

The payment lines are aggregated once, to the (npi, code, month) rollup;
every other rollup is derived from a stored, smaller parent:

    lines -> provider_procedure_monthly -+-> provider_monthly -> national_monthly, state_monthly
                                         +-> provider_procedure -> procedure_summary
                                         +-> procedure_monthly
    provider_monthly + provider_procedure -> provider_summary -> provider_directory

Each parent is unique on its key, so distinct counts become plain counts.
Tables are written through ``claimlens.sources.sinks``: new version, then
commit, so readers never see a half-written table and a rerun or a restart
after a stop replaces each table as a whole with identical content.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import measure_sums, sum_money
from claimlens.operators import directory as dir_ops
from claimlens.operators import exclusions as excl_ops
from claimlens.operators import code_sets, maps, periods, quality, views
from claimlens.operators import rollups
from claimlens.session import stored
from claimlens.sources import arrow_ipc, sinks
from claimlens.sources.sinks import new_version
from claimlens.sources.sql_inputs import with_inputs
from claimlens.workspace import Workspace

# Tables bounded by a small key space (months, states, codes, ZIPs) are
# written as one sorted file; the others are range-partitioned.
SINGLE_FILE = {"national_monthly", "state_monthly", "procedure_summary", "procedure_monthly", "zip_centroids",
               "code_catalog"}

# Lookup keys each table is laid out by. Tables that are only read as a whole have none.
LAYOUT = {
    "provider_procedure_monthly": ("npi", "hcpcs_code", "month"),
    "provider_monthly": ("npi", "month"),
    "provider_procedure": ("npi", "hcpcs_code"),
    "procedure_monthly": ("hcpcs_code", "month"),
    "national_monthly": ("month",),
    "state_monthly": ("state", "month"),
    "provider_summary": ("npi",),
    "procedure_summary": ("hcpcs_code",),
    "zip_centroids": ("zip",),
    "provider_directory": ("npi",),
    "code_catalog": ("hcpcs_code",),
    "exclusions": ("npi",),
    "exclusion_matches": ("npi",),
    "map_tiles": ("level", "x", "y"),
    "billing_returns": ("hcpcs_code", "state", "month"),
    "risk_scores": ("npi",),
    "code_sets": ("codes",),
    "code_set_providers": ("codes", "npi"),
}

ROLLUPS = ("national_monthly", "provider_summary", "provider_monthly", "provider_procedure", "state_monthly",
           "procedure_summary", "procedure_monthly", "provider_procedure_monthly")

COUNTS_SCHEMA = "table_name string, row_count bigint"


class BuildError(RuntimeError):
    """A table of a build failed; ``table`` names it."""

    def __init__(self, table: str, cause: BaseException):
        super().__init__(f"build stopped at table {table}: {cause}")
        self.table = table


@dataclass
class Build:
    """One run writing into ``out``: every table gets this run's version id.

    Tables are written as they are built but committed together at the end,
    so readers switch from the previous run's tables to this run's all at
    once, and a run stopped part-way leaves nothing visible.
    """

    spark: SparkSession
    out: str
    version: str = field(default_factory=new_version)
    written: list[tuple[str, int | None]] = field(default_factory=list)
    committed: int = 0

    def write(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Write one table and return it read back from storage (lineage cut)."""
        try:
            path, rows = sinks.write_version(make(), self.out, name, self.version, LAYOUT.get(name),
                                             name in SINGLE_FILE)
        except Exception as exc:
            raise BuildError(name, exc) from exc
        self.written.append((name, rows))
        return self.spark.read.parquet(path)

    def write_all(self, makers: dict[str, Callable[[], DataFrame]], threads: int = 4) -> dict[str, DataFrame]:
        """Write independent tables concurrently; stop every one at the first failure.

        At small scale each table is a short job, and running a few at once
        keeps the executors busy; at large scale each job already fills the
        cluster and the scheduler shares it between them.
        """
        if len(makers) == 1:
            name, make = next(iter(makers.items()))
            return {name: self.write(name, make)}
        sc = self.spark.sparkContext
        group = f"build-{self.version}"

        def run(name: str, make: Callable[[], DataFrame]) -> DataFrame:
            sc.setJobGroup(group, f"build table {name}", interruptOnCancel=True)
            return self.write(name, make)

        out: dict[str, DataFrame] = {}
        with ThreadPoolExecutor(max_workers=min(threads, len(makers))) as pool:
            futures = {pool.submit(run, n, m): n for n, m in makers.items()}
            try:
                for fut in as_completed(futures):
                    out[futures[fut]] = fut.result()
            except BaseException:
                sc.cancelJobGroup(group)
                raise
        return out

    def record(self, name: str, rows: int) -> None:
        self.written.append((name, rows))

    def withdraw(self, *names: str) -> None:
        """Readers no longer find these tables once this run is committed."""
        self.written += [(name, None) for name in names]

    def commit(self) -> None:
        """Commit the tables written since the last commit."""
        sinks.commit(self.spark, self.out, [(n, self.version, r) for n, r in self.written[self.committed:]])
        self.committed = len(self.written)

    def counts(self, names=None) -> DataFrame:
        """(table_name, row_count) of this run's tables, read from the commit log."""
        self.commit()
        commits = sinks.committed_versions(self.spark, self.out)
        rows = (commits.filter((F.col("version") == self.version) & F.col("row_count").isNotNull())
                .groupBy("table_name").agg(F.max("row_count").alias("row_count")))
        if names is not None:
            rows = rows.filter(F.col("table_name").isin(list(names)))
        return rows.select("table_name", F.col("row_count").cast("bigint"))


def check_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail before writing anything if ``key`` repeats in ``df``."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: {key} {dup[0][key]!r} occurs {dup[0]['_n']} times")


def write_rollups(build: Build, ws: Workspace,
                  alongside: dict[str, Callable[[], DataFrame]] | None = None) -> dict[str, DataFrame]:
    """The eight rollups, from one aggregation of the payment lines.

    Written in three rounds of independent tables; ``alongside`` adds tables
    that do not depend on the lines to the first round.
    """
    t = build.write_all({"provider_procedure_monthly": lambda: rollups.provider_procedure_monthly(ws.lines),
                         **(alongside or {})})
    t.update(write_derived_rollups(build, ws, t["provider_procedure_monthly"]))
    return t


def write_derived_rollups(build: Build, ws: Workspace, ppm: DataFrame) -> dict[str, DataFrame]:
    """The seven rollups that follow from the stored (npi, code, month) rollup."""
    t = build.write_all({
        "provider_monthly": lambda: ppm.groupBy("npi", "month").agg(*measure_sums()),
        "provider_procedure": lambda: ppm.groupBy("npi", "hcpcs_code").agg(*measure_sums()),
        "procedure_monthly": lambda: ppm.groupBy("hcpcs_code", "month").agg(*measure_sums()),
    })
    pm, pp = t["provider_monthly"], t["provider_procedure"]

    def summary() -> DataFrame:
        span = pm.groupBy("npi").agg(*rollups.month_span(), *measure_sums())
        codes = pp.groupBy("npi").agg(F.count("hcpcs_code").alias("unique_procedures"))
        return span.join(codes, "npi").select("npi", "first_month", "last_month", "unique_procedures",
                                              "total_beneficiaries", "total_claims", "total_paid")

    t.update(build.write_all({
        "national_monthly": lambda: rollups.national_from_provider_monthly(pm),
        "state_monthly": lambda: rollups.state_from_provider_monthly(pm, ws.registry),
        "procedure_summary": lambda: rollups.procedure_summary_from_provider_procedure(pp),
        "provider_summary": summary,
    }))
    return t


def write_directory(build: Build, ws: Workspace, summary: DataFrame) -> dict[str, DataFrame]:
    t = {"zip_centroids": build.write("zip_centroids", lambda: ws.centroids)}
    t["provider_directory"] = build.write(
        "provider_directory", lambda: dir_ops.provider_directory(summary, ws.registry, t["zip_centroids"]))
    return t


def write_catalog(build: Build, ws: Workspace, procedure_summary: DataFrame) -> DataFrame:
    return build.write("code_catalog", lambda: dir_ops.code_catalog(procedure_summary, ws.codes))


MAP_EXPORT_SCHEMA = ("npi string, name string, state string, city string, lat double, lng double, "
                     "total_paid decimal(18,2), total_claims bigint, total_beneficiaries bigint")


def map_export_rows(directory: DataFrame) -> DataFrame:
    """Located directory providers with their totals, for map display."""
    return (directory.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("npi", "name", "state", "city", "lat", "lng", "total_paid", "total_claims",
                    "total_beneficiaries"))


def write_map_export(build: Build, directory: DataFrame) -> None:
    """Write the located providers as Arrow IPC files; record the row count.

    ``directory`` is the stored directory, so counting its located rows is a
    cheap scan. The export becomes the current one when the run is committed."""
    rows = map_export_rows(directory)
    arrow_ipc.register(build.spark)
    path = sinks.table_folder(build.out, "map_export", build.version)
    try:
        rows.write.format(arrow_ipc.FORMAT).mode("overwrite").save(path)
        build.record("map_export", rows.count())
    except Exception as exc:
        raise BuildError("map_export", exc) from exc


def read_map_export(spark: SparkSession, out: str) -> DataFrame:
    """The current map export under ``out``, whichever run wrote it."""
    version = sinks.current_versions(spark, out).get("map_export")
    if version is None:
        raise FileNotFoundError(f"no map export has been committed under {out}")
    return arrow_ipc.read(spark, sinks.table_folder(out, "map_export", version), MAP_EXPORT_SCHEMA)


def publish_map_export(spark: SparkSession, out: str, directory: DataFrame) -> None:
    """Replace the current map export under ``out`` by the located providers of ``directory``."""
    build = Build(spark, out)
    write_map_export(build, directory)
    build.commit()


def write_exclusions(build: Build, ws: Workspace, directory: DataFrame) -> dict[str, DataFrame]:
    t = {"exclusions": build.write("exclusions", lambda: ws.exclusions)}
    t["exclusion_matches"] = build.write(
        "exclusion_matches", lambda: excl_ops.exclusion_matches(t["exclusions"], directory))
    return t


def write_from_rollups(build: Build, ws: Workspace, t: dict[str, DataFrame]) -> None:
    """The tables that follow from the stored rollups, centroids and exclusion list in ``t``."""
    t.update(build.write_all({
        "provider_directory": lambda: dir_ops.provider_directory(t["provider_summary"], ws.registry,
                                                                 t["zip_centroids"]),
        "code_catalog": lambda: dir_ops.code_catalog(t["procedure_summary"], ws.codes),
    }))
    d = t["provider_directory"]
    if "exclusions" not in t:
        build.withdraw("exclusions", "exclusion_matches")
        write_map_export(build, d)
        return
    # The export's Python data source is looked up from the calling
    # thread's session, so it stays on this thread; the matches run beside it.
    with ThreadPoolExecutor(max_workers=1) as pool:
        matches = pool.submit(build.write, "exclusion_matches",
                              lambda: excl_ops.exclusion_matches(t["exclusions"], d))
        write_map_export(build, d)
        matches.result()


def build_marts(spark: SparkSession, data_dir: str, out: str, with_exclusions: bool = True,
                formats: str | dict[str, str] = "parquet") -> DataFrame:
    """Read every input, check keys, write every mart; return (table_name, row_count).

    Without an exclusion list, exclusion tables of an earlier run are withdrawn.
    """
    return write_marts(Build(spark, out), Workspace(spark, data_dir, formats, with_exclusions))


def write_marts(build: Build, ws: Workspace) -> DataFrame:
    """Check the keys of a workspace's inputs, then write and commit every mart."""
    check_unique(ws.registry, "npi", "provider registry")
    check_unique(ws.centroids, "zip", "ZIP centroids")
    first: dict[str, Callable[[], DataFrame]] = {"zip_centroids": lambda: ws.centroids}
    if ws.exclusions is not None:
        first["exclusions"] = lambda: ws.exclusions
    write_from_rollups(build, ws, write_rollups(build, ws, first))
    return build.counts()


def without_months_of(totals: DataFrame, delivery: DataFrame) -> DataFrame:
    """``totals`` of the months that ``delivery`` does not cover.

    The few months are stored first, so that their size is known and the totals
    are filtered where they are read instead of being moved for a join.
    """
    return totals.join(stored(delivery.select("month").distinct(), "months"), "month", "left_anti")


def refresh_marts(spark: SparkSession, data_dir: str, out: str, delivery: DataFrame) -> DataFrame:
    """Bring the marts under ``out`` up to date with delivered payment lines.

    ``delivery`` holds cleaned lines; they replace all earlier lines of the
    months they cover. Older lines are not read: the stored (npi, code, month)
    rollup keeps its other months, gets the delivered ones, and every other
    table follows from it. The registry and the code table come from
    ``data_dir``, centroids and the exclusion list from the marts. All tables
    are committed at once, and applying a delivery again changes nothing.
    Returns (table_name, row_count).
    """
    current = sinks.current_versions(spark, out)
    if "provider_procedure_monthly" not in current:
        raise FileNotFoundError(f"no marts to refresh under {out}")
    kept = {name: spark.read.parquet(sinks.table_folder(out, name, current[name]))
            for name in ("provider_procedure_monthly", "zip_centroids", "exclusions") if name in current}
    ws = Workspace(spark, data_dir, with_exclusions=False)
    build = Build(spark, out)

    def replaced() -> DataFrame:
        fresh = rollups.provider_procedure_monthly(delivery)
        return without_months_of(kept["provider_procedure_monthly"], delivery).select(fresh.columns).unionByName(fresh)

    first = {"provider_procedure_monthly": replaced, "zip_centroids": lambda: kept["zip_centroids"]}
    if "exclusions" in kept:
        first["exclusions"] = lambda: kept["exclusions"]
    t = build.write_all(first)
    t.update(write_derived_rollups(build, ws, t["provider_procedure_monthly"]))
    write_from_rollups(build, ws, t)
    return build.counts()


def mart_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per current table of ``out``: its rows and their total paid (null where it holds no payments)."""
    totals = []
    for name, version in sorted(sinks.current_versions(spark, out).items()):
        path = sinks.table_folder(out, name, version)
        table = arrow_ipc.read(spark, path, MAP_EXPORT_SCHEMA) if name == "map_export" else spark.read.parquet(path)
        paid = sum_money("total_paid") if "total_paid" in table.columns else F.lit(None).cast("decimal(18,2)")
        totals.append(table.agg(F.count(F.lit(1)).alias("row_count"), paid.alias("total_paid"))
                      .select(F.lit(name).alias("table_name"), "row_count", "total_paid"))
    return reduce(DataFrame.unionByName, totals)


def build_rollups(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    ws = Workspace(spark, data_dir, with_exclusions=False)
    build = Build(spark, out)
    write_rollups(build, ws)
    return build.counts(ROLLUPS)


def build_provider_directory(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write centroids and directory; return centroid, directory and located counts."""
    ws = Workspace(spark, data_dir, with_exclusions=False)
    build = Build(spark, out)
    d = write_directory(build, ws, ws.provider_summary)
    build.commit()
    coverage = dir_ops.geocode_coverage(d["provider_directory"])
    centroids = d["zip_centroids"].agg(F.count(F.lit(1)).alias("centroid_rows"))
    return centroids.withColumn("_one", F.lit(1)).join(coverage.withColumn("_one", F.lit(1)), "_one").select(
        "centroid_rows", "directory_rows", "located_rows", "located_pct")


def build_code_catalog(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    ws = Workspace(spark, data_dir, with_exclusions=False)
    build = Build(spark, out)
    write_catalog(build, ws, ws.procedure_summary)
    return build.counts(["code_catalog"])


def load_exclusion_list(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Store the cleaned list and its matches; return valid and matched entries and matched paid."""
    ws = Workspace(spark, data_dir)
    build = Build(spark, out)
    t = write_exclusions(build, ws, ws.directory)
    build.commit()
    valid = t["exclusions"].agg(F.count(F.lit(1)).alias("valid_entries"))
    matched = t["exclusion_matches"].agg(F.count(F.lit(1)).alias("matched_entries"),
                                         sum_money("total_paid").alias("matched_total_paid"))
    return valid.withColumn("_one", F.lit(1)).join(matched.withColumn("_one", F.lit(1)), "_one").select(
        "valid_entries", "matched_entries", "matched_total_paid")


def export_map_points(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the map export (Arrow IPC files) and return the exported rows."""
    ws = Workspace(spark, data_dir, with_exclusions=False)
    publish_map_export(spark, out, stored(ws.directory, "directory"))
    return read_map_export(spark, out)


def build_map_tiles(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the map cells of every zoom level as one table and return it."""
    ws = Workspace(spark, data_dir)
    build = Build(spark, out)
    tiles = build.write("map_tiles", lambda: maps.map_tiles(ws.directory, ws.exclusions))
    build.commit()
    return tiles


def unique_providers_in_period(spark: SparkSession, data_dir: str, out: str, month_from: str | None, month_to: str | None) -> DataFrame:
    """Distinct providers per code and state in a range of months, from the stored ``billing_returns``."""
    ws = Workspace(spark, data_dir, with_exclusions=False)
    if "billing_returns" not in sinks.current_versions(spark, out):
        build = Build(spark, out)
        build.write("billing_returns", lambda: periods.billing_returns(ws.lines, ws.registry))
        build.commit()
    return periods.unique_providers(sinks.read_table(spark, out, "billing_returns"), month_from, month_to)


def write_providers_by_place(build: Build, directory: DataFrame) -> None:
    """Store the located providers as ``providers_by_place``, split into folders by place."""
    path = sinks.table_folder(build.out, "providers_by_place", build.version)
    views.by_place(map_export_rows(directory)).write.partitionBy("folder").parquet(path)
    build.record("providers_by_place", build.spark.read.schema(views.SCHEMA).parquet(path).count())


def providers_in_view(spark: SparkSession, data_dir: str, out: str, south: float, west: float, north: float, east: float) -> DataFrame:
    """Located providers in a map rectangle, from the stored ``providers_by_place``."""
    if "providers_by_place" not in sinks.current_versions(spark, out):
        build = Build(spark, out)
        write_providers_by_place(build, Workspace(spark, data_dir, with_exclusions=False).directory)
        build.commit()
    version = sinks.current_versions(spark, out)["providers_by_place"]
    placed = spark.read.schema(views.SCHEMA).parquet(sinks.table_folder(out, "providers_by_place", version))
    return views.in_view(placed, south, west, north, east)


def unusual_code_sets(spark: SparkSession, data_dir: str, out: str, min_share: float, min_lift: float) -> DataFrame:
    """Write the unusual sets of codes and the providers billing each as two tables; returns the sets."""
    billed = Workspace(spark, data_dir, with_exclusions=False).lines.select("npi", "hcpcs_code").distinct()
    baskets, shares, total = code_sets.stored_baskets(billed, min_share)
    build = Build(spark, out)
    sets = build.write("code_sets", lambda: code_sets.unusual_code_sets(baskets, shares, total, min_share, min_lift))
    build.write("code_set_providers", lambda: code_sets.providers_of_sets(sets, baskets, shares))
    build.commit()
    return sets.drop("items")


def validate_spending_file(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Check every payment line in one pass; store good and bad lines; return the bad ones.

    The reference statement of the returned rows is ``quality.VALIDATE_SPENDING_FILE_SQL``.

    Two tables appear under ``out``: ``spending_clean`` with the good lines as
    they were given, and ``spending_quarantine`` with the bad ones and a reason.
    ``sinks.read_table`` opens either by name.
    """
    ws = Workspace(spark, data_dir, with_exclusions=False)
    checked = stored(quality.with_validation(quality.spending_as_given(ws.raw("provider_spending"))), "validated-lines")
    build = Build(spark, out)
    tables = build.write_all({"spending_clean": lambda: checked.filter("reason is null").drop("reason"),
                              "spending_quarantine": lambda: checked.filter("reason is not null")})
    build.commit()
    return tables["spending_quarantine"].select("npi", "servicing_npi", "hcpcs_code", "month", "total_beneficiaries", "total_claims",
                                                "total_paid", "reason")


# Reference SQL (DuckDB) for what each build returns, used by the tests.
def _count_rows(names_and_ctes: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {c}"
                                for n, c in names_and_ctes)


_ROLLUP_CTES = """
nm AS (SELECT DISTINCT month FROM lines),
pmk AS (SELECT DISTINCT npi, month FROM lines),
sm AS (SELECT DISTINCT r.practice_state, l.month FROM lines l JOIN registry r ON r.npi = l.npi),
pcm AS (SELECT DISTINCT hcpcs_code, month FROM lines),
ppmk AS (SELECT DISTINCT npi, hcpcs_code, month FROM lines)"""
_ROLLUP_COUNTS = [("national_monthly", "nm"), ("provider_summary", "summary"), ("provider_monthly", "pmk"),
                  ("provider_procedure", "pp"), ("state_monthly", "sm"), ("procedure_summary", "psum"),
                  ("procedure_monthly", "pcm"), ("provider_procedure_monthly", "ppmk")]
_LOCATED = "(SELECT * FROM directory WHERE lat IS NOT NULL AND lng IS NOT NULL) located"

BUILD_ROLLUPS_SQL = with_inputs(["lines", "registry", "summary", "pp", "psum"], _ROLLUP_CTES,
                                _count_rows(_ROLLUP_COUNTS))
BUILD_MARTS_SQL = with_inputs(["lines", "registry", "summary", "pp", "psum", "centroids", "directory", "catalog",
                               "excl", "matches"], _ROLLUP_CTES,
                              _count_rows(_ROLLUP_COUNTS + [("zip_centroids", "centroids"),
                                                            ("provider_directory", "directory"),
                                                            ("code_catalog", "catalog"), ("map_export", _LOCATED),
                                                            ("exclusions", "excl"),
                                                            ("exclusion_matches", "matches")]))
BUILD_CODE_CATALOG_SQL = with_inputs(["catalog"], "", _count_rows([("code_catalog", "catalog")]))
BUILD_PROVIDER_DIRECTORY_SQL = with_inputs(["centroids", "directory"], "", """
SELECT (SELECT count(*) FROM centroids) AS centroid_rows, count(*) AS directory_rows, count(lat) AS located_rows,
       CAST(CASE WHEN count(*) > 0 THEN (count(lat) * 100) // count(*) END AS BIGINT) AS located_pct
FROM directory""")
LOAD_EXCLUSION_LIST_SQL = with_inputs(["excl", "matches"], "", """
SELECT (SELECT count(*) FROM excl) AS valid_entries, count(*) AS matched_entries,
       CAST(sum(total_paid) AS DECIMAL(18,2)) AS matched_total_paid
FROM matches""")
EXPORT_MAP_POINTS_SQL = with_inputs(["directory"], "", """
SELECT npi, name, state, city, lat, lng, total_paid, total_claims, total_beneficiaries
FROM directory WHERE lat IS NOT NULL AND lng IS NOT NULL""")
