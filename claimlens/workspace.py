"""A workspace: the cleaned inputs of one data folder and the frames derived from them.

Frames are built lazily and remembered as DataFrame objects (plans, not data),
so a job that needs the directory twice plans it from the same lineage and
Spark can reuse the shuffle. ``Workspace.from_marts`` reads the stored rollups
and directory written by ``claimlens.plans.marts.build_marts`` instead of
re-aggregating the payment lines, which is how lookups should run at scale.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import sum_money
from claimlens.operators import directory as dir_ops
from claimlens.operators import exclusions as excl_ops
from claimlens.operators import rollups
from claimlens.sources import readers
from claimlens.session import stored
from claimlens.sources.sinks import current_versions, table_folder


class Workspace:
    """Cleaned inputs and derived frames for one folder of raw tables.

    ``fmt`` is the format of every input, or a format per table name (tables
    left out are Parquet).
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str | dict[str, str] = "parquet",
                 with_exclusions: bool = True, marts: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.with_exclusions = with_exclusions
        self.marts = marts

    @classmethod
    def from_marts(cls, spark: SparkSession, folder: str, marts: str, **kw) -> Workspace:
        return cls(spark, folder, marts=marts, **kw)

    def raw(self, name: str) -> DataFrame:
        fmt = self.fmt if isinstance(self.fmt, str) else self.fmt.get(name, "parquet")
        return readers.read_raw(self.spark, self.folder, name, fmt)

    @cached_property
    def _mart_versions(self) -> dict[str, str]:
        """Looked up once, so all marts of a workspace come from the same commits."""
        return current_versions(self.spark, self.marts) if self.marts is not None else {}

    def _mart(self, name: str) -> DataFrame | None:
        version = self._mart_versions.get(name)
        return None if version is None else self.spark.read.parquet(table_folder(self.marts, name, version))

    def _stored(self, name: str, build) -> DataFrame:
        mart = self._mart(name)
        return mart if mart is not None else build()

    # -- cleaned inputs -------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return readers.clean_spending(self.raw("provider_spending"))

    @cached_property
    def registry(self) -> DataFrame:
        return readers.clean_registry(self.raw("provider_registry"))

    @cached_property
    def centroids(self) -> DataFrame:
        return self._stored("zip_centroids", lambda: readers.clean_zip_centroids(self.raw("zip_gazetteer")))

    @cached_property
    def exclusions(self) -> DataFrame | None:
        if not self.with_exclusions:
            return None
        return readers.clean_exclusions(self.raw("exclusion_list"))

    @cached_property
    def codes(self) -> DataFrame:
        return readers.clean_procedure_codes(self.raw("procedure_codes"))

    @cached_property
    def exclusion_types(self) -> DataFrame:
        return readers.clean_exclusion_types(self.raw("exclusion_types"))

    # -- rollups ----------------------------------------------------------
    @cached_property
    def provider_procedure(self) -> DataFrame:
        return self._stored("provider_procedure", lambda: rollups.provider_procedure(self.lines))

    @cached_property
    def provider_monthly(self) -> DataFrame:
        return self._stored("provider_monthly", lambda: rollups.provider_monthly(self.lines))

    @cached_property
    def provider_procedure_monthly(self) -> DataFrame:
        return self._stored("provider_procedure_monthly", lambda: rollups.provider_procedure_monthly(self.lines))

    @cached_property
    def procedure_monthly(self) -> DataFrame:
        return self._stored("procedure_monthly", lambda: rollups.procedure_monthly(self.lines))

    @cached_property
    def provider_summary(self) -> DataFrame:
        return self._stored("provider_summary", lambda: rollups.provider_summary(self.lines))

    @cached_property
    def procedure_summary(self) -> DataFrame:
        return self._stored("procedure_summary", lambda: rollups.procedure_summary_from_provider_procedure(
            self.provider_procedure))

    @cached_property
    def national_monthly(self) -> DataFrame:
        return self._stored("national_monthly",
                            lambda: rollups.national_from_provider_monthly(self.provider_monthly))

    @cached_property
    def state_monthly(self) -> DataFrame:
        return self._stored("state_monthly",
                            lambda: rollups.state_from_provider_monthly(self.provider_monthly, self.registry))

    # -- directory, catalog, exclusions ----------------------------------
    @cached_property
    def directory(self) -> DataFrame:
        return self._stored("provider_directory", lambda: dir_ops.provider_directory(
            self.provider_summary, self.registry, self.centroids))

    @cached_property
    def catalog(self) -> DataFrame:
        return self._stored("code_catalog", lambda: dir_ops.code_catalog(self.procedure_summary, self.codes))

    @cached_property
    def code_labels(self) -> DataFrame:
        return dir_ops.code_label(self.catalog)

    @cached_property
    def matches(self) -> DataFrame | None:
        if self.exclusions is None:
            return None
        return self._stored("exclusion_matches",
                            lambda: excl_ops.exclusion_matches(self.exclusions, self.directory))

    @cached_property
    def provider_states(self) -> DataFrame:
        """npi and practice state of every directory provider.

        A billing provider is in the directory exactly when it is registered, so
        the state needs neither the names nor the places of the directory.
        """
        if self.marts is not None:
            return self.directory.select("npi", "state")
        billing = self.provider_procedure.select("npi").distinct()
        return billing.join(self.registry.select("npi", F.col("practice_state").alias("state")), "npi")

    @cached_property
    def yearly_paid(self) -> DataFrame:
        """Paid per provider and calendar year."""
        return rollups.yearly_paid(self.provider_monthly if self.marts is not None else self.lines)

    @cached_property
    def provider_procedure_yearly(self) -> DataFrame:
        return rollups.provider_procedure_yearly(self.lines)

    # -- one scan -------------------------------------------------------
    def condensed(self, yearly: bool = False) -> Workspace:
        """A workspace that reads the payment lines once, whatever is derived from them.

        The lines are rolled up to provider and code, with ``yearly`` also to
        calendar years, and written to the shared checkpoint folder. The provider
        and code totals, the directory (without first and last months) and the
        yearly totals then come from that much smaller table. Stored marts already
        serve that purpose, so a workspace on marts is returned as it is.
        """
        if self.marts is not None:
            return self
        out = Workspace(self.spark, self.folder, self.fmt, self.with_exclusions)
        if yearly:
            out.provider_procedure_yearly = stored(self.provider_procedure_yearly, "provider-procedure-yearly")
            out.provider_procedure = rollups.provider_procedure(out.provider_procedure_yearly)
            out.yearly_paid = out.provider_procedure_yearly.groupBy("npi", "year").agg(sum_money("total_paid").alias("paid"))
        else:
            out.provider_procedure = stored(self.provider_procedure, "provider-procedure")
        out.provider_summary = rollups.totals_from_provider_procedure(out.provider_procedure)
        return out

    def condensed_monthly(self) -> Workspace:
        """Like ``condensed``, but from a written rollup by provider, code and month, so that every rollup can follow from it."""
        if self.marts is not None:
            return self
        monthly = stored(self.provider_procedure_monthly, "provider-procedure-monthly")
        out = Workspace(self.spark, self.folder, self.fmt, self.with_exclusions)
        out.provider_procedure_monthly = monthly
        out.provider_procedure = rollups.provider_procedure(monthly)
        out.provider_monthly = rollups.provider_monthly(monthly)
        out.procedure_monthly = rollups.procedure_monthly(monthly)
        out.provider_summary = rollups.summary_from_provider_procedure_monthly(monthly)
        return out

    # -- default keys -------------------------------------------------------
    def busiest_code(self) -> Column:
        """The code billed by the most providers (ties: smallest code), as a scalar subquery."""
        return (self.procedure_summary.orderBy(F.col("unique_providers").desc(), F.col("hcpcs_code"))
                .limit(1).select("hcpcs_code").scalar())

    def largest_state(self) -> Column:
        """The practice state with the most directory providers (ties: smallest state)."""
        return (self.directory.filter(F.col("state").isNotNull()).groupBy("state").agg(F.count("npi").alias("n"))
                .orderBy(F.col("n").desc(), F.col("state")).limit(1).select("state").scalar())
