"""Provider directory, procedure catalog and their lookups.

The directory is the provider summary joined to the registry, named and
located from ZIP centroids. All joins are left to adaptive execution, which
broadcasts a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import person_or_org_name, zip5
from claimlens.sources.sql_inputs import with_inputs


def _centroid(centroids: DataFrame, prefix: str) -> DataFrame:
    return centroids.select(
        F.col("zip").alias(f"{prefix}_zip"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_lng"),
    )


def provider_directory(summary: DataFrame, registry: DataFrame, centroids: DataFrame) -> DataFrame:
    """Registered billing providers with name, place, coordinates and totals.

    zip is the practice ZIP's first five characters, or the mailing ZIP's when
    the practice ZIP is null; coordinates come from the practice ZIP's centroid,
    else the mailing ZIP's, so the two may come from different ZIPs. The months
    are there if ``summary`` has them.
    """
    reg = registry.select(
        "npi",
        person_or_org_name().alias("name"),
        F.col("practice_state").alias("state"),
        F.col("practice_city").alias("city"),
        zip5("practice_zip").alias("p_zip5"),
        zip5("mailing_zip").alias("m_zip5"),
    )
    joined = summary.join(reg, "npi", "inner")
    located = (joined
               .join(_centroid(centroids, "p"), F.col("p_zip5") == F.col("p_zip"), "left")
               .join(_centroid(centroids, "m"), F.col("m_zip5") == F.col("m_zip"), "left"))
    return located.select(
        "npi", "name", "state", "city",
        F.coalesce(F.col("p_zip5"), F.col("m_zip5")).alias("zip"),
        F.coalesce(F.col("p_lat"), F.col("m_lat")).alias("lat"),
        F.when(F.col("p_lat").isNotNull(), F.col("p_lng")).otherwise(F.col("m_lng")).alias("lng"),
        "total_paid", "total_claims", "total_beneficiaries", "unique_procedures",
        *[c for c in ("first_month", "last_month") if c in summary.columns],
    )


def geocode_coverage(directory: DataFrame) -> DataFrame:
    """Directory rows, located rows and the located share as a whole percentage."""
    counts = directory.agg(F.count(F.lit(1)).alias("directory_rows"), F.count("lat").alias("located_rows"))
    return counts.select(
        "directory_rows", "located_rows",
        F.when(F.col("directory_rows") > 0,
               F.floor(F.col("located_rows") * 100 / F.col("directory_rows"))).cast("bigint").alias("located_pct"),
    )


def code_catalog(procedure_summary: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """One row per billed code with descriptions, provider count and total paid.

    Descriptions come from the code table by exact code text; absent or null
    descriptions are empty text. Listed but unbilled codes get no row.
    """
    base = procedure_summary.select("hcpcs_code", "unique_providers", "total_paid")
    if codes is None:
        joined = base.withColumn("short_description", F.lit(None).cast("string")) \
            .withColumn("long_description", F.lit(None).cast("string"))
    else:
        joined = base.join(codes.select("hcpcs_code", "short_description", "long_description"),
                           "hcpcs_code", "left")
    return joined.select(
        "hcpcs_code",
        F.coalesce(F.col("short_description"), F.lit("")).alias("short_description"),
        F.coalesce(F.col("long_description"), F.lit("")).alias("long_description"),
        "unique_providers", "total_paid",
    )


def code_label(catalog: DataFrame) -> DataFrame:
    """(hcpcs_code, description): the short description if non-empty, else the code."""
    return catalog.select(
        "hcpcs_code",
        F.when(F.col("short_description") != "", F.col("short_description"))
        .otherwise(F.col("hcpcs_code")).alias("description"),
    )


def procedure_detail(procedure_summary: DataFrame, codes: DataFrame | None = None,
                     code: str | None = None) -> DataFrame:
    """Per billed code: catalog description (empty when absent, never the code) and totals.

    Built from the procedure summary and the code table directly, which is the
    same row set as the catalog without aggregating the lines a second time.
    """
    summ = procedure_summary
    if code is not None:
        summ = summ.filter(F.col("hcpcs_code") == code)
    if codes is None:
        described = summ.withColumn("short_description", F.lit(None).cast("string"))
    else:
        picked = codes.select("hcpcs_code", "short_description")
        if code is not None:
            picked = picked.filter(F.col("hcpcs_code") == code)
        described = summ.join(picked, "hcpcs_code", "left")
    return described.select(
        "hcpcs_code", F.coalesce(F.col("short_description"), F.lit("")).alias("description"),
        "unique_providers", "total_beneficiaries", "total_claims", "total_paid")


# Reference SQL (DuckDB) stating what each query returns, used by the tests.
READ_REGISTRY_SQL = with_inputs(["registry"], "", "SELECT * FROM registry")
READ_ZIP_CENTROIDS_SQL = with_inputs(["centroids"], "", "SELECT * FROM centroids")
PROVIDER_DIRECTORY_SQL = with_inputs(["directory"], "", "SELECT * FROM directory")
GEOCODE_COVERAGE_SQL = with_inputs(["directory"], "", """
SELECT count(*) AS directory_rows, count(lat) AS located_rows,
       CAST(CASE WHEN count(*) > 0 THEN (count(lat) * 100) // count(*) END AS BIGINT) AS located_pct
FROM directory""")
CODE_CATALOG_SQL = with_inputs(["catalog"], "", "SELECT * FROM catalog")
PROCEDURE_DETAIL_SQL = with_inputs(["psum"], "", """
SELECT ps.hcpcs_code, coalesce(c.short_description, '') AS description, ps.unique_providers,
       ps.total_beneficiaries, ps.total_claims, ps.total_paid
FROM psum ps LEFT JOIN procedure_codes c ON c.hcpcs_code = ps.hcpcs_code""")
