"""Search over the directory and the catalog.

Terms become ``ilike`` predicates built while planning, so matching runs as a
filter inside the scan stage. '%' and '_' in the query act as wildcards,
other characters are literal, and case never matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import like_contains
from claimlens.functions.ranking import desc, top_page
from claimlens.sources.sql_inputs import with_inputs


def search_providers(directory: DataFrame, q: str, limit: int = 20, offset: int = 0) -> DataFrame:
    """Directory rows whose NPI contains q (untrimmed) or whose name has every word of q."""
    if q is None or len(q) < 2 or not q.strip():
        raise ValueError("provider search needs at least 2 characters that are not all white space")
    words = q.split()
    by_name = reduce(lambda a, b: a & b, [like_contains("name", w) for w in words])
    hit = like_contains("npi", q) | by_name
    rows = directory.filter(hit).select("npi", "name", "state", "city", "total_paid", "total_claims")
    return top_page(rows, [desc("total_paid"), "npi"], limit, offset).select(
        "rank", "npi", "name", "state", "city", "total_paid", "total_claims")


def search_procedures(catalog: DataFrame, q: str, limit: int = 20) -> DataFrame:
    """Catalog rows whose code or short description contains q (not split into words)."""
    if q is None or len(q) < 1:
        raise ValueError("procedure search needs at least 1 character")
    hit = like_contains("hcpcs_code", q) | like_contains("short_description", q)
    rows = catalog.filter(hit).select("hcpcs_code", F.col("short_description").alias("description"),
                                      "unique_providers", "total_paid")
    return top_page(rows, [desc("total_paid"), "hcpcs_code"], limit).select(
        "rank", "hcpcs_code", "description", "unique_providers", "total_paid")


def search_all(catalog: DataFrame, directory: DataFrame, q: str, procedures: int = 5,
               providers: int = 10) -> DataFrame | None:
    """Up to five procedures, then up to ten providers, tagged by kind.

    Returns None (no rows) when q is shorter than 2 characters.
    """
    if q is None or len(q) < 2:
        return None
    procs = search_procedures(catalog, q, procedures).select(
        F.col("rank").alias("position"), F.lit("procedure").alias("kind"), F.col("hcpcs_code").alias("id"),
        F.col("description").alias("label"), "total_paid")
    if q.strip():
        provs = search_providers(directory, q, providers)
    else:
        provs = directory.limit(0).select(F.lit(0).alias("rank"), "npi", "name", "total_paid")
    n_procs = procs.select(F.count(F.lit(1))).scalar()
    provs = (provs.withColumn("_n", n_procs)
             .select((F.col("rank") + F.col("_n")).cast("int").alias("position"),
                     F.lit("provider").alias("kind"), F.col("npi").alias("id"), F.col("name").alias("label"),
                     "total_paid"))
    return procs.unionByName(provs)


# Reference SQL (DuckDB) for the searches with the example terms 'health'
# (providers) and 'ra' (procedures), used by the tests.
SEARCH_PROVIDERS_SQL = with_inputs(["directory"], "", """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_paid DESC NULLS LAST, npi) AS INTEGER) AS rank,
         npi, name, state, city, total_paid, total_claims
  FROM directory WHERE npi ILIKE '%health%' OR name ILIKE '%health%') t WHERE rank <= 20""")
SEARCH_PROCEDURES_SQL = with_inputs(["catalog"], "", """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_paid DESC NULLS LAST, hcpcs_code) AS INTEGER) AS rank,
         hcpcs_code, short_description AS description, unique_providers, total_paid
  FROM catalog WHERE hcpcs_code ILIKE '%ra%' OR short_description ILIKE '%ra%') t WHERE rank <= 20""")
SEARCH_ALL_SQL = with_inputs(["directory", "catalog"], """
procs AS (SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_paid DESC NULLS LAST, hcpcs_code) AS INTEGER) AS pos,
           hcpcs_code AS id, short_description AS label, total_paid
    FROM catalog WHERE hcpcs_code ILIKE '%health%' OR short_description ILIKE '%health%') t WHERE pos <= 5),
provs AS (SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_paid DESC NULLS LAST, npi) AS INTEGER) AS pos,
           npi AS id, name AS label, total_paid
    FROM directory WHERE npi ILIKE '%health%' OR name ILIKE '%health%') t WHERE pos <= 10)""", """
SELECT pos AS position, 'procedure' AS kind, id, label, total_paid FROM procs
UNION ALL
SELECT CAST(pos + (SELECT count(*) FROM procs) AS INTEGER) AS position, 'provider' AS kind, id, label, total_paid
FROM provs""")
