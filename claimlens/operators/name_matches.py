"""Exclusion entries without an NPI, matched to paid providers by similar name.

Names at most k edits apart share at least one of k + 1 pieces: cut one name into
k + 1 pieces, and k edits leave one piece whole, moved by at most k characters.
Directory names are indexed by their pieces and entry names looked up by the
texts at the possible places, so only names with a common piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.sources.readers import trimmed_exclusions, usable_npi
from claimlens.sources.sql_inputs import with_inputs

ENTRY_KEY = ("entry_name", "entry_state", "excltype", "excldate")


def plain_name(name: Column) -> Column:
    """Upper case, trimmed, each run of white space of any script made one blank."""
    return F.trim(F.regexp_replace(F.upper(name), r"(?U)\s+", " "))


def entries_without_npi(raw_exclusions: DataFrame) -> DataFrame:
    """Distinct named entries of the raw list whose NPI is missing, blank or all zeros."""
    e = trimmed_exclusions(raw_exclusions).filter(~usable_npi())
    e = e.select(*[F.coalesce(c, F.lit("")).alias(c)
                   for c in ("lastname", "firstname", "busname", "state", "excltype", "excldate")])
    named = e.filter((F.col("busname") != "") | (F.col("lastname") != "") | (F.col("firstname") != ""))
    person = F.concat("lastname", F.lit(", "), "firstname")
    name = F.when(F.col("busname") != "", F.col("busname")).otherwise(person)
    return named.select(plain_name(name).alias("entry_name"), F.col("state").alias("entry_state"), "excltype",
                        "excldate").distinct()


def _piece_start(length: Column, i: int | Column, pieces: int) -> Column:
    return F.floor(length * i / pieces).cast("int")


def similar_names(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """(state, left_name, right_name, distance) of distinct names at most ``max_distance`` edits apart.

    Both frames have distinct (state, name) rows.
    """
    pieces = max_distance + 1
    size = F.char_length("right_name")
    indexed = right.select("state", F.col("name").alias("right_name")).withColumn("_length", size)
    indexed = indexed.select("state", "right_name", "_length", F.explode(F.array(*[
        F.struct(F.lit(i).alias("piece"), F.substring(
            F.col("right_name"), _piece_start(F.col("_length"), i, pieces) + 1,
            _piece_start(F.col("_length"), i + 1, pieces) - _piece_start(F.col("_length"), i, pieces)).alias("text"))
        for i in range(pieces)])).alias("_key"))

    # Each text once per length and piece, so that no task has to make a table of keys distinct.
    name, length = F.col("left_name"), F.col("_length")
    start, end = (_piece_start(length, i, pieces) for i in (F.col("piece"), F.col("piece") + 1))
    places = F.filter(F.sequence(F.col("_start") - max_distance, F.col("_start") + max_distance),
                      lambda at: (at >= 0) & (at + F.col("_size") <= F.char_length(name)))
    # An empty piece is found in every name, at any place.
    texts = F.when(F.col("_size") == 0, F.array(F.lit(""))).otherwise(
        F.array_distinct(F.transform(places, lambda at: F.substring(name, at + 1, F.col("_size")))))
    looked_up = (left.select("state", F.col("name").alias("left_name"))
                 .withColumn("_length", F.explode(F.sequence(F.char_length(name) - max_distance, F.char_length(name) + max_distance)))
                 .filter(length >= 0).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
                 .withColumns({"_start": start, "_size": end - start}).withColumn("text", F.explode(texts))
                 .select("state", "left_name", "_length", F.struct("piece", "text").alias("_key")))

    distance = F.levenshtein("left_name", "right_name", max_distance)
    return (looked_up.join(indexed, ["state", "_length", "_key"]).withColumn("distance", distance)
            .filter(F.col("distance") >= 0).select("state", "left_name", "right_name", "distance").distinct())


def exclusion_name_matches(raw_exclusions: DataFrame, directory: DataFrame, max_distance: int = 2) -> DataFrame:
    """Per entry without an NPI: the paid providers of its state with a similar name.

    Entries without such a provider keep one row with null provider columns.
    """
    entries = entries_without_npi(raw_exclusions)
    providers = (directory.filter(F.col("state").isNotNull())
                 .select("state", plain_name(F.col("name")).alias("right_name"), "npi", "name", "total_paid"))
    similar = similar_names(
        entries.filter(F.col("entry_state") != "").select(F.col("entry_state").alias("state"),
                                                          F.col("entry_name").alias("name")).distinct(),
        providers.select("state", F.col("right_name").alias("name")).distinct(), max_distance)
    found = (similar.join(providers, ["state", "right_name"])
             .select(F.col("state").alias("entry_state"), F.col("left_name").alias("entry_name"), "npi", "name",
                     "total_paid", "distance"))
    return (entries.join(found, ["entry_name", "entry_state"], "left")
            .select(*ENTRY_KEY, "npi", "name", "total_paid", "distance"))


# Reference SQL (DuckDB): every pair of names within a state, compared.
EXCLUSION_NAME_MATCHES_SQL = with_inputs(["directory"], r"""
trimmed AS (SELECT regexp_replace(coalesce(npi, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS npi,
    regexp_replace(coalesce(busname, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS busname,
    regexp_replace(coalesce(lastname, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS lastname,
    regexp_replace(coalesce(firstname, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS firstname,
    regexp_replace(coalesce(state, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS entry_state,
    regexp_replace(excltype, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS excltype,
    regexp_replace(excldate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS excldate FROM exclusion_list),
entries AS (SELECT DISTINCT trim(regexp_replace(upper(CASE WHEN busname <> '' THEN busname
        ELSE lastname || ', ' || firstname END), '[\s\p{Z}]+', ' ', 'g')) AS entry_name, entry_state, excltype, excldate
    FROM trimmed WHERE npi IN ('', '0000000000') AND (busname <> '' OR lastname <> '' OR firstname <> '')),
named AS (SELECT npi, name, state, total_paid,
    trim(regexp_replace(upper(name), '[\s\p{Z}]+', ' ', 'g')) AS plain FROM directory)""", """
SELECT e.entry_name, e.entry_state, e.excltype, e.excldate, n.npi, n.name, n.total_paid,
       CAST(levenshtein(e.entry_name, n.plain) AS INTEGER) AS distance
FROM entries e LEFT JOIN named n ON n.state = e.entry_state AND e.entry_state <> ''
     AND abs(length(n.plain) - length(e.entry_name)) <= 2 AND levenshtein(e.entry_name, n.plain) <= 2""")
