"""Map cells of all located providers, and how much of the country a procedure reaches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import measure_sums, ratio, sum_long
from claimlens.operators.exclusions import with_exclusion_flag
from claimlens.operators.views import place_key
from claimlens.sources.sql_inputs import with_inputs

TOP_LEVEL, DEEPEST_LEVEL = 3, 11
EARTH_RADIUS_KM = 6371.0


def _cell(share: Column, level: int) -> Column:
    """The grid index of a position given as a share of the map's width or height."""
    index = F.floor(share * F.lit(float(2 ** level)))
    return F.greatest(F.lit(0), F.least(F.lit(2 ** level - 1), index)).cast("int")


def map_tiles(directory: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    """Located providers summed up in the cells of a web map, for zoom levels 3 to 11.

    Providers are aggregated once, to the deepest level. A cell holds the four
    cells of the next level with half its indexes, so the levels above come from
    those sums and agree with them.
    """
    located = with_exclusion_flag(directory.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()), exclusions)
    across = (F.col("lng") + 180) / 360
    down = (1 - F.asinh(F.tan(F.radians("lat"))) / F.lit(math.pi)) / 2
    deepest = (located.withColumn("x", _cell(across, DEEPEST_LEVEL)).withColumn("y", _cell(down, DEEPEST_LEVEL))
               .groupBy("x", "y").agg(F.count(F.lit(1)).alias("providers"),
                                      sum_long(F.col("is_excluded").cast("int")).alias("excluded"), *measure_sums()))
    levels = F.explode(F.sequence(F.lit(TOP_LEVEL), F.lit(DEEPEST_LEVEL)))
    zoom_out = F.pow(F.lit(2), DEEPEST_LEVEL - F.col("level"))
    return (deepest.withColumn("level", levels)
            .withColumn("x", F.floor(F.col("x") / zoom_out).cast("int"))
            .withColumn("y", F.floor(F.col("y") / zoom_out).cast("int"))
            .groupBy("level", "x", "y")
            .agg(sum_long("providers").alias("providers"), sum_long("excluded").alias("excluded"), *measure_sums()))


def _grid(lat: str, lng: str, size: float) -> list[Column]:
    """The cell of a point in a cubic grid around the globe; no seams at poles or date line."""
    phi, lam = F.radians(lat), F.radians(lng)
    axes = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / size)) for axis in axes]


def _distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance (haversine)."""
    half_lat, half_lng = (F.radians(lat2) - F.radians(lat1)) / 2, (F.radians(lng2) - F.radians(lng1)) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def zips_near(places: DataFrame, centroids: DataFrame, radius_km: float) -> DataFrame:
    """(lat, lng, zip): the ZIPs whose centroid lies within the radius of each distinct place.

    Two points within the radius lie in the same or in touching grid cells, so
    each ZIP is listed in the 27 cells around its own and the rest is an equi-join.
    """
    size = max(radius_km, 1.0)
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    zips = centroids.select("zip", "latitude", "longitude", *[c.alias(f"_z{i}") for i, c in
                                                             enumerate(_grid("latitude", "longitude", size))])
    for i in range(3):
        zips = zips.withColumn("_step", around).withColumn(f"_c{i}", F.col(f"_z{i}") + F.col("_step"))
    cells = places.select("lat", "lng", *[c.alias(f"_c{i}") for i, c in enumerate(_grid("lat", "lng", size))])
    return (cells.join(zips, ["_c0", "_c1", "_c2"])
            .filter(_distance_km("lat", "lng", "latitude", "longitude") <= radius_km).select("lat", "lng", "zip"))


def zip_blocks(centroids: DataFrame) -> DataFrame:
    """(zip, block, bit): every ZIP once, in blocks of 64 neighbours, with its own bit in the block.

    One task numbers the ZIPs; a country has some ten thousand, whatever is billed.
    """
    zips = centroids.filter(F.col("zip").isNotNull()).groupBy("zip").agg(F.min(place_key("latitude", "longitude")).alias("place"))
    number = F.row_number().over(Window.orderBy("place", "zip")) - 1
    return zips.select("zip", F.floor(number / 64).cast("int").alias("block"),
                       F.call_function("shiftleft", F.lit(1).cast("bigint"), number % 64).alias("bit"))


def blocks_near(places: DataFrame, centroids: DataFrame, radius_km: float) -> DataFrame:
    """(lat, lng, block, zips): the ZIPs within the radius of each distinct place, as the set bits of their blocks."""
    return (zips_near(places, centroids, radius_km).join(zip_blocks(centroids), "zip")
            .groupBy("lat", "lng", "block").agg(F.bit_or("bit").alias("zips")))


def procedure_access(provider_procedure_yearly: DataFrame, directory: DataFrame, centroids: DataFrame,
                     radius_km: float = 50.0) -> DataFrame:
    """Per code and year: located providers billing it and the share of ZIPs near one of them.

    Providers are reduced to their distinct places first; there are at most as
    many as ZIPs, however many providers bill a code. What the places of a code
    reach is merged block by block, so no task holds a row per code, year and ZIP.
    """
    located = (directory.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select("npi", "lat", "lng"))
    billed = provider_procedure_yearly.select("npi", "hcpcs_code", "year").join(located, "npi", "left")
    by_place = billed.groupBy("hcpcs_code", "year", "lat", "lng").agg(F.count("lat").alias("_n"))
    providers = by_place.groupBy("hcpcs_code", "year").agg(sum_long("_n").alias("located_providers"))
    near = blocks_near(located.select("lat", "lng").distinct(), centroids, radius_km)
    reached = (by_place.join(near, ["lat", "lng"]).groupBy("hcpcs_code", "year", "block").agg(F.bit_or("zips").alias("_zips"))
               .groupBy("hcpcs_code", "year").agg(F.sum(F.bit_count("_zips")).alias("_reached")))
    all_zips = centroids.select(F.count_distinct("zip").alias("n")).scalar()
    in_reach = F.coalesce(F.col("_reached"), F.lit(0)).cast("bigint")
    return (providers.join(reached, ["hcpcs_code", "year"], "left")
            .withColumn("zips_in_reach", in_reach)
            .select("hcpcs_code", "year", "located_providers", "zips_in_reach",
                    ratio("zips_in_reach", all_zips).alias("reach_share")))


# Reference SQL (DuckDB): each level computed from the providers' own positions, and every
# distance between a provider's place and a ZIP.
BUILD_MAP_TILES_SQL = with_inputs(["directory", "excl"], """
levels AS (SELECT CAST(unnest(range(3, 12)) AS INTEGER) AS level),
located AS (SELECT d.*, d.npi IN (SELECT npi FROM excl) AS listed FROM directory d
            WHERE lat IS NOT NULL AND lng IS NOT NULL),
placed AS (SELECT level, listed, total_beneficiaries, total_claims, total_paid,
    CAST(greatest(0, least(2 ** level - 1, floor((lng + 180) / 360 * 2 ** level))) AS INTEGER) AS x,
    CAST(greatest(0, least(2 ** level - 1, floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** level))) AS INTEGER) AS y
    FROM located, levels)""", """
SELECT level, x, y, count(*) AS providers, CAST(count(*) FILTER (listed) AS BIGINT) AS excluded,
       CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries, CAST(sum(total_claims) AS BIGINT) AS total_claims,
       CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
FROM placed GROUP BY level, x, y""")
PROCEDURE_ACCESS_SQL = with_inputs(["lines", "centroids", "directory"], """
billed AS (SELECT DISTINCT npi, hcpcs_code, CAST(left(month, 4) AS INTEGER) AS year FROM lines),
placed AS (SELECT b.hcpcs_code, b.year, d.npi, d.lat, d.lng FROM billed b
           LEFT JOIN directory d ON d.npi = b.npi AND d.lat IS NOT NULL AND d.lng IS NOT NULL),
places AS (SELECT DISTINCT lat, lng FROM placed WHERE npi IS NOT NULL),
near AS (SELECT lat, lng, zip FROM places, centroids
    WHERE 2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lng) / 2) ** 2))) <= 50),
reached AS (SELECT p.hcpcs_code, p.year, count(DISTINCT n.zip) AS zips FROM
    (SELECT DISTINCT hcpcs_code, year, lat, lng FROM placed) p JOIN near n ON n.lat = p.lat AND n.lng = p.lng
    GROUP BY ALL)""", """
SELECT p.hcpcs_code, p.year, count(p.npi) AS located_providers, CAST(coalesce(max(r.zips), 0) AS BIGINT) AS zips_in_reach,
       CAST(coalesce(max(r.zips), 0) AS DOUBLE) / nullif((SELECT count(DISTINCT zip) FROM centroids), 0) AS reach_share
FROM placed p LEFT JOIN reached r ON r.hcpcs_code = p.hcpcs_code AND r.year = p.year
GROUP BY p.hcpcs_code, p.year""")
