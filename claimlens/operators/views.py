"""All located providers in a map view, read from a table laid out by place.

Every provider gets a key that interleaves the bits of its latitude and
longitude, so that places near one another have keys near one another. The table
is sorted by the key and split into folders by its first bits. A view is covered
by a few squares of the map; each square is one range of keys. A query thus reads
only the folders and row groups of these ranges, and then compares coordinates.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.sources.sql_inputs import with_inputs

# Bits of each coordinate in the key, and of the key in a folder's name.
BITS = 16
FOLDER_BITS = 12

# Squares that cover a view are halved until there are this many.
SQUARES = 32

# South, west, north and east of the view answered by default.
VIEW = (35.0, -100.0, 42.0, -85.0)

COLUMNS = ["npi", "name", "state", "city", "lat", "lng", "total_paid", "total_claims", "total_beneficiaries"]

SCHEMA = ("npi string, name string, state string, city string, lat double, lng double, total_paid decimal(18,2), total_claims bigint, "
          "total_beneficiaries bigint, place bigint, folder bigint")


def cell(value: float, low: float, high: float) -> int:
    return min(max(int((value - low) / (high - low) * (1 << BITS)), 0), (1 << BITS) - 1)


def _spread(bits: Column) -> Column:
    """A 16-bit number with a zero behind each of its bits."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
    return bits


def place_key(lat: str = "lat", lng: str = "lng") -> Column:
    """The interleaved bits of a place, latitude first."""
    def cells(name: str, low: float, size: float) -> Column:
        return F.least(F.greatest(F.floor((F.col(name) - low) / size * (1 << BITS)), F.lit(0)), F.lit((1 << BITS) - 1)).cast("bigint")

    return F.shiftleft(_spread(cells(lat, -90.0, 180.0)), 1).bitwiseOR(_spread(cells(lng, -180.0, 360.0)))


def by_place(located: DataFrame) -> DataFrame:
    """Located providers with ``place`` and ``folder``, sorted for writing; split the table by ``folder``."""
    keyed = located.select(*COLUMNS, place_key().alias("place")).withColumn("folder", F.shiftright("place", 2 * BITS - FOLDER_BITS))
    return keyed.repartitionByRange("place").sortWithinPartitions("folder", "place")


def covering_ranges(south: float, west: float, north: float, east: float) -> list[tuple[int, int]]:
    """Ranges of place keys, both ends included, that together hold every place in a view."""
    rows, columns = (cell(south, -90, 90), cell(north, -90, 90)), (cell(west, -180, 180), cell(east, -180, 180))
    squares, step = [(0, 0, 0)], BITS  # (key prefix, row, column) of squares with sides of 2**step cells
    while step and len(squares) < SQUARES:
        step -= 1
        squares = [(prefix << 2 | i << 1 | j, 2 * row + i, 2 * column + j) for prefix, row, column in squares for i in (0, 1) for j in (0, 1)
                   if (2 * row + i) <= rows[1] >> step and (2 * row + i) >= rows[0] >> step
                   and (2 * column + j) <= columns[1] >> step and (2 * column + j) >= columns[0] >> step]
    ranges: list[tuple[int, int]] = []
    for prefix, _, _ in sorted(squares):
        low, high = prefix << 2 * step, (prefix + 1 << 2 * step) - 1
        if ranges and ranges[-1][1] + 1 == low:
            ranges[-1] = (ranges[-1][0], high)
        else:
            ranges.append((low, high))
    return ranges


def in_view(placed: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    """All rows of a table written ``by_place`` whose coordinates lie in the view, borders included.

    With ``west`` above ``east`` the view crosses the 180th meridian.
    """
    if south > north:
        return placed.limit(0).select(*COLUMNS)
    spans = [(west, east)] if west <= east else [(west, 180.0), (-180.0, east)]
    shift = 2 * BITS - FOLDER_BITS
    ranges = [r for span in spans for r in covering_ranges(south, span[0], north, span[1])]
    keys = reduce(or_, (F.col("place").between(a, b) & F.col("folder").between(a >> shift, b >> shift) for a, b in ranges))
    folders = reduce(or_, (F.col("folder").between(a >> shift, b >> shift) for a, b in ranges))
    columns = reduce(or_, (F.col("lng").between(*span) for span in spans))
    return placed.filter(folders & keys & F.col("lat").between(south, north) & columns).select(*COLUMNS)


PROVIDERS_IN_VIEW_SQL = with_inputs(["directory"], "", f"""
SELECT {', '.join(COLUMNS)} FROM directory
WHERE lat BETWEEN {VIEW[0]} AND {VIEW[2]} AND lng BETWEEN {VIEW[1]} AND {VIEW[3]}""")
