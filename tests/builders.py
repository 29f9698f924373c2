"""Small in-memory inputs for hand-worked cases.

Every value here is made up for the tests; the builders fill columns a case
does not care about with plain defaults.
"""

from __future__ import annotations

from decimal import Decimal

from claimlens.sources import readers
from claimlens.sources.schemas import (
    EXCLUSION_TYPES_RAW,
    EXCLUSIONS_RAW,
    GAZETTEER_RAW,
    PROCEDURE_CODES_RAW,
    REGISTRY_RAW,
    SPENDING_RAW,
)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def spending_raw(spark, rows):
    """rows: (npi, servicing, code, month, benes, claims, paid) tuples."""
    data = [(r[0], r[1], r[2], r[3], r[4], r[5], money(r[6])) for r in rows]
    return spark.createDataFrame(data, SPENDING_RAW)


def lines(spark, rows):
    """Cleaned lines from (npi, code, month, claims, paid) tuples (one beneficiary, no servicing)."""
    return readers.clean_spending(spending_raw(spark, [(n, None, c, m, 1, k, p) for n, c, m, k, p in rows]))


def registry_raw(spark, rows):
    """rows: dicts with npi and any registry fields."""
    fields = [f.name for f in REGISTRY_RAW.fields]
    defaults = {"entity_type_code": "1", "taxonomy_1": "207Q00000X", "practice_address_1": "1 MAIN ST",
                "practice_city": "TOWN"}
    data = [tuple({**defaults, **r}.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, REGISTRY_RAW)


def registry(spark, rows):
    return readers.clean_registry(registry_raw(spark, rows))


def gazetteer_raw(spark, rows):
    """rows: (geoid, lat, lng)."""
    return spark.createDataFrame([(g, 1, 0, 1.0, 0.0, lat, lng) for g, lat, lng in rows], GAZETTEER_RAW)


def centroids(spark, rows):
    return readers.clean_zip_centroids(gazetteer_raw(spark, rows))


def exclusions_raw(spark, rows):
    """rows: dicts with any exclusion fields (raw text)."""
    fields = [f.name for f in EXCLUSIONS_RAW.fields]
    defaults = {"lastname": "LAST", "firstname": "FIRST", "busname": " ", "specialty": "", "excltype": "A1",
                "excldate": "20200101", "reindate": "00000000", "state": "CA", "waiverdate": "00000000",
                "wvrstate": " "}
    data = [tuple({**defaults, **r}.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, EXCLUSIONS_RAW)


def exclusions(spark, rows):
    return readers.clean_exclusions(exclusions_raw(spark, rows))


def procedure_codes(spark, rows):
    return spark.createDataFrame(rows, PROCEDURE_CODES_RAW)


def exclusion_types(spark, rows):
    return spark.createDataFrame(rows, EXCLUSION_TYPES_RAW)
