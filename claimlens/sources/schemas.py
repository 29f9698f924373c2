"""Explicit schemas of the six raw inputs, as the jobs receive them.

Reading with a fixed schema avoids inference (a full extra pass over a large
file) and makes a drifted file fail loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Monthly payment lines: one billing provider, servicing provider, code, month.
SPENDING_RAW = StructType(
    _strings("billing_provider_npi_num", "servicing_provider_npi_num", "hcpcs_code", "claim_from_month")
    + [
        StructField("total_unique_beneficiaries", LongType(), True),
        StructField("total_claims", LongType(), True),
        StructField("total_paid", MONEY, True),
    ]
)

# Provider registry, one row per registered provider.
REGISTRY_RAW = StructType(
    [StructField("npi", LongType(), True)]
    + _strings("entity_type_code", "org_name", "first_name", "last_name", "credentials", "taxonomy_1",
               "practice_address_1", "practice_city", "practice_state", "practice_zip", "mailing_zip",
               "practice_phone")
    + [StructField("enumeration_date", DateType(), True)]
    + _strings("sex")
)

# ZIP code areas with land/water area and centroid.
GAZETTEER_RAW = StructType(
    [
        StructField("geoid", LongType(), True),
        StructField("aland", LongType(), True),
        StructField("awater", LongType(), True),
        StructField("aland_sqmi", DoubleType(), True),
        StructField("awater_sqmi", DoubleType(), True),
        StructField("intptlat", DoubleType(), True),
        StructField("intptlong", DoubleType(), True),
    ]
)

# Exclusion list: every field is raw text.
EXCLUSIONS_RAW = StructType(
    _strings("lastname", "firstname", "midname", "busname", "general", "specialty", "upin", "npi", "dob",
             "address", "city", "state", "zip", "excltype", "excldate", "reindate", "waiverdate", "wvrstate")
)

PROCEDURE_CODES_RAW = StructType(_strings("hcpcs_code", "short_description", "long_description"))

EXCLUSION_TYPES_RAW = StructType(_strings("excltype", "label", "citation"))

RAW_SCHEMAS = {
    "provider_spending": SPENDING_RAW,
    "provider_registry": REGISTRY_RAW,
    "zip_gazetteer": GAZETTEER_RAW,
    "exclusion_list": EXCLUSIONS_RAW,
    "procedure_codes": PROCEDURE_CODES_RAW,
    "exclusion_types": EXCLUSION_TYPES_RAW,
}
