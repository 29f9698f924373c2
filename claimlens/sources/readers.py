"""Readers for the raw inputs and the cleaning step of each.

Each source is split in two: a file read with an explicit schema
(``read_raw``) and a cleaning function from the raw DataFrame to the shape the
operators use. The cleaning functions are plain projections and filters, so
Catalyst pushes the filters and the column pruning down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.columns import pad_zip, strip_space
from claimlens.sources.schemas import RAW_SCHEMAS

# The ten-zero NPI marks an exclusion entry without an identifier.
NO_NPI = "0000000000"

EXCLUSION_FIELDS = ("npi", "lastname", "firstname", "busname", "specialty", "excltype", "excldate",
                    "reindate", "state")

REGISTRY_FIELDS = ("org_name", "first_name", "last_name", "credentials", "taxonomy_1", "practice_address_1",
                   "practice_city", "practice_state", "practice_zip", "mailing_zip", "practice_phone",
                   "enumeration_date", "sex")


# Formats of the files as published: a tab-separated gazetteer, the rest comma-separated. The payment
# lines are one very large file without line breaks in its fields, which tasks can share.
PUBLISHED_FORMATS = {"provider_spending": "csv_lines", "provider_registry": "csv", "zip_gazetteer": "tsv",
                     "procedure_codes": "csv", "exclusion_list": "csv"}


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv", "csv_lines": ".csv", "tsv": ".txt"}.get(fmt, "")
    return f"{folder.rstrip('/')}/{name}{suffix}"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input with its fixed schema.

    Parquet is the default. Delimited text (``csv``, or ``tsv`` for the
    tab-separated gazetteer) has a header line and columns in the order of
    the schema; header names are not trusted (a padded header cell would
    otherwise become part of a column name). Doubled quotes are escapes, and
    quoted fields may hold line breaks, so one task reads a whole file. Use
    ``csv_lines`` for one very large file without line breaks in its fields:
    it is split between tasks. An empty field is null. Text fields keep their
    blanks, which the cleaning steps handle; numeric fields of the gazetteer
    may be padded.
    """
    schema = RAW_SCHEMAS[name]
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt in ("csv", "csv_lines", "tsv"):
        numeric = name == "zip_gazetteer"
        return (spark.read.schema(schema)
                .option("header", True).option("enforceSchema", True)
                .option("sep", "\t" if fmt == "tsv" else ",")
                .option("quote", '"').option("escape", '"')
                .option("ignoreLeadingWhiteSpace", numeric).option("ignoreTrailingWhiteSpace", numeric)
                .option("multiLine", fmt == "csv").option("lineSep", "\n").option("mode", "FAILFAST")
                .csv(path))
    raise ValueError(f"unsupported format: {fmt}")


def clean_spending(raw: DataFrame) -> DataFrame:
    """Payment lines with snake-case names; every row kept, values as given.

    Only an empty servicing NPI is made null.
    """
    s = F.col("servicing_provider_npi_num")
    return raw.select(
        F.col("billing_provider_npi_num").alias("npi"),
        F.when(s != "", s).alias("servicing_npi"),
        F.col("hcpcs_code"),
        F.col("claim_from_month").alias("month"),
        F.col("total_unique_beneficiaries").alias("total_beneficiaries"),
        F.col("total_claims"),
        F.col("total_paid"),
    )


def clean_registry(raw: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Registry columns in use, with the numeric identifier made text.

    ``columns`` maps the names used here to a registry file's own names, for
    registries laid out differently (for example ``{"practice_zip": "zip"}``).
    """
    source = dict(columns or {})
    npi = F.col(source.get("npi", "npi"))
    text_npi = F.when(npi.cast("string").rlike(r"^[0-9]+$"), npi.cast("decimal(20,0)").cast("string")) \
        .otherwise(npi.cast("string")) if columns else npi.cast("string")
    return raw.select(text_npi.alias("npi"), *[F.col(source.get(c, c)).alias(c) for c in REGISTRY_FIELDS])


def clean_zip_centroids(raw: DataFrame) -> DataFrame:
    """Five-digit ZIP (leading zeros restored) with its centroid."""
    return raw.select(
        pad_zip("geoid").alias("zip"),
        F.col("intptlat").alias("latitude"),
        F.col("intptlong").alias("longitude"),
    )


def trimmed_exclusions(raw: DataFrame) -> DataFrame:
    """The nine used exclusion fields with surrounding white space removed."""
    return raw.select(*[strip_space(c).alias(c) for c in EXCLUSION_FIELDS])


def usable_npi(npi: str = "npi"):
    c = F.col(npi)
    return c.isNotNull() & (c != "") & (c != NO_NPI)


def clean_exclusions(raw: DataFrame) -> DataFrame:
    """Entries whose trimmed NPI is usable; no dedup, no case folding."""
    return trimmed_exclusions(raw).filter(usable_npi())


def clean_procedure_codes(raw: DataFrame) -> DataFrame:
    return raw.select("hcpcs_code", "short_description", "long_description")


def clean_exclusion_types(raw: DataFrame) -> DataFrame:
    return raw.select("excltype", "label", "citation")
