"""Paid providers who may be barred providers back under another identifier.

A barred provider who registers anew keeps an address, a phone or a name.
Both sides are described by such traits, and providers are linked to listed ones
with an equal trait. A trait that very many share, such as the phone of a billing
service, is compared in parts, so no task gets all of its providers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import strip_space
from claimlens.sources.readers import usable_npi
from claimlens.sources.sql_inputs import with_inputs

# Traits and whether each is one of a name, an address or a phone.
EVIDENCE = {"organisation": "same_name", "person": "same_name", "address": "same_address", "phone": "same_phone"}

PARTS = 32


def letters_and_digits(name: str) -> Column:
    """Lower-case letters of any script and digits; null if there are none."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def _both(a: Column, b: Column) -> Column:
    """Two values as one; null if either is missing."""
    return F.concat(a, F.lit("|"), b)


def _zip5(name: str) -> Column:
    return F.nullif(F.substring(F.regexp_replace(name, "[^0-9]", ""), 1, 5), F.lit(""))


def _traits(rows: DataFrame, **traits: Column) -> DataFrame:
    """(npi, trait, value), one row per different value that is there."""
    listed = F.array(*[F.struct(F.lit(name).alias("trait"), value.alias("value")) for name, value in traits.items()])
    return rows.select("npi", F.inline(listed)).filter("value is not null").distinct()


def registry_traits(registry: DataFrame) -> DataFrame:
    return _traits(registry, organisation=letters_and_digits("org_name"),
                   person=_both(letters_and_digits("last_name"), letters_and_digits("first_name")),
                   address=_both(letters_and_digits("practice_address_1"), _zip5("practice_zip")),
                   phone=letters_and_digits("practice_phone"))


def listed_traits(exclusion_list: DataFrame) -> DataFrame:
    """Traits of the usable entries of the raw exclusion list."""
    usable = exclusion_list.withColumn("npi", strip_space("npi")).filter(usable_npi())
    return _traits(usable, organisation=letters_and_digits("busname"),
                   person=_both(letters_and_digits("lastname"), letters_and_digits("firstname")),
                   address=_both(letters_and_digits("address"), _zip5("zip")))


def reappearing_providers(paid: DataFrame, registry: DataFrame, exclusion_list: DataFrame) -> DataFrame:
    """Per unlisted paid provider and listed NPI that share a trait: which evidence agrees, and the provider's paid.

    ``paid`` has npi and total_paid of every billing provider, ``exclusion_list``
    the raw entries. Names count as equal when the organisation names, or last
    and first name, agree within one row of the listed NPI; addresses need the
    same ZIP. Repeated entries add nothing.
    """
    entries = listed_traits(exclusion_list)
    listed = (exclusion_list.select(strip_space("npi").alias("npi")).filter(usable_npi()).distinct())
    of_registry = registry_traits(registry)
    barred = entries.unionByName(of_registry.join(listed, "npi", "left_semi")).distinct().select(
        F.col("npi").alias("listed_npi"), "trait", "value", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    suspects = of_registry.join(listed, "npi", "left_anti").withColumn("part", F.pmod(F.hash("npi"), F.lit(PARTS)))
    agreeing = suspects.join(barred, ["trait", "value", "part"])
    found = agreeing.groupBy("npi", "listed_npi").agg(*[
        F.bool_or(F.col("trait").isin([t for t, kind in EVIDENCE.items() if kind == name])).alias(name)
        for name in dict.fromkeys(EVIDENCE.values())])
    return (found.join(paid.select("npi", "total_paid"), "npi")
            .select("npi", "listed_npi", "same_name", "same_address", "same_phone", "total_paid"))


def _plain(column: str) -> str:
    return f"nullif(regexp_replace(lower({column}), '[^\\p{{L}}\\p{{Nd}}]', '', 'g'), '')"


def _first_five(column: str) -> str:
    return f"nullif(substr(regexp_replace({column}, '[^0-9]', '', 'g'), 1, 5), '')"


REAPPEARING_PROVIDERS_SQL = with_inputs(["directory", "registry", "excl"], f"""
registered AS (SELECT npi, {_plain('org_name')} AS org, {_plain('last_name')} AS last, {_plain('first_name')} AS first,
                      {_plain('practice_address_1')} AS address, {_first_five('practice_zip')} AS zip, {_plain('practice_phone')} AS phone
               FROM registry),
entries AS (SELECT regexp_replace(npi, '^\\s+|\\s+$', '', 'g') AS npi, {_plain('busname')} AS org, {_plain('lastname')} AS last,
                   {_plain('firstname')} AS first, {_plain('address')} AS address, {_first_five('zip')} AS zip, NULL::VARCHAR AS phone
            FROM exclusion_list),
barred AS (SELECT * FROM entries WHERE npi IN (SELECT npi FROM excl)
           UNION ALL SELECT * FROM registered WHERE npi IN (SELECT npi FROM excl)),
suspects AS (SELECT r.*, d.total_paid FROM registered r JOIN directory d ON d.npi = r.npi WHERE r.npi NOT IN (SELECT npi FROM excl)),
agreeing AS (
  SELECT s.npi, b.npi AS listed_npi, 'name' AS kind FROM suspects s JOIN barred b ON s.org = b.org
  UNION ALL SELECT s.npi, b.npi, 'name' FROM suspects s JOIN barred b ON s.last = b.last AND s.first = b.first
  UNION ALL SELECT s.npi, b.npi, 'address' FROM suspects s JOIN barred b ON s.address = b.address AND s.zip = b.zip
  UNION ALL SELECT s.npi, b.npi, 'phone' FROM suspects s JOIN barred b ON s.phone = b.phone)""", """
SELECT a.npi, a.listed_npi, bool_or(kind = 'name') AS same_name, bool_or(kind = 'address') AS same_address,
       bool_or(kind = 'phone') AS same_phone, any_value(s.total_paid) AS total_paid
FROM agreeing a JOIN suspects s ON s.npi = a.npi GROUP BY a.npi, a.listed_npi""")
