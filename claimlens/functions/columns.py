"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.sources.schemas import MONEY

MEASURES = ("total_beneficiaries", "total_claims", "total_paid")

# Leading and trailing white space of any script, the no-break space included.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_money(c: str | Column) -> Column:
    """Sum of a decimal(18,2) amount, cast back to decimal(18,2)."""
    return F.sum(col(c)).cast(MONEY)


def sum_long(c: str | Column) -> Column:
    return F.sum(col(c)).cast("bigint")


def measure_sums(prefix: str = "") -> list[Column]:
    """The three additive measures summed under their own names."""
    return [
        sum_long(f"{prefix}total_beneficiaries").alias("total_beneficiaries"),
        sum_long(f"{prefix}total_claims").alias("total_claims"),
        sum_money(f"{prefix}total_paid").alias("total_paid"),
    ]


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as doubles; null when the denominator is 0 or null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def per_claim(paid: str | Column = "total_paid", claims: str | Column = "total_claims") -> Column:
    """Paid per claim as a double, null when claims are 0."""
    return ratio(paid, claims)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def zip5(c: str | Column) -> Column:
    """First five characters of a 5- or 9-digit ZIP text."""
    return F.substring(col(c), 1, 5)


def pad_zip(c: str | Column) -> Column:
    """A ZIP stored as a number, as five-digit text with its leading zeros back."""
    text = col(c).cast("string")
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


def person_or_org_name(org: str | Column = "org_name", last: str | Column = "last_name",
                       first: str | Column = "first_name") -> Column:
    """Organisation name, else 'LAST, FIRST' with missing parts as empty text.

    Never null: a person with no first name is 'LAST, ', one with no names ', '.
    """
    person = F.concat(F.coalesce(col(last), F.lit("")), F.lit(", "), F.coalesce(col(first), F.lit("")))
    return F.coalesce(col(org), person)


def yyyymmdd_date(c: str | Column) -> Column:
    """Exactly eight digits forming a real calendar date, else null."""
    text = col(c)
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def round_tenth(c: str | Column) -> Column:
    """Round half-to-even on the tenth: rint(x * 10) / 10."""
    return F.rint(col(c) * F.lit(10.0)) / F.lit(10.0)


def round_hundredth(c: str | Column) -> Column:
    return F.rint(col(c) * F.lit(100.0)) / F.lit(100.0)


def like_contains(c: str | Column, q: str) -> Column:
    """Case-insensitive 'contains' where '%' and '_' in q are wildcards.

    Backslashes in q are literal, so they are doubled for Spark's LIKE escape.
    """
    pattern = "%" + q.replace("\\", "\\\\") + "%"
    return col(c).ilike(pattern)


def month_key(c: str | Column = "month") -> Column:
    """'YYYY-MM' as the integer YYYYMM, which orders like the text.

    Aggregating min/max over an integer keeps Spark on hash aggregation with
    map-side partial results; min/max over text would force a sort of every
    input row before the shuffle. Text not of the form YYYY-MM gives null
    (payment months are promised in that form; the validation job reports
    any that are not).
    """
    text = col(c)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}\z"),
                  F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2)).try_cast("int"))


def month_text(key: str | Column) -> Column:
    """Inverse of ``month_key``: YYYYMM back to 'YYYY-MM'."""
    k = col(key)
    return F.concat(F.lpad(F.floor(k / 100).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad((k % 100).cast("string"), 2, "0"))


def year_of_month(c: str | Column = "month") -> Column:
    """Calendar year of a 'YYYY-MM' text as int (null when not a number)."""
    return F.substring(col(c), 1, 4).try_cast("int")


SORT_KEYS_PROVIDER = ("total_paid", "total_claims", "total_beneficiaries", "per_claim")
SORT_KEYS_CODE_ROWS = ("total_paid", "total_claims", "per_claim")
SORT_KEYS_PROCEDURE = ("total_paid", "unique_providers", "total_claims")


def pick_sort(sort_by: str | None, allowed: tuple[str, ...]) -> str:
    """An unknown sort key silently means total_paid."""
    return sort_by if sort_by in allowed else "total_paid"


def given(value) -> bool:
    """True for a key argument that selects something: a non-empty text or a Column
    (for example a scalar subquery). None and empty text mean "no filter"."""
    return isinstance(value, Column) or bool(value)
