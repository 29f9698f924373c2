"""Exact numbers of different providers for any range of months, from a small stored table.

A provider billing a code in a range is counted once, in its first month of the
range: the month whose previous month with that code lies before the range. So
it is enough to store, per code, state, month and previous month, how many
providers there are. Any range is then a sum over that table. Counts add up,
deliveries of whole new months included, and the table's size depends on codes,
states and months, not on providers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import sum_long
from claimlens.sources.sql_inputs import with_inputs

# The range answered by default: the first year of the public-health emergency.
MONTH_FROM, MONTH_TO = "2020-03", "2021-02"


def billing_returns(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per code, state, month and previous month of the same provider with the code: the number of providers.

    ``previous`` is null in a provider's first month with the code. The state is
    null for providers without a registry entry or a state.
    """
    months = lines.select("npi", "hcpcs_code", F.coalesce("month", F.lit("")).alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("npi", "hcpcs_code").orderBy("month"))
    per_state = months.withColumn("previous", before).join(registry.select("npi", F.col("practice_state").alias("state")), "npi", "left")
    return per_state.groupBy("hcpcs_code", "state", "month", "previous").agg(F.count(F.lit(1)).alias("providers"))


def unique_providers(returns: DataFrame, month_from: str | None = MONTH_FROM, month_to: str | None = MONTH_TO) -> DataFrame:
    """Per code and state: the different providers with a line from ``month_from`` to ``month_to``, both included.

    Months compare as text; an empty end is open.
    """
    first = F.col("previous").isNull()
    inside = F.lit(True)
    if month_from:
        first, inside = first | (F.col("previous") < month_from), F.col("month") >= month_from
    if month_to:
        inside = inside & (F.col("month") <= month_to)
    return returns.filter(inside & first).groupBy("hcpcs_code", "state").agg(sum_long("providers").alias("unique_providers"))


UNIQUE_PROVIDERS_IN_PERIOD_SQL = with_inputs(["lines", "registry"], "", f"""
SELECT l.hcpcs_code, r.practice_state AS state, count(DISTINCT l.npi) AS unique_providers
FROM lines l LEFT JOIN registry r ON r.npi = l.npi
WHERE l.month BETWEEN '{MONTH_FROM}' AND '{MONTH_TO}' GROUP BY l.hcpcs_code, r.practice_state""")
