"""Sets of procedure codes that providers bill together far more often than chance would have it."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import stored

MIN_SHARE = 0.02
MIN_LIFT = 2.0


def code_baskets(billed: DataFrame, min_share: float = MIN_SHARE) -> tuple[DataFrame, DataFrame, int]:
    """(npi with its ``codes``, code with its ``share``, billing providers) from the distinct (npi, code) rows.

    Codes billed by less than ``min_share`` of the providers are in no frequent
    set, so they are left out of both before the sets are sought.
    """
    total = billed.select("npi").distinct().count()
    shares = (billed.groupBy("hcpcs_code").agg((F.count("npi") / F.lit(max(total, 1))).alias("share"))
              .filter(F.col("share") >= min_share))
    baskets = billed.join(shares, "hcpcs_code").groupBy("npi").agg(F.sort_array(F.collect_list("hcpcs_code")).alias("codes"))
    return baskets, shares, total


def unusual_code_sets(baskets: DataFrame, shares: DataFrame, total: int, min_share: float = MIN_SHARE,
                      min_lift: float = MIN_LIFT) -> DataFrame:
    """Per set of two or more codes billed together: size, providers, share and lift.

    ``lift`` is the set's share over the product of its codes' shares.
    """
    least = max(math.ceil(min_share * total - 1e-9), 1)
    # The miner's support is a share of the baskets, which leave out providers without a frequent code.
    miner = FPGrowth(itemsCol="codes", minSupport=min(1.0, (least - 0.5) / max(baskets.count(), 1)))
    sets = (miner.fit(baskets).freqItemsets.filter(F.size("items") > 1)
            .select(F.sort_array("items").alias("items"), F.col("freq").alias("providers")))
    share_of = shares.agg(F.map_from_entries(F.collect_list(F.struct("hcpcs_code", "share")))).scalar()
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, code: product * F.col("share_of")[code])
    found = sets.withColumn("share_of", share_of).withColumns({
        "share": F.col("providers") / F.lit(max(total, 1)), "lift": F.col("providers") / F.lit(max(total, 1)) / by_chance})
    return (found.filter((F.col("share") >= min_share) & (F.col("lift") >= min_lift))
            .select(F.array_join("items", ",").alias("codes"), F.size("items").alias("size"), "providers", "share", "lift", "items"))


def providers_of_sets(sets: DataFrame, baskets: DataFrame, shares: DataFrame) -> DataFrame:
    """(codes, npi): the providers billing every code of each set.

    Providers meet only the sets whose rarest code they bill.
    """
    ranked = sets.select("codes", "items", F.explode("items").alias("hcpcs_code")).join(shares, "hcpcs_code")
    rarest = ranked.groupBy("codes", "items").agg(F.min(F.struct("share", "hcpcs_code"))["hcpcs_code"].alias("hcpcs_code"))
    billing = baskets.select("npi", F.col("codes").alias("billed"), F.explode("codes").alias("hcpcs_code"))
    return billing.join(rarest, "hcpcs_code").filter(F.size(F.array_except("items", "billed")) == 0).select("codes", "npi")


def stored_baskets(billed: DataFrame, min_share: float = MIN_SHARE) -> tuple[DataFrame, DataFrame, int]:
    """``code_baskets`` written once, as they are read several times."""
    baskets, shares, total = code_baskets(stored(billed, "billed-codes"), min_share)
    return stored(baskets, "code-baskets"), stored(shares, "code-shares"), total
