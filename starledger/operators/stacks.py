"""Sets of repositories that many of the same accounts have starred."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.session import ensure_checkpoint_dir

LEAST_SIZE = 3

_STACKS = "stack string, size int, accounts bigint, share double, lift double"


def tool_stacks(enriched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every set of three or more repositories that at least ``min_share`` of all accounts have starred completely.

    ``lift`` tells how many times more accounts that is than if each repository were starred
    independently. Rows without an account id are left out.

    Sets are found by parallel FP-growth. It reads the accounts several times, and the shares do too, so
    each account's repositories are gathered once and checkpointed. Accounts with fewer repositories than the
    smallest set count for the shares only. Single repositories of a sufficient share are broadcast; there are at
    most as many as ``1 / min_share`` times the mean number of repositories per account.
    """
    spark = enriched.sparkSession
    ensure_checkpoint_dir(spark)
    accounts = enriched.filter("user_id is not null").groupBy("user_id").agg(F.collect_set("repo_name").alias("items")).select("items").checkpoint()
    total, able = accounts.agg(F.count(F.lit(1)), F.count_if(F.size("items") >= LEAST_SIZE)).first()
    needed = max(1, math.ceil(Fraction(str(min_share)) * total))
    if able < needed:
        return spark.createDataFrame([], _STACKS)

    # Spark rounds the support times the rows up. Half a row less keeps that exact.
    miner = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / able)
    found = miner.fit(accounts.filter(F.size("items") >= LEAST_SIZE)).freqItemsets.filter(F.size("items") >= LEAST_SIZE)

    single = accounts.select(F.explode("items").alias("item")).groupBy("item").agg((F.count(F.lit(1)) / total).alias("share"), F.count(F.lit(1)).alias("n"))
    shares = single.filter(F.col("n") >= needed).agg(F.map_from_entries(F.collect_list(F.struct("item", "share"))).alias("shares"))
    stacks = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("accounts"), shares.scalar().alias("shares"))
    by_chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.col("shares")[item])
    share = F.col("accounts") / total
    return stacks.select(F.array_join("items", ",").alias("stack"), F.size("items").alias("size"), "accounts", share.alias("share"), (share / by_chance).alias("lift"))
