"""Which items the same users buy, for 'also bought' recommendations.

Pairs of items are counted user by user.  A user with many items has far more
pairs than items, so long lists are cut into blocks and each two blocks are
paired by themselves: no task gets more than one block by another, and no user
is capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.records import is_purchase
from rillflow.operators.windows import top_n
from rillflow.plans.actions import actions, decoded
from rillflow.plans.sql_fragments import DECODED_ACTIONS
from rillflow.session import cut_lineage

PARTNERS = 10
BLOCK_ITEMS = 1_000


def shared_buyers(bought: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_id, other_item_id, users_both) of each two items that a user bought, the smaller id first.

    ``bought`` has distinct (user_id, item_id).  An item falls into one of its
    user's blocks by hash; its row is sent to every block that its own is paired with.
    """
    blocks = bought.groupBy("user_id").agg(F.ceil(F.count("*") / block_items).alias("blocks"))
    placed = bought.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = placed.select("user_id", "item_id", F.col("block").alias("left_block"), every_block.alias("right_block"))
    right = placed.select("user_id", F.col("item_id").alias("other_item_id"), F.col("block").alias("right_block"),
                          every_block.alias("left_block"))
    return (left.join(right, ["user_id", "left_block", "right_block"]).where("item_id < other_item_id")
            .groupBy("item_id", "other_item_id").agg(F.count("*").alias("users_both")))


def bought_together(raw: DataFrame, n: int = PARTNERS, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each item the ``n`` others that most of its buyers bought too, at any time."""
    purchases = decoded(raw).where(is_purchase(F.col("behavior")))
    bought = cut_lineage(purchases.select("user_id", "item_id").distinct())
    pairs = cut_lineage(shared_buyers(bought, block_items))
    both_ways = pairs.union(pairs.select("other_item_id", "item_id", "users_both"))
    ranked = top_n(both_ways, ["item_id"], [F.desc("users_both"), F.asc("other_item_id")], n)
    return ranked.select("item_id", "rank", "other_item_id", "users_both")


def bought_together_job(spark: SparkSession, tables: str) -> DataFrame:
    """For each item, the ten others most often bought by the same users."""
    return bought_together(actions(spark, tables))


BOUGHT_TOGETHER_SQL = f"""
WITH {DECODED_ACTIONS},
b AS (SELECT DISTINCT user_id, item_id FROM decoded WHERE strpos(behavior, 'buy') > 0),
p AS (
    SELECT x.item_id, y.item_id AS other_item_id, count(*) AS users_both
    FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY users_both DESC, other_item_id) AS rk FROM p)
SELECT item_id, CAST(rk AS INTEGER) AS rank, other_item_id, users_both FROM r WHERE rk <= 10
"""
