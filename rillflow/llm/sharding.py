"""Deal documents to shards of equal size by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays in one shard.  Only group
totals are packed: large groups one by one, the many small ones gathered into
a fixed number of bundles, so the packing step handles a few thousand items
whatever the size of the corpus.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table

ROW_OVERHEAD = 8
BUNDLES = 4096
LARGE_SHARE = 256
SLOT_BUCKET_ROWS = 100_000


class CapacityTree:
    """Open bins ordered by remaining capacity, in a balanced search tree (a treap)."""

    def __init__(self):
        self._root = None
        self._random = random.Random(0)

    def add(self, left: int, number: int) -> None:
        low, high = self._split(self._root, (left, number))
        node = [(left, number), self._random.random(), None, None]
        self._root = self._join(self._join(low, node), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        least = high
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(high, (least[0][0], least[0][1] + 1))
        self._root = self._join(low, rest)
        return least[0]

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high


def pack(sizes: Iterable[int], capacity: int) -> list[int]:
    """Bin number of each item: largest first, each into the tightest bin that holds it.

    A new bin opens only when no open one has room.  An item above the
    capacity gets a bin of its own.
    """
    sizes = list(sizes)
    tree, placed, opened = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i])
        if found is None:
            found, opened = (max(capacity, sizes[i]), opened), opened + 1
        placed[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return placed


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Bin numbers under the least capacity for which ``pack`` needs at most ``shards`` bins."""
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high, best = 2 * low, None
    while best is None:
        best = pack(sizes, high)
        if max(best, default=0) >= shards:
            best, high = None, 2 * high
    while low < high:
        middle = (low + high) // 2
        tried = pack(sizes, middle)
        if max(tried, default=0) < shards:
            best, high = tried, middle
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Adds ``size``, ``text_crc32``, ``shard`` and ``slot`` to (doc_id, text).

    ``size`` is the text's UTF-8 length plus ``ROW_OVERHEAD``; a null text
    counts as empty.  Equal texts share a shard, except that a group larger
    than a whole shard is cut by document id, since no equal shards could
    hold it.  Slots number a shard's rows from 0 without gaps.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.md5(text).alias("text_key")))
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = max(1, total // shards)

    # At most shards * LARGE_SHARE groups can be this large.
    large = groups.where(F.col("bytes") * LARGE_SHARE > share).withColumn(
        "pieces", F.when(F.col("bytes") > share,
                         F.ceil(F.col("bytes") * LARGE_SHARE / share)).otherwise(1).cast("long"))
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(BUNDLES)).cast("string")
    piece = F.concat_ws("/", "text_key", F.pmod(F.xxhash64("doc_id"), "pieces").cast("string"))
    keyed = rows.join(F.broadcast(large.select("text_key", "pieces")), "text_key", "left").withColumn(
        "item", F.when(F.col("pieces").isNull(), bundle).otherwise(piece))
    items = keyed.groupBy("item").agg(F.sum("size").alias("bytes")).orderBy("item").collect()
    placed = pack_into([r["bytes"] for r in items], shards)
    schema = StructType([StructField("item", StringType()), StructField("shard", LongType())])
    shard_of = spark.createDataFrame([(r["item"], s) for r, s in zip(items, placed)], schema)
    placed_rows = keyed.join(F.broadcast(shard_of), "item").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"),
               F.lit(1 + count // SLOT_BUCKET_ROWS)).alias("bucket"))
    return number_slots(placed_rows)


def number_slots(rows: DataFrame) -> DataFrame:
    """Gapless ``slot`` numbers within each shard, counted bucket by bucket in parallel."""
    sizes = rows.groupBy("shard", "bucket").count()
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = sizes.select("shard", "bucket",
                          F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within))
            .join(before, ["shard", "bucket"])
            .withColumn("slot", F.col("before") + F.col("place") - 1)
            .drop("bucket", "place", "before"))


def shard_documents_job(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, shards being near equal in bytes."""
    placed = shard_documents(read_table(spark, base, "documents").select("doc_id", "text"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
