"""Near-duplicate embeddings by random-hyperplane hashing with exact verification.

Each table hashes a vector to the sides of a few random hyperplanes that it lies
on.  Vectors that share a hash in any table are compared by exact cosine, in
matrix blocks.  Longer hashes for more vectors keep the blocks small, and the
number of tables follows from the chance that two vectors just similar enough
meet in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.components import connected_components
from rillflow.llm.text_arrays import map_batches, with_fields
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

MIN_COSINE = 0.9
RECALL = 0.99
BUCKET_ROWS = 500
BLOCK_ROWS = 1000


def table_plan(vectors: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a hash and number of tables for so many vectors.

    Two vectors at angle t lie on the same side of a random hyperplane with
    chance 1 - t / pi.
    """
    bits = max(4, math.ceil(math.log2(max(1, vectors / BUCKET_ROWS))))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column whose lists are equally long, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def hash_vectors(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Adds ``hashes``, one for each table; hyperplanes depend on the vectors' length alone."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                if length not in planes:
                    planes[length] = np.random.default_rng(int(length)).normal(size=(length, bits * tables))
                sides = matrix(part.column("vector")) @ planes[length] > 0
                hashes = sides.reshape(len(part), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                offsets = np.arange(len(part) + 1, dtype=np.int32) * tables
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, hashes.ravel())],
                    [*part.schema.names, "hashes"])

    return map_batches(vectors, add, with_fields(vectors, "hashes array<long>"))


def block_links(cell: pa.Table, min_cosine: float) -> pa.Table:
    """Links between the two blocks of one cell, or within its only block.

    Returns for each linked vector how many rows it links with here, and the
    least vector that links inside the cell lead to.  A pair that an earlier
    table brings together is not counted again.
    """
    cell = cell.combine_chunks()
    ids, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
    table = cell["table"][0].as_py()
    own, low, high = (cell[c].to_numpy() for c in ("block", "low", "high"))
    hashes = np.stack(cell["hashes"].to_numpy())
    unit = matrix(cell["vector"].chunk(0))
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    a, b = np.nonzero(unit[left] @ unit[right].T >= min_cosine)
    a, b = left[a], right[b]
    if low[0] == high[0]:
        a, b = a[a < b], b[a < b]
    new = ~(hashes[a, :table] == hashes[b, :table]).any(1)
    links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    linked = np.zeros(len(ids), bool)
    linked[a] = linked[b] = True
    return pa.table({"node": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``,
    and ``component_id`` is the least vec_id that links lead to.  Vectors that
    are null, empty or zero, or hold a null or non-finite component, link with
    nothing, and vectors of different length never link.  Equal vectors are
    compared once.  Of the pairs just at the limit ``RECALL`` are found, of
    closer ones more.
    """
    usable = F.coalesce(
        F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = cut_lineage(embeddings.select(
        "vec_id", F.when(usable, F.col("embedding")).alias("vector")).withColumns(
        {"key": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}))
    valid = rows.where("vector is not null")
    distinct = valid.groupBy("key", "check").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    bits, tables = table_plan(rows.count(), min_cosine)
    hashed = cut_lineage(hash_vectors(distinct, bits, tables))

    entries = hashed.select("node", "copies", "vector", "hashes", F.size("vector").alias("length"),
                            F.posexplode("hashes").alias("table", "hash"))
    bucket = ["length", "table", "hash"]
    sizes = hashed.select(F.size("vector").alias("length"), F.posexplode("hashes").alias("table", "hash")).groupBy(
        *bucket).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    # A large bucket is cut into blocks, and every two blocks meet in a cell of their own.
    cells = entries.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "node", "copies", "vector", "hashes", *bucket, "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = cut_lineage(cells.groupBy(*bucket, "low", "high").applyInArrow(
        lambda cell: block_links(cell, min_cosine), "node long, links long, root long"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = distinct.select("key", "check", "node", "copies").join(links, "node", "left").join(roots, "node", "left").select(
        "key", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = valid.select("vec_id", "key", "check").join(nodes, ["key", "check"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def link_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_embeddings(read_table(spark, base, "embeddings"))
