"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are dealt to blocks by a hash of their id, and each block is searched
through a cover tree.  Blocks stay where they are and anchors travel to them
in chunks; a task builds the tree of a block once, searches it for all chunks
and returns the best few rows of each search, from which the best of all
blocks are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.cover_tree import CoverTree, found
from gridcast.llm.text import small_batches
from gridcast.session import ship_package, stored

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Vectors of a block and anchors of a chunk, about.
BLOCK_ROWS, CHUNK_ROWS = 8192, 1024
#: Largest inner product; greater ones count as this.
LIMIT = 1 << 42


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of lists of numbers; short lists end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.asarray(lists.value_lengths(), np.int64)
    flat = np.asarray(lists.flatten(), np.float64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with a label and a vector of finite numbers, these as whole numbers."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return rows.where(F.col("label").isNotNull() & F.col(vector).isNotNull() & good).withColumn(vector, whole)


def search(blocks: DataFrame, asked: DataFrame, width: int, most: int, same_label: bool) -> DataFrame:
    """Best ``most`` rows for each window of each anchor.

    ``asked`` has ``anchor_id``, ``label``, ``vector`` and ``windows``, a list
    of (``positive_id``, ``positive_score``, ``low``, ``high``).  Rows have the
    anchor's label, or another one, and are never the anchor itself.
    """
    small_batches(blocks)
    ship_package(blocks.sparkSession)
    chunks = -(-asked.count() // CHUNK_ROWS)
    if not chunks:
        chunks = 1
    packed = (asked.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(chunks)).alias("chunk"))
              .agg(F.collect_list(F.struct("anchor_id", "label", "vector", "windows")).alias("asked")))
    last = blocks.agg(F.max("block")).first()[0] or 0
    # Anchors are repeated for each block, which Spark's size estimate misses; a broadcast would put them all in the driver.
    pairs = (packed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))).drop("chunk")
             .join(blocks.hint("merge"), "block").select("block", "ids", "labels", "vectors", "asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = tree = None
        for batch in batches:
            for at in range(batch.num_rows):
                ids, labels, vectors, anchors = (batch.column(c)[at].values for c in range(1, 5))
                if now != batch.column(0)[at].as_py():
                    now, tree = batch.column(0)[at].as_py(), CoverTree(matrix(vectors, width))
                yield look(np.asarray(ids), np.asarray(labels), tree, anchors)

    def look(ids, labels, tree, anchors) -> pa.RecordBatch:
        own_id, own_label = np.asarray(anchors.field("anchor_id")), np.asarray(anchors.field("label"))
        windows = anchors.field("windows")
        owner = np.repeat(np.arange(len(own_id)), np.asarray(windows.value_lengths(), np.int64))
        windows = windows.flatten()
        positive, score, low, high = (np.asarray(windows.field(c)) for c in ("positive_id", "positive_score", "low", "high"))

        def allowed(some: np.ndarray, places: np.ndarray) -> np.ndarray:
            label = own_label[owner[some]][:, None] == labels[places]
            return (label == same_label) & (own_id[owner[some]][:, None] != ids[places])

        keys = tree.search(matrix(anchors.field("vector"), width), owner, low, high, most, allowed)
        window, product, place = found(keys)
        return pa.RecordBatch.from_arrays(
            [pa.array(own_id[owner[window]]), pa.array(positive[window]), pa.array(score[window]), pa.array(ids[place]),
             pa.array(product)], names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    best = pairs.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), vector: str = "embedding") -> DataFrame:
    """Up to ``negatives`` rows for each anchor and each of its ``positives``.

    ``rows`` has ``vec_id``, a whole-number ``label`` and a list of numbers
    ``vector``; ``anchor`` tells which rows are anchors.  A row's score is its
    inner product with the anchor, in whole numbers.  Positives are the best
    rows of the anchor's label; negatives are the best of other labels whose
    score is between the two percentages of the positive's.  Ties go to the
    smaller ``vec_id``.

    Rows with a null id or label, or without a vector of finite numbers, take
    no part.  A repeated id counts once, with its smallest label and vector.
    Short vectors count as ended by zeros.  Positives that score below zero
    have no negatives, and an empty table gives no rows.
    """
    rows = whole_vectors(rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col(f"`{vector}`").alias("vector"),
                                     F.coalesce(anchor, F.lit(False)).alias("anchor")), "vector").where("vec_id is not null")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    count, width = max(1, -(-size.n // BLOCK_ROWS)), max(1, size.width or 1)
    ship_package(rows.sparkSession)

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        ids, labels = np.asarray(group["vec_id"]), np.asarray(group["label"])
        vectors, anchors = matrix(group["vector"], width), np.asarray(group["anchor"])
        order = np.lexsort([*vectors.T[::-1], labels, ids]) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        offsets = pa.array(np.arange(len(order) + 1, dtype=np.int32) * width)
        lists = pa.ListArray.from_arrays(offsets, pa.array(vectors[order].ravel()))
        return pa.table({"block": pa.array([key[0].as_py()]), **{name: pa.ListArray.from_arrays([0, len(order)], values) for name, values in (
            ("ids", pa.array(ids[order])), ("labels", pa.array(labels[order])), ("anchors", pa.array(anchors[order])), ("vectors", lists))}})

    blocks = stored(rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block")).applyInArrow(
        pack, "block long, ids array<bigint>, labels array<bigint>, anchors array<boolean>, vectors array<array<double>>"), "vector-blocks")
    anchors = stored(blocks.select(F.inline(F.filter(F.arrays_zip("ids", "labels", "anchors", "vectors"), lambda a: a["anchors"])))
                     .select(F.col("ids").alias("anchor_id"), F.col("labels").alias("label"), F.col("vectors").alias("vector")),
                     "anchors")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"),
                                  F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high")))
    nearest = search(blocks, anchors.withColumn("windows", everything), width, positives, True)
    least, most = percent
    windows = (nearest.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {least} + 99) div 100").alias("low"), F.expr(f"score * {most} div 100").alias("high"))).alias("windows")))
    asked = stored(anchors.join(windows.hint("merge"), "anchor_id"), "windows")
    return search(blocks, asked, width, negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
