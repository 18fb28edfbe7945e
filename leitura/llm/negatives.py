"""Hard negatives: rows of another label that resemble an anchor, though less
than its own kind does.

Vectors lie in blocks, dimension by dimension. An anchor reads the dimensions in
which it is largest first. After each few of them, the least and the most that the
remaining dimensions can still add bound every row's score, and rows that can no
longer matter leave the candidates. What is left at the end has its exact score.

Anchors meet every block, in packs: blocks and packs have a bounded size, and each
pair of them is a task's work of its own. Every block gives an anchor's best rows
there; the best over all blocks are picked among those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leitura.llm.vectors import to_whole, usable
from leitura.sources.workspace import materialize

#: Vectors in a block and anchors in a pack, at most (about); the least in a block
#: when there are too few for all cores.
BLOCK, PACK, SMALL_BLOCK = 16_384, 16_384, 1_024
#: Dimensions read before the candidates are looked through again.
STEP = 8


def _least_of_best(scores: np.ndarray, count: int) -> float:
    """The ``count``-th largest score; minus infinity if there are fewer."""
    return np.partition(scores, len(scores) - count)[len(scores) - count] if len(scores) >= count else -np.inf


class Block:
    """Vectors stored by dimension, with the extremes of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that are left, as places in the block, and their scores.

        ``keep`` tells from the bounds of all candidates' scores which may stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.most]), axis=0)[:, order]
        # What the dimensions from each place on can add, at least and at most.
        low, high = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
        rows = np.flatnonzero(candidates)
        scores = np.zeros(len(rows))
        for done in range(0, len(order), STEP):
            if not len(rows):
                break
            read = order[done : done + STEP]
            scores = scores + anchor[read] @ self.columns[np.ix_(read, rows)]
            after = done + len(read)
            stay = keep(scores + low[after], scores + high[after])
            rows, scores = rows[stay], scores[stay]
        return rows, scores

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows, ties by smaller id."""
        first = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[first]], scores[first].astype("int64")


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype("float64")


def _window(score: int, percent: tuple[int, int]) -> tuple[int, int]:
    """The scores from percent[0] to percent[1] per cent of ``score``."""
    return -(-percent[0] * score // 100), percent[1] * score // 100


def _against_all(vectors: DataFrame, anchors: DataFrame, blocks: int, packs: int, work: Callable[[Block, dict], list], schema: str) -> DataFrame:
    """What ``work`` finds for each anchor in each block of the vectors."""

    def place(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    names = [part.split()[0] for part in schema.split(",")]

    def run(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asking.num_rows:
            block = Block(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows, "v"))
            vectors_asking = _matrix(asking, "v")
            for i, anchor in enumerate(asking.drop_columns(["v"]).to_pylist()):
                found += work(block, anchor | {"v": vectors_asking[i]})
        return pa.table({n: pa.array([row[i] for row in found], pa.int64()) for i, n in enumerate(names)})

    left = vectors.withColumn("block", place("vec_id", blocks)).withColumn("pack", every(packs))
    right = anchors.withColumn("pack", place("vec_id", packs)).withColumn("block", every(blocks))
    return left.groupBy("block", "pack").cogroup(right.groupBy("block", "pack")).applyInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` rows of each key with the highest score, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    dimensions: int = 64,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor, of vectors times ``scale`` and
    rounded down; it is exact below 2**53. Higher scores come first, ties by
    smaller id. The rows where ``is_anchor`` holds are anchors. An anchor's
    positives are its ``positives`` best other rows of the same label; for each,
    the ``negatives`` best rows of other labels are given whose score lies within
    ``percent`` of the positive's. All rows are searched.

    Rows without an id or a label, and vectors that are missing, have another
    number of components, or have a missing or non-finite one, take no part. Of
    rows that repeat an id the one with the smallest label and vector counts.
    Equal vectors under different ids are ordinary rows. An anchor without
    positives, or a positive without negatives, gives no rows. Other columns are
    not read.
    """
    v = F.col(vector_col)
    rows = vectors.where(usable(v, dimensions) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.struct(F.col(label_col).cast("long").alias("label"), to_whole(v, scale).alias("v"), is_anchor.alias("anchor")).alias("row"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "negatives-vectors")
    anchors = rows.where("anchor").drop("anchor").toDF("vec_id", "label", "v")
    rows = rows.drop("anchor")
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-n // BLOCK), min(3 * cores, -(-n // SMALL_BLOCK)), 1)
    packs = max(-(-anchors.count() // PACK), 1)

    def alike(block: Block, anchor: dict) -> list:
        own = (block.labels == anchor["label"]) & (block.ids != anchor["vec_id"])
        found = block.scan(anchor["v"], own, lambda low, high: high >= _least_of_best(low, positives))
        return [(anchor["vec_id"], *pair) for pair in zip(*block.best(*found, positives))]

    near = _against_all(rows, anchors, blocks, packs, alike, "anchor_id long, positive_id long, positive_score long")
    near = materialize(_first(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "negatives-positives")

    def unlike(block: Block, anchor: dict) -> list:
        windows = {score: _window(score, percent) for score in anchor["scores"]}

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(low), bool)
            for least, most in windows.values():
                # Rows sure to lie in the window set a mark for all others.
                sure = low[(low >= least) & (high <= most)]
                stay |= (high >= max(least, _least_of_best(sure, negatives))) & (low <= most)
            return stay

        places, scores = block.scan(anchor["v"], block.labels != anchor["label"], keep)
        found = []
        for score, (least, most) in windows.items():
            inside = (scores >= least) & (scores <= most)
            found += [(anchor["vec_id"], score, *pair) for pair in zip(*block.best(places[inside], scores[inside], negatives))]
        return found

    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    far = _against_all(rows, anchors.join(asked, "vec_id"), blocks, packs, unlike, "anchor_id long, positive_score long, negative_id long, negative_score long")
    far = _first(far, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
