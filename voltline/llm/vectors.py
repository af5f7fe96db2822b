"""Exact top-k search by inner product over integer vectors.

Queries and candidates are cut into blocks of bounded size, and each pair of blocks is one unit of work. Inside it the
candidates lie in vertical layout: one row for each dimension, the dimensions with the most mass first. Scores are
summed a few dimensions at a time. What the remaining dimensions can still add is bounded by the product of the
remaining norms, so candidates that cannot reach the k-th best score are compacted away early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
STEP = 16  # dimensions summed between two prunings
EXACT = float(1 << 53)


def quantize(vector, scale: int = 1024):
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class VerticalBlock:
    """Candidates of one length, ready for branch and bound."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        mass = np.square(vectors.astype(np.float64)).sum(0)
        self.order = np.argsort(-mass, kind="stable")
        self.whole = vectors
        self.rows = np.ascontiguousarray(vectors[:, self.order].T, np.float64)
        squares = np.square(self.rows)
        self.cuts = list(range(0, len(self.order), STEP)) + [len(self.order)]
        self.rest = [np.sqrt(squares[c:].sum(0)) for c in self.cuts]
        self.longest = float(self.rest[0].max(initial=0))

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best candidates other than the query itself."""
        q = query[self.order].astype(np.float64)
        alive = np.arange(len(self.ids))
        if np.sqrt(np.square(q).sum()) * self.longest >= EXACT:  # beyond what floating point holds exactly
            scores = self.whole @ query
        else:
            rows, scores = self.rows, np.zeros(len(alive))
            offset = 0  # first dimension held in rows
            for step in range(len(self.cuts) - 1):
                start, end = self.cuts[step] - offset, self.cuts[step + 1] - offset
                scores = scores + q[self.cuts[step] : self.cuts[step + 1]] @ rows[start:end]
                if len(alive) <= 4 * k or step == len(self.cuts) - 2:
                    continue
                reach = np.sqrt(np.square(q[self.cuts[step + 1] :]).sum()) * self.rest[step + 1][alive] + 1
                # One more than k, as the query's own row may be among the best.
                bar = np.partition(scores - reach, len(alive) - k - 1)[len(alive) - k - 1]
                keep = scores + reach >= bar
                if 2 * np.count_nonzero(keep) < len(alive):
                    alive, scores = alive[keep], scores[keep]
                    rows, offset = rows[end:, keep], self.cuts[step + 1]
        other = self.ids[alive] != query_id
        ids, scores = self.ids[alive][other], scores[other].astype(np.int64)
        first = np.lexsort((ids, -scores))[:k]
        return ids[first], scores[first]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every row of `queries` the k rows of `vectors` with the highest inner product.

    Both tables hold `id` long and `vector` array<long>; other columns are ignored. Returns query_id, rank (from 1), id
    and score. Ties go to the smaller id. A row is never its own neighbour. Rows with a null id or vector take no part,
    vectors are compared only with vectors of their own length, and of rows that repeat an id the smallest vector
    counts. Scores must fit a long. Empty tables give no rows.
    """
    vectors, queries = (t.filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
                        .groupBy("id").agg(F.min("vector").alias("vector"))
                        .withColumn("length", F.size("vector")) for t in (vectors, queries))
    slices = -(-vectors.count() // CANDIDATE_BLOCK) or 1
    groups = -(-queries.count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = (vectors.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
                  .withColumn("group", every(groups)))
    asked = (queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
             .withColumn("slice", every(slices)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        if len(left) and len(right):
            block = VerticalBlock(*_matrix(left))
            for query_id, query in zip(*_matrix(right)):
                ids, scores = block.best(query_id, query, k)
                for column, part in zip(found, (np.full(len(ids), query_id), ids, scores)):
                    column.append(part)
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "id", "score"), found)})

    keys = ("length", "group", "slice")
    found = (candidates.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
