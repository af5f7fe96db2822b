"""Compress vectors to one byte for each quarter, exactly: integer k-means whose products run as float64 matrix products.

A float64 product of matrices is fast but only exact below 2^53. So integers are split into limbs of few bits, each
product of two limbs is exact, and the products are put together again as 64-bit integers. Distances, and with them all
codes, are therefore the same on every machine and for any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.plans.common import materialize

SCALE = 1024  # integer steps in a component of 1
PARTS = 4
ENTRIES = 256  # entries of a part's codebook: a code is one byte
ROUNDS = 4
EXACT_BITS = 53  # float64 holds all integers up to this many bits
ROWS = 4096  # vectors whose distances are held at once


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """x as a sum of limbs[i] * 2^(bits * i), all but the last between 0 and 2^bits."""
    found = []
    while len(x) and (x.max() >= 1 << bits or x.min() < -(1 << bits)):
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The integer matrix product a @ b.T by float64 products of limbs; the result must fit in 64 bits."""
    bits = (EXACT_BITS - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of every vector and its squared distance."""
    distance = (entries * entries).sum(1) - 2 * exact_products(vectors, entries)
    code = distance.argmin(1)
    return code, distance[np.arange(len(code)), code] + (vectors * vectors).sum(1)


def finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite; null for a null vector."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def integers(vector: Column, limit: int) -> Column:
    """Components in steps of 1/1024, rounded down, and at most `limit` from 0."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(limit))), F.lit(float(-limit)))))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)


def improve(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) with every used entry moved to the mean of its vectors, rounded down."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # a task sends one row for each entry it uses
        for _, vectors in blocks(batches):
            for p, x in enumerate(np.split(vectors, parts, 1)):
                code, _ = nearest(x, codebooks[p])
                order = np.argsort(code, kind="stable")
                used, start = np.unique(code[order], return_index=True)
                total[p, used] += np.add.reduceat(np.column_stack([x, np.ones_like(code)])[order], start)
        part, entry = np.nonzero(total[:, :, -1])
        yield pa.record_batch({"part": part, "entry": entry, "sums": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    added = rows.select("vector").mapInArrow(sums, "part long, entry long, sums array<long>").groupBy("part", "entry").agg(
        F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1))).alias("sums"))
    moved = codebooks.copy()
    for r in added.collect():  # at most one row for each entry
        moved[r.part, r.entry] = np.array(r.sums[:-1]) // r.sums[-1]
    return moved


def compress(table: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Codes of a table (id, vector, label), and the codebooks by part, entry and component.

    Returns id, label, code (an entry's number for each part, two hex digits each) and error (the squared distance between
    the integer vector and its entries). The codebooks start as the vectors with the 256 smallest ids (null ids last; fewer if
    there are fewer rows) and are improved in four rounds over all rows; of equally near entries the first counts.

    Left out are null vectors, those with null or non-finite components, and those whose length differs from that of the
    first one. Its length must be a multiple of four. Components beyond what exact 64-bit distances allow (2^18 for 64 of
    them) count as that limit. `folder` is a new folder in shared storage.
    """
    kept = table.select("id", "label", "vector").filter(finite(F.col("vector")))
    order = F.col("id").asc_nulls_last()
    first = kept.orderBy(order).select(F.size("vector")).first()
    width = first[0] if first else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    limit = int((2**62 / width) ** 0.5 / 2)
    rows = materialize(kept.filter(F.size("vector") == width).withColumn("vector", integers(F.col("vector"), limit)), f"{folder}/vectors")
    start = np.array([r.vector for r in rows.orderBy(order, "vector").limit(ENTRIES).select("vector").collect()], np.int64)
    codebooks = np.stack(np.split(start.reshape(-1, width), PARTS, 1))
    for _ in range(ROUNDS if first else 0):
        codebooks = improve(rows, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in blocks(batches):
            found = [nearest(x, codebooks[p]) for p, x in enumerate(np.split(vectors, PARTS, 1))]
            codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
            yield pa.record_batch({"id": batch["id"], "label": batch["label"], "code": [row.tobytes().hex() for row in codes],
                                   "error": sum(error for _, error in found)})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    codes = rows.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    return materialize(codes, f"{folder}/codes"), codebooks
