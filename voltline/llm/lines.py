"""Remove lines that repeat across documents.

A first pass finds the lines that several documents hold and the smallest document of each. A second pass hands every
block of documents an index of the repeated lines that occur in it: a minimal perfect hash over their hashes, with a
fingerprint, the number of documents and the keeper at each place. Documents probe these arrays line by line, so lines
are never joined. A block's index can hold no more lines than the block does, which bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from voltline.llm.hashing import mix, signed

SHORTEST = 10  # code points a line's key needs before it can be dropped
BLOCK_ROWS = 2_000  # documents that share one index, about
BLOCK_BYTES = 32 << 20  # or fewer, if their texts are longer than this together
WHITE = b" \t\n\v\f\r"


def line_hashes(text: str | None, shortest: int = SHORTEST) -> list[int | None]:
    """A 64-bit hash of the key of every line, or None where the key is too short to be judged.

    The key is the line without white space at its ends, with A-Z in lower case.
    """
    found = []
    for line in (text or "").encode().lower().split(b"\n"):
        key = line.strip(WHITE)
        long_enough = len(key) >= shortest and (len(key) >= 4 * shortest or len(key.decode()) >= shortest)
        found.append(xxhash.xxh3_64_intdigest(key) if long_enough else None)
    return found


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys: n keys fill the places 0 to n-1.

    Keys fall into small buckets. From the largest bucket down, each gets the first seed that sends its keys to free
    places; the last ones, holding a single key, are given a free place directly.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        self.buckets = max(1, self.size // 4)
        self.seeds = np.zeros(self.buckets, np.int64)
        taken = np.zeros(self.size, bool)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        sizes = np.diff(cuts)
        for b in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            own = keys[order[cuts[b] : cuts[b + 1]]]
            first = np.uint64(1)
            while True:
                # Many seeds are tried at once, as the last buckets find few free places.
                seeds = first + np.arange(64, dtype=np.uint64)
                place = (mix(own + seeds[:, None]) % np.uint64(self.size)).astype(np.int64)
                fits = np.flatnonzero(~taken[place].any(1))
                fits = fits[[len(set(p)) == len(own) for p in place[fits].tolist()]]
                if len(fits):
                    break
                first += np.uint64(64)
            taken[place[fits[0]]] = True
            self.seeds[b] = int(seeds[fits[0]])
        self.seeds[sizes == 1] = -1 - np.flatnonzero(~taken)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key; keys that are not in the set get the place of some other key."""
        seed = self.seeds[(keys % np.uint64(self.buckets)).astype(np.int64)]
        hashed = (mix(keys + seed.astype(np.uint64)) % np.uint64(max(self.size, 1))).astype(np.int64)
        return np.where(seed < 0, -1 - seed, hashed)


class LineIndex:
    """Fingerprint, number of documents and keeper of every repeated line of a block."""

    def __init__(self, hashes: np.ndarray, documents: np.ndarray, keepers: np.ndarray):
        self.hash = PerfectHash(hashes)
        place = self.hash.places(hashes)
        self.prints, self.documents, self.keepers = np.zeros_like(hashes), np.zeros_like(documents), np.zeros_like(keepers)
        self.prints[place], self.documents[place], self.keepers[place] = hashes, documents, keepers

    def dropped(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """For every line, by hash and document, whether another document keeps it."""
        if not self.hash.size:
            return np.zeros(len(hashes), bool)
        place = self.hash.places(hashes)
        return (self.prints[place] == hashes) & (self.documents[place] > 1) & (self.keepers[place] != doc_ids)


def drop_repeated_lines(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Remove every line that at least two documents hold from all of them but the one with the smallest `doc_id`.

    Lines are compared by key (see `line_hashes`), and keys under `shortest` code points always stay. The table's
    columns stay as they are, but for `text`, and `n_lines` and `n_dropped` are added or replaced. A null or empty text
    is one empty line and comes out empty. Rows that repeat a doc_id count as one document; rows with a null doc_id keep
    all their lines and do not count. Documents fall into blocks by a hash of doc_id, so no block depends on how common
    a line is.
    """
    documents = documents.drop("n_lines", "n_dropped")
    size = documents.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(-(-size.rows // BLOCK_ROWS), -(-size.bytes // BLOCK_BYTES), 1)
    own = "_block" + "_" * max(map(len, documents.columns))  # longer than any column's name
    placed = documents.withColumn(own, F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[tuple[int, int], set[int]] = {}
            for block, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for h in line_hashes(text, shortest) if doc_id is not None else ():
                    if h is not None:
                        held.setdefault((block, h), set()).add(doc_id)
            block, hashes = np.array(list(held), np.uint64).reshape(-1, 2).T
            yield pa.record_batch({
                "_block": block.astype(np.int32), "line": signed(hashes.copy()), "first": pa.array(map(min, held.values()), pa.int64()),
                "last": pa.array(map(max, held.values()), pa.int64()), "n": pa.array(map(len, held.values()), pa.int64())})

    seen = (placed.select(F.col(own).alias("_block"), "doc_id", "text")
            .mapInArrow(lines, "_block int, line long, first long, last long, n long")
            .groupBy("_block", "line").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")))
    # By now a line has one row for each block, so even the commonest is a short group.
    same = Window.partitionBy("line")
    index = (seen.select("_block", "line", F.min("first").over(same).alias("keeper"), F.max("last").over(same).alias("last"),
                         F.sum("n").over(same).alias("documents"))
             .filter("keeper < last").select("_block", "line", "keeper", "documents"))
    columns = [f.name for f in documents.schema]

    def probe(rows: pa.Table, found: pa.Table) -> pa.Table:
        hashes = found["line"].to_numpy().view(np.uint64)
        index = LineIndex(hashes, found["documents"].to_numpy(), found["keeper"].to_numpy())
        texts = [text or "" for text in rows["text"].to_pylist()]
        ids = rows["doc_id"].to_pylist()
        keys = [line_hashes(text, shortest) for text in texts]
        known = [(line, h, doc_id) for line, (h, doc_id) in enumerate(
            (h, doc_id) for doc_id, own in zip(ids, keys) for h in own) if h is not None and doc_id is not None]
        totals = np.array([len(own) for own in keys], np.int64)
        drop = np.zeros(totals.sum(), bool)
        if known:
            line, hashes, owner = zip(*known)
            drop[list(line)] = index.dropped(np.array(hashes, np.uint64), np.array(owner, np.int64))
        ends = np.cumsum(totals)
        drops = np.diff(np.concatenate([[0], np.cumsum(drop)])[np.concatenate([[0], ends])])
        for row in np.flatnonzero(drops):
            gone = drop[ends[row] - totals[row] : ends[row]]
            texts[row] = "\n".join(line for line, g in zip(texts[row].split("\n"), gone) if not g)
        kept = rows.select(columns)
        kept = kept.set_column(columns.index("text"), "text", pa.array(texts, pa.string()))
        return kept.append_column("n_lines", pa.array(totals, pa.int64())).append_column("n_dropped", pa.array(drops, pa.int64()))

    schema = StructType([StructField("text", StringType()) if f.name == "text" else f for f in documents.schema]
                        + [StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return placed.groupBy(own).cogroup(index.groupBy("_block")).applyInArrow(probe, schema)
