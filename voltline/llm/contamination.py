"""Find documents that hold benchmark items, even in rearranged pieces, by greedy string tiling.

Documents and items share a word run as a seed. For each document and item that do, the longest common runs of words
that do not overlap earlier ones are marked as tiles, again and again, until none of the least length is left. Runs are
found by running Karp-Rabin hashes. A document counts as contaminated if its tiles cover enough of the item's words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.llm.hashing import sequence_hashes, text_chunks, word_hashes

TILE = 5  # words in the shortest tile, and in a seed
COVERAGE = 0.6  # share of an item's words that tiles must cover
BLOCK_BYTES = 32 << 20  # benchmark text that is sent to the tasks at a time


def unmarked(free: np.ndarray, length: int) -> np.ndarray:
    """The starts of all runs of so many words that no tile has marked yet."""
    marked = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(marked[length:] == marked[: max(len(marked) - length, 0)])


def tiles(text: np.ndarray, item: np.ndarray, shortest: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (place in text, place in item, words) of every tile, longest first.

    A round looks for common runs of a given length by hash, lets each grow as far as both sides agree, and marks those
    that are still free. Rounds go from long runs to short ones, by halves, so that a long tile is never broken up.
    """
    found: list[tuple[int, int, int]] = []
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    length = max(shortest, min(len(text), len(item)))
    while True:
        places = defaultdict(list)
        hashes = sequence_hashes(item, length)
        for place in unmarked(free_item, length).tolist():
            places[int(hashes[place])].append(place)
        hashes = sequence_hashes(text, length)
        free = unmarked(free_text, length)
        matches = []
        for place in free[np.isin(hashes[free], np.array(list(places), np.uint64))].tolist() if places else ():
            for other in places[int(hashes[place])]:
                n = length
                while (place + n < len(text) and other + n < len(item) and text[place + n] == item[other + n]
                       and free_text[place + n] and free_item[other + n]):
                    n += 1
                matches.append((-n, place, other))
        for n, place, other in sorted(matches):
            if free_text[place : place - n].all() and free_item[other : other - n].all():
                free_text[place : place - n] = free_item[other : other - n] = False
                found.append((place, other, -n))
        if length == shortest:
            return found
        if not free_item.any():
            return found
        length = max(shortest, length // 2)


class Benchmark:
    """Items with an index from seed to item."""

    def __init__(self, items: list[tuple[int, str]], shortest: int):
        self.ids = [i for i, _ in items]
        self.words: list[np.ndarray] = []
        for _, data, bounds in text_chunks(pa.array([t for _, t in items], pa.string())):
            words, first = word_hashes(data, bounds)
            self.words += [words[a:b] for a, b in zip(first[:-1], first[1:])]
        seeds = [sequence_hashes(w, min(shortest, max(len(w), 1))) for w in self.words]
        self.owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        joined = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.seeds, self.owner = joined[order], self.owner[order]
        self.distinct = np.unique(self.seeds)


def find_contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, shortest: int = TILE) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds: doc_id, item_id, covered, item_words, coverage, tiles.

    `covered` counts the item's words that lie in tiles, and `tiles` gives the document word, item word and length of
    each. Words are compared with A-Z in lower case. Items of fewer than `shortest` words, or without text, are never
    found, as such short runs occur by chance. Null and empty documents hold nothing. Repeated rows of the benchmark
    count once, those of the documents each time. Texts of any length are searched whole. Tiles may lie in any order, so rearranged passages are found. The
    benchmark is sent to the tasks in blocks of bounded size, and documents are read where they lie.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(-(-size // BLOCK_BYTES)) or 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = [_search(documents, items.filter(F.col("block") == b), coverage, shortest) for b in range(blocks)]
    while len(found) > 1:
        found = [a.union(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) // 2 * 2 :]
    return found[0]


def _search(documents: DataFrame, items: DataFrame, coverage: float, shortest: int) -> DataFrame:
    rows = [(r.item_id, r.text) for r in items.orderBy("item_id", "text").collect()]  # at most a block
    shared = documents.sparkSession.sparkContext.broadcast(rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = Benchmark(shared.value, shortest)
        for batch in batches:
            found = []
            for row, data, bounds in text_chunks(batch["text"]):
                words, first = word_hashes(data, bounds)
                seeds = sequence_hashes(words, shortest)
                hits = np.flatnonzero(np.isin(seeds, bench.distinct)) if len(bench.distinct) else np.zeros(0, int)
                document = np.searchsorted(first, hits, "right") - 1
                for d in np.unique(document):
                    own = words[first[d] : first[d + 1]]
                    held = np.unique(seeds[hits[document == d]])
                    span = [np.arange(a, b) for a, b in zip(np.searchsorted(bench.seeds, held), np.searchsorted(bench.seeds, held, "right"))]
                    items, shared_seeds = np.unique(bench.owner[np.concatenate(span)], return_counts=True)
                    for item, n in zip(items, shared_seeds):
                        text = bench.words[item]
                        if len(text) < shortest or n * shortest < coverage * len(text):
                            continue  # even seeds that nowhere overlap would not cover enough
                        marked = tiles(own, text, shortest)
                        covered = sum(t[2] for t in marked)
                        if covered >= coverage * len(text):
                            found.append((batch["doc_id"][row + int(d)].as_py(), bench.ids[item], covered, len(text),
                                          covered / len(text), [{"text": a, "item": b, "words": n} for a, b, n in marked]))
            columns = list(zip(*found)) or [()] * 6
            tile = pa.struct([("text", pa.int32()), ("item", pa.int32()), ("words", pa.int32())])
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.list_(tile))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  ["doc_id", "item_id", "covered", "item_words", "coverage", "tiles"])

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, covered int, item_words int, coverage double, "
                "tiles array<struct<text: int, item: int, words: int>>")
