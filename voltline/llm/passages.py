"""Remove every byte that lies in a long string found elsewhere in the corpus, by prefix-free parsing.

A rolling hash over short strings picks triggers. Each start of a long string belongs to the trigger with the smallest
hash among the places that follow it, so equal strings belong to equal triggers, and starts with one trigger form a
phrase. Phrases are brought into the order of what follows their trigger. A phrase whose continuation is unique holds no
repeat, and phrases that are equal as a whole repeat at every start: both are settled without looking at single strings,
however repetitive the corpus is. Only where equal continuations have different phrases are the strings inside put in
order one by one, and equal neighbours are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.llm.hashing import BYTE_CODE, Prefix, mix, signed, text_chunks
from voltline.plans.common import materialize

LENGTH = 200  # bytes of a string that must not repeat
GRAM = 8  # bytes under the rolling hash


def reach(length: int) -> int:
    """Places among which a string's trigger is sought; what remains after the last of them identifies a phrase."""
    return length * 4 // 5


def phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and trigger of every phrase of the documents in a chunk."""
    sizes = np.diff(bounds)
    starts = np.maximum(sizes - length + 1, 0)
    if not starts.any():
        return (np.zeros(0, np.int64),) * 3
    grams = np.ndarray((len(data) - GRAM + 1,), "<u8", np.ascontiguousarray(data), strides=(1,))
    # The hash in the upper half and the place in the lower one: the smallest is the first place with the least hash.
    least = (mix(grams.astype(np.uint64)) >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, wanted = 1, reach(length)
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if wanted > span:
        least = np.minimum(least[: len(least) - wanted + span], least[wanted - span :])
    document = np.repeat(np.arange(len(sizes)), starts)
    start = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts) + bounds[document]
    trigger = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (trigger[1:] != trigger[:-1]) | (document[1:] != document[:-1])]))
    last = np.append(first[1:], len(start)) - 1
    return start[first], start[last], trigger[first]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as maximal ones."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])[: len(starts)]
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(starts) else ends


def repeated_phrases(rows: DataFrame, length: int) -> DataFrame:
    """Phrases whose continuation occurs elsewhere: row, first and last start, whole and open.

    All strings of a `whole` phrase repeat. Those of an `open` one must be compared, as other phrases continue alike; of
    equal phrases one stands for all.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch["text"]):
                first, last, trigger = phrases(data, bounds, length)
                hashes = Prefix(BYTE_CODE[data])
                document = np.searchsorted(bounds, first, "right") - 1
                whole = mix(hashes.slices(first, last + length) + (trigger - first).astype(np.uint64))
                yield pa.record_batch({
                    "after": signed(hashes.slices(trigger, trigger + length - reach(length) + 1)), "phrase": signed(whole),
                    "row": batch["row"].take(pa.array(row + document)), "first": (first - bounds[document]).astype(np.int32),
                    "last": (last - bounds[document]).astype(np.int32)})

    same, equal = Window.partitionBy("after"), Window.partitionBy("after", "phrase")
    return (rows.mapInArrow(parse, "after long, phrase long, row long, first int, last int")
            .select("row", "first", "last", (F.min("phrase").over(same) != F.max("phrase").over(same)).alias("mixed"),
                    (F.count("*").over(equal) > 1).alias("whole"),
                    F.row_number().over(equal.orderBy("row", "first")).alias("nth"))
            .select("row", "first", "last", "whole", (F.col("mixed") & (F.col("nth") == 1)).alias("open")).filter("whole or open"))


def repeated_strings(rows: DataFrame, open_phrases: DataFrame, length: int) -> DataFrame:
    """Of the given phrases the strings that occur elsewhere: row, start."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch["text"]):
                hashes, starts, owners = Prefix(BYTE_CODE[data]), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for i in range(len(bounds) - 1):
                    for span in batch["spans"][row + i].as_py():
                        starts.append(np.arange(span["first"], span["last"] + 1) + bounds[i])
                        owners.append(np.full(len(starts[-1]), i))
                start, owner = np.concatenate(starts), np.concatenate(owners)
                yield pa.record_batch({"string": signed(hashes.slices(start, start + length)),
                                       "row": batch["row"].take(pa.array(row + owner)),
                                       "start": (start - bounds[owner]).astype(np.int32)})

    spans = open_phrases.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    found = rows.join(spans, "row").select("row", "text", "spans").mapInArrow(strings, "string long, row long, start int")
    return (found.select("row", "start", F.count("*").over(Window.partitionBy("string")).alias("n"))
            .filter("n > 1").select("row", "start"))


def remove_repeated_passages(documents: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of `length` bytes that also starts anywhere else, in the same text or another.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal runs of removed bytes) and kept (the bytes that remain, joined;
    a cut may fall inside a character). Strings are judged on the texts as given, so all copies of a passage go. A null
    text counts as empty, and a text shorter than `length` stays as it is. Repeated rows are copies of one another, so
    their long texts go whole. `folder` is a new folder in shared storage for intermediate tables.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = materialize(repeated_phrases(rows.select("row", "text"), length), f"{folder}/phrases")
    strings = materialize(repeated_strings(rows.select("row", "text"), found.filter("open"), length), f"{folder}/strings")
    spans = (found.filter("whole").select("row", "first", "last")
             .union(strings.select("row", F.col("start").alias("first"), F.col("start").alias("last")))
             .groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text, first, last in zip(batch["text"], batch["first"], batch["last"]):
                data = (text.as_py() or "").encode()
                kept, removed, n = data, 0, 0
                if first.is_valid:
                    start, end = _merged(first.values.to_numpy().astype(np.int64), last.values.to_numpy().astype(np.int64) + length)
                    removed, n = int((end - start).sum()), len(start)
                    kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
                for column, value in zip(columns, (len(data), removed, n, kept)):
                    column.append(value)
            yield pa.record_batch({"doc_id": batch["doc_id"], **{
                name: pa.array(column, kind) for name, column, kind in zip(
                    ("n_bytes", "n_removed", "n_spans", "kept"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))}})

    return (rows.join(spans, "row", "left").select("doc_id", "text", "first", "last")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
