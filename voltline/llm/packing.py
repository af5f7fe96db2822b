"""Pack documents into sequences of tokens so that related documents share a sequence.

The documents that hold each token are counted over the whole table. Documents are then sorted by their rarest shared
tokens, so those that agree in them lie together wherever they came from; a token that many documents share is divided by
the next rarest ones. Every task keeps a BM25 inverted index of a run of neighbours in that order. A window starts with the
next unused document as its seed and is filled with unused neighbours of that seed, best first. Documents are cut where a
window is full, and the rest opens the next window, so windows have no gaps. What is left at the end of an index is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer


WINDOW = 1024
END = 0  # id after every document
SHARD_TOKENS = 4_000_000  # tokens of the documents that share one index; bounds a task's memory
QUERY_TERMS = 12  # a document's rarest terms, by which its neighbours are found
TERMS = 1 << 16  # token ids
K1, B = 1.2, 0.75  # BM25
# Splits a text into the pieces that byte-pair merges never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1_000_000


class KnownWords(dict):
    """The ids of words that follow a space, as 16-bit numbers, encoded when first asked for."""

    def __init__(self, words: tiktoken.Encoding):
        self.words = words

    def __missing__(self, word: str) -> bytes:
        found = self[word] = np.array(self.words.encode_ordinary(" " + word), np.uint16).tobytes()
        return found


class WordTokenizer:
    """Ids of a byte-level tokenizer, with a cache of words.

    A merge never crosses a single space between two words, so each word with the space before it is encoded once and
    looked up from then on. Texts with other runs of spaces, or with the text of a special token, are encoded whole.
    """

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.known = KnownWords(self.words)

    @cached_property
    def whole(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint16)
        if "  " in text or text[-1:] == " ":
            return np.array(self.words.encode_ordinary(text), np.uint16)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        first, *rest = text.split(" ")
        start = np.array(self.words.encode_ordinary(first), np.uint16).tobytes()
        return np.frombuffer(start + b"".join(map(self.known.__getitem__, rest)), np.uint16)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(folder: str) -> WordTokenizer:
    """One tokenizer for each worker process, so its cache outlives a task."""
    if folder not in _tokenizers:
        _tokenizers[folder] = WordTokenizer(folder)
    return _tokenizers[folder]


@dataclass
class Corpus:
    """What BM25 needs to know of the whole table."""

    held: np.ndarray  # documents that hold each token
    documents: int
    mean_length: float

    def __post_init__(self):
        self.rarity = np.log1p((self.documents - self.held + 0.5) / (self.held + 0.5)).astype(np.float32)
        self.rank = np.empty(TERMS, np.uint16)  # the rarest token first
        self.rank[np.argsort(self.held, kind="stable")] = np.arange(TERMS)

    def rarest_shared(self, document: np.ndarray) -> bytes:
        """The ranks of a document's rarest tokens that other documents hold too; sorts as the ranks do."""
        terms = np.unique(document)
        return np.sort(self.rank[terms[self.held[terms] > 1]])[:QUERY_TERMS].astype(">u2").tobytes()


class Bm25Index:
    """An inverted index over the token ids of some documents, weighted by how rare tokens are in the whole table."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus):
        distinct = [np.unique(d, return_counts=True) for d in documents]
        lengths = np.array([len(d) for d in documents], np.float32)
        norm = K1 * (1 - B + B * lengths / max(corpus.mean_length, 1))
        owner = np.repeat(np.arange(len(documents), dtype=np.int32), [len(t) for t, _ in distinct])
        terms = np.concatenate([t for t, _ in distinct])
        counts = np.concatenate([c for _, c in distinct]).astype(np.float32)
        order = np.argsort(terms, kind="stable")
        self.owner = owner[order]
        weight = counts * (K1 + 1) / (counts + norm[owner])
        held = np.bincount(terms, minlength=TERMS)
        self.rarity = corpus.rarity
        self.weight = (weight * self.rarity[terms])[order]
        self.cuts = np.concatenate([[0], np.cumsum(held)])
        self.held = held
        self.terms = [t for t, _ in distinct]

    def neighbours(self, seed: int) -> np.ndarray:
        """Documents that share the seed's rarest terms, the best first."""
        terms = self.terms[seed]
        terms = terms[self.held[terms] > 1]
        terms = terms[np.argsort(-self.rarity[terms], kind="stable")[:QUERY_TERMS]]
        if not len(terms):
            return terms
        spans = [slice(self.cuts[t], self.cuts[t + 1]) for t in terms]
        owner = np.concatenate([self.owner[s] for s in spans])
        found, place = np.unique(owner, return_inverse=True)
        score = np.bincount(place, np.concatenate([self.weight[s] for s in spans]))
        return found[np.argsort(-score, kind="stable")]


def reading_order(documents: list[np.ndarray], corpus: Corpus, window: int = WINDOW) -> Iterator[int]:
    """Every document once: each seed is followed by unused neighbours until its window is full."""
    index = Bm25Index(documents, corpus)
    unused = np.ones(len(documents), bool)
    room = window
    for seed in range(len(documents)):
        if not unused[seed]:
            continue
        unused[seed] = False
        yield seed
        room -= len(documents[seed])
        if room > 0:
            for other in index.neighbours(seed):
                if unused[other]:
                    unused[other] = False
                    yield int(other)
                    room -= len(documents[other])
                    if room <= 0:
                        break
        room = room % window or window


def sequences(lengths: list[int], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut documents, in order, into sequences: (document, start, length, sequence, offset) of each piece.

    All sequences are full, except that the tokens after the last full one form sequences of ever smaller powers of two.
    """
    left = sum(lengths)
    sequence, offset = 0, 0
    size = window if left >= window else 1 << max(left.bit_length() - 1, 0)
    for document, length in enumerate(lengths):
        start = 0
        while start < length:
            piece = min(length - start, size - offset)
            yield document, start, piece, sequence, offset
            start, offset, left = start + piece, offset + piece, left - piece
            if offset == size:
                sequence, offset = sequence + 1, 0
                size = window if left >= window else 1 << max(left.bit_length() - 1, 0)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a table with strong compression, as token ids take most of it, and go on from what was written."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def encode(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Every row's doc_id, its tokens as 16-bit ids with an end token, their number, and its place in the table.

    Each task ends with a row of its own that has only `terms` and `held`: how many of its documents hold each token.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_dir)
        place = TaskContext.get().partitionId() << 33
        held = np.zeros(TERMS, np.int64)
        for batch in batches:
            tokens = [np.append(encoder.encode(text.as_py() or ""), np.uint16(END)) for text in batch["text"]]
            for t in tokens:
                held[np.unique(t)] += 1
            none = pa.nulls(len(tokens), pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "tokens": pa.array([t.tobytes() for t in tokens], pa.binary()),
                                   "n": np.array([len(t) for t in tokens], np.int64), "place": place + np.arange(len(tokens)),
                                   "terms": none, "held": none})
            place += len(tokens)
        terms = np.flatnonzero(held)
        none = pa.nulls(1, pa.int64())
        yield pa.record_batch({"doc_id": none, "tokens": pa.nulls(1, pa.binary()), "n": none, "place": none,
                               "terms": pa.array([terms], pa.list_(pa.int64())), "held": pa.array([held[terms]], pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, tokens binary, n long, place long, terms array<long>, held array<long>")


def survey(encoded: DataFrame) -> Corpus:
    """Add up the documents that hold each token, over all documents."""
    rows = (encoded.filter("terms is not null").select(F.explode(F.arrays_zip("terms", "held")).alias("t"))
            .groupBy("t.terms").agg(F.sum("t.held").alias("held")).toArrow())  # at most one row for each token id
    held = np.zeros(TERMS, np.int64)
    held[rows["terms"].to_numpy()] = rows["held"].to_numpy()
    documents, mean_length = encoded.agg(F.count("n"), F.coalesce(F.avg("n"), F.lit(0.0))).first()
    return Corpus(held, documents, mean_length)


def pack(documents: DataFrame, tokenizer_dir: str, folder: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack every row of a table with `doc_id` and `text` into sequences of at most `window` tokens (a power of two).

    Returns a row for each piece: doc_id, start (the document's tokens before it), length, tokens (its ids), doc_tokens
    (all of the document's, with the end token), sequence_id and offset in the sequence. A null or empty text is a
    single end token. Repeated rows are packed as often as they occur. Other columns are left out. A sequence's id names
    the partition and the place in it. A very long document only fills its own windows. `folder` is a new folder in
    shared storage for the token ids.
    """
    encoded = materialize(encode(documents, tokenizer_dir), f"{folder}/encoded")
    shared = documents.sparkSession.sparkContext.broadcast(survey(encoded))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = [shared.value.rarest_shared(np.frombuffer(t.as_buffer(), np.uint16)) for t in batch["tokens"]]
            yield batch.append_column("key", pa.array(key, pa.binary()))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tokenizers.clear()  # its memory is needed for the index
        next_id = TaskContext.get().partitionId() << 33
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            nonlocal next_id
            order = list(reading_order(tokens, shared.value, window))
            rows = [(ids[order[d]], start, n, tokens[order[d]][start : start + n].astype("<u4").tobytes(), len(tokens[order[d]]),
                     next_id + sequence, offset) for d, start, n, sequence, offset in sequences([len(tokens[i]) for i in order], window)]
            next_id = rows[-1][5] + 1
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["tokens"]):
                ids.append(doc_id.as_py())
                tokens.append(np.frombuffer(text.as_py(), np.uint16))
                held += len(tokens[-1])
                if held >= shard_tokens:
                    yield shard()
                    ids, tokens, held = [], [], 0
        if ids:
            yield shard()

    # Written, as the sort by ranges reads its input twice. The place tells copies apart, so that any number of them is spread
    # over partitions.
    keys = materialize(encoded.filter("place is not null").select("doc_id", "tokens", "place").mapInArrow(
        keyed, "doc_id long, tokens binary, place long, key binary"), f"{folder}/keyed")
    return (keys.repartitionByRange("key", "place").sortWithinPartitions("key", "place").select("doc_id", "tokens").mapInArrow(
                packed, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"))
