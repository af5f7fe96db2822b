"""Score texts for toxicity with a factorization machine over hashed terms.

A document's features are its words and word beginnings (which carry over to inflected and compound forms), as 64-bit
hashes. Besides a weight for each term the model learns a short factor vector, whose inner products weigh pairs of
terms: an insult counts for more beside a mention of people than either does alone. A term's value is how much more
often toxic documents hold it; only terms that lean to toxic documents speak, so a long text's thousands of neutral
words do not drown one insult.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from voltline.llm.hashing import BYTE_CODE, LOWER, Prefix, mix, text_chunks, word_spans

TRAINING_ROWS = 12_000  # labelled documents used for fitting, at most; drawn by a hash of their id
BEGINNINGS = (4, 5, 6, 7)  # bytes of a word's beginning that are terms of their own
FACTORS = 4
SMOOTHING = 4.0  # documents of average toxicity added to each term's counts
LEANING = 6.0  # standard deviations by which a term must exceed the average share of toxic documents before it speaks
ALIKE = 0.8  # share of all terms of two documents that both hold, from which they are near copies
SKETCH = 32  # smallest hashes compared before the whole sets of terms
RANGES = np.arange(1, 32, dtype=np.uint64) << np.uint64(59)  # cuts of the hashes into 32 ranges
LETTERS = np.ones(256, bool)
LETTERS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


def term_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a chunk of documents, one row for each word, and the index of each document's first word."""
    lower = LOWER[data]
    letters = np.where(LETTERS[lower], lower, np.uint8(0x20))  # punctuation separates words
    start, end, first = word_spans(letters, bounds)
    hashes = Prefix(BYTE_CODE[lower])
    words = [hashes.slices(start, end)]
    words += [mix(hashes.slices(start, np.minimum(start + n, end)) + np.uint64(n)) for n in BEGINNINGS]
    return np.stack(words, 1), first


def leaning(hits: np.ndarray, seen: np.ndarray, share: float) -> np.ndarray:
    """The value of terms held by `seen` documents, `hits` of them toxic, where `share` of all documents are toxic."""
    value = np.log((np.maximum(hits, 0) + SMOOTHING * share) / (seen + SMOOTHING) / share)
    excess = hits - seen * share
    return np.where(excess > LEANING * np.sqrt(seen * share * (1 - share)), value, 0.0)


@dataclass
class FactorizationMachine:
    bias: float
    terms: np.ndarray  # sorted hashes
    value: np.ndarray
    weight: np.ndarray
    factor: np.ndarray

    def margin(self, terms: np.ndarray, value: np.ndarray) -> float:
        v = self.factor[terms] * value[:, None]
        pairs = np.square(v.sum(0)).sum() - np.square(v).sum()
        return float(self.bias + self.weight[terms] @ value + 0.5 * pairs)

    def scores(self, words: np.ndarray, first: np.ndarray) -> list[float]:
        """Probabilities that documents are toxic, from their terms as `term_hashes` gives them."""
        place = np.searchsorted(self.terms, words)
        known = self.terms.take(place, mode="clip") == words if len(self.terms) else np.zeros(words.shape, bool)
        row, column = np.nonzero(known)
        place, cuts = place[row, column], np.searchsorted(row, first)
        found = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            held = np.unique(place[start:end])
            found.append(float(logistic(self.margin(held, self.value[held]))))
        return found


def logistic(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def without_near_copies(documents: list[np.ndarray], toxic: np.ndarray) -> list[int]:
    """The places of the documents that are no near copy of an earlier one with the same label.

    Documents that share their three smallest hashes are compared: first their smallest hashes, then all of their terms.
    """
    kept: list[int] = []
    alike: dict[tuple[bytes, int], list[int]] = {}
    common = lambda a, b: len(np.intersect1d(a, b, assume_unique=True))
    for i, (terms, label) in enumerate(zip(documents, toxic)):
        others = alike.setdefault((terms[:3].tobytes(), int(label)), [])
        for other in others:
            if 2 * common(terms[:SKETCH], documents[other][:SKETCH]) >= len(terms[:SKETCH]):
                shared = common(terms, documents[other])
                if shared >= ALIKE * (len(terms) + len(documents[other]) - shared):
                    break
        else:
            others.append(i)
            kept.append(i)
    return kept


def telling_terms(documents: list[np.ndarray], toxic: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms that speak for toxicity, the documents that hold each, and how many of those are toxic.

    Terms are counted in ranges of their hash, so only a part of them is held a second time.
    """
    cuts = [np.concatenate([[0], np.searchsorted(d, RANGES), [len(d)]]) for d in documents]
    found = []
    for i in range(len(RANGES) + 1):
        parts = [d[c[i] : c[i + 1]] for d, c in zip(documents, cuts)]
        terms, seen = np.unique(np.concatenate(parts), return_counts=True)
        held, hits = np.unique(np.concatenate([part for part, label in zip(parts, toxic) if label]), return_counts=True)
        toxic_seen = np.zeros(len(terms))
        toxic_seen[np.searchsorted(terms, held)] = hits
        speaks = leaning(toxic_seen, seen, share) > 0
        found.append((terms[speaks], seen[speaks], toxic_seen[speaks]))
    return tuple(map(np.concatenate, zip(*found)))


def fit(documents: list[np.ndarray], toxic: np.ndarray, epochs: int = 4, rate: float = 0.1, decay: float = 1e-4,
        seed: int = 7) -> FactorizationMachine:
    """Learn a model from the distinct terms and the 0/1 labels of some documents.

    In training a document's own label is left out of its terms' values, so terms that only it holds are neutral, as
    unseen terms are later. Near copies count once. Without both toxic and clean documents the model gives
    every text the same score.
    """
    rng = np.random.default_rng(seed)
    kept = without_near_copies(documents, toxic)
    documents, toxic = [documents[i] for i in kept], toxic[kept]
    share = float((toxic.sum() + 0.5) / (len(toxic) + 1))
    bias = float(np.log(share / (1 - share)))
    none = np.zeros(0)
    if not 0 < toxic.sum() < len(toxic):
        return FactorizationMachine(bias, none.astype(np.uint64), none, none, np.zeros((0, FACTORS)))
    terms, seen, toxic_seen = telling_terms(documents, toxic, share)
    n = len(terms)
    model = FactorizationMachine(bias, terms, leaning(toxic_seen, seen, share), np.ones(n), rng.normal(0, 0.01, (n, FACTORS)))
    places = [np.flatnonzero(np.isin(terms, d, assume_unique=True)) for d in documents]
    weight_sum, factor_sum, bias_sum = np.ones(n), np.ones((n, FACTORS)), 1.0
    for _ in range(epochs):
        for i in rng.permutation(len(documents)):
            place, label = places[i], toxic[i]
            x = leaning(toxic_seen[place] - label, seen[place] - 1, share)
            error = logistic(model.margin(place, x)) - label
            bias_sum += error * error
            model.bias -= rate * error / np.sqrt(bias_sum)
            if not x.any():
                continue
            gradient = error * x + decay * (model.weight[place] - 1)
            weight_sum[place] += gradient * gradient
            model.weight[place] -= rate * gradient / np.sqrt(weight_sum[place])
            v, x = model.factor[place], x[:, None]
            gradient = error * x * ((v * x).sum(0) - v * x) + decay * v
            factor_sum[place] += gradient * gradient
            model.factor[place] -= rate * gradient / np.sqrt(factor_sum[place])
    return model


def return_memory() -> None:
    """Give freed memory back to the system. The C library keeps what many small arrays took, for as long as the program runs."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc lack it
    if trim:
        trim(0)


def learn_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit a model on the texts of at most `limit` labelled documents, drawn by a hash of their id.

    Labels other than 0 and 1, labels without a document and null ids are left out; of repeated labels the toxic one
    counts. The drawn ids are few enough to be sent to every task, so the texts are not shuffled.
    """
    drawn = (labels.filter("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    chosen = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch["text"]):
                words, first = term_hashes(data, bounds)
                found = [np.unique(words[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch({"terms": pa.array(found, pa.binary()),
                                       "toxic": batch["toxic"].slice(row, len(found))})

    rows = chosen.select("text", "toxic").mapInArrow(terms, "terms binary, toxic int").toArrow()
    order = pc.sort_indices(rows, [("terms", "ascending"), ("toxic", "ascending")]).to_pylist()  # as tasks may end in any order
    held = [np.frombuffer(t.as_buffer(), np.uint64) for t in rows["terms"]]  # not copied
    model = fit([held[i] for i in order], rows["toxic"].to_numpy()[order])
    del rows, held, order
    return_memory()
    return model


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add `toxicity`, from 0 to 1, to every row by its `text`; a column of that name is replaced.

    Null and empty texts get the score of a text without any telling term. Texts are read whole, at any length.
    """
    documents = documents.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [s for _, data, bounds in text_chunks(batch["text"]) for s in model.scores(*term_hashes(data, bounds))]
            yield batch.append_column("toxicity", pa.array(scores, pa.float64()))

    schema = StructType([*documents.schema.fields, StructField("toxicity", DoubleType())])
    return documents.mapInArrow(score, schema)
