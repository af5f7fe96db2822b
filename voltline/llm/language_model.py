"""Score texts with a smoothed n-gram model, run as a weighted automaton with failure arcs.

Every word sequence of the training texts counts, however rare. The states are the runs of up to ORDER - 1 words that were
read last. A state has an arc for every word that followed it in training, and a failure arc to the state without its first
word, which takes what the arcs leave over: a discount for each of them. So the probabilities of a state add up to one.
The walk ends at single words, whose probabilities are smoothed counts.

There are about as many arcs as words in the corpus, so they are never sent to tasks or held in one. They are tables with a
row for each sequence, built from the shortest to the longest, and texts meet them by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.llm.hashing import signed, text_chunks, word_hashes
from voltline.plans.common import materialize

ORDER = 3  # words in the longest sequence
START_WORD = np.uint64(0x2545F4914F6CDD1D)  # stands before a text, so that its first words have a state as well
END_WORD = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text


def framed_texts(texts: pa.Array, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of texts as word hashes, each text with order - 1 start words and an end word: first row, words, bounds."""
    for row, data, bounds in text_chunks(texts):
        words, first = word_hashes(data, bounds)
        framed = np.full(len(words) + order * (len(first) - 1), START_WORD)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        framed[np.arange(len(words)) + order * text + order - 1] = words
        bounds = first + order * np.arange(len(first))
        framed[bounds[1:] - 1] = END_WORD
        yield row, framed, bounds


def read_words(documents: DataFrame, order: int) -> DataFrame:
    """A row for every word and end of the texts: row, training, doc_id (at the end only), and the last `order` words w0, w1, ..."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, bounds in framed_texts(batch["text"], order):
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) - order + 1)
                place = np.arange(len(text)) + (order - 1) * (text + 1)
                source = pa.array(row + text)
                at_end = pa.array(place == bounds[text + 1] - 1)
                yield pa.record_batch({
                    "row": batch["row"].take(source), "training": batch["training"].take(source),
                    "doc_id": pc.if_else(at_end, batch["doc_id"].take(source), None),
                    **{f"w{i}": signed(words[place - order + 1 + i]) for i in range(order)}})

    columns = "".join(f", w{i} long" for i in range(order))
    return (documents.select("row", "training", F.col("doc_id").cast("long"), "text")
            .mapInArrow(read, f"row long, training boolean, doc_id long{columns}"))


def count_sequences(read: DataFrame, order: int, folder: str) -> list[DataFrame]:
    """How often each sequence of 1, 2, ... words occurs in training texts: its words and n, which may be 0."""
    words = [f"w{i}" for i in range(order)]
    counts = [materialize(read.groupBy(words).agg(F.count_if("training").alias("n")), f"{folder}/{order}")]
    for length in range(order - 1, 0, -1):
        counts.append(materialize(counts[-1].groupBy(words[-length:]).agg(F.sum("n").alias("n")), f"{folder}/{length}"))
    return counts[::-1]


def discount(counted: DataFrame) -> float:
    """What to take off the count of every sequence of a length, for those never seen.

    The more sequences occur once, against those that occur twice, the more of a further text will be new (Ney's estimate,
    with one more of each kind, so that it stays between 0 and 1).
    """
    once, twice = counted.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return (once + 1) / (once + 2 * twice + 2)


def build_arcs(counts: list[DataFrame], size: int) -> DataFrame:
    """The probability of the last word of every longest sequence after the others: the words, p, and the word's alone.

    For a sequence that training texts lack, p is what failure arcs lead to. A state that they lack has only its failure
    arc, which costs nothing.
    """
    words = counts[-1].columns[:-1]
    alone = (F.col("n") + 1) / F.lit(size)
    arcs = counts[0].select(words[-1], alone.alias("p"), alone.alias("alone"), (F.col("n") > 0).alias("known"))
    for length, counted in enumerate(counts[1:], 2):
        sequence = words[-length:]
        states = counted.filter("n > 0").groupBy(sequence[:-1]).agg(F.sum("n").alias("left"), F.count("*").alias("arcs"))
        off = discount(counted)
        arc = F.greatest(F.col("n") - off, F.lit(0.0)) / F.col("left")
        failure = off * F.col("arcs") / F.col("left")
        arcs = (counted.join(states, sequence[:-1], "left").join(arcs, sequence[1:])
                .select(*sequence, F.coalesce(arc + failure * F.col("p"), "p").alias("p"), "alone", "known"))
    return arcs


def score_texts(documents: DataFrame, training: Column, folder: str, order: int = ORDER) -> DataFrame:
    """Log10 probabilities of every text under a model learned from the rows where `training` holds.

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in training texts), train_tokens,
    base_score (words taken alone, with add-one smoothing) and score (the automaton's). Words are compared with A-Z in
    lower case. A null or empty text is an end alone. Without training texts all words are equally likely. Repeated rows
    give repeated results. `folder` is a new folder in shared storage for the counts.
    """
    read = read_words(documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"),
                                       F.xxhash64("doc_id", "text").alias("row")), order)
    counts = count_sequences(read, order, folder)
    total, vocabulary = counts[0].agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    arcs = build_arcs(counts, total + vocabulary + 1)
    copies = F.count_if(F.col(f"w{order - 1}") == int(signed(np.array([END_WORD]))[0]))
    share = lambda whole: (whole / F.col("copies")).cast("long")
    return (read.join(arcs, counts[-1].columns[:-1]).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), copies.alias("copies"), F.count("*").alias("n_tokens"), F.count_if("known").alias("n_known"),
                 F.sum(F.log10("alone")).alias("base_score"), F.sum(F.log10("p")).alias("score"))
            .select("doc_id", share(F.col("n_tokens")).alias("n_tokens"), share(F.col("n_known")).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") / F.col("copies")).alias("base_score"),
                    (F.col("score") / F.col("copies")).alias("score"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))
