"""Group documents whose sets of word shingles are nearly equal (an n-gram Jaccard join).

A set that hardly shares its tokens with any other set cannot have a link, so the tokens that occur in several sets are
counted first. In one order of all tokens, the first n - ceil(0.8 n) + k tokens of two similar sets have k in common, so
about a quarter of the tokens is enough to let most sets go. Of the others all tokens are counted; the counts bound what any
two of them can share.

The rest are listed under the first tokens of one order, their prefix. A frequent token's list may belong to a large
family of copies, where most pairs would say the same. So such a list is not paired out. Each set is compared with its
neighbours in the list, in an order that brings similar sets together, and with the list's centres, the sets with the fewest
tokens of their own. What links connect becomes a group.

Pairs in different groups are then found by combinations: a centre, which stands for the frequent tokens, and one further
token. Let x and y be similar and a centre c be no larger than either. If x and c are not similar, then x and y share a
token that c lacks. (If they shared none, their common tokens would all be in c, and x would be as similar to c as to y.) So
only sets that differ from a centre in the same way are paired, however many there are. They share many such tokens, and it is
enough to look at the rarest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.llm.hashing import mix, sequence_hashes, signed, text_chunks, word_hashes
from voltline.plans.common import materialize

SHINGLE = 5  # words
SIMILARITY = 80  # per cent of the union that two sets must share
PREFIX = 32  # tokens under which a set is listed; similar sets share about four fifths of them
NEIGHBOURS = 3  # documents after it in a list's order with which a document is paired
FILTER_BITS = 25  # the filter of ids has two to the power of this many bits (4 MB)


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted distinct shingle hashes of every text, with the first row's index.

    A text of fewer words than a shingle has its whole word sequence as its only shingle; one without words has none.
    """
    for row, data, bounds in text_chunks(texts):
        words, first = word_hashes(data, bounds)
        shingles = sequence_hashes(words, length)
        found = []
        for start, end in zip(first[:-1], first[1:]):
            n = end - start
            found.append(np.unique(shingles[start : end - length + 1]) if n >= length else sequence_hashes(words[start:end], n)
                         if n else words[:0])
        yield row, found


def similar(left: np.ndarray, right: np.ndarray, similarity: int = SIMILARITY) -> bool:
    """Whether two sets share enough of their union."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= similarity * (len(left) + len(right) - both)


def set_key(tokens: np.ndarray) -> int:
    """The hash of a whole set; 0 for an empty one."""
    return int(signed(np.array([np.bitwise_xor.reduce(mix(tokens))]))[0]) if len(tokens) else 0


def sets_of_texts(batch: pa.RecordBatch, length: int) -> Iterator[list[np.ndarray]]:
    return (found for _, found in shingle_sets(batch["text"], length))


def sets_of_tokens(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    tokens = batch["tokens"]
    yield [np.asarray(row.values).view(np.uint64) for row in tokens]


def common_start(n: int) -> int:
    """How many tokens two similar sets of n or more have in common in what `start` takes of them."""
    return n // 20 + 1


def start(tokens: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """The first tokens of a sorted set, enough that similar sets have `common_start` of them in common."""
    n = len(tokens)
    return tokens[: n - -(-similarity * n // 100) + common_start(n)]


def shared_tokens(table: DataFrame, sets_of: Callable[[pa.RecordBatch], Iterator[list[np.ndarray]]],
                  taken: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """How many of the tokens taken of each distinct set are also taken of other sets: set, shared.

    Within a chunk of text, a token sends on the first and last set that hold it; the sets between are counted at once.
    So the rows of a very frequent token are bounded by the number of chunks.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in sets_of(batch):
                sets = {set_key(s): taken(s) for s in found if len(s)}
                if not sets:
                    continue
                keys = np.fromiter(sets, np.int64, len(sets))
                token = np.concatenate(list(sets.values()))
                owner = np.repeat(np.arange(len(keys)), [len(s) for s in sets.values()])
                order = np.argsort(token, kind="stable")
                token, owner = token[order], owner[order]
                new = np.concatenate([[True], token[1:] != token[:-1], [True]])
                sent = new[:-1] | new[1:]
                counted = np.bincount(owner[~sent], minlength=len(keys))
                yield pa.record_batch({
                    "token": np.concatenate([signed(token[sent]), keys]), "set": np.concatenate([keys[owner[sent]], keys]),
                    "counted": np.concatenate([np.full(sent.sum(), -1), counted])})

    holders = Window.partitionBy("token")
    several = (F.min("set").over(holders) != F.max("set").over(holders)).cast("long")
    # Every chunk that holds a copy of a set counts all its shared tokens, and sends one row with `counted`.
    return (table.mapInArrow(rows, "token long, set long, counted long")
            .select("set", "counted", several.alias("several")).filter("several > 0 or counted >= 0").groupBy("set")
            .agg(F.sum(F.when(F.col("counted") < 0, F.col("several")).otherwise(F.col("counted"))).alias("total"),
                 F.count_if(F.col("counted") >= 0).alias("chunks"))
            .select("set", F.ceil(F.col("total") / F.col("chunks")).alias("shared")))


def document_sets(documents: DataFrame, length: int = SHINGLE) -> DataFrame:
    """doc_id, set (a hash of the whole set) and n of every row."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in shingle_sets(batch["text"], length):
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(row, len(found)), "set": np.array([set_key(s) for s in found], np.int64),
                                       "n": np.array([len(s) for s in found], np.int64)})

    return documents.select("doc_id", "text").mapInArrow(sets, "doc_id long, set long, n long")


def places(ids: pa.Array) -> np.ndarray:
    """The place of each id in the bits of `id_filter`."""
    return mix(np.asarray(ids.fill_null(0)).astype(np.int64).view(np.uint64)) >> np.uint64(64 - FILTER_BITS)


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits that are set at the places of all ids. Its size is fixed: with more ids it lets more others pass, but loses none."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = places(batch["id"])
            yield pa.record_batch({"word": (place >> np.uint64(6)).astype(np.int64),
                                   "bits": signed(np.uint64(1) << (place & np.uint64(63)))})

    found = ids.select("id").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def passing(batch: pa.RecordBatch, column: str, wanted: np.ndarray) -> pa.RecordBatch:
    """The rows whose id is in the filter, and the few others that it lets pass."""
    place = places(batch[column])
    return batch.filter(pa.array((wanted[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)))


def token_sets(documents: DataFrame, wanted: np.ndarray, length: int = SHINGLE) -> DataFrame:
    """id, set, n and the sorted tokens of the texts of documents whose doc_id passes the filter."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = passing(batch, "doc_id", wanted)
            for row, found in shingle_sets(batch["text"], length):
                yield pa.record_batch({"id": batch["doc_id"].slice(row, len(found)), "set": np.array([set_key(s) for s in found], np.int64),
                                       "n": np.array([len(s) for s in found], np.int64),
                                       "tokens": pa.array([signed(s) for s in found], pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(sets, "id long, set long, n long, tokens array<long>")


def can_link(a: dict[str, np.ndarray | Column], b: dict[str, np.ndarray | Column], least: Callable, similarity: int):
    """Whether sets of n tokens, of which others hold `shared`, may be similar enough."""
    return (100 + similarity) * least(a["shared"], b["shared"]) >= similarity * (a["n"] + b["n"])


def neighbour_pairs(index: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of documents near each other in a token's list, once for each list.

    Rows are ranged by token and rank, so a very frequent token's list is split over many tasks.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {c: batch[c].to_numpy() for c in ("token", "id", "n", "shared")}
            for step in range(1, min(NEIGHBOURS, batch.num_rows - 1) + 1):
                a, b = ({c: x[part] for c, x in rows.items()} for part in (slice(None, -step), slice(step, None)))
                fit = (a["token"] == b["token"]) & (a["id"] != b["id"]) & can_link(a, b, np.minimum, similarity)
                yield pa.record_batch({"a": np.minimum(a["id"], b["id"])[fit], "b": np.maximum(a["id"], b["id"])[fit]})

    return (index.repartitionByRange("token", "rank", "id").sortWithinPartitions("token", "rank", "id")
            .mapInArrow(pairs, "a long, b long"))


def centres(index: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The centres of every set: id, centre, own.

    For each size in a token's list, the centre is the set of up to that size with the least share of tokens of its own. In a
    family of edited copies that is the one closest to their origin, and so to all others. A set gets the centre for its own
    size (own), and those for the sizes of smaller sets that it may be similar to. They seldom change from size to size.
    """
    score = F.struct(F.col("shared") / F.col("n"), "id")
    smaller = Window.partitionBy("token").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = (index.groupBy("token", "n").agg(F.max(score).alias("best"))
             .select("token", "n", F.max("best").over(smaller)["id"].alias("centre"))
             .groupBy("token", "centre").agg(F.min("n").alias("least"), F.max("n").alias("most")))
    return (index.select("token", "id", "n").join(sizes, "token")
            .filter((F.col("least") <= F.col("n")) & (100 * F.col("most") >= similarity * F.col("n")))
            .groupBy("id", "centre").agg(F.max(F.col("most") >= F.col("n")).alias("own")))


def compared(pairs: DataFrame, tokens: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Pairs (a, b, own) with whether they are similar, and the tokens that a has and b lacks."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, further = [], []
            for a, b in zip(batch["left"], batch["right"]):
                a, b = np.asarray(a.values), np.asarray(b.values)
                linked.append(similar(a, b, similarity))
                further.append(np.setdiff1d(a, b, assume_unique=True))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "own": batch["own"], "linked": pa.array(linked, pa.bool_()),
                                   "further": pa.array(further, pa.list_(pa.int64()))})

    return (pairs.join(tokens.toDF("a", "left"), "a").join(tokens.toDF("b", "right"), "b").select("a", "b", "own", "left", "right")
            .mapInArrow(rows, "a long, b long, own boolean, linked boolean, further array<long>"))


def first_tokens(differing: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The tokens that a set has and its centre lacks, rarest first, as far as similar sets must meet in one of them.

    Tokens are ranked by how many sets of the centre have them; those that only one group has come first and are left
    out, as they cannot join two groups. A similar set that is no smaller shares all but a ninth of a set's tokens, and any
    similar set all but a fifth (at 80 per cent), so one token more than that is enough; `leading` marks the first kind.
    """
    holders = Window.partitionBy("centre", "token")
    tokens = (differing.select("centre", "id", "group", F.explode("further").alias("token"))
              .select("centre", "id", "token", F.count("*").over(holders).alias("often"),
                      (F.min("group").over(holders) != F.max("group").over(holders)).alias("several")).filter("several"))
    of_set = Window.partitionBy("centre", "id")
    ranked = tokens.select("centre", "id", "token", F.row_number().over(of_set.orderBy("often", "token")).alias("rank"),
                           F.count("*").over(of_set).alias("ranked"))
    place = F.col("rank") + F.col("beyond") - F.col("ranked")
    lacking = lambda part, whole: F.col("n") - F.expr(f"({part} * n + {whole - 1}) div {whole}") + 1
    sets = differing.select("centre", "own", "id", "n", "shared", "group", F.size("further").alias("beyond"))
    return (ranked.join(sets, ["centre", "id"]).filter(place <= lacking(similarity, 100))
            .select("centre", "token", "own", "id", "n", "shared", "group", "beyond",
                    (place <= lacking(2 * similarity, 100 + similarity)).alias("leading")))


def remaining_pairs(differing: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of sets in different groups that share a centre and one of the `first_tokens` that it lacks.

    From rows centre, own, further, id, n, shared and group. A centre whose sets are all in one group has no such pairs.
    """
    several = differing.groupBy("centre").agg(F.min("group").alias("one"), F.max("group").alias("other")).filter("one != other")
    rows = first_tokens(differing.join(several.select("centre"), "centre", "left_semi"), similarity)
    columns = ["id", "n", "shared", "group", "beyond"]
    x, y = ({c: F.col(f"{side}.{c}") for c in columns} for side in "xy")
    keys = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.token") == F.col("y.token")) & (x["n"] <= y["n"]) & (x["group"] != y["group"])
    # What two sets share lies in the centre or beyond it.
    most = F.least(x["n"] - x["beyond"], y["n"] - y["beyond"]) + F.least(x["beyond"], y["beyond"])
    enough = (100 + similarity) * most >= similarity * (x["n"] + y["n"])
    return (rows.filter("own and leading").alias("x").join(rows.alias("y"), keys & enough & can_link(x, y, F.least, similarity))
            .select(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b")).distinct())


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable over links (a, b) from every id that has one: id, group.

    Each task first joins what its own links connect. Then ids are linked to the smallest of their neighbours' neighbours
    (alternating large and small stars) until nothing changes. Rows never meet in lists, so hubs of any degree are fine.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while above.get(x, x) != x:
                above[x] = above.get(above[x], above[x])
                x = above[x]
            return x

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                a, b = sorted((top(a), top(b)))
                above.setdefault(a, a)
                above[b] = a
        nodes = [x for x in above if top(x) != x]
        yield pa.record_batch({"a": pa.array(map(top, nodes), pa.int64()), "b": pa.array(nodes, pa.int64())})

    edges = materialize(links.select("a", "b").mapInArrow(joined, "a long, b long").distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        # a < b holds in every edge.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (large.join(lowest, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).filter("a < b")
                 .union(lowest.select(F.col("m").alias("a"), "b")).distinct())
        turn += 1
        edges = materialize(small, f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state or not now[0]:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("group"))
        state = now


def group_near_duplicates(documents: DataFrame, folder: str, similarity: int = SIMILARITY, length: int = SHINGLE) -> DataFrame:
    """The near-duplicate group of every row: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of shingles share at least `similarity` per cent of their union, and a group
    is what links connect; component_id is its smallest doc_id. Words are compared with A-Z in lower case. Null, empty
    and blank texts have no shingles and are linked with nothing. Rows that repeat a doc_id are judged one by one, but
    connect their groups. `folder` is a new folder in shared storage for intermediate tables.
    """
    sets = materialize(document_sets(documents, length), f"{folder}/sets")
    # Equal sets are one node, named by its smallest document.
    named = sets.filter("n > 0 and doc_id is not null").groupBy("set", "n").agg(F.min("doc_id").alias("id"))
    started = shared_tokens(documents.select("text"), partial(sets_of_texts, length=length), partial(start, similarity=similarity))
    least = F.floor(F.ceil(similarity * F.col("n") / 100) / 20) + 1  # `common_start` of the smallest set that is similar
    possible = materialize(named.join(started, "set").filter(F.col("shared") >= least).select("id", "set", "n"), f"{folder}/possible")
    # Texts are read where they lie, as moving them all would take far more room than the sets of the possible ones.
    whole = materialize(token_sets(documents, id_filter(possible), length).join(possible, ["id", "set", "n"], "left_semi")
                        .dropDuplicates(["id", "set", "n"]), f"{folder}/tokens")
    shared = shared_tokens(whole.select("tokens"), sets_of_tokens, lambda tokens: tokens)
    prefix = F.transform(F.slice("tokens", 1, PREFIX), lambda token: F.xxhash64(token))
    sharing = materialize(possible.join(shared, "set").filter(F.col("shared") * 100 >= F.col("n") * similarity), f"{folder}/sharing")
    wanted = id_filter(sharing)
    nodes = materialize(whole.mapInArrow(lambda batches: (passing(batch, "id", wanted) for batch in batches), whole.schema)
                        .join(sharing, ["id", "set", "n"]).select("id", "set", "n", "shared", prefix.alias("prefix"), "tokens"), f"{folder}/nodes")

    tokens = nodes.select("id", "tokens")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        pairs = materialize(pairs, f"{folder}/{name}-pairs").withColumn("own", F.lit(True))
        return materialize(compared(pairs, tokens, similarity).filter("linked").select("a", "b"), f"{folder}/{name}-links")

    def grouped(found: DataFrame, name: str) -> DataFrame:
        return (nodes.select("id").distinct().join(connected(found, f"{folder}/{name}-groups"), "id", "left")
                .select("id", F.coalesce("group", "id").alias("group")))

    rank = F.array_min(F.transform("prefix", lambda other: F.xxhash64(other, "token")))
    index = nodes.select("id", "n", "shared", "prefix", F.explode("prefix").alias("token")).withColumn("rank", rank).drop("prefix")
    # A centre lacks none of its own tokens, so it need not be compared with itself.
    found = materialize(centres(index, similarity).toDF("a", "b", "own").filter("a != b"), f"{folder}/centres")
    central = materialize(compared(found, tokens, similarity), f"{folder}/compared")
    near = links(neighbour_pairs(index, similarity).distinct(), "near").union(central.filter("linked").select("a", "b"))
    known = nodes.select("id", "n", "shared").join(grouped(near, "near"), "id")
    differing = central.select(F.col("a").alias("id"), F.col("b").alias("centre"), "own", "further").join(known, "id")
    groups = grouped(near.union(links(remaining_pairs(differing, similarity), "remaining")), "all")
    named = named.join(groups, "id", "left").select("set", "n", F.coalesce("group", "id").alias("group"))
    return (sets.select("doc_id", "set", "n").join(named, ["set", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id")))
