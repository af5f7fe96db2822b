"""Exact duplicates, vector codes and conversation repair against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from voltline.llm.conversations import repair_conversations
from voltline.llm.exact_duplicates import group_exact_duplicates
from voltline.llm.vector_codes import compress, exact_products
from voltline.plans.common import new_run

TEXTS = [None, "", "A", "a", "b", "É", "é", "long " * 20000, "LONG " * 20000, " a", "a"]


def write_documents(spark, folder, rows, mode="errorifexists"):
    spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, size int").write.mode(mode).parquet(folder)


def found_groups(groups):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in groups.collect()), key=str)


def expected_groups(rows):
    """Of rows that repeat the largest id, any one may stay, so `kept` is only compared by its number."""
    same = {}
    for i, t in rows:
        same.setdefault("".join(c.lower() if c.isascii() else c for c in t or ""), []).append(i)
    found = []
    for ids in same.values():
        ids = sorted(ids, key=lambda i: -1 if i is None else i)
        found += [(i, ids[-1], len(ids), place == len(ids) - 1) for place, i in enumerate(ids)]
    return sorted(found, key=str)


def test_exact_duplicates_with_odd_rows_and_files_that_come_later(spark, scratch_dir):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "b"), (4, "b"), (None, "only")]
    write_documents(spark, f"{scratch_dir}/documents", rows)
    state = f"{scratch_dir}/state"
    groups = group_exact_duplicates(spark, f"{scratch_dir}/documents", state)
    assert found_groups(groups) == expected_groups(rows)
    assert {r.digest for r in groups.filter("doc_id in (2, 3)").collect()} == {hashlib.sha256(b"a").hexdigest()}
    later = [(50, "B"), (51, "new"), (-1, "a")]
    write_documents(spark, f"{scratch_dir}/documents", later, "append")
    assert found_groups(group_exact_duplicates(spark, f"{scratch_dir}/documents", state)) == expected_groups(rows + later)


def test_texts_that_share_a_digest_are_told_apart(spark, scratch_dir):
    rows = [(i, random.Random(i).choice(["ab", "cd", "ef", "gh", "xyz"])) for i in range(40)]
    write_documents(spark, f"{scratch_dir}/documents", rows)
    groups = group_exact_duplicates(spark, f"{scratch_dir}/documents", f"{scratch_dir}/state", digest=F.length)
    assert found_groups(groups) == expected_groups(rows)


def test_exact_duplicates_of_an_empty_table(spark, scratch_dir):
    write_documents(spark, f"{scratch_dir}/documents", [])
    assert group_exact_duplicates(spark, f"{scratch_dir}/documents", f"{scratch_dir}/state").count() == 0


def test_products_of_limbs_are_exact():
    rng = np.random.default_rng(1)
    for size in (10, 1 << 20, 1 << 27):
        a, b = rng.integers(-size, size, (50, 16)), rng.integers(-size, size, (40, 16))
        assert (exact_products(a, b) == (a.astype(object) @ b.T.astype(object))).all()


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in np.round(rng.normal(0, 2, 8), 1)] for i in range(600)}
    vectors |= {i: vectors[i % 7] for i in range(600, 650)}
    odd = [(700, None), (701, [float("nan")] * 8), (702, [None] * 8), (703, [float("-inf")] + [0.0] * 7), (704, [1.0] * 4), (705, [])]
    table = spark.createDataFrame([(i, v, i % 3 or None, 0) for i, v in [*vectors.items(), *odd]], "id long, vector array<double>, label int, code int")
    codes, codebooks = compress(table.repartition(5), new_run(spark, "test"))
    whole = np.floor(1024 * np.array([vectors[i] for i in sorted(vectors)])).astype(int).reshape(-1, 4, 2)
    books = whole[:256].transpose(1, 0, 2).copy()
    for turn in range(5):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        code = distance.argmin(2)
        for part, entry in {(p, e) for row in code for p, e in enumerate(row)} if turn < 4 else ():
            members = whole[code[:, part] == entry, part]
            books[part, entry] = members.sum(0) // len(members)
    assert (codebooks == books).all()
    expected = {i: (bytes(map(int, c)).hex(), int(d.min(1).sum())) for i, c, d in zip(sorted(vectors), code, distance)}
    assert {r.id: (r.code, r.error) for r in codes.collect()} == expected
    assert compress(table.limit(0), new_run(spark, "test"))[0].count() == 0


def cheapest(turns):
    """The cheapest edits and the repaired turns of (role, text) rows, by a search over single edits."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        given = [(r, name) for r, name in (("u", "user"), ("a", "assistant")) if r in following[last]]
        for r, name in given:
            heapq.heappush(queue, (cost + 2, audit + "I", at, r, (*kept, (name, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, kept))
            if text.strip() and turns[at] not in turns[:at]:
                more = text.strip()[-1] not in ".!?"
                for r, name in given:
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, r, (*kept, (name, text))))
                if role and role[0] in following[last]:
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role[0], (*kept, turns[at])))


def test_conversations_are_repaired_with_the_fewest_edits(spark):
    draw = random.Random(3)
    made = {c: [(draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), draw.choice(["", " \n", "Yes.", "No", "So?\n", f"{c} {i}."]))
                for i in range(draw.choice([1, 2, 5, 9, 40]))] for c in range(60)}
    made[100] = [("user" if i % 2 else "assistant", f"{i}.") for i in range(9001)]  # parsed in several pieces
    rows = [(c, 2 * i, role or None, text or None, 0) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(7)
    report, repaired = repair_conversations(table, new_run(spark, "test"))
    turns = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == set(made)
    for c, rows in made.items():
        assert (found[c].cost, found[c].audit, tuple(turns.get(c, ()))) == cheapest(rows) if c != 100 else found[c].audit == "I" + "K" * 9001
        assert found[c].gaps == len(rows) - 1 and found[c].blank == sum(not t.strip() for _, t in rows)
    assert repair_conversations(table.limit(0), new_run(spark, "test"))[0].count() == 0
