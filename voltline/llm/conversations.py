"""Repair the structure of conversations with the fewest edits: weighted interval parsing over spans of turns.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn. Turns are
kept, deleted, given another role or inserted, each at a cost. A span of turns has one cell for each pair of states that
its repaired roles can lead between, with the least cost and the edits that give it. Neighbouring spans make the cells of
the span that they cover. As cells hold all pairs of states, one cut of a span gives the same as trying every cut, so a
conversation of any length takes one step a turn, and its pieces are parsed apart.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.plans.common import materialize

# State: the last role so far (^ before any). It says which roles may follow.
FOLLOWS = {"^": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = "^a"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
GIVEN = "ua"  # roles that a turn may be given or inserted with
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1  # costs; an unfinished turn that stays costs that much more
FAULTY = "bd"  # blank turns and duplicates must go; "t" marks truncated ones and "." sound ones
SPACE = " \t\n\x0b\x0c\r"
PIECE = 4096  # turns of a conversation that are parsed in one piece
PAIRS = [a + b for a in FOLLOWS for b in FOLLOWS]

Cells = dict[str, tuple[int, str]]  # from a pair of states to (cost, initials of the edits)


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together: the cheapest, then the least edits in order of their characters."""
    found: Cells = {}
    for a, (cost, edits) in left.items():
        for b, (more, further) in right.items():
            if a[1] == b[0]:
                cell = cost + more, edits + further
                found[a[0] + b[1]] = min(found.get(a[0] + b[1], cell), cell)
    return found


def insertions() -> Cells:
    """Cells of no turn at all: any number of inserted ones, until further ones change nothing."""
    cells = {p + p: (0, "") for p in FOLLOWS}
    one = cells | {p + q: (INSERT, "I") for p, after in FOLLOWS.items() for q in after if q in GIVEN}
    while (longer := joined(cells, one)) != cells:
        cells = longer
    return cells


INSERTIONS = insertions()


@lru_cache(1 << 15)
def turn_cells(sign: str) -> Cells:
    """The cells of one turn, given its role's initial and its fault."""
    role, fault = sign
    cells = {p + p: (DELETE, "D") for p in FOLLOWS}
    if fault not in FAULTY:
        extra = UNFINISHED * (fault == "t")
        for p, after in FOLLOWS.items():
            cells |= {p + q: (REROLE + extra, "R") for q in after if q in GIVEN}
            if role in after:
                cells[p + role] = KEEP + extra, "K"
    return joined(joined(INSERTIONS, cells), INSERTIONS)


def span_cells(signs: str) -> Cells:
    """The cells of a span of turns with two characters each. Short spans recur in many conversations and are kept."""
    return short_span(signs) if len(signs) <= 32 else joined(*map(span_cells, halves(signs)))


@lru_cache(1 << 15)
def short_span(signs: str) -> Cells:
    return turn_cells(signs) if len(signs) == 2 else joined(*map(short_span, halves(signs)))


def halves(signs: str) -> tuple[str, str]:
    middle = len(signs) // 4 * 2
    return signs[:middle], signs[middle:]


def best(pieces: list[Cells]) -> tuple[int, str]:
    """The cheapest complete parse over the cells of a conversation's pieces."""
    while len(pieces) > 1:
        pieces = [joined(*pieces[i : i + 2]) if i + 1 < len(pieces) else pieces[i] for i in range(0, len(pieces), 2)]
    return min(pieces[0]["^" + q] for q in COMPLETE if "^" + q in pieces[0])


def repaired_roles(edits: str, signs: str) -> list[tuple[int, str, bool]]:
    """The turns that remain: number of the original turn it is or follows, role's initial, whether it is inserted."""
    state, turn, found = "^", 0, []
    for edit in edits:
        if edit != "D":
            after = FOLLOWS[state]
            state = signs[2 * turn] if edit == "K" else next(q for q in after if q in GIVEN)
            found.append((min(turn, len(signs) // 2 - 1), state if edit != "K" else "", edit == "I"))
        turn += edit != "I"
    return found


CELL = pa.struct([("states", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
CELLS = "array<struct<states string, cost long, edits string>>"
PARSED = "struct<illegal long, cost long, audit string, turns array<struct<turn long, role string, inserted boolean>>>"


def parsed_piece(signs: pa.Array) -> pa.Array:
    return pa.array([[{"states": k, "cost": c, "edits": e} for k, (c, e) in span_cells(s).items()] for s in signs.to_pylist()],
                    pa.list_(CELL))


def parsed_conversation(pieces: pa.Array) -> pa.Array:
    found = []
    for row in pieces.to_pylist():
        signs = "".join(p["signs"] for p in row)
        roles = signs[::2]
        cost, audit = best([{c["states"]: (c["cost"], c["edits"]) for c in p["cells"]} for p in row])
        # Turns of a piece are numbered on from its first one.
        numbers = [n for p in row for n in range(p["first"], p["first"] + len(p["signs"]) // 2)]
        found.append({"illegal": sum(b not in FOLLOWS.get(a, "") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit,
                      "turns": [{"turn": numbers[i], "role": role, "inserted": new} for i, role, new in repaired_roles(audit, signs)]})
    turn = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("inserted", pa.bool_())])
    return pa.array(found, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))]))


def repair_conversations(turns: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its repaired turns, from a table conv_id, turn, role, text.

    The report has one row a conversation: conv_id, gaps (numbers missing between its least and greatest turn), blank,
    duplicate and truncated (turns by their first fault: no character but white space, role and text of an earlier turn, or
    no closing mark at the end), illegal (neighbours whose roles may not follow each other), cost and audit (the initials of
    the edits Keep, Rerole, Delete and Insert in order). The repaired turns have conv_id, place (from 0), role and text.

    Turns are ordered by number, null first; those with the same number by role and then by a hash of their text, so
    repeated rows are neighbours. A null role or text is empty, and a role is known by its first letter s, u or a. Texts of any
    length are taken whole. Other columns are not read. `folder` is a new folder in shared storage.
    """
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    rows = materialize(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                       .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), f"{folder}/turns")
    firsts = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("number").alias("number"))
              .select("number", F.lit(True).alias("first")))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.when(F.left("role", F.lit(1)).isin(*ROLES), F.left("role", F.lit(1))).otherwise("?")
    signs = (rows.select("conv_id", "turn", "number", initial.alias("initial"), end.alias("end")).join(firsts, "number", "left")
             .withColumn("fault", F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d")
                         .when(~F.col("end").isin(".", "!", "?"), "t").otherwise(".")))
    signs = materialize(signs.select("conv_id", "turn", "number", "initial", "fault"), f"{folder}/signs")
    in_order = F.array_sort(F.collect_list(F.struct("number", F.concat("initial", "fault").alias("sign"))))
    # Numbers run on within a task's rows, so a conversation's turns in a piece have consecutive ones.
    pieces = (signs.groupBy("conv_id", F.expr(f"number div {PIECE}").alias("piece")).agg(in_order.alias("signs"))
              .select("conv_id", F.col("signs")[0]["number"].alias("first"), F.array_join("signs.sign", "").alias("signs"))
              .withColumn("cells", F.arrow_udf(parsed_piece, CELLS)("signs")))
    parsed = materialize(pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "signs", "cells"))).alias("pieces"))
                         .select("conv_id", F.arrow_udf(parsed_conversation, PARSED)("pieces").alias("parsed")).select("conv_id", "parsed.*"), f"{folder}/parsed")
    counts = signs.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
    same = counts["conv_id"].eqNullSafe(parsed["conv_id"])
    report = counts.join(parsed.drop("turns"), same).select(counts["*"], "illegal", "cost", "audit")
    remaining = parsed.select("conv_id", F.posexplode("turns").alias("place", "new")).select("conv_id", "place", "new.*")
    texts = rows.select(F.col("number").alias("turn"), F.col("role").alias("old_role"), "text")
    role = F.coalesce(*(F.when(F.col("role") == k, F.lit(v)) for k, v in ROLES.items()), "old_role")
    return report, remaining.join(texts, "turn").select(
        "conv_id", "place", role.alias("role"), F.when(F.col("inserted"), "").otherwise(F.col("text")).alias("text"))
