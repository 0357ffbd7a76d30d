"""Repair conversations whose turns are damaged, at the least cost and with an audit of every edit.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, the assistant last.  Turns are brought into that
form by keeping, re-labelling, deleting and inserting them.  Each piece of up to
``PIECE`` turns is aligned by dynamic programming (Wagner and Fischer) with the
alternating strings of every length that can still be cheapest: the cost of a
plain solution bounds how far an alignment can stray from the diagonal
(Ukkonen).  The best alignments of a piece, one for each way to enter and leave
it, are all that is needed to put the pieces of a conversation together, so a
conversation of any length is spread over many tasks.
"""

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.keys import with_dense_ids

PIECE = 32  # turns aligned at once
WHITE_SPACE = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # UNFINISHED: a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
FINE, BLANK, DUPLICATE, TRUNCATED = ".bdt"

Path = tuple[int, str]  # cost and edits: Keep, Relabel, Delete, Insert; the smaller path is the better one


def align(roles: str, faults: str, target: str) -> dict[int, Path]:
    """The best path from turns to each prefix of ``target``, by the prefix's length.

    Paths to the same prefix use up the same turns, so none is the beginning of
    another and their order stays the same whatever follows.  Lengths that
    cannot be cheapest, whatever follows, are left out."""
    labelled = sum(DELETE if f in (BLANK, DUPLICATE) else UNFINISHED * (f == TRUNCATED) + RELABEL for f in faults)
    # All turns can be labelled in turn, or deleted, and at most two be added to end on any role; or the path ends on
    # another role and a later system turn is deleted.
    incumbent = min(labelled, DELETE * len(roles)) + 2 * INSERT + DELETE
    above, below = incumbent // INSERT, incumbent // DELETE
    row: dict[int, Path] = {0: (0, "")}
    for n in range(len(roles) + 1):
        last, row = row, {} if n else {0: (0, "")}
        for length in range(max(0, n - below), min(len(target), n + above) + 1):
            found = [row[length]] if length in row else []
            if n and length in last:
                cost, edits = last[length]
                found.append((cost + DELETE, edits + "D"))
            if length and length - 1 in row and target[length - 1] != "s":
                cost, edits = row[length - 1]
                found.append((cost + INSERT, edits + "I"))
            if n and length and length - 1 in last and faults[n - 1] not in (BLANK, DUPLICATE):
                cost, edits = last[length - 1]
                cost += UNFINISHED * (faults[n - 1] == TRUNCATED)
                if roles[n - 1] == target[length - 1]:
                    found.append((cost, edits + "K"))
                elif target[length - 1] != "s":
                    found.append((cost + RELABEL, edits + "R"))
            if found:
                row[length] = min(found)
    return row


@lru_cache(maxsize=1 << 14)
def piece_paths(roles: str, faults: str) -> tuple[tuple[str, int, str], ...]:
    """The best path through a piece for each pair of last roles before and after it ('-' is none so far)."""
    best: dict[str, Path] = {}
    longest = len(roles) + (DELETE * len(roles) + 2 * INSERT + DELETE) // INSERT
    alternating = "ua" * longest
    for target, befores in ((alternating, "-sa"), (alternating[1:], "u"), ("s" + alternating, "-")):
        for length, path in align(roles, faults, target[:longest]).items():
            for before in befores:
                ends = before + (target[length - 1] if length else before)
                best[ends] = min(path, best.get(ends, path))
    return tuple((ends, cost, edits) for ends, (cost, edits) in best.items())


def joined_paths(pieces: list[list[tuple[str, int, str]]]) -> Path:
    """The best path through all pieces to a sound conversation."""
    reached: dict[str, Path] = {"-": (0, "")}
    for paths in pieces:
        step: dict[str, Path] = {}
        for ends, cost, edits in paths:
            if ends[0] in reached:
                before = reached[ends[0]]
                path = before[0] + cost, before[1] + edits
                step[ends[1]] = min(path, step.get(ends[1], path))
        reached = step
    return min(reached[end] for end in "-a" if end in reached)


def repaired_turns(edits: str) -> list[dict]:
    """For each turn of the repaired conversation, the old turn's position (-1: inserted) and its new role, if any."""
    size, turns, at = sum(e != "D" for e in edits), [], 0
    for edit in edits:
        if edit != "D":
            role = "ua"[(len(turns) + size) % 2]  # an odd number of turns begins with a system turn
            turns.append({"at": -1 if edit == "I" else at, "role": None if edit == "K" else ROLES[role]})
        at += edit != "I"
    return turns


def _align_pieces(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for roles, faults in columns:
        yield pd.Series([[{"ends": e, "cost": c, "edits": p} for e, c, p in piece_paths(r, f)]
                         for r, f in zip(roles, faults)], dtype=object)


def _join_pieces(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for conversations in columns:
        rows = []
        for pieces in conversations:
            cost, edits = joined_paths([[(p["ends"], p["cost"], p["edits"]) for p in piece["paths"]] for piece in pieces])
            rows.append((cost, edits, repaired_turns(edits)))
        yield pd.DataFrame(rows, columns=["cost", "audit", "turns"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn`` (nulls first), ties in the order of
    role and text.  A turn's first fault counts: it is blank, it repeats role and
    text of an earlier turn, or its last character is no end of a sentence.  Blank
    and repeated turns are always deleted.  Of equally cheap repairs the one
    whose audit is least in ASCII order is taken.

    Returns a report with a row for each conversation: conv_id, gaps (numbers
    missing between its least and greatest turn), blank, duplicate, truncated,
    illegal (neighbours whose roles cannot follow each other), cost and audit (an
    initial for each edit); and the repaired turns: conv_id, position, role, text.

    A null role or text counts as one space, turns without conv_id as one
    conversation.  Empty tables give no rows; other columns are left out.  Texts
    and conversations may have any length, but the audit of one is one string.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = with_dense_ids(filled, "place", ["conv_id", "turn", "role", "text"]).select(
        "place", "conv_id", "turn", "role", "text", F.rtrim("text", F.lit(WHITE_SPACE)).alias("solid")).select(
        "place", "conv_id", "turn", "role", "text", F.sha2(F.to_json(F.struct("role", "text")), 256).alias("same"),
        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-").alias("initial"),
        F.when(F.col("solid") == "", BLANK).when(~F.right("solid", F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(FINE).alias("fault"))

    # The first of equal turns is found by its place, which no two turns share, so a turn that is repeated very often
    # makes no large group.
    first = placed.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") == BLANK) | F.col("is_first"), F.col("fault")).otherwise(DUPLICATE)
    judged = (placed.select("place", "conv_id", "initial", "fault").join(first, "place", "left")
              .select("place", "conv_id", "initial", F.coalesce(fault, F.lit(DUPLICATE)).alias("fault")))

    def in_order(rows: str, part: str) -> F.Column:
        return F.array_join(F.transform(rows, lambda r: r[part]), "")

    pieces = (judged.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("rows"),
                   F.min("place").alias("first"))
              .select("conv_id", "piece", "first",
                      in_order("rows", "initial").alias("roles"), in_order("rows", "fault").alias("faults")))
    aligned = F.pandas_udf(_align_pieces, "array<struct<ends:string,cost:long,edits:string>>")
    joined = F.pandas_udf(_join_pieces, "cost long, audit string, turns array<struct<at:long,role:string>>")

    def number(fault: str) -> F.Column:
        return F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(fault), F.lit("")))).alias(fault)

    legal = F.regexp_count("all_roles", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = placed.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps")).withColumnRenamed("conv_id", "same_id")
    whole = (pieces.withColumn("paths", aligned("roles", "faults")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("piece", "roles"))).alias("pieces"),
                  F.sort_array(F.collect_list(F.struct("piece", "paths"))).alias("paths"),
                  F.min("first").alias("first"), number(BLANK), number(DUPLICATE), number(TRUNCATED))
             .withColumn("all_roles", in_order("pieces", "roles"))
             .join(numbers, F.col("conv_id").eqNullSafe(F.col("same_id")))
             .select("conv_id", "first", "gaps",
                     F.col(BLANK).alias("blank"), F.col(DUPLICATE).alias("duplicate"), F.col(TRUNCATED).alias("truncated"),
                     (F.length("all_roles") - 1 - legal).cast("long").alias("illegal"), joined("paths").alias("found"))
             .checkpoint())

    # Inserted turns get numbers below 0, all different, so that they match no old turn and spread over the tasks.
    old = F.when(F.col("t.at") >= 0, F.col("first") + F.col("t.at")).otherwise(-1 - F.col("first") - F.col("position"))
    repaired = (whole.select("conv_id", "first", F.posexplode("found.turns").alias("position", "t"))
                .select("conv_id", F.col("position").cast("long").alias("position"), old.alias("place"), F.col("t.role").alias("role"))
                .join(placed.select("place", F.col("role").alias("old_role"), "text"), "place", "left")
                .select("conv_id", "position", F.coalesce("role", "old_role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return whole.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "found.cost", "found.audit"), repaired
