"""Repair the structure of damaged conversations with as few edits as possible.

A sound conversation has an optional system turn, then user and assistant
turns in alternation, the assistant's last; one without turns is sound too.
Blank and repeated turns must go.  Each edit has a cost, and among the
cheapest repairs the one whose edit letters come first in ASCII order wins.

Both aims are one number for each way to go on: its high digits are the cost,
its low digits the letters, one each from the first edit on, with zeros at the
end.  The smaller number is the better repair, so one plain minimum per turn
and role decides everything."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

#: Edit letters in ASCII order; a letter's digit is its place here from 1 on.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = LETTERS
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
ROLES = {"u": "user", "a": "assistant"}
#: Role initials that may follow, by the initial before ("": no turn yet), and those that may end.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
_DIGIT = 3  # bits


@dataclass(frozen=True)
class Costs:
    """What each edit costs; insert must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  #: for each truncated turn that stays


def cheapest_edits(initials: str, faults: str, costs: Costs = Costs()) -> tuple[int, str]:
    """(cost, edit letters) of the best repair of one conversation.

    initials and faults have one character a turn.  The time grows with the
    square of the number of turns, though 20 letters share a machine word."""
    n = len(initials)
    # Deleting the rest, or closing it with two new turns, bounds every best way.
    letters = n + (n * costs.delete + 2 * costs.insert) // costs.insert
    low = _DIGIT * letters

    def edit(letter: str, cost: int, rest: int) -> int:
        """The number of the way that makes this edit, then goes on as rest."""
        digits = (rest & ((1 << low) - 1)) >> _DIGIT | LETTERS.index(letter) + 1 << low - _DIGIT
        return (rest >> low) + cost << low | digits

    def with_inserts(ways: dict[str, int]) -> dict[str, int]:
        # At most two new turns in a row lead from any role to any other.
        for _ in range(2):
            ways = {
                before: min(ways[before], *[edit(INSERT, costs.insert, ways[r]) for r in follows if r in ROLES])
                for before, follows in NEXT.items()
            }
        return ways

    never = 1 << low + 64
    ways = with_inserts({before: 0 if before in LAST else never for before in NEXT})
    for initial, fault in zip(reversed(initials), reversed(faults)):
        extra = costs.truncated if fault == TRUNCATED else 0
        before_turn = {}
        for before, follows in NEXT.items():
            options = [edit(DELETE, costs.delete, ways[before])]
            if fault not in (BLANK, DUPLICATE):
                if initial and initial in follows:
                    options.append(edit(KEEP, extra, ways[initial]))
                options += [edit(REROLE, costs.rerole + extra, ways[r]) for r in follows if r in ROLES]
            before_turn[before] = min(options)
        ways = with_inserts(before_turn)
    best = ways[""]
    digits = format(best & ((1 << low) - 1), f"0{letters}o").rstrip("0") if letters else ""
    return best >> low, "".join(LETTERS[int(d) - 1] for d in digits)


def checked_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, place (from 1), initial (of the role) and
    fault: the first that applies of blank, duplicate (role and text seen
    earlier) and truncated (doesn't end in . ! or ?), each by its letter.

    Turns are in ascending order, null first; equal ones are ordered by role
    and text.  A null role or text is empty."""
    conversation = Window.partitionBy("conv_id")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # In order of role and text a repeated turn follows its first copy.
    by_text = conversation.orderBy("role", "text", F.asc_nulls_first("turn"))
    repeated = F.coalesce((F.lag("role").over(by_text) == F.col("role")) & (F.lag("text").over(by_text) == F.col("text")), F.lit(False))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("repeated"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return clean.withColumn("repeated", repeated).select(
        "conv_id", "turn", "role", "text", F.row_number().over(conversation.orderBy(*order)).alias("place"),
        F.substring("role", 1, 1).alias("initial"), fault.alias("fault"),
    )


def repair_plans(checked: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row a conversation of checked_turns: conv_id, cost and edits, a list
    of letter, place (of the turn; null for an insert) and role (the new one).

    A conversation's initials and faults meet in one task, its texts don't."""
    id_type = checked.schema["conv_id"].dataType
    edit_type = pa.struct([("letter", pa.string()), ("place", pa.int32()), ("role", pa.string())])
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), ("cost", pa.int64()), ("edits", pa.list_(edit_type))])

    def plan(conv_id, initials: list[str], faults: list[str]) -> dict:
        # An empty role still takes a place.
        cost, audit = cheapest_edits("".join(i or "\0" for i in initials), "".join(faults), costs)
        edits, place, before = [], 0, ""
        for letter in audit:
            place += letter != INSERT
            role = None
            if letter == KEEP:
                before = initials[place - 1]
            elif letter != DELETE:
                before = "a" if before == "u" else "u"
                role = ROLES[before]
            edits.append({"letter": letter, "place": None if letter == INSERT else place, "role": role})
        return {"conv_id": conv_id, "cost": cost, "edits": edits}

    def plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, initials, faults = None, [], []
        for batch in batches:
            done = []
            for conv_id, place, initial, fault in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 1:
                    if initials:
                        done.append(plan(current, initials, faults))
                    current, initials, faults = conv_id, [], []
                initials.append(initial)
                faults.append(fault)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if initials:
            yield pa.RecordBatch.from_pylist([plan(current, initials, faults)], schema)

    # Numbering the turns has brought each conversation into one task.
    ordered = checked.select("conv_id", "place", "initial", "fault").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(
        plans, f"conv_id {id_type.simpleString()}, cost bigint, edits array<struct<letter:string,place:int,role:string>>"
    )


def repaired_turns(checked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits: conv_id, place, role and text.  New turns have an empty text."""
    edits = plans.select("conv_id", F.posexplode("edits").alias("at", "edit")).where(F.col("edit.letter") != DELETE)
    edits = edits.select("conv_id", "at", F.col("edit.place").alias("old_place"), F.col("edit.role").alias("new_role"))
    old = checked.select(F.col("conv_id").alias("old_id"), F.col("place").alias("old_place"), "role", "text")
    joined = edits.join(old.withColumnRenamed("old_place", "p"), F.col("conv_id").eqNullSafe(F.col("old_id")) & (F.col("old_place") == F.col("p")), "left")
    return joined.select(
        "conv_id", F.col("at").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _text_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256 of role:text of its turns, a line each.  Texts stream through."""
    id_type = repaired.schema["conv_id"].dataType
    arrow_id = to_arrow_type(id_type)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, first, line in zip(*[c.to_pylist() for c in batch.columns]):
                if first:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (arrow_id, pa.string()))], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], arrow_id), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    order = Window.partitionBy("conv_id").orderBy("place")
    lines = repaired.select("conv_id", "place", F.row_number().over(order).alias("n"), F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.sortWithinPartitions("conv_id", "place").select("conv_id", (F.col("n") == 1).alias("first"), "line")
    return ordered.mapInArrow(digests, f"conv_id {id_type.simpleString()}, repaired_sha256 string")


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    turns: conv_id, turn, role, text; conversations: conv_id of those to
    report, with or without turns.  Other columns are left out.

    gaps counts numbers missing between the smallest and largest turn; blank,
    duplicate and truncated count turns by their first fault; illegal counts
    neighbours whose role initials may not follow each other.  cost, audit
    (the edit letters) and repaired_sha256 describe the repair."""
    checked = checked_turns(turns)
    plans = repair_plans(checked)
    order = Window.partitionBy("conv_id").orderBy("place")
    pair = F.concat(F.lag("initial").over(order), "initial")
    counts = checked.select(
        "conv_id", "turn", "fault", pair.alias("pair"), (~F.lag("turn").over(order).eqNullSafe(F.col("turn"))).alias("new_turn")
    ).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - _count(F.col("turn").isNotNull() & F.col("new_turn"))).cast("long").alias("gaps"),
        _count(F.col("fault") == BLANK).alias("blank"), _count(F.col("fault") == DUPLICATE).alias("duplicate"),
        _count(F.col("fault") == TRUNCATED).alias("truncated"), _count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )
    audits = plans.select("conv_id", "cost", F.array_join("edits.letter", "").alias("audit"))
    digests = _text_digests(repaired_turns(checked, plans))
    report = conversations.select("conv_id").distinct()
    for part in (counts, audits, digests):
        own = part.withColumnRenamed("conv_id", "own_id")
        report = report.join(own, F.col("conv_id").eqNullSafe(F.col("own_id")), "left").drop("own_id")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
