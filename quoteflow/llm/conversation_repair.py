"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. A generalised LR parser reads the roles with this grammar. Where a turn doesn't
fit it tries every repair at once: delete the turn, give it another role, or insert one. The
stacks of all attempts share their lower parts in one graph, and attempts that arrive at equal
stack tops are merged into the cheapest.

Only roles and faults are parsed, one character each; texts are joined to the edits afterwards.
A conversation is cut wherever Spark's range partitioning cuts it. Each part is parsed for every
stack top that it could start from, and the cheapest chain of parts is chosen, so that one very
long conversation is spread over many tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Faults of a turn; the last one costs 1 more if the turn stays, the others have to go.
BLANK, DUPLICATE, TRUNCATED = "bdt"
SPACE = " \t\n\x0b\x0c\r"

# The LR automaton of: dialogue = nothing | pairs | system pairs; pairs = user assistant | pairs user assistant.
#: State after a role is pushed.
PUSH = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 4, (5, "u"): 4, (2, "a"): 6, (4, "a"): 7}
#: States that complete ``pairs``, and how many stack entries these then replace.
COMPLETE = {6: 2, 7: 3}
#: State after ``pairs`` is put on the entry below.
PAIRS = {0: 3, 1: 5}
SOUND = (0, 3, 5)


class Top(NamedTuple):
    """A stack top with all entries that may lie below it."""

    state: int
    below: tuple[Top, ...] = ()


def push(top: Top, role: str) -> list[Top]:
    """The stack tops after ``role``; none if it can't follow."""
    state = PUSH.get((top.state, role))
    if state is None:
        return []
    tops = [Top(state, (top,))]
    if state in COMPLETE:
        for _ in range(COMPLETE[state]):
            tops = [below for t in tops for below in t.below]
        tops = [Top(PAIRS[t.state], (t,)) for t in tops]
    return tops


class Attempts:
    """The tops of the shared stacks, each with the cheapest (cost, audit) that leads to it.
    What can follow depends on the top alone, so the dearer ones are never needed again."""

    def __init__(self) -> None:
        self.tops: dict[int, Top] = {}
        self.best: dict[int, tuple[int, str]] = {}

    def add(self, top: Top, cost: int, audit: str) -> bool:
        """Merge an attempt; whether it is the cheapest of its top."""
        known = self.tops.get(top.state)
        self.tops[top.state] = top if known is None else Top(top.state, known.below + tuple(b for b in top.below if b not in known.below))
        if known is not None and self.best[top.state] <= (cost, audit):
            return False
        self.best[top.state] = cost, audit
        return True

    def insert(self) -> Attempts:
        """Also try turns that are missing here."""
        work = list(self.tops)
        while work:
            state = work.pop()
            cost, audit = self.best[state]
            for role in "ua":
                work += [t.state for t in push(self.tops[state], role) if self.add(t, cost + COSTS[INSERT], audit + INSERT)]
        return self

    def read(self, role: str, fault: str) -> Attempts:
        """The attempts after one more turn."""
        after = Attempts()
        for state, top in self.tops.items():
            cost, audit = self.best[state]
            after.add(top, cost + COSTS[DELETE], audit + DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += fault == TRUNCATED
            for new, edit in ((role, KEEP), ("u", REROLE), ("a", REROLE)):
                for t in push(top, new):
                    after.add(t, cost + COSTS[edit], audit + edit)
        return after.insert()


def _all_tops() -> dict[int, Top]:
    """Every stack top that a conversation can have between two turns."""
    found = Attempts()
    found.add(Top(0), 0, "")
    for _ in PUSH:
        for top in list(found.tops.values()):
            for role in "sua":
                for t in push(top, role):
                    found.add(t, 0, "")
    return found.tops


def cheapest_edits(roles: str, faults: str, start: Top = Top(0)) -> dict[int, tuple[int, str]]:
    """For each state that the turns can lead to from ``start``, the least cost and the edits,
    one letter each; of equally cheap ones those that come first in the alphabet."""
    attempts = Attempts()
    attempts.add(start, 0, "")
    attempts.insert()
    for role, fault in zip(roles, faults, strict=True):
        attempts = attempts.read(role, fault)
    return attempts.best


_PATHS = "array<struct<start: int, end: int, cost: bigint, audit: string>>"
_CHOICE = "array<struct<head: bigint, start: int, before: string, audit: string>>"
_EDITS = "array<struct<step: int, position: bigint, edit: string, role: string, fault: string, misplaced: boolean>>"


def _paths(roles: Column, faults: Column, anywhere: Column) -> Column:
    """All cheapest edits of a part; one that may continue another is read from every top."""
    tops = _all_tops()

    @F.arrow_udf(_PATHS)
    def read(roles: pa.Array, faults: pa.Array, anywhere: pa.Array) -> pa.Array:
        known: dict[tuple, list[dict]] = {}  # many conversations have the same structure
        rows = []
        for part in zip(roles.to_pylist(), faults.to_pylist(), anywhere.to_pylist(), strict=True):
            if part not in known:
                starts = tops if part[2] else {0: tops[0]}
                found = [(s, cheapest_edits(part[0], part[1], top)) for s, top in starts.items()]
                known[part] = [dict(start=s, end=e, cost=cost, audit=audit) for s, ends in found for e, (cost, audit) in ends.items()]
            rows.append(known[part])
        path = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
        return pa.array(rows, pa.list_(path))

    return read(roles, faults, anywhere)


def _choose(parts: Column) -> Column:
    """The cheapest chain through the parts (head, last, paths) of a conversation."""

    def chain(parts: list[dict]) -> list[dict]:
        best: dict[int, tuple[int, str, list[int]]] = {0: (0, "", [])}  # cost, audit and its length after each part, by state
        starts: dict[int, list[int]] = {0: []}
        for part in parts:
            after: dict[int, tuple] = {}
            through: dict[int, list[int]] = {}
            for path in part["paths"]:
                if path["start"] not in best:
                    continue
                cost, audit, cuts = best[path["start"]]
                attempt = cost + path["cost"], audit + path["audit"]
                if path["end"] not in after or attempt < after[path["end"]][:2]:
                    after[path["end"]] = (*attempt, [*cuts, len(attempt[1])])
                    through[path["end"]] = [*starts[path["start"]], path["start"]]
            best, starts = after, through
        end = min((s for s in SOUND if s in best), key=lambda s: best[s][:2])
        _, audit, cuts = best[end]
        before = ["", *(part["last"] for part in parts)]
        return [
            dict(head=part["head"], start=start, before=last, audit=audit[a:b])
            for part, start, last, a, b in zip(parts, starts[end], before, [0, *cuts], cuts, strict=False)
        ]

    @F.arrow_udf(_CHOICE)
    def choose(conversations: pa.Array) -> pa.Array:
        choice = pa.struct([("head", pa.int64()), ("start", pa.int32()), ("before", pa.string()), ("audit", pa.string())])
        return pa.array([chain(c) for c in conversations.to_pylist()], pa.list_(choice))

    return choose(parts)


def _edits(*columns: str) -> Column:
    """What happens to each turn of a part, and the turns that are inserted."""

    def apply(positions: list[int], roles: str, faults: str, start: int, before: str, audit: str) -> list[dict]:
        edits, turn, last = [], 0, "u" if start in (2, 4) else ""
        for step, edit in enumerate(audit):
            row = dict(step=step, edit=edit)
            if edit != INSERT:
                pair = (roles[turn - 1] if turn else before) + roles[turn]
                row |= dict(position=positions[turn], fault=faults[turn].strip() or None, misplaced=len(pair) == 2 and pair not in ("su", "ua", "au"))
            if edit in (REROLE, INSERT):
                row["role"] = "assistant" if last == "u" else "user"
            if edit != DELETE:
                last = roles[turn] if edit == KEEP else row["role"][0]
            turn += edit != INSERT
            edits.append(row)
        return edits

    @F.arrow_udf(_EDITS)
    def edit(*columns: pa.Array) -> pa.Array:
        kinds = dict(step=pa.int32(), position=pa.int64(), edit=pa.string(), role=pa.string(), fault=pa.string(), misplaced=pa.bool_())
        return pa.array([apply(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)], pa.list_(pa.struct(list(kinds.items()))))

    return edit(*columns)


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their ``position`` in the order of all conversations. A conversation can
    run on from one partition into the next; rows with equal turns go by role and text."""
    by = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")]
    rows = turns.select("conv_id", "turn", "role", "text").repartitionByRange(*by, F.substring("text", 1, 32).asc_nulls_first())
    return saved(rows.sortWithinPartitions(*by, F.col("text").asc_nulls_first()).withColumn("position", F.monotonically_increasing_id()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation of ``turns`` (conv_id, turn, role, text)
    sound: one row per edit, in the order of ``place`` within a conversation.

    ``edit`` is K for a kept turn, R for one with another role (costs 2), D for a deleted one (3)
    and I for an inserted empty one (2). ``role`` and ``text`` are those after the edit, for D
    those before. ``fault`` is ``b`` for turns without text and ``d`` for those whose role and
    text came before, which are always deleted, or ``t`` for those that end without ``.``, ``!``
    or ``?``, which cost 1 if they stay. ``misplaced`` turns can't follow the one before them. Of
    equally cheap repairs the one whose letters come first in the alphabet is taken.

    Roles count by their first letter; null and unknown roles fit nowhere. Null texts are blank.
    Null turns come first. Repeated rows are duplicates. Null ids are one conversation.
    """
    rows = _in_order(turns)
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position")).select("position", F.lit(True).alias("new"))
    fault = F.when(text == "", BLANK).when(F.col("new").isNull(), DUPLICATE).when(~F.substring(text, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(" ")
    role = F.substring("role", 1, 1)
    told = rows.join(first, "position", "left").select("conv_id", "position", F.when(role.isin("s", "u", "a"), role).otherwise("-").alias("role"), fault.alias("fault"))
    parts = told.groupBy("conv_id", F.shiftright("position", 33)).agg(F.sort_array(F.collect_list(F.struct("position", "role", "fault"))).alias("t"))
    head = F.col("t")[0]["position"]
    parts = parts.select("conv_id", head.alias("head"), "t.position", F.array_join("t.role", "").alias("roles"), F.array_join("t.fault", "").alias("faults"))
    parts = saved(parts)

    starts_partition = F.col("head").bitwiseAND(F.lit((1 << 33) - 1)) == 0  # only such a part can continue another
    paths = parts.select("conv_id", F.struct("head", F.substring("roles", -1, 1).alias("last"), _paths(F.col("roles"), F.col("faults"), starts_partition).alias("paths")).alias("part"))
    chosen = paths.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(F.inline(_choose(F.col("parts"))))
    edits = parts.join(chosen, "head").select("conv_id", "head", F.inline(_edits("position", "roles", "faults", "start", "before", "audit")))
    edits = saved(edits.withColumn("place", F.struct("head", "step")))

    cost = F.create_map(*(F.lit(x) for pair in COSTS.items() for x in pair))[F.col("edit")] + F.when((F.col("fault") == TRUNCATED) & (F.col("edit") != DELETE), 1).otherwise(0)
    columns = ["conv_id", "place", "edit", cost.alias("cost"), "fault", "misplaced"]
    inserted = edits.filter(F.col("position").isNull()).select(*columns, F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), "role", F.lit("").alias("text"))
    known = rows.select("position", "turn", F.col("role").alias("old_role"), "text")
    others = edits.filter(F.col("position").isNotNull()).join(known, "position").select(*columns, "turn", F.coalesce("role", "old_role").alias("role"), "text")
    return others.unionByName(inserted)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: turn numbers missing between the
    first and the last (``gaps``), how many turns have each fault or are misplaced, the cost, the
    edits in order, and a digest of the repaired conversation."""
    number = F.col("turn").cast("bigint")
    ordered = F.sort_array(F.collect_list(F.struct("place", "edit", F.concat_ws(":", "role", F.coalesce("text", F.lit(""))).alias("line"))))
    counts = {"blank": F.col("fault") == BLANK, "duplicate": F.col("fault") == DUPLICATE, "truncated": F.col("fault") == TRUNCATED, "illegal": F.col("misplaced")}
    found = edits.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.size(F.collect_set(number)), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
        F.sum("cost").cast("bigint").alias("cost"),
        ordered.alias("o"),
    )
    kept = F.filter("o", lambda e: e["edit"] != DELETE)
    digest = F.sha2(F.array_join(F.transform(kept, lambda e: e["line"]), "\n"), 256)
    return found.select("conv_id", "gaps", *counts, "cost", F.array_join("o.edit", "").alias("audit"), digest.alias("repaired_sha256"))
