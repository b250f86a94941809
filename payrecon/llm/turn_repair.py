"""Repairs conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns may be kept, given to another role, deleted or inserted, at the least
total cost. What is cheapest for a turn depends on the role before it and on all turns after
it, but on nothing else of their text than role and fault: the conversation's signature, one
letter for each turn.

Signatures are sorted by their ends, so that neighbours share long suffixes. Each suffix is
a node of an automaton that is kept as a path: it has, for each role that may come before,
the cost to go and the best edits, and all conversations that end alike use the same nodes.
Suffixes whose costs differ by a constant only are extended in the same way, so that each
such step is worked out once in a process.

Turns of one conversation are ordered by ``turn``, nulls first; those of one ``turn`` by role
and a hash of the text. A conversation is read as a stream, whatever its length, and only its
signature (a few bytes for each turn) is held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrecon.llm.shared import saved

ROLES = {"u": "user", "a": "assistant"}
# The roles that may follow: at the start, and after a system, user or assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
BEFORE = tuple(FOLLOWS)
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\f\r"
_EDITS = re.compile("I*[KRD]|I+")  # those of one turn, or those at the end
_INITIALS = "?sua"
_SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long"


def _options(symbol: str, before: str) -> Iterator[tuple[int, str, str]]:
    """Ways to deal with one turn, inserted turns before it included: cost, edits, and the role that is then the last."""
    cost, edits = 0, ""
    for _ in range(3):
        yield cost + DELETE, edits + "D", before
        if symbol != "d":
            kept = cost + CUT_OFF * symbol.isupper()
            if symbol.lower() in FOLLOWS[before]:
                yield kept, edits + "K", symbol.lower()
            yield kept + REROLE, edits + "R", FOLLOWS[before][-1]
        cost, edits, before = cost + INSERT, edits + "I", FOLLOWS[before][-1]


@lru_cache(maxsize=None)  # few: costs to go differ by less than the price of two insertions and a deletion
def _node(symbol: str, to_go: tuple[int, ...]) -> tuple[int, tuple[int, ...], dict[str, tuple[str, str]]]:
    """A turn before a suffix with these costs to go: what all costs grow by, the rest of them, and the best edits.

    Of equal costs the edits that come first in ASCII order win. No option's edits begin with
    another's, so what follows them never decides.
    """
    best = [min((cost + to_go[BEFORE.index(last)], edits, last) for cost, edits, last in _options(symbol, b)) for b in BEFORE]
    least = min(cost for cost, _, _ in best)
    return least, tuple(cost - least for cost, _, _ in best), {b: (edits, last) for b, (_, edits, last) in zip(BEFORE, best, strict=True)}


_ENDS = {"": "", "s": "II", "u": "I", "a": ""}


class Repairs:
    """The cheapest edits of signatures; those that end like the one before reuse its nodes.

    Letters of a signature: ``s``, ``u``, ``a`` or ``o`` (any other role), upper case if the turn is cut
    off, or ``d`` for a turn that must go.
    """

    def __init__(self):
        self.path, self.nodes, self.audit = "", [(0, tuple(INSERT * len(_ENDS[b]) for b in BEFORE), None)], ""

    def cheapest(self, signature: str) -> tuple[int, str]:
        backwards = signature[::-1]
        if backwards != self.path:
            shared = len(commonprefix([backwards, self.path]))
            del self.nodes[shared + 1 :]
            for symbol in backwards[shared:]:
                total, to_go, _ = self.nodes[-1]
                more, to_go, edits = _node(symbol, to_go)
                self.nodes.append((total + more, to_go, edits))
            last, audit = "", []
            for _, _, best in self.nodes[:0:-1]:
                edits, last = best[last]
                audit.append(edits)
            self.path, self.audit = backwards, "".join(audit) + _ENDS[last]
        return self.nodes[-1][0] + self.nodes[-1][1][0], self.audit


def _marked(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    )
    return rows.withColumn("key", F.struct(F.xxhash64("role", "text").alias("a"), F.hash("role", "text").alias("b")))


_ORDER = ["conv", "turn", "role", "key"]


def _in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Each conversation of sorted rows (conv, turn, mark): its id, its turn numbers without nulls, and its marks."""
    held, turns, marks = None, [], []
    for batch in batches:
        conv, turn, mark = batch.column(0), batch.column(1), batch.column(2).to_numpy(zero_copy_only=False)
        codes = conv.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(conv)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            own = conv.slice(a, 1)
            if held is not None and not held.equals(own):
                yield held, np.concatenate(turns), np.concatenate(marks)
                turns, marks = [], []
            held = own
            turns.append(turn.slice(a, b - a).drop_null().to_numpy(zero_copy_only=False))
            marks.append(mark[a:b])
    if held is not None:
        yield held, np.concatenate(turns), np.concatenate(marks)


def _summarise(batches):
    """Signature and faults of each conversation."""
    letters = np.frombuffer(b"osuadddddddd" + b"OSUA", np.uint8)  # by fault and role
    legal = np.array([[f"{a}{b}" in ("su", "ua", "au") for b in _INITIALS] for a in _INITIALS])
    ids, rows = [], []

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        arrays = [pa.concat_arrays(ids), pa.array(next(columns), pa.string()), *(pa.array(c, pa.int64()) for c in columns)]
        return pa.RecordBatch.from_arrays(arrays, ["conv", "signature", *(c.split()[0] for c in _SUMMARY.split(", "))])

    for conv, turns, marks in _in_runs(batches):
        fault, role = marks >> 2, marks & 3
        gaps = int(turns[-1] - turns[0] + 1 - len(np.unique(turns))) if len(turns) else 0
        ids.append(conv)
        rows.append((letters[marks].tobytes().decode(), gaps, *((fault == k).sum() for k in (1, 2, 3)), (~legal[role[:-1], role[1:]]).sum()))
        if len(rows) == 1000:
            yield batch()
            ids, rows = [], []
    if rows:
        yield batch()


def _plan(batches):
    repairs = Repairs()
    for batch in batches:
        found = [repairs.cheapest(s) for s in batch.column("signature").to_pylist()]
        more = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "cost", "audit"])


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    A turn's first fault counts: ``blank`` (only white space, or null), ``duplicate`` (role and text
    were there before) or ``truncated`` (it doesn't end with ``.``, ``!`` or ``?``). ``illegal`` counts
    neighbours whose roles may not follow each other, and ``gaps`` the turn numbers left out.
    ``audit`` has a letter for each edit in order: Keep, Rerole, Delete, Insert. A null id is a
    conversation like any other. Roles go by their first letter.
    """
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv", "key").orderBy(F.col("turn").asc_nulls_first()))
    rows = _marked(turns, conv_col, turn_col, role_col, text_col).select("conv", "turn", "role", "key", last.alias("last"))
    kind = rows.schema["conv"].dataType.simpleString()
    rows = rows.repartition("conv").withColumn("earlier", earlier)
    fault = F.when(F.col("last") == "", 1).when(F.col("earlier") > 1, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    role = F.when(F.startswith("role", F.lit("s")), 1).when(F.startswith("role", F.lit("u")), 2).when(F.startswith("role", F.lit("a")), 3).otherwise(0)
    rows = rows.withColumn("mark", (fault * 4 + role).cast("int")).sortWithinPartitions(*_ORDER).select("conv", "turn", "mark")
    found = saved(rows.mapInArrow(_summarise, f"conv {kind}, signature string, {_SUMMARY}"), "turn-signatures")
    # The id beside the signature lets a signature that many conversations share fill several partitions.
    ends = [F.reverse("signature"), F.col("conv")]
    found = found.repartitionByRange(*ends).sortWithinPartitions(*ends)
    return found.mapInArrow(_plan, f"conv {kind}, signature string, {_SUMMARY}, cost long, audit string").drop("signature").withColumnRenamed("conv", conv_col)


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """From sorted rows of plans and turns: (plan, None, None, None), then (None, edit, role, text) for each turn that results."""
    edits, last = iter(()), ""

    def edited(own: re.Match, role: str | None = None, text: str | None = None) -> Iterator[tuple]:
        nonlocal last
        for edit in own[0]:
            if edit != "D":
                last = role[0] if edit == "K" else FOLLOWS[last][-1]
                yield None, edit, role if edit == "K" else ROLES[last], "" if edit == "I" else text

    for batch in batches:
        for plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("plan", "role", "text")), strict=True):
            if plan is None:
                yield from edited(next(edits), role, text)
                continue
            for own in edits:  # inserted at the end of the conversation before
                yield from edited(own)
            edits, last = _EDITS.finditer(plan["audit"]), ""
            yield plan, None, None, None
    for own in edits:
        yield from edited(own)


def _with_plans(turns: DataFrame, plans: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's plan, followed by its turns in order, in one partition."""
    rows = _marked(turns, conv_col, turn_col, role_col, text_col).withColumn("turns", F.lit(True))
    plans = plans.withColumnRenamed(conv_col, "conv")
    plans = plans.select("conv", F.lit(False).alias("turns"), F.struct(*plans.columns).alias("plan"))
    both = rows.unionByName(plans, allowMissingColumns=True).repartition("conv")
    return both.sortWithinPartitions("conv", "turns", *_ORDER[1:]).select("plan", "role", "text")


def _batches_of(rows: Iterator[tuple], kind: pa.StructType, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while own := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*own, strict=True), kind, strict=True)], [f.name for f in kind])


def _typed(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[pa.RecordBatch], pa.StructType]:
    """The batches, and the type of the plans in them."""
    first = next(batches, None)
    return (chain([first], batches), first.schema.field("plan").type) if first else (iter(()), pa.struct([("conv", pa.null())]))


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: one row per turn with its conversation, ``place`` (from 0), ``edit``, ``role`` and ``text``."""
    plans = plan_repairs(turns, conv_col, turn_col, role_col, text_col)

    def placed(applied: Iterator[tuple]) -> Iterator[tuple]:
        for plan, *turn in applied:
            if plan is not None:
                conv, places = plan["conv"], count()
            else:
                yield conv, next(places), *turn

    def rows(batches):
        batches, plan = _typed(batches)
        text = dict.fromkeys(("edit", "role", "text"), pa.string())
        yield from _batches_of(placed(_applied(batches)), pa.struct([plan[0].with_name(conv_col), ("place", pa.int64()), *text.items()]))

    found = _with_plans(turns, plans, conv_col, turn_col, role_col, text_col)
    return found.mapInArrow(rows, StructType([plans.schema[conv_col]]).add("place", "long").add("edit", "string").add("role", "string").add("text", "string"))


def repair_digests(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """:func:`plan_repairs` with ``repaired_sha256``: the hash of the repaired turns, each as ``role:text``, joined by line feeds."""
    plans = plan_repairs(turns, conv_col, turn_col, role_col, text_col)

    def hashed(applied: Iterator[tuple]) -> Iterator[tuple]:
        found = None
        for plan, _, role, text in applied:
            if plan is None:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
                continue
            if found:
                yield *found.values(), digest.hexdigest()
            found, digest, between = plan, hashlib.sha256(), ""
        if found:
            yield *found.values(), digest.hexdigest()

    def digests(batches):
        batches, plan = _typed(batches)
        yield from _batches_of(hashed(_applied(batches)), pa.struct([plan[0].with_name(conv_col), *list(plan)[1:], ("repaired_sha256", pa.string())]))

    found = _with_plans(turns, plans, conv_col, turn_col, role_col, text_col)
    return found.mapInArrow(digests, StructType([*plans.schema.fields]).add("repaired_sha256", "string"))
