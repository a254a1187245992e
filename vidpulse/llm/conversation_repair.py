"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. Each turn can be kept, given another role or deleted, and empty turns
can be inserted. The cheapest choice is a shortest path over a lattice: one layer for each
turn, with a node for each role that the repaired text may have ended in so far.

An auction finds it. Every node has a price, its least cost to the end as known so far. A
path grows from its last node along the cheapest arc if the node's price allows that;
otherwise the price goes up and the path loses the node. The layers are settled from the
last turn to the first, so each path ends as soon as it reaches a settled layer. Then exactly
the arcs that cost as much as the prices differ are part of cheapest repairs, and following
the alphabetically first of them from the start gives one repair.

Both walks read the turns in order, a few at a time, so that a conversation's length is not
limited by memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; the last for a kept truncated turn
NOT_BLANK = r"[^\x20\x09-\x0D]"

# Nodes of a layer: nothing written yet, or the initial of the last role written.
NODES = ["", "s", "u", "a"]
FOLLOWS = {("", "s"): 1, ("", "u"): 2, ("s", "u"): 2, ("u", "a"): 3, ("a", "u"): 2}
# The role that an edit can write at each node, and the node that it leads to.
WRITES = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
END_PRICES = (0, 2 * INSERT, INSERT, 0)
EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()),
                   ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                   ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string())])
AUDIT = pa.schema([("conv_id", pa.int64())] + [
    (name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())])


@lru_cache(maxsize=4096)
def _arcs(initial: str, fault: str | None) -> list[list[tuple[str, int, int, int]]]:
    """For each node before a turn: edits as letter, cost, turns passed (0 or 1), next node."""
    extra = UNFINISHED if fault == "truncated" else 0
    found = []
    for node, last in enumerate(NODES):
        arcs = [("D", DELETE, 1, node), ("I", INSERT, 0, WRITES[node][1])]
        if fault not in ("blank", "duplicate"):
            if (last, initial) in FOLLOWS:
                arcs.append(("K", extra, 1, FOLLOWS[last, initial]))
            arcs.append(("R", RETYPE + extra, 1, WRITES[node][1]))
        found.append(arcs)
    return found


@lru_cache(maxsize=65536)
def _settle(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """The prices of the layer before a turn, by auction; ``after`` are those behind it."""
    arcs = _arcs(initial, fault)
    # Every way to the end passes the next layer, so this is no more than any true price.
    prices = [min(after)] * len(NODES)
    for start in range(len(NODES)):
        path = [start]
        while True:
            node = path[-1]
            least, passed, target = min((cost + (after if passed else prices)[to], -passed, to)
                                        for _, cost, passed, to in arcs[node])
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            elif passed:
                break
            else:
                path.append(target)
    return tuple(prices)


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the prices before and behind each turn; each conversation comes last turn first."""
    current, after, paid = object(), END_PRICES, 0
    for batch in batches:
        found = []
        for conv_id, role, fault in zip(*(batch.column(name).to_pylist() for name in
                                          ("conv_id", "role", "fault")), strict=True):
            if conv_id != current:
                current, after, paid = conv_id, END_PRICES, 0
            before = _settle(role[:1], fault, after)
            found.append([price + paid for price in before + after])
            # Only differences matter to a layer, so few distinct layers have to be settled.
            paid += min(before)
            after = tuple(price - min(before) for price in before)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "prices"])


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation; its turns come in order, with their prices."""
    current, node, step = object(), 0, 0
    edits = []

    def add(edit: str, cost: int, role: str | None, text: str | None, turn: dict) -> None:
        nonlocal step
        edits.append({"conv_id": current, "step": step, "edit": edit, "cost": cost, "role": role,
                      "text": text, "turn": turn.get("turn"), "old_role": turn.get("role"),
                      "fault": turn.get("fault")})
        step += 1

    def insert() -> None:
        nonlocal node
        role, node = WRITES[node]
        add("I", INSERT, role, "", {})

    for batch in batches:
        for turn in batch.to_pylist():
            if turn["conv_id"] != current:
                while END_PRICES[node]:
                    insert()
                current, node, step = turn["conv_id"], 0, 0
            layers = turn["prices"][len(NODES):], turn["prices"][:len(NODES)]
            passed = 0
            while not passed:
                edit, cost, passed, target = min(
                    arc for arc in _arcs(turn["role"][:1], turn["fault"])[node]
                    if layers[1][node] == arc[1] + layers[1 - arc[2]][arc[3]])
                if edit == "I":
                    insert()
                    continue
                role = {"K": turn["role"], "R": WRITES[node][0]}.get(edit)
                add(edit, cost, role, None if edit == "D" else turn["text"], turn)
                node = target
        yield pa.RecordBatch.from_pylist(edits, EDITS)
        edits.clear()
    while END_PRICES[node]:
        insert()
    yield pa.RecordBatch.from_pylist(edits, EDITS)


def repair_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation, one row for each.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
    ``turn`` (nulls first), then role and text. A null role or text counts as one space. Returns
    ``conv_id``, ``step`` (from 0), ``edit`` (K keep, R other role, D delete, I insert), ``cost``, the
    ``role`` and ``text`` it leaves (null if deleted), and the edited row's ``turn``, ``old_role`` and
    ``fault`` (null if inserted): ``blank``, ``duplicate`` of an earlier turn, or ``truncated``,
    which is a text that does not end in a full stop, question or exclamation mark. Among
    equally cheap repairs, the one whose edits spell the alphabetically first word is taken.

    The rows of a conversation stay together and in order, as ``conversation_audit`` needs them.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # Everything below works within the partitions that this makes.
    rows = rows.repartition("conv_id")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(in_order))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.regexp_extract("text", rf"({NOT_BLANK})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    columns = "conv_id long, turn long, role string, text string, place int, fault string"
    return (rows.withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.desc("place"))
            .mapInArrow(_priced, f"{columns}, prices array<long>")
            .sortWithinPartitions("conv_id", "place")
            .mapInArrow(_traced, "conv_id long, step long, edit string, cost long, role string, "
                                 "text string, turn long, old_role string, fault string"))


class _Summary:
    """What is known of one conversation after some of its edits."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turns, self.first, self.last = 0, None, None
        self.old_initial = None
        self.letters = []
        self.text, self.written = hashlib.sha256(), False

    def add(self, edit: dict) -> None:
        self.letters.append(edit["edit"])
        self.counts["cost"] += edit["cost"]
        if edit["fault"]:
            self.counts[edit["fault"]] += 1
        if edit["old_role"] is not None:
            initial = edit["old_role"][:1]
            if self.old_initial is not None and self.old_initial + initial not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.old_initial = initial
            if edit["turn"] is not None and edit["turn"] != self.last:
                self.turns += 1
                self.last = edit["turn"]
                self.first = self.last if self.first is None else self.first
        if edit["role"] is not None:
            self.text.update(("\n" * self.written + f"{edit['role']}:{edit['text']}").encode())
            self.written = True

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.counts | {"conv_id": self.conv_id, "gaps": gaps, "audit": "".join(self.letters),
                              "repaired_sha256": self.text.hexdigest()}


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch in batches:
        done = []
        for edit in batch.to_pylist():
            if summary is None or edit["conv_id"] != summary.conv_id:
                if summary is not None:
                    done.append(summary.row())
                summary = _Summary(edit["conv_id"])
            summary.add(edit)
        yield pa.RecordBatch.from_pylist(done, AUDIT)
    if summary is not None:
        yield pa.RecordBatch.from_pylist([summary.row()], AUDIT)


def conversation_audit(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of ``conversations`` (``conv_id``): its faults and its repair.

    ``edits`` must come straight from ``repair_edits``. Returns ``conv_id``; ``gaps``, the turn
    numbers missing between its first and last; how many turns are ``blank``, ``duplicate`` and
    ``truncated``; ``illegal``, the neighbours whose roles can't follow each other; the repair's
    ``cost``; ``audit``, its edits' letters; and ``repaired_sha256`` of the repaired turns as
    ``role:text`` lines. A conversation without turns has zeros and empty texts. Repeated ids give
    one row.
    """
    found = edits.mapInArrow(
        _summarised, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                     "illegal long, cost long, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("wanted").alias("conv_id"), *[
                F.coalesce(name, F.lit(empty.get(name, 0))).alias(name) for name in AUDIT.names[1:]]))
