"""Pack tokenized documents into few training sequences of a fixed size.

Which document goes where depends on lengths alone, and there are only as many lengths as
a sequence has tokens. So best fit, longest first, runs over the number of pieces of each
length: it fills whole groups of sequences at once, and its plan stays small whatever the
size of the corpus. Pieces of equal length are interchangeable; each gets a rank among them
and takes the slot that the plan has for that rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.token_files import WordTokenizer
from vidpulse.operators.graph import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
OUTPUT_IDS = 1 << 20  # ids that leave a task at once
RANK_BITS = 42


class SlotPlan:
    """Where the pieces of each length go: slots for runs of ranks.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``. Best fit puts
    a piece into the fullest sequence with enough room. That sequence then has the least
    room, so it also takes the next pieces of the same length, until none fits any more.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.sequences = 0
        free: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences that have it
        rooms: list[int] = []
        runs = []

        def leave(room: int, first: int, number: int) -> None:
            if room and number:
                if room not in free:
                    insort(rooms, room)
                free.setdefault(room, []).append((first, number))

        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                place = bisect_left(rooms, length)
                if place < len(rooms):
                    room = rooms[place]
                    first, number = free[room].pop()
                    if not free[room]:
                        del free[room], rooms[place]
                else:
                    room, first = capacity, self.sequences
                    number = -(-left // (capacity // length))
                    self.sequences += number
                each = room // length
                full = min(number, left // each)
                # The pieces that are left over share one more sequence.
                for filled, taken in ((full, each), (int(full < number), left - full * each)):
                    if filled and taken:
                        runs.append((length << RANK_BITS | rank, first, taken, capacity - room))
                        leave(room - taken * length, first, filled)
                        rank, left = rank + filled * taken, left - filled * taken
                        first, number = first + filled, number - filled
                    if not left:
                        break
                leave(room, first, number)
        runs.sort()
        self.runs = np.array(runs, np.int64).reshape(-1, 4)

    def slots(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        keys, first, each, offset = self.runs.T
        run = np.searchsorted(keys, length << RANK_BITS | rank, "right") - 1
        within = (length << RANK_BITS | rank) - keys[run]
        return first[run] + within // each[run], offset[run] + within % each[run] * length


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and the end id, cut only where it is longer than ``longest``.

    Reads ``doc_id`` and ``text`` of ``docs``; a null text has only the end id. Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids`` (unsigned
    32-bit numbers, little-endian).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read(), end_id))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows, waiting = [], 0
            for doc_id, found in zip(batch["doc_id"], tokenizer.value.encode(batch["text"]),
                                     strict=True):
                ids = np.frombuffer(found, tokenizer.value.dtype)
                for piece, start in enumerate(range(0, len(ids), longest)):
                    part = ids[start:start + longest]
                    rows.append((doc_id, piece, start, len(part), part.astype("<u4").tobytes()))
                waiting += len(ids)
                if waiting >= OUTPUT_IDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, waiting = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    # A null among doc_ids would turn a pandas column of integers into one of floats.
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one is placed.

    Reads ``length``; all other columns are kept, and columns named like the two new ones are
    replaced. The pieces of a sequence follow each other without gaps from offset 0 and end
    within ``capacity``. Repeated rows are pieces of their own. A piece whose length is null,
    below 1 or above ``capacity`` gets no place: both columns are null.
    """
    kept = [F.col(f"`{name}`") for name in pieces.columns if name not in ("sequence_id", "offset")]
    length = F.col("length").cast("long")
    # Ranks are counted within each task first, so that no task sees all pieces of a length.
    rows = materialize(pieces.select(
        F.struct(*kept).alias("piece"),
        F.when(length.between(1, capacity), length).alias("size"),
        F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")))
    counts = materialize(rows.where("size is not null").groupBy("size", "task")
                         .agg(F.count(F.lit(1)).alias("n")))
    plan = SlotPlan({row["size"]: row["n"] for row in  # at most one row for each length
                     counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = shared.value.slots(size.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_task = Window.partitionBy("size", "task").orderBy("row")
    placed = (rows.where("size is not null").join(before, ["size", "task"])
              .select("piece", "size", (F.col("before") + F.row_number().over(in_task) - 1).alias("rank"))
              .select("piece", slot("size", "rank").alias("slot")).select("piece.*", "slot.*"))
    nowhere = F.lit(None).cast("long")
    return placed.unionByName(rows.where("size is null").select(
        "piece.*", nowhere.alias("sequence_id"), nowhere.alias("offset")))


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces of all ``docs`` with their places, and a checksum instead of their ids."""
    pieces = token_pieces(docs, tokenizer_file)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
