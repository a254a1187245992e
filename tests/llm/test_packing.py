import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidpulse.llm import packing
from vidpulse.llm.queries import WORD_VOCABULARY, tokenizer_path


def best_fit(lengths, capacity):
    """Room left in each sequence after placing the pieces one by one, longest first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def check_places(rows, capacity):
    """Every sequence is filled from 0 without gaps; returns the room left in each."""
    ends = defaultdict(int)
    for sequence, offset, length in sorted(rows):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values(), default=0) <= capacity
    return sorted(capacity - end for end in ends.values())


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 30, 100])
    lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 4)]))
               for _ in range(rng.choice([0, 1, 50, 400]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.SlotPlan(counts, capacity)
    rows = []
    for length, count in counts.items():
        places = plan.slots(np.full(count, length), np.arange(count))
        rows += zip(*(p.tolist() for p in places), [length] * count, strict=True)
    assert check_places(rows, capacity) == best_fit(lengths, capacity)
    assert plan.sequences == len(best_fit(lengths, capacity))


def test_pack_keeps_rows_and_columns(spark):
    rows = [(i, 1 + i % 9, "x") for i in range(500)] + [(7, 3, None)] * 400 + [
        (1, None, "no length"), (2, 0, "none"), (3, 11, "too long")]
    pieces = spark.createDataFrame(rows, "task int, length int, offset string").repartition(7)
    packed = packing.pack(pieces, 10).collect()
    assert sorted((r.task, r.length or 0) for r in packed) == sorted((a, b or 0) for a, b, _ in rows)
    placed = [r for r in packed if r.sequence_id is not None]
    assert len(placed) == 900
    lengths = [r.length for r in placed]
    assert check_places([(r.sequence_id, r.offset, r.length) for r in placed], 10) == best_fit(lengths, 10)
    assert packing.pack(pieces.limit(0), 10).count() == 0


def test_documents_are_cut_and_packed(spark):
    texts = {1: "one two", 2: "", 3: None, 4: "word, " * 6000, 5: "one two", 6: "Ünï!?  x\n\ny"}
    docs = spark.createDataFrame([*texts.items(), (None, "no id")],
                                 "doc_id long, text string").withColumn("length", F.lit("clash"))
    found = packing.packed_documents(docs, tokenizer_path(WORD_VOCABULARY)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    expected = []
    for doc_id, text in [*texts.items(), (-1, "no id")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], "<u4")
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32)
                  for r in found) == sorted(expected)
    check_places([(r.sequence_id, r.offset, r.length) for r in found], 4096)
