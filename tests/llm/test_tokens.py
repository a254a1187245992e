import random
import zlib

import numpy as np
import pytest

from vidpulse.llm import elias_fano, token_counts, token_files
from vidpulse.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY, tokenizer_path

ODD = ["", None, " ", "\n", "a  b", " lead", "trail ", "Don't, stop.", "x<|endoftext|>y</s><s>", "é e\u0301 ́x",
       "▁a▁ b", "\x00 \x1c \u3000", "한국어 😀", "www...,,.", "x" * 5000, "ab " * 70_000]
SCHEMA = "doc_id long, text string, part int, n_tokens string"


def texts():
    random.seed(2)
    letters = " \n\t▁aeinrst.,<s>é한😀\x00"
    return ODD + ["".join(random.choices(letters, k=random.randint(0, 60))) for _ in range(500)]


@pytest.mark.parametrize("top", [0, 5, 10**4, 2**40, 2**63])
def test_rising_sequences_round_trip(top):
    for n in (0, 1, 2, 511, 512, 513, 3000):
        random.seed(n)
        values = sorted(random.randint(0, top) for _ in range(n))
        data = elias_fano.encode(np.array(values, dtype=np.uint64))
        sequence = elias_fano.RisingSequence(memoryview(b"abc" + data), 3)
        assert sequence.end == len(data) + 3
        assert sequence.to_array().tolist() == values
        assert all(sequence[i] == values[i] for i in range(0, n, 97))


def test_counts_equal_the_library(spark):
    import sentencepiece

    path = tokenizer_path(PIECE_VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, text, 0, "") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_counts.token_counts(docs, path).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        n = len(model.encode(text or ""))
        assert found[i] == (len((text or "").encode()), n, n > 4096)


def test_files_hold_the_ids_in_order(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer_path(WORD_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    rows = [(i * 37 % 1009 - 90, text, 0, "") for i, text in enumerate(texts())]
    found = token_files.tokenized_index(spark.createDataFrame(rows, SCHEMA), path).orderBy("doc_id")
    start = 0
    for got, (doc_id, text, *_) in zip(found.collect(), sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(got) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_blocks_give_single_documents():
    arrays = [np.arange(n, dtype="<u2").tobytes() for n in (3, 1, 0, 7)]
    data = token_files._block(np.dtype("<u2"), 4, 99, [None, -5, 2**62, 2**62], arrays)
    first, second = token_files.blocks_of((data + b"\n") * 2)
    assert first.doc_ids == second.doc_ids == [None, -5, 2**62, 2**62]
    assert [second.document(i).tolist() for i in range(4)] == [[0, 1, 2], [0], [], list(range(7))]


def test_missing_numbers_and_empty_tables(spark):
    path = tokenizer_path(WORD_VOCABULARY)
    docs = spark.createDataFrame([(None, "b", 0, ""), (4, "a", 0, ""), (4, "a", 0, "")], SCHEMA)
    found = token_files.tokenized_index(docs, path).orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in found] == [(None, 0), (4, 2), (4, 4)]
    empty = spark.createDataFrame([], SCHEMA)
    assert token_files.tokenized_index(empty, path).count() == 0
    assert token_counts.token_counts(empty, tokenizer_path(PIECE_VOCABULARY)).count() == 0
