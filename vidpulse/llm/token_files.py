"""Write documents as token ids in binary files, and read them back.

A file is a row of blocks. Each block holds consecutive documents in ascending doc_id
order: a header, the doc_ids and the documents' boundaries as Elias-Fano sequences, and
all their ids in one array of 16-bit numbers (32-bit for larger vocabularies). A
reader finds one document's ids from two boundaries, without a table of 64-bit offsets.
Blocks are closed at about a million ids and a file holds a few of them, so neither
writer nor reader ever needs more than that in memory, whatever the corpus size.

Spark's text writer puts the blocks into files, each followed by a line break; so files
appear only when their task is committed, on any storage that Spark can write.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.llm import elias_fano
from vidpulse.operators.graph import materialize
from vidpulse.session import new_work_dir

MAGIC = b"TIDS"
# Magic, bytes per id, part number, ids before the block in its part, smallest
# doc_id, documents without doc_id (they come first), all documents, ids, and the
# block's length without its line break.
HEADER = struct.Struct("<4sBIQqQQQQ")
END_ID = 2
BLOCK_IDS = 1 << 20
BLOCKS_PER_FILE = 8
CACHED_WORDS = 600_000
CACHED_LENGTH = 100  # characters
# Letters that lower-casing turns into one letter each, whatever stands beside them.
PLAIN_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# A word of such letters and the ASCII marks that close it.
PLAIN_WORD = re.compile(rf"([{PLAIN_LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class _WordIds(dict):
    """Each word's ids as an array's bytes; a missing word is encoded when it is asked for."""

    def __init__(self, tokenizer, code: str) -> None:
        super().__init__({"": b""})
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, code
        letters = [chr(c) for c in range(256) if re.match(f"[{PLAIN_LETTERS}]", chr(c))]
        # What the vocabulary's own rules make of each letter before merging starts.
        self.prepared = str.maketrans({c: "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(c))) for c in letters})

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain is None:
            ids = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif word.islower() and not plain[2]:
            merged = self.model.tokenize(word.translate(self.prepared))
            ids = array(self.code, [token.id for token in merged]).tobytes()
        else:  # shares the ids of its lower-case letters
            ids = self[plain[1].lower()] + self[plain[2]]
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
                self[""] = b""
            self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of whole texts, by the ``tokenizers`` library, with a memory of words.

    For vocabularies that ignore case and whose tokens span neither white space nor letters
    and marks, so that a text's ids are those of its words in turn. Words of common letters,
    also with closing marks, go straight to the library's merging; all others are left to it
    as they are.
    """

    def __init__(self, definition: str, end_id: int = END_ID) -> None:
        self.definition = definition
        self.end_id = end_id
        self.words = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "end_id": self.end_id}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _load(self) -> None:
        # Spark runs a task per core, so the library needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        largest = max(tokenizer.get_vocab(with_added_tokens=True).values())
        self.dtype = np.dtype("<u2" if max(largest, self.end_id) < 1 << 16 else "<u4")
        self.end = np.array([self.end_id], self.dtype).tobytes()
        self.words = _WordIds(tokenizer, "H" if self.dtype.itemsize == 2 else "I")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text and the end id, as an array's bytes; null is empty."""
        if self.words is None:
            self._load()
        for text in texts:
            words = text.replace("\n", " ").split(" ") if text else ()
            yield b"".join(map(self.words.__getitem__, words)) + self.end


def _block(dtype: np.dtype, part: int, before: int, doc_ids: list[int | None],
           arrays: list[bytes]) -> bytes:
    """One block's bytes; ``doc_ids`` ascend, with nulls first."""
    known = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    base = int(known[0]) if len(known) else 0
    lengths = np.fromiter(map(len, arrays), np.int64, len(arrays)) // dtype.itemsize
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    offsets = known.view(np.uint64) - np.array([base], np.int64).view(np.uint64)
    body = elias_fano.encode(offsets) + elias_fano.encode(bounds) + b"".join(arrays)
    return HEADER.pack(MAGIC, dtype.itemsize, part, before, base, len(doc_ids) - len(known),
                       len(doc_ids), int(bounds[-1]), HEADER.size + len(body)) + body


class TokenBlock:
    """One block of a token file, from ``start`` of ``data``."""

    def __init__(self, data: memoryview, start: int = 0) -> None:
        (magic, width, self.part, self.before, base, nulls, self.n_docs, n_ids,
         length) = HEADER.unpack_from(data, start)
        if magic != MAGIC:
            raise ValueError("not a block of a token file")
        offsets = elias_fano.RisingSequence(data, start + HEADER.size)
        self.bounds = elias_fano.RisingSequence(data, offsets.end)
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, self.bounds.end)
        known = offsets.to_array() + np.array([base], np.int64).view(np.uint64)
        self.doc_ids = [None] * nulls + known.view(np.int64).tolist()
        self.end = start + length + 1  # after the line break

    def document(self, place: int) -> np.ndarray:
        """The ids of the block's document at ``place``."""
        return self.ids[self.bounds[place]:self.bounds[place + 1]]


def blocks_of(content: bytes) -> Iterator[TokenBlock]:
    """The blocks of a whole file."""
    at = 0
    while at < len(content):
        block = TokenBlock(memoryview(content), at)
        yield block
        at = block.end


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str,
                      end_id: int = END_ID) -> None:
    """Tokenize whole texts and write them to ``folder`` in ascending doc_id order.

    Reads ``doc_id`` and ``text``. A null text has only the end id. Documents without
    doc_id come first; equal doc_ids are ordered by text.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(WordTokenizer(file.read(), end_id))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before, ids = TaskContext.get().partitionId(), 0, 0
        doc_ids, arrays = [], []
        for batch in batches:
            numbers = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for number, array in zip(numbers, tokenizer.value.encode(batch["text"]), strict=True):
                doc_ids.append(number)
                arrays.append(array)
                ids += len(array) // tokenizer.value.dtype.itemsize
                if ids >= BLOCK_IDS:
                    block = _block(tokenizer.value.dtype, part, before, doc_ids, arrays)
                    yield pd.DataFrame({"block": [block]})
                    before, ids, doc_ids, arrays = before + ids, 0, [], []
        if doc_ids:
            block = _block(tokenizer.value.dtype, part, before, doc_ids, arrays)
            yield pd.DataFrame({"block": [block]})

    order = ["doc_id", "text_key"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                 F.xxhash64("text").alias("text_key"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     # A null among doc_ids would turn a pandas column of integers into one of floats.
     .select(F.col("doc_id").cast("string").alias("doc_id"), "text")
     .mapInPandas(encoded, "block binary")
     .select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(folder))


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the files in ``folder`` hold: one row per document, in no fixed order.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of its ids as little-endian unsigned 32-bit numbers). A folder written from an
    empty table gives no rows.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for block in blocks_of(content):
                    bounds = block.bounds.to_array().astype(np.int64)
                    ids = memoryview(block.ids.astype("<u4")).cast("B")
                    spans = zip(bounds.tolist(), bounds[1:].tolist(), strict=False)
                    yield pd.DataFrame({
                        "doc_id": pd.array(block.doc_ids, dtype="Int64"), "part": block.part,
                        "start": block.before + bounds[:-1], "n_tokens": np.diff(bounds),
                        "ids_crc32": [zlib.crc32(ids[4 * a:4 * b]) for a, b in spans]})

    schema = "doc_id long, part int, start long, n_tokens long, ids_crc32 long"
    found = materialize(spark.read.format("binaryFile").load(folder).select("content")
                        .mapInPandas(documents, schema))
    # One row per part of the range partitioning, however many documents it holds.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    return found.join(parts, "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"),
                                            "n_tokens", "ids_crc32")


def tokenized_index(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` to a new folder under the session's work folder; read it back."""
    folder = new_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer_file, end_id)
    return read_token_index(docs.sparkSession, folder)
