"""Count a text's tokens without making them.

Byte-pair encoding starts from single characters and merges the adjacent pair of lowest
rank until none is left. The number of tokens is the number of characters minus the
number of merges, so no token is ever looked up or written down. The pairs wait in a
heap and the characters in a linked list, which makes a merge cost the logarithm of the
length.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
TOKEN_LIMIT = 4096
CACHED_WORDS = 600_000
CACHED_LENGTH = 100  # characters


def count_merged(text: str, ranks: dict[str, int]) -> int:
    """Tokens of ``text`` after all merges; characters outside the vocabulary are bytes."""
    n = len(text)
    count = n
    for unknown in set(text).difference(ranks):
        count += text.count(unknown) * (len(unknown.encode("utf-8", "surrogatepass")) - 1)
    if n < 2:
        return count
    ends = list(range(1, n + 1))  # of the piece that begins here; 0: merged into another
    before = list(range(-1, n - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := text[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has changed since
        ends[start], ends[middle] = end, 0
        count -= 1
        if end < n:
            before[end] = start
            after = ends[end]
            if (rank := ranks.get(text[start:after])) is not None:
                heapq.heappush(heap, (rank, start, after))
        if (left := before[start]) >= 0 and (rank := ranks.get(text[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    return count


class PieceCounter:
    """Token counts under a byte-pair vocabulary of ``sentencepiece``.

    ``ranks`` gives each piece its place by score, equal for equal scores. For
    vocabularies that keep texts as they are and begin them with a space. Merges never
    cross from a word to a space, full stop or comma after it if no piece does, so texts
    are counted by such runs, and a run that was seen before is not counted again.
    """

    RUNS = re.compile(f"{SPACE}*(?:[A-Za-zÀ-ɏ]+(?=[.,])|[^{SPACE}\n]+)|{SPACE}+")
    ENDED = re.compile("([A-Za-zÀ-ɏ]+)([.,]+)")
    ACROSS = re.compile(f"[^{SPACE}]{SPACE}|[A-Za-zÀ-ɏ][.,]|\n")

    def __init__(self, ranks: dict[str, int]) -> None:
        self.ranks = ranks
        self.words: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    @classmethod
    def from_file(cls, model_file: str) -> PieceCounter:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()),
                                                                    reverse=True))}
        ranks = {piece: places[score] for piece, score in scores.items()}
        if any(map(cls.ACROSS.search, ranks)):
            raise ValueError("the vocabulary has pieces that span several runs")
        return cls(ranks)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; 0 if it is null or empty."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if text[0] == " " or text[-1] == " " or "  " in text:
            return self._runs(SPACE + text.replace(" ", SPACE))
        words = text.split(" ")
        counts = list(map(self.words.get, words))
        if None in counts:
            if len(self.words) > CACHED_WORDS:
                self.words = {}
            counts = [self._word(word) for word in words]
        return sum(counts)

    def _runs(self, text: str) -> int:
        return text.count("\n") + sum(count_merged(run, self.ranks)
                                      for run in self.RUNS.findall(text))

    def _word(self, word: str) -> int:
        """Tokens of a word that follows a space."""
        count = self.words.get(word)
        if count is None:
            if parts := self.ENDED.fullmatch(word):
                count = self._word(parts[1]) + count_merged(parts[2], self.ranks)
            else:
                count = self._runs(SPACE + word)
            if len(word) <= CACHED_LENGTH:
                self.words[word] = count
        return count


def token_counts(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document.

    Reads ``doc_id`` and ``text``. Returns one row per row of ``docs``: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``). A null
    text counts as empty, with 0 of each. Special tokens' names in a text are text.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter.from_file(model_file))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.fromiter(map(counter.value.count, texts), np.int64, len(texts)))

    n_tokens: Column = F.col("n_tokens")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                        .alias("n_bytes"), tokens("text").alias("n_tokens"))
            .withColumn("over_limit", n_tokens > limit))
