"""Find benchmark items that leaked into documents, also with small changes.

An item may differ from the document's passage by a share of its length. If at most k
characters were inserted, deleted or replaced, then of k + 1 pieces of the item at least
one is unchanged. So the pieces of all items are searched exactly, in one pass over each
document, and around every hit the whole item is compared by Myers' bit-parallel edit
distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.06
SHORT_ITEM = 25  # characters; anything shorter can occur by chance, so no edits are allowed
BLOCK_CHARS = 8_000_000  # of benchmark text that is sent to the workers at once
BREAKS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower case, with a single space for everything that is no letter or digit."""
    return BREAKS.sub(" ", text.lower()).strip() if text else ""


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the part ends.

    Myers (1999): a column of the distance table is kept as two bit vectors, one bit for
    each character of the item, and each character of the text takes a few operations.
    """
    length = len(item)
    full, last = (1 << length) - 1, 1 << length - 1
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    rises, falls, distance = full, 0, length
    best, best_end = length, 0
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = ((((equal & rises) + rises) ^ rises) | equal | falls) & full
        up = (falls | ~(diagonal | rises)) & full
        down = rises & diagonal
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        if distance < best:
            best, best_end = distance, end
        up, down = up << 1 & full, down << 1 & full
        rises = (down | ~((equal | falls) | up)) & full
        falls = up & (equal | falls)
    return best, best_end


class LeakFinder:
    """Search for many items at once. ``items`` has (item_id, text)."""

    def __init__(self, items: list[tuple], error_share: float = ERROR_SHARE) -> None:
        texts = [(item_id, normalise(raw)) for item_id, raw in items]
        self.items = [(item_id, text, int(len(text) * error_share) if len(text) >= SHORT_ITEM else 0)
                      for item_id, text in texts if text]
        self.pieces = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pieces": None}

    def _load(self) -> None:
        import ahocorasick

        owners = defaultdict(list)
        for number, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                owners[text[start:end]].append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, document: str | None) -> list[tuple]:
        """(item_id, distance, passage) of each item in the document, once per item."""
        text = normalise(document)
        if not text or not self.items:
            return []
        if self.pieces is None:
            self._load()
        starts = defaultdict(set)
        for end, places in self.pieces.iter(text):
            for number, piece_end in places:
                starts[number].add(end + 1 - piece_end)
        found = []
        for number, begins in starts.items():
            item_id, item, errors = self.items[number]
            if len(item) < SHORT_ITEM:
                if any(text[begin - 1:begin] in ("", " ") and text[begin + len(item):][:1] in ("", " ")
                       for begin in begins):
                    found.append((item_id, 0, item))
                continue
            best = None
            seen_to = -1
            for begin in sorted(begins):
                if begin <= seen_to:
                    continue  # the last window holds every match that begins here
                low = max(0, begin - errors)
                window = text[low:begin + len(item) + 3 * errors]
                seen_to = begin + errors
                distance, end = best_match(item, window)
                if distance <= errors and (best is None or distance < best[0]):
                    best = distance, window[max(0, end - len(item)):end]
            if best is not None:
                found.append((item_id, *best))
        return found


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in lists of bounded length, by hash."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(row) for row in part.select("item_id", "text").collect()]


def find_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """Every document that holds a benchmark item, with the item.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``. Returns
    ``doc_id``, ``text_key`` (a hash of the text), ``item_id``, ``distance`` (edits, at most
    ``error_share`` of the item's length) and ``passage`` (as compared). An item counts once
    per document. Null and empty texts match nothing. Items of under 25 characters without
    punctuation match only unchanged and between word borders. A benchmark too large to send at once is searched in parts, each
    against all documents.
    """
    schema = "doc_id long, text_key long, item_id long, distance int, passage string"
    spark = docs.sparkSession
    found = spark.createDataFrame([], schema)
    rows = docs.where("text is not null").select(F.col("doc_id").cast("string").alias("doc_id"),
                                                 F.xxhash64("text").alias("text_key"), "text")
    for block in item_blocks(items):
        finder = spark.sparkContext.broadcast(LeakFinder(block, error_share))

        def search(batches: Iterator[pd.DataFrame], finder=finder) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(None if pd.isna(doc_id) else int(doc_id), key, *hit)
                        for doc_id, key, text in batch.itertuples(index=False)
                        for hit in finder.value.find(text)]
                table = pd.DataFrame(hits, columns=["doc_id", "text_key", "item_id", "distance",
                                                    "passage"])
                yield table.astype({"doc_id": "Int64", "item_id": "Int64"})

        found = found.unionByName(rows.mapInPandas(search, schema))
    return found


def drop_leaked(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``docs`` without those that hold a benchmark item. All columns are kept.

    Items of under 25 characters drop nothing, as they can occur by chance.
    """
    # Only short items match unchanged with a short passage.
    leaked = (find_leaks(docs, items, error_share)
              .where((F.col("distance") > 0) | (F.length("passage") >= SHORT_ITEM))
              .select("doc_id", "text_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(leaked, same, "left_anti").select("row.*")
