"""Remove lines that repeat across documents, also with small changes.

Lines are compared in lower case and without punctuation. Each line's words are put in a
fixed random order in which long words tend to come first, and every few neighbours in it
make a bucket. A changed word only breaks the buckets it stands in, so alike lines still
share others, while unlike lines hardly ever have several words in a row in common. Edit
distance alone decides whether lines that meet are alike, and of every connected group one
occurrence stays.

Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.linking import bucket_groups
from vidpulse.operators.graph import materialize

MIN_WORDS = 5
MIN_SIMILARITY = 0.8
BUCKETS = 12  # at most, for each line
BUCKET_WORDS = 3
BUCKET_LETTERS = 18  # with fewer, the line's length also decides on the bucket
LENGTH_BITS = 31  # the part of a word's mark that holds its length
SKETCH_PARTS = 4  # of 64 bits each
PIECE_LETTERS = 5
BROADCAST_LINES = 1_000_000  # line keys, at 16 bytes each


def normalised(line: Column) -> Column:
    """Lower case, with a single space for everything that is no letter or digit."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _raw_lines(docs: DataFrame) -> DataFrame:
    # The text is hashed in a step of its own, once and not again for each of its lines.
    rows = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")))
    return rows.withColumn("raw_key", F.xxhash64("raw"))


def _word_marks(words: Column) -> Column:
    """The first distinct words in the random order, each as a number that also has its length.

    A word's chance to come early grows with its length, as does its share of the edits.
    """
    def mark(word: Column) -> Column:
        place = F.shiftrightunsigned(F.xxhash64(word), 33) / F.length(word)
        return place.cast("int").bitwiseAND(~LENGTH_BITS).bitwiseOR(
            F.least(F.length(word), F.lit(LENGTH_BITS)))

    ordered = F.sort_array(F.array_distinct(F.transform(words, mark)))
    return F.slice(ordered, 1, BUCKETS + BUCKET_WORDS - 1)


def _long_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The distinct lines of enough words, and how often each occurs.

    ``node`` is a hash that stands for the normalised line; lines that only differ in case or
    punctuation share it.
    """
    # Exploding keeps the filter on the words above the steps that find them, so they run once.
    lines = _raw_lines(docs).select("raw_key", F.explode(F.array(normalised(F.col("raw")))).alias("line"))
    return (lines.select("raw_key", "line", F.explode(F.array(F.split("line", " "))).alias("words"))
            .where(F.size("words") >= min_words)
            .select("raw_key", F.xxhash64("line").alias("node"), F.length("line").alias("chars"),
                    _word_marks(F.col("words")).alias("marks"))
            .groupBy("raw_key", "node", "chars", "marks").agg(F.count(F.lit(1)).alias("n")))


def line_buckets(nodes: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``node`` and ``bucket`` for all buckets of each of the distinct ``nodes``.

    The order of a line's words is a circle if all of them are in ``marks``. A few short words
    together are common, so such a bucket only takes lines of similar length: lengths are
    cut into classes so wide that alike lines are in the same or in neighbouring ones, and
    each line goes to its own class and the next.
    """
    size = F.size("marks")
    width = -math.log(min_similarity) + 1e-6
    starts = nodes.select(
        "node", "marks", F.floor(F.log("chars") / width).alias("length_class"),
        F.when(size <= BUCKETS, size).otherwise(BUCKETS + BUCKET_WORDS).alias("around"),
        F.explode(F.sequence(F.lit(0), 2 * F.least(size, F.lit(BUCKETS)) - 1)).alias("turn"))
    start, next_class = F.floor(F.col("turn") / 2).cast("int"), F.col("turn") % 2
    marks = [F.get("marks", (start + i) % F.col("around")) for i in range(BUCKET_WORDS)]
    letters = sum((mark.bitwiseAND(LENGTH_BITS) for mark in marks), F.lit(0))
    few = letters < BUCKET_LETTERS
    return (starts.where(few | (next_class == 0))
            .select("node", F.xxhash64(*marks, F.when(few, F.col("length_class") + next_class))
                    .alias("bucket")))


def _sketches(nodes: DataFrame) -> DataFrame:
    """``node`` and ``sketch``: a line's length, and 256 bits for its marked words.

    A word sets a bit for every four letters, so a few common short words count for little.
    """
    def bits(mark: Column) -> Column:
        run = F.call_function("shiftleft", F.lit(1).cast("long"),
                              F.shiftright(mark.bitwiseAND(LENGTH_BITS) + 3, 2)) - 1
        return F.call_function("shiftleft", run, F.shiftright(mark, 7) % 57)

    def part(number: int) -> Column:
        own = F.filter("marks", lambda mark: F.shiftright(mark, 5) % SKETCH_PARTS == number)
        return F.aggregate(own, F.lit(0).cast("long"), lambda found, mark: found.bitwiseOR(bits(mark)))

    parts = [part(i).alias(f"part{i}") for i in range(SKETCH_PARTS)]
    return nodes.select("node", F.struct("chars", *parts).alias("sketch")).distinct()


def _may_be_alike(min_similarity: float) -> Callable[[Column, Column], Column]:
    """Whether two sketches are of similar length and have at least half of their bits in common.

    Lines that only met by chance have fewer, so most of them go before any text is fetched.
    """
    def size(sketch: Column) -> Column:
        return sum((F.bit_count(sketch[f"part{i}"]) for i in range(SKETCH_PARTS)), F.lit(0))

    def possible(one: Column, other: Column) -> Column:
        common = sum((F.bit_count(one[f"part{i}"].bitwiseAND(other[f"part{i}"]))
                      for i in range(SKETCH_PARTS)), F.lit(0))
        return ((F.abs(one["chars"] - other["chars"])
                 <= _allowed_edits(F.greatest(one["chars"], other["chars"]), min_similarity))
                & (2 * common >= F.least(size(one), size(other))))

    return possible


def _allowed_edits(chars: Column, min_similarity: float) -> Column:
    return F.floor(chars * (1 - min_similarity) + 1e-9).cast("int")


def _pieces(line: Column) -> Column:
    """The line with every few letters of a word, and the space behind them, as one character.

    Comparing such lines takes far less time. An edit of them stands for at most
    ``PIECE_LETTERS`` + 1 edits of the whole lines, so that many times their distance is enough.
    """
    pieces = F.regexp_extract_all(line, F.lit(f"[^ ]{{1,{PIECE_LETTERS}}} ?"), F.lit(0))
    codes = F.transform(pieces, lambda piece: F.hex(F.pmod(F.xxhash64(piece), F.lit(0xC000)) + 0x1000))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _similar_texts(docs: DataFrame, nodes: DataFrame, pairs: DataFrame,
                   min_similarity: float) -> DataFrame:
    """The pairs of nodes whose lines are alike."""
    if pairs.isEmpty():
        return pairs
    ends = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    needed = materialize(nodes.join(ends, "node", "left_semi").select("raw_key"))
    # A short list goes to the lines; otherwise both are shuffled.
    wanted = F.broadcast(needed) if needed.count() <= BROADCAST_LINES else needed
    texts = (_raw_lines(docs).select("raw", "raw_key").join(wanted, "raw_key", "left_semi")
             .select(normalised(F.col("raw")).alias("line"))
             .select(F.xxhash64("line").alias("node"), "line")
             .groupBy("node").agg(F.first("line").alias("line"))
             .select("node", "line", _pieces(F.col("line")).alias("pieces")))
    compared = (pairs.join(texts.toDF("u", "a", "pieces_a"), "u").join(texts.toDF("v", "b", "pieces_b"), "v"))
    edits = _allowed_edits(F.greatest(F.length("a"), F.length("b")), min_similarity)
    # Most alike lines differ so little that their pieces show it, which takes less time.
    return (compared.withColumn("edits", edits)
            .where(F.abs(F.length("a") - F.length("b")) <= F.col("edits"))
            .where(f"levenshtein(pieces_a, pieces_b, edits div {PIECE_LETTERS + 1}) >= 0 "
                   "or levenshtein(a, b, edits) >= 0")
            .select("u", "v"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS,
                   min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The lines to remove: every occurrence in a group of alike lines but the first.

    The first is the one with the smallest doc_id (null last), then text hash, then line
    number. Returns ``doc_id``, ``text_key``, ``line_no`` and the ``kept_doc_id`` and
    ``kept_line_no`` of the occurrence that stays.
    """
    lines = materialize(_long_lines(docs, min_words))
    compared: list[DataFrame] = []

    def alike(pairs: DataFrame) -> DataFrame:
        for earlier in compared:  # unlike, or their groups would need no comparison
            pairs = pairs.join(earlier, ["u", "v"], "left_anti")
        compared.append(materialize(pairs))
        return _similar_texts(docs, lines, compared[-1], min_similarity)

    groups = bucket_groups(line_buckets(lines, min_similarity), alike,
                           _sketches(lines), _may_be_alike(min_similarity))
    # Lines that are in no group and occur once stay, so they need no further step.
    repeated = lines.groupBy("node").agg(F.sum("n").alias("n")).where("n > 1").select("node")
    grouped = groups.unionByName(repeated.join(groups, "node", "left_anti")
                                 .withColumn("component", F.col("node")))
    wanted = lines.select("raw_key", "node").join(grouped, "node").select("raw_key", "component")
    found = materialize(_raw_lines(docs).drop("raw").join(wanted, "raw_key").drop("raw_key"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "line_no")
    kept = found.groupBy("component").agg(F.min(place).alias("kept"))
    return (found.join(kept, "component").where(place != F.col("kept"))
            .select("doc_id", "text_key", "line_no", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.line_no").alias("kept_line_no")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS,
                        min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Every document with its text after the removal, and what was removed.

    Reads ``doc_id`` and ``text``. Returns one row per row of ``docs``: ``doc_id``, ``text``
    and ``removed_lines`` (their numbers from 0, ascending; empty if none). Lines of fewer
    than ``min_words`` words always stay. Alike means that at most a share of
    1 - ``min_similarity`` of the longer line's characters differ. Nearly all such pairs are
    found if whole words changed; with single letters changed in many of the words, or with
    hardly any different words in a line, a pair may be missed. A null text stays null, rows
    equal in both columns count as one document and all keep or lose the same lines.
    """
    removed = (repeated_lines(docs, min_words, min_similarity)
               .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
               .agg(F.sort_array(F.collect_set("line_no")).alias("gone")))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    return rows.join(removed, same, "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines"))
