"""Near-duplicate documents by SimHash, found by ball hashing.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles; alike texts have fingerprints that differ in few bits. Two fingerprints
within ``distance`` bits of each other meet half way: each emits every variant within
half that distance, and a shuffle on the variants brings them together. An odd
distance leaves one bit over, so there each variant also leaves out one of three
bands of bits: for any three differing bits, some band can be left out so that at
most two of them remain. Colliding pairs are then checked bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.linking import bucket_groups
from vidpulse.operators.graph import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BANDS = 3
ROWS_AT_ONCE = 1 << 16  # hashes whose bits are unpacked at a time


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[start:start + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text; 0 if it is null or has no word.

    Letters A-Z are lower-cased, words end at ASCII white space, and a text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    return majority_bits(np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8"))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of the text column ``text`` as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = [text_fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return of(F.col(text))


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def ball(distance: int) -> list[tuple[int, int]]:
    """(bits to keep, bits to flip) of each variant that a fingerprint emits."""
    if distance % 2:
        cuts = [round(BITS * i / BANDS) for i in range(BANDS + 1)]
        left_out = [range(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
    else:
        left_out = [range(0)]
    variants = []
    for band in left_out:
        kept = [bit for bit in range(BITS) if bit not in band]
        keep = sum(1 << bit for bit in kept)
        for flips in range(distance // 2 + 1):
            variants += [(keep, sum(1 << bit for bit in chosen))
                         for chosen in combinations(kept, flips)]
    return variants


def similar_groups(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``node`` and ``component`` of the fingerprints linked to another one.

    ``fingerprints`` has distinct, non-null ``node`` values. Fingerprints link when
    they differ in at most ``distance`` bits, and a component is everything that
    links reach; its name is its smallest node.
    """
    variants = F.array(*[F.struct(F.lit(_signed(keep)).cast("long").alias("keep"),
                                  F.lit(_signed(flip)).cast("long").alias("flip"))
                         for keep, flip in ball(distance)])
    # Which bits are kept is part of the bucket, as variants of different bands
    # must not meet.
    buckets = (fingerprints.select("node", F.explode(variants).alias("v"))
               .select("node", F.xxhash64(F.col("v.keep"), F.col("node").bitwiseAND(F.col("v.keep"))
                                          .bitwiseXOR(F.col("v.flip"))).alias("bucket")))
    near = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance
    return bucket_groups(buckets, lambda pairs: pairs.where(near))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates.

    Reads ``doc_id`` and ``text``. Returns one row for each row of ``docs``:
    ``doc_id``, ``text_key`` (a hash of the text), ``fingerprint`` (signed 64-bit),
    ``component`` (the group's smallest fingerprint) and ``component_id``, the smallest
    non-null doc_id reachable over links, itself included. Texts that are null or have no word share fingerprint 0 and link like
    any other. An empty table gives no rows.
    """
    marked = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                     fingerprint("text", shingle_words).alias("fingerprint")))
    nodes = materialize(marked.groupBy(F.col("fingerprint").alias("node"))
                        .agg(F.min("doc_id").alias("first_doc")))
    groups = similar_groups(nodes.select("node"), distance)
    grouped = nodes.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(firsts, "component").select(F.col("node").alias("fingerprint"),
                                                     "component", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint",
                                                    "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates.

    The document with the smallest doc_id stays (a null one only if the group has no
    other), of several texts under that doc_id the one with the smallest hash, and of
    repeated rows one. All columns are kept.
    """
    marked = near_duplicates(docs, shingle_words, distance)
    one = marked.groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "rows")
    stay = materialize(one.groupBy("component").agg(F.min(order).alias("kept"))
                       .select("kept.doc_id", "kept.text_key", "kept.rows"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("key"))

    def matching(chosen: DataFrame) -> DataFrame:
        return rows.join(chosen, F.col("id").eqNullSafe(F.col("doc_id"))
                         & (F.col("key") == F.col("text_key")), "left_semi")

    kept = matching(stay.where("rows = 1")).select("row.*")
    repeated = stay.where("rows > 1")
    if repeated.isEmpty():
        return kept
    single = matching(repeated).groupBy("id", "key").agg(F.first("row").alias("row"))
    return kept.unionByName(single.select("row.*"))
