"""Tell a text's language by its words first, and by parts of words where they are new.

Each known word has a log frequency in every language. A word never seen in training
falls back to the longest character n-grams of it that were seen, then to shorter ones.
A text's language is the one under which all its words together are likeliest.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
DOCS_PER_LANGUAGE = 1500
WORDS_PER_LANGUAGE = 30_000
NGRAMS_PER_LANGUAGE = 20_000
LONGEST_NGRAM = 5
SMOOTHING = 0.5
CACHED_WORDS = 400_000
MAX_UNKNOWN = 0.5  # of a text's letters, for it to be in any of the languages


def _ngrams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _ngram_column(n: int) -> Column:
    """The n-grams of the column ``entry``, a word."""
    marked = F.concat(F.lit("^"), "entry", F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(marked) - n + 1)
    grams = F.transform(starts, lambda i: F.substring(marked, i, F.lit(n)))
    return F.when(F.length(marked) >= n, grams).otherwise(F.array().cast("array<string>"))


def _log_frequencies(counts: dict[str, dict[str, int]], languages: list[str]) -> dict:
    """Per entry, its log frequency in each language, smoothed."""
    totals = np.array([sum(c[i] for c in counts.values()) for i in range(len(languages))], float)
    floor = np.log(totals + SMOOTHING * (len(counts) + 1))
    return {entry: np.log(np.array(c) + SMOOTHING) - floor for entry, c in counts.items()}


class LanguageModel:
    """Word and n-gram frequencies per language."""

    def __init__(self, words: dict[str, list[int]], ngrams: dict[str, list[int]],
                 languages: list[str]) -> None:
        self.languages = languages
        self.known = _log_frequencies(words, languages)
        by_length: dict[int, dict] = defaultdict(dict)
        for gram, counts in ngrams.items():
            by_length[len(gram)][gram] = counts
        self.ngrams = {}
        for n, counts in by_length.items():
            scores = _log_frequencies(counts, languages)
            places = {gram: place for place, gram in enumerate(scores)}
            self.ngrams[n] = places, np.array(list(scores.values()))
        self.cache: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}, "table": None}

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency of the word in each language, from the first level that knows it."""
        if word in self.known:
            return self.known[word]
        for n in range(LONGEST_NGRAM, 0, -1):
            places, scores = self.ngrams.get(n, ({}, None))
            found = [places[gram] for gram in _ngrams(word, n) if gram in places]
            if found:
                return scores[found].sum(axis=0) / len(found)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability.

        Equally likely languages, as for a text of unknown letters, go to the first by name.
        """
        words = LETTERS.findall(text.lower()) if text else []
        if not any(c.isalpha() for word in words for c in word) or not self.languages:
            return UNKNOWN, 0.0
        places = list(map(self.cache.get, words))
        if None in places:
            if len(self.cache) + len(words) > CACHED_WORDS or not self.cache:
                self.cache = {}
                self.table = np.empty((max(CACHED_WORDS, len(words)), len(self.languages)),
                                      np.float32)
            for word in words:
                if word not in self.cache:
                    self.table[len(self.cache)] = self.word_scores(word)
                    self.cache[word] = len(self.cache)
            places = list(map(self.cache.__getitem__, words))
        total = self.table[places].sum(axis=0, dtype=np.float64)
        likelihood = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.languages[best], float(likelihood[best] / likelihood.sum())

    def identify(self, text: str | None) -> str:
        """The text's language if most of its letters occur in any that is known."""
        lower = text.lower() if text else ""
        known = self.ngrams.get(1, ({}, None))[0]
        new = {c for c in set(lower) if c.isalpha() and c not in known}
        if new:  # most texts have no letter that is new to all languages
            letters = [c in new for c in lower if c.isalpha()]
            if sum(letters) > MAX_UNKNOWN * len(letters):
                return UNKNOWN
        return self.predict(text)[0]


def _sample(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """At most so many distinct texts of each language, chosen by hash.

    The sizes, one row per language, go to the texts, so that only the sample is shuffled.
    They count copies once, or a text with many copies would crowd out the others.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("docs"))
    place = F.xxhash64("text", F.lit("sample"))
    share = F.pmod(place, F.lit(1_000_003)) / 1_000_003
    order = Window.partitionBy("lang").orderBy(place)
    return (labelled.join(F.broadcast(sizes), "lang")
            .where(share * F.col("docs") < 1.2 * docs_per_language)
            .select("text", "lang").distinct()
            .withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= docs_per_language).select("text", "lang"))


def _most_frequent(entries: DataFrame, limit: int, languages: list[str]) -> dict[str, list[int]]:
    """Counts in all languages of the ``limit`` most frequent entries of each."""
    counts = entries.groupBy("entry", "lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "entry")
    chosen = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
    table: dict[str, list[int]] = {}
    for row in chosen.select("entry", "lang", "n").collect():
        table.setdefault(row["entry"], [0] * len(languages))[languages.index(row["lang"])] = row["n"]
    return table


def fit_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE,
                  words_per_language: int = WORDS_PER_LANGUAGE,
                  ngrams_per_language: int = NGRAMS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    The sample and the model have the given bounds per language, whatever the size of
    ``labelled``. Without any labelled row, the model predicts ``und`` for everything.
    """
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    words = (_sample(labelled, docs_per_language).select("lang", word.alias("entry"))
             .groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")).persist())
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    grams = F.concat(*[_ngram_column(n) for n in range(1, LONGEST_NGRAM + 1)])
    ngrams = words.select("lang", "n", F.explode(grams).alias("entry"))
    model = LanguageModel(_most_frequent(words, words_per_language, languages),
                          _most_frequent(ngrams, ngrams_per_language * LONGEST_NGRAM, languages),
                          languages)
    words.unpersist()
    return model


def language_of(docs: DataFrame, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for the column ``text`` of ``docs``.

    ``und`` with score 0 where the text is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts],
                               columns=["lang_pred", "score"])

    return predict("text")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by checksum of the doc_id, that models don't learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Every document's predicted language, learned from those that aren't held out.

    Reads ``doc_id``, ``text`` and ``lang``. Returns one row per row of ``docs``: ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``.
    """
    model = fit_languages(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(docs, model).alias("p"))
            .select("doc_id", "held_out", "p.*"))


def keep_identified(docs: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """``docs`` in one of the languages they are labelled with, or of ``languages`` if given.

    All columns are kept. Texts without a letter go, and those most of whose letters occur in
    none of the learned languages, such as texts in another script. Where there is no
    language to learn from, every text with a letter stays.
    """
    model = fit_languages(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.identify(text) for text in texts], dtype=str)

    wanted = set(model.languages if languages is None else languages) - {UNKNOWN}
    rows = docs.select(F.struct("*").alias("row"), identify("text").alias("lang"))
    return rows.where(F.col("lang").isin(*wanted)).select("row.*")
