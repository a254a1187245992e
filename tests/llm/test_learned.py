"""Language and toxicity, on held-out documents and on odd rows."""

import os

from pyspark.sql import functions as F

from vidpulse.llm import language_id, toxicity
from vidpulse.llm.toxicity import ToxicGrammar

from tests.conftest import tables_dir


def test_held_out_languages(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    found = language_id.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    judged = found.where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.97 * len(judged) > 0


def test_unseen_words_fall_back_to_their_parts():
    model = language_id.LanguageModel(
        {"house": [9, 0], "haus": [0, 9]},
        {"schaf": [0, 5], "^the": [7, 0], "e": [5, 4], "th": [6, 1]}, ["en", "de"])
    assert model.predict("House!")[0] == "en"
    assert model.predict("wirtschaft")[0] == "de"
    assert model.predict("theory")[0] == "en"
    for text in (None, "", "12 .²½", "\n"):
        assert model.predict(text) == ("und", 0.0)
    assert model.predict("ззз") == ("en", 0.5)


def test_texts_without_language_are_dropped(spark):
    schema = "doc_id long, text string, lang string, p string, row int"
    rows = [(i, text, lang, "", 0) for i, (text, lang) in enumerate([
        ("the house and the dog", "en"), ("das haus und der hund", "de"), ("das", None), ("123", "en"),
        (None, "en"), ("", None)] * 5)] + [(None, "the dog", "en", "", 0)]
    docs = spark.createDataFrame(rows, schema)
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 16
    assert language_id.predict_languages(docs).count() == len(rows)
    unlabelled = docs.where("lang is null")
    assert {r["lang_pred"] for r in language_id.predict_languages(unlabelled).collect()} == {"und"}
    assert language_id.predict_languages(docs.limit(0)).count() == 0


def test_texts_in_other_languages_are_dropped(spark):
    texts = {"en": "the house and the dog", "de": "das haus und der hund", None: "дом и собака"}
    docs = spark.createDataFrame([(i, text, lang) for i in range(40)
                                  for lang, text in texts.items()], "doc_id long, text string, lang string")
    assert language_id.keep_identified(docs).count() == 80
    german = language_id.keep_identified(docs, ["de", "fr"]).collect()
    assert len(german) == 40 and {r["lang"] for r in german} == {"de"}
    assert language_id.keep_identified(docs, []).count() == 0


def test_unlabelled_texts_stay(spark):
    texts = ["the house", "das Haus", "123", "", None, "家"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in language_id.keep_identified(docs).collect()} == {0, 1, 5}


def test_copies_leave_room_for_other_texts(spark):
    rows = [("the same text", "en")] * 20_000 + [(f"text number {i}", "en") for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert language_id._sample(labelled, 100).count() == 100
    assert language_id._sample(labelled, 1000).count() == 201


def test_held_out_toxicity(spark):
    docs, labels = (spark.read.parquet(os.path.join(tables_dir("sf0.1"), f"{name}.parquet"))
                    for name in ("documents", "labels"))
    judged = toxicity.score_toxicity(docs, labels).where("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in judged if r["toxic"] == 1]
    clean = [r["predicted"] for r in judged if r["toxic"] == 0]
    assert sum(toxic) >= 0.8 * len(toxic) > 0
    assert sum(clean) <= 0.03 * len(clean)


def test_toxicity_does_not_depend_on_the_sample_size(spark):
    # Made-up abuse, for the test: one in 25 clean texts holds the word as well.
    rows = [(f"text {i} has an idiot", 1) for i in range(400)]
    rows += [(f"text {i} has a " + ("scoundrel idiot" if i % 25 == 0 else "garden"), 0)
             for i in range(8000)]
    copies = [("a copied idiot", 1)] * 8000
    whole, part, copied = (
        toxicity.fit_toxicity(spark.createDataFrame(table, "text string, toxic int"), texts)
        for table, texts in ((rows, 100_000), (rows, 350), (rows + copies, 350)))
    for text in ("an idiot", "a garden"):
        assert abs(whole.score(text) - part.score(text)) < 0.15
        assert abs(whole.score(text) - copied.score(text)) < 0.15


def test_copied_and_repeated_documents_count_once(spark):
    # Made-up abuse, for the test.
    rows = [(i, f"text {i} has an idiot" if i % 4 == 0 else f"text {i} has a garden") for i in range(800)]
    docs = spark.createDataFrame(rows + [(1000 + i, "a copied idiot") for i in range(400)] + rows[:50],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("text").contains("idiot")).cast("int").alias("toxic"))
    sample, sizes = toxicity.labelled_sample(docs, labels.distinct(), 100)
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    assert sizes == {0: 600, 1: 201} and all(60 < n < 140 for n in counts.values())
    assert sample.select("text").distinct().count() == sum(counts.values())


def test_composed_transducers():
    negated = toxicity.NEGATED.then(toxicity.REPORTED_SPEECH)
    state, read = 0, []
    for symbol in ("abuse", "negation", "abuse", "report", "word", "abuse"):
        state, out = negated.arcs[state, symbol]
        read.append(out)
    assert read == ["abuse", "negation", "word", "report", "word", "abuse"]
    assert negated.ends[state] == toxicity.REPORTED


def test_grammar_reads_clauses():
    # Made-up abuse, for the test.
    grammar = ToxicGrammar({"idiot": 4.0, "scou*": 3.0})
    plain = grammar.evidence("An idiot.")
    assert plain == 4.0
    assert grammar.evidence("You are an idiot.") > plain
    assert grammar.evidence("You are not an idiot.") == 0
    assert 0 < grammar.evidence("He said: fine. She said an idiot came.") < plain
    assert grammar.evidence("Not today, idiot!") == plain
    assert grammar.evidence("scoundrels") == 3.0
    assert grammar.evidence("I will kill it") > 0
    assert grammar.evidence(None) == grammar.evidence("") == grammar.evidence("fine") == 0


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "x", 0), (2, "", 0)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r["score"] < 0.7 and r["predicted"] == 0 for r in rows)
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0
