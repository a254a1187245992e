"""Score texts for toxicity with a weighted finite-state grammar over clauses.

A word alone says little: "he said you are no idiot" is no insult. So each clause is read
as a row of word classes: insult, threat, target, negation, report. Small transducers pass
over it, each rewriting what the one before it wrote: insults and threats become abuse, a
negation cancels the abuse that follows it, and at the clause's end, reported speech weakens
what is left and a target makes it stronger. They are composed into one machine, so a clause
is read once. A text's score rests on what its clauses keep.

Which words insult or threaten is learned from labelled texts, also by how words begin, so
that new forms of a known word count; the words of the grammar itself are given below.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.language_id import held_out
from vidpulse.operators.graph import materialize

# Words of the grammar in English, German, French and Spanish.
TARGETS = set("""you your you're he she him her they them du dich dir ihr euch er sie tu toi te
vous il elle ils elles tú usted ustedes él ella ellos ellas""".split())
NEGATIONS = set("""not no never nobody isn't aren't wasn't don't doesn't nicht kein keine keinen nie
niemals pas jamais aucun aucune nunca jamás ningún ninguna""".split())
REPORTS = set("""said says say claimed claims wrote reported quoted called according sagte sagt
behauptet schrieb dit disait écrit selon dijo dice escribió según""".split())
THREATS = set("""kill hurt destroy beat burn shoot töten umbringen verletzen tuer frapper matar
golpear""".split())

PREFIXES = (4, 5, 6)  # lengths of word beginnings that are learned
LABELLED_TEXTS = 16_000
LEXICON_SIZE = 20_000
MIN_TEXTS = 5
MIN_SHARE = 0.015  # of the toxic texts
MIN_LOG_ODDS = 2.5
NEGATION_REACH = 3  # words
REPORTED = 0.3
TARGETED = 1.5
THREAT_WEIGHT = 3.0
PREDICTED_FROM = 0.7
CLAUSES = re.compile(r"[.!?;:,\n|]+")
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CACHED_WORDS = 400_000


CLASSES = ("insult", "threat", "target", "negation", "report", "abuse", "word")


@dataclass(frozen=True)
class Transducer:
    """A finite-state machine that rewrites word classes and weighs the clause at its end.

    ``arcs`` lead from a state and a class to the next state and the class written instead.
    State 0 comes first; ``ends`` has each state's factor for the clause.
    """

    arcs: dict[tuple[int, str], tuple[int, str]]
    ends: tuple[float, ...]

    def then(self, after: Transducer) -> Transducer:
        """One machine for this one and ``after``, which reads what this one writes."""
        width = len(after.ends)
        arcs = {}
        for (state, symbol), (following, written) in self.arcs.items():
            for other in range(width):
                last, final = after.arcs[other, written]
                arcs[state * width + other, symbol] = following * width + last, final
        return Transducer(arcs, tuple(a * b for a in self.ends for b in after.ends))


def _rewriting(symbol: str, written: str) -> Transducer:
    """Writes one class as another."""
    return Transducer({(0, c): (0, written if c == symbol else c) for c in CLASSES}, (1.0,))


def _noticing(symbol: str, factor: float) -> Transducer:
    """Changes nothing, but weighs clauses that hold the class."""
    return Transducer({(state, c): (int(state or c == symbol), c) for state in (0, 1) for c in CLASSES},
                      (1.0, factor))


def _cancelling(reach: int) -> Transducer:
    """Turns abuse within ``reach`` words after a negation into plain words."""
    return Transducer({(left, c): (reach if c == "negation" else max(0, left - 1),
                                   "word" if left and c == "abuse" else c)
                       for left in range(reach + 1) for c in CLASSES}, (1.0,) * (reach + 1))


INSULTS = _rewriting("insult", "abuse")
THREATENING = _rewriting("threat", "abuse")
NEGATED = _cancelling(NEGATION_REACH)
TARGETED_ABUSE = _noticing("target", TARGETED)
REPORTED_SPEECH = _noticing("report", REPORTED)
CLAUSE = INSULTS.then(THREATENING).then(NEGATED).then(TARGETED_ABUSE).then(REPORTED_SPEECH)


@dataclass
class ToxicGrammar:
    """Learned weights of words and beginnings, and the score's curve."""

    words: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -3.0
    cache: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def weight(self, word: str) -> float:
        """How abusive the word is; 0 for most."""
        found = self.cache.get(word)
        if found is None:
            found = self.words.get(word, 0.0) or max(
                (self.words.get(f"{word[:n]}*", 0.0) for n in PREFIXES if len(word) >= n),
                default=0.0)
            if word in THREATS:
                found = max(found, THREAT_WEIGHT)
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            self.cache[word] = found
        return found

    def word_class(self, word: str) -> str:
        for words, name in ((NEGATIONS, "negation"), (REPORTS, "report"), (TARGETS, "target"),
                            (THREATS, "threat")):
            if word in words:
                return name
        return "insult" if self.weight(word) else "word"

    def clause_weight(self, clause: str) -> float:
        """What a clause keeps of its abuse after all transducers."""
        state, abuse = 0, 0.0
        for word in WORDS.findall(clause):
            state, written = CLAUSE.arcs[state, self.word_class(word)]
            if written == "abuse":
                abuse += self.weight(word)
        return abuse * CLAUSE.ends[state]

    def evidence(self, text: str | None) -> float:
        """The summed weight of all clauses of a whole text."""
        text = text.lower() if text else ""
        # Most texts hold no abusive word in any clause.
        if not any(map(self.weight, set(WORDS.findall(text)))):
            return 0.0
        return sum(map(self.clause_weight, CLAUSES.split(text)))

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return 1 / (1 + math.exp(-self.slope * math.log1p(self.evidence(text)) - self.offset))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on log(1 + evidence), by Newton steps.

    ``weight`` is the number of texts that each one stands for.
    """
    table = np.column_stack([np.log1p(evidence), np.ones(len(evidence))])
    beta = np.zeros(2)
    ridge = np.diag([0.1, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(table @ beta, -30, 30)))
        slope = table.T @ (weight * (toxic - p)) - ridge @ beta
        step = np.linalg.solve((table * (weight * p * (1 - p))[:, None]).T @ table + ridge, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _beginnings(words: Column, n: int) -> Column:
    """The first ``n`` letters of each word that has as many, marked with a star."""
    long_enough = F.filter(words, lambda word: F.length(word) >= n)
    return F.transform(long_enough, lambda word: F.concat(F.substring(word, 1, n), F.lit("*")))


def _chosen(sizes: dict[int, int], texts: int, key: Column) -> Column:
    """Whether a text, by its hash, is among about ``texts`` of its label."""
    share = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 50)) / (1 << 50)
    rows = F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    return share * rows < texts


def labelled_sample(docs: DataFrame, labels: DataFrame,
                    texts: int = LABELLED_TEXTS) -> tuple[DataFrame, dict[int, int]]:
    """About ``texts`` distinct labelled texts of each label, and how many of each there are.

    The sample is chosen by the texts' hashes, so only chosen texts are ever moved. A text
    labelled both ways counts as toxic. Returns ``text`` and ``toxic``, and the number by label.
    """
    keys = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("key"))
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    distinct = materialize(keys.join(known, "doc_id").groupBy("key").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")))
    sizes = {row["toxic"]: row["count"] for row in distinct.groupBy("toxic").count().collect()}
    # The hashes of the sample, about twice ``texts`` rows, go to the documents.
    wanted = F.broadcast(distinct.where(_chosen(sizes, texts, F.col("key"))))
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).join(wanted, ["doc_id", "key"])
    return found.dropDuplicates(["key"]).select("text", "toxic"), sizes


def fit_toxicity(labelled: DataFrame, texts: int = LABELLED_TEXTS, lexicon_size: int = LEXICON_SIZE,
                 sizes: dict[int, int] | None = None) -> ToxicGrammar:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows where either is null are left out.

    About ``texts`` distinct texts of each label at most, chosen by hash, and ``lexicon_size``
    entries are used, whatever the size of ``labelled``. A text labelled both ways counts as
    toxic. A word is learned if it occurs in enough toxic texts and far more often there than
    elsewhere. The score's curve weighs each label by all its distinct texts, so that scores
    don't depend on the sample's size. If ``labelled`` is such a sample already, ``sizes`` has the
    number of distinct texts behind it by label. Without toxic texts, nothing is learned and all
    scores are low.
    """
    if sizes is None:
        labelled = (labelled.where("text is not null and toxic in (0, 1)")
                    .select("text", F.col("toxic").cast("int").alias("toxic")))
        # Copies count once, as they do in the sample.
        sizes = {row["toxic"]: row["n"] for row in labelled.groupBy("toxic").agg(
            F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
        labelled = (labelled.where(_chosen(sizes, texts, F.xxhash64("text")))
                    .groupBy("text").agg(F.max("toxic").alias("toxic")))
    sample = materialize(labelled)
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not totals.get(1):
        return ToxicGrammar()

    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    entries = F.array_distinct(F.concat(found, *[_beginnings(found, n) for n in PREFIXES]))
    counts = (sample.select("toxic", F.explode(entries).alias("entry")).groupBy("entry")
              .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")))
    in_toxic = (F.col("toxic") + 0.5) / totals[1]
    elsewhere = (F.col("n") - F.col("toxic") + 0.5) / max(1, totals.get(0, 0))
    odds = (counts.where(F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * totals[1]))
            .withColumn("weight", F.log(in_toxic / elsewhere)).where(F.col("weight") > MIN_LOG_ODDS)
            .orderBy(F.desc(F.col("weight") * F.col("toxic")), "entry").limit(lexicon_size))
    grammar = ToxicGrammar({row["entry"]: row["weight"] for row in odds.collect()
                            if row["entry"] not in TARGETS | NEGATIONS | REPORTS})
    seen = sample.select("toxic", evidence_of(sample, grammar).alias("evidence")).toPandas()
    stands_for = {label: max(1.0, n / texts) for label, n in sizes.items()}
    grammar.slope, grammar.offset = _fit_curve(seen["evidence"].to_numpy(float),
                                               seen["toxic"].to_numpy(float),
                                               seen["toxic"].map(stands_for).to_numpy(float))
    return grammar


def _applied(docs: DataFrame, grammar: ToxicGrammar, method: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        each = getattr(shared.value, method)
        for texts in batches:
            yield pd.Series([each(text) for text in texts], dtype=float)

    return apply("text")


def evidence_of(docs: DataFrame, grammar: ToxicGrammar) -> Column:
    """The weight of abuse in the column ``text`` of ``docs``; 0 if null or empty."""
    return _applied(docs, grammar, "evidence")


def toxicity_of(docs: DataFrame, grammar: ToxicGrammar) -> Column:
    """The probability that the column ``text`` of ``docs`` is toxic; low if null or empty."""
    return _applied(docs, grammar, "score")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's toxicity, learned from labelled documents that aren't held out.

    Reads ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``toxic`` of ``labels``. Returns one
    row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a
    score of 0.7).
    """
    sample, sizes = labelled_sample(docs.where(~held_out()), labels.where(~held_out()))
    grammar = fit_toxicity(sample, sizes=sizes)
    return (docs.select("doc_id", held_out().alias("held_out"),
                        toxicity_of(docs, grammar).alias("score"))
            .withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int")))
