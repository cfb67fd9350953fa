"""Toxicity by a weighted finite-state grammar over clauses.

Small weighted transducers read the words of each clause in step:

1. The insult transducer finds words by how they begin. Its lexicon joins the
   list below with word beginnings learned from labelled texts.
2. The threat transducer waits, after a word of violence, for the person it is
   aimed at (or, where the language puts it there, remembers that person), and
   only then has a match.
3. Three more follow negations, reported speech and whom the clause addresses.
   Each turns the weight of a match up or down.

A clause scores what its matches weigh together, up to a limit, and the text's
score is a logistic function of its clauses' scores.

Texts in which no listed word begins are not read word by word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.samples import fold, labelled_texts
from yardline.sources.tables import read_table
from yardline.workspace import materialize

#: How common insults and words of violence begin in four languages.
INSULTS = (
    "idiot moron loser scum trash clown stupid pathetic worthless disgust imbecil coward "
    "estúpid imbécil basura asqueros minable ordure dégoûtan trottel dummkopf abschaum widerlich"
).split()
VIOLENCE = "kill destroy hurt strangl murder matar destrui destroz tuer détrui töte umbring vernicht".split()

#: Whom violence is aimed at, as said after the word for it and before it.
OBJECTS = frozenset("you him her them us me te os vous toi lui dich euch ihn sie".split())
EARLY_OBJECTS = frozenset("te os vous dich euch ihn".split())

#: Words that steer the other transducers.
NEGATIONS = frozenset("not never isn't aren't wasn't don't doesn't won't can't nunca jamás jamais nicht kein keine niemals".split())
SPEECH = frozenset("said says wrote claimed called quoted dijo escribió déclaré écrit dit sagte schrieb behauptete".split())
TARGETS = frozenset("you your you're he she they tú usted ustedes tu vous toi du ihr sie".split())

INSULT_WEIGHT, THREAT_WEIGHT = 1.0, 1.5
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_ENDS = re.compile(r"[.!?;:\n]+")
LONGEST_STEM = 9


class Transducer:
    """Scales weights by its state; a trigger word enters the state for the next ``reach`` words."""

    def __init__(self, triggers: frozenset[str], reach: int, factor: float) -> None:
        self.triggers, self.reach, self.factor = triggers, reach, factor

    def step(self, state: int, word: str) -> tuple[int, float]:
        """The next state (words left in effect) and the factor for this word."""
        if word in self.triggers:
            return self.reach, 1.0
        return max(0, state - 1), self.factor if state else 1.0


class ThreatTransducer:
    """Has a match when a word of violence and the person it is aimed at are near each other."""

    def __init__(self, reach: int = 3) -> None:
        self.reach = reach

    def step(self, state: tuple[int, int], word: str) -> tuple[tuple[int, int], float]:
        """The next state (words for which violence and an early object are remembered) and the weight of a match."""
        violent, aimed = state
        if word.startswith(tuple(VIOLENCE)):
            return (self.reach, 0), THREAT_WEIGHT if aimed else 0.0
        if violent and word in OBJECTS:
            return (0, 0), THREAT_WEIGHT
        return (max(0, violent - 1), self.reach if word in EARLY_OBJECTS else max(0, aimed - 1)), 0.0


#: Negated matches count less, reported ones less still, and those aimed at a person more.
GRAMMAR = (Transducer(NEGATIONS, 3, 0.6), Transducer(SPEECH, 12, 0.5), Transducer(TARGETS, 6, 1.3))
THREATS = ThreatTransducer()


def clause_weight(words: list[str], insults: dict[int, float], most: float = 3.0) -> float:
    """Run the grammar over one clause; ``insults`` holds the weights of its insults by word position."""
    states, threat, total = [0] * len(GRAMMAR), (0, 0), 0.0
    for i, word in enumerate(words):
        scale = 1.0
        for t, transducer in enumerate(GRAMMAR):
            states[t], factor = transducer.step(states[t], word)
            scale *= factor
        threat, menace = THREATS.step(threat, word)
        total += (insults.get(i, 0.0) + menace) * scale
    return min(total, most)


@dataclass
class ToxicityModel:
    """Insults (a word, or its beginning followed by ``*``) with weights, and the logistic curve."""

    lexicon: dict[str, float]
    slope: float = 2.0
    offset: float = -1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry in [*self.lexicon, *VIOLENCE]:
            found.add_word(entry.rstrip("*"), entry)
        found.make_automaton()
        return found

    def _word_weight(self, word: str) -> float:
        whole = self.lexicon.get(word, 0.0)
        return max([whole, *(self.lexicon.get(word[:n] + "*", 0.0) for n in range(3, min(len(word), LONGEST_STEM) + 1))])

    def evidence(self, text: str | None) -> float:
        """The summed scores of a text's clauses."""
        lowered = (text or "").lower().replace("’", "'")
        if next(self.automaton.iter(lowered), None) is None:
            return 0.0
        total = 0.0
        for clause in CLAUSE_ENDS.split(lowered):
            words = WORDS.findall(clause)
            insults = {i: weight for i, word in enumerate(words) if (weight := self._word_weight(word))}
            if insults or any(word.startswith(tuple(VIOLENCE)) for word in words):
                total += clause_weight(words, insults)
        return total

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Evidence as a score from 0 to 1."""
        return 1 / (1 + np.exp(-(self.slope * np.log1p(evidence) + self.offset)))


def _learn_stems(sample: DataFrame, evidence: float, least_share: float) -> dict[str, float]:
    """Words and word beginnings that are far more frequent in toxic texts.

    What counts is how many texts use a word in surroundings (the words before
    and after) of their own, so neither a text with many copies nor one that
    repeats itself makes its words look telling. An entry must be frequent enough that its share of toxic texts
    can't be chance (``evidence``, in nats), and be in ``least_share`` of the toxic texts. Of nested beginnings with the same
    support the longest is kept, of others the shortest.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+(?:'\p{L}+)?"), F.lit(0))
    listed = sample.select("doc_id", "toxic", words.alias("words"))
    before, after = F.concat(F.array(F.lit("")), "words"), F.concat(F.slice("words", 2, 2**30), F.array(F.lit("")))
    seen = (
        listed.select("doc_id", "toxic", F.explode(F.arrays_zip("words", before.alias("before"), after.alias("after"))).alias("at"))
        .where("at.words is not null")
        .groupBy("toxic", F.col("at.words").alias("word"), F.xxhash64("at.before", "at.after").alias("context"))
        .agg(F.min("doc_id").alias("first_user"))
        .groupBy("word", "toxic").agg(F.count_distinct("first_user").alias("n"))
    )
    lengths = F.filter(F.array(*map(F.lit, range(3, LONGEST_STEM + 1))), lambda n: n <= F.length("word"))
    beginnings = F.transform(lengths, lambda n: F.concat(F.substring(F.col("word"), F.lit(1), n), F.lit("*")))
    counts = seen.select("toxic", "n", F.explode(F.concat(F.array("word"), beginnings)).alias("stem")).groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    odds = F.col("bad") / (F.col("good") + 0.5)
    least = least_share * sample.where("toxic = 1").count()
    telling = counts.where((F.col("bad") >= least) & (odds > 10) & (F.col("bad") * F.log(odds) > evidence))
    support = {row["stem"]: row["bad"] for row in telling.collect()}
    longest: dict[str, int] = {}
    for stem in sorted(support, key=lambda s: (-len(s.rstrip("*")), s)):
        same = [s for s in longest if s.startswith(stem.rstrip("*")) and support[s] >= 0.95 * support[stem]]
        if not stem.endswith("*") or not same:
            longest[stem] = support[stem]
    heads = {s.rstrip("*") for s in longest if s.endswith("*")}
    return {s: INSULT_WEIGHT for s in longest if not any(s[:n] in heads for n in range(3, len(s.rstrip("*"))))}


def train_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, evidence: float = 12.0, least_share: float = 0.03
) -> ToxicityModel:
    """Fit on about ``per_class`` documents of each label in ``labels`` (doc_id, toxic: 0 or 1).

    Null texts and labels are not used. Without rows of both labels the word
    lists and the default curve stand alone.
    """
    sample = materialize(labelled_texts(docs, labels, "toxic", per_class), "toxicity-sample")
    model = ToxicityModel({f"{word}*": INSULT_WEIGHT for word in INSULTS} | _learn_stems(sample, evidence, least_share))
    weigh = F.pandas_udf(lambda texts: texts.map(model.evidence), "double")
    rows = sample.select("toxic", weigh("text").alias("evidence")).toPandas()
    if rows["toxic"].nunique() == 2:
        model.slope, model.offset = _logistic(np.log1p(rows["evidence"].to_numpy()), rows["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, label: np.ndarray, ridge: float = 0.0001) -> tuple[float, float]:
    """Slope and offset of a logistic curve, both classes weighing the same."""
    inputs = np.column_stack([x, np.ones(len(x))])
    weight = np.where(label == 1, 0.5 / (label == 1).mean(), 0.5 / (label == 0).mean()) / len(x)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ at))
        slope = inputs.T @ (weight * (p - label)) + ridge * at
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(2)
        at = at - np.linalg.solve(curve, slope)
    return float(at[0]), float(at[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` (text, ...) with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts have no evidence and get the lowest score.
    """
    score = F.pandas_udf(lambda texts: pd.Series(model.score(np.array([model.evidence(t) for t in texts], dtype=float))), "double")
    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of them are held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    return score_toxicity(docs, train_toxicity(docs, labels)).select("doc_id", "held_out", "score", "predicted")
