"""Document quality from overlapping heuristic labellers, without trusting any one of them.

Labellers look at a text and vote good, bad or nothing on each of two aspects: its form (is it
prose?) and its tone (is it free of abuse?). People's labels vote as well, where there are any.
Expectation-maximisation over the counts of vote patterns estimates how each labeller votes on
good and on bad documents, and with that how likely each pattern is to be bad. These posterior
labels train a linear scorer over hashed words and text statistics, which can judge documents
on which no labeller votes.
"""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.corpus import read_table, staged, texts

ASPECTS = ("form", "tone")
TRAINING_ROWS = 20_000  # documents per aspect that train the scorer, those of smallest id hash
EM_ROUNDS = 100
MIN_EVIDENCE = 4.0  # standard errors by which a feature's log-odds must differ from zero
#: Log-odds below which a feature is left out. A vocabulary has so many words that weak hints, such
#: as rare words of a much copied document, would outvote a few clear ones.
MIN_WEIGHT = {"form": 1.0, "tone": 3.5}
MAX_WEIGHT = 6.0
REJECT_ABOVE = 2.0  # log-odds of being bad above which a document is rejected

#: Words of abuse in English.
ABUSE = frozenset("""
    asshole bastard bitch clown coward crap damned disgusting dumb fool freak garbage idiot idiotic imbecile jerk
    loser lousy moron moronic pathetic pig scum shit slut stupid trash ugly vermin whore worthless
""".split())
#: Frequent English words.
ENGLISH = frozenset("a and are as at be by for from in is it of on or that the this to was with".split())

_MARKS = string.punctuation + "«»„“”‘’–—…¿¡"


@dataclass
class Statistics:
    """What the labellers look at: shares of all words, and words of abuse."""

    n_words: int
    shouted: float  # in capitals
    doubled: float  # ending in a repeated symbol
    bare: float  # without a letter or digit
    stuttered: float  # equal to the word before
    abusive: int
    english: float
    vocabulary: set[str]


def statistics(text: str) -> Statistics:
    words = text.split()
    n = max(1, len(words))
    vocabulary = {w.strip(_MARKS) for w in set(text.lower().split())} - {""}
    plain = [w for w in words if len(w) > 1]
    return Statistics(
        len(words),
        sum(map(str.isupper, plain)) / n,
        sum(w[-1] == w[-2] and not w[-1].isalnum() and w[-1] != "." for w in plain) / n,
        sum(not w.isalnum() and not w.strip(_MARKS) for w in words) / n,
        sum(map(operator.eq, words, islice(words, 1, None))) / n,
        len(vocabulary & ABUSE),
        len(vocabulary & ENGLISH) / len(ENGLISH),
        vocabulary,
    )


def _vote(bad: bool, good: bool = False) -> int:
    return 1 if bad else -1 if good else 0


#: By aspect: labellers that vote 1 (bad), -1 (good) or 0 (don't know).
LABELLERS: dict[str, tuple[Callable[[Statistics], int], ...]] = {
    "form": (
        lambda s: _vote(s.shouted > 0.3, s.shouted < 0.05),
        lambda s: _vote(s.doubled > 0.2, s.doubled < 0.02),
        lambda s: _vote(s.bare > 0.2, s.bare < 0.02),
        lambda s: _vote(s.stuttered > 0.3, s.stuttered < 0.05),
        lambda s: _vote(s.shouted + s.doubled + s.bare + s.stuttered > 0.25),
        lambda s: _vote(s.n_words == 0),
    ),
    "tone": (
        lambda s: _vote(s.abusive >= 2, s.abusive == 0 and s.english > 0.5),
        lambda s: _vote(s.abusive >= 3),
        lambda s: _vote(s.abusive > 0.01 * max(100, s.n_words), s.abusive == 0 and s.english > 0.7),
    ),
}


def features(s: Statistics, aspect: str) -> set[int]:
    """Hashed features: tenths of each statistic for the form, the vocabulary for the tone."""
    if aspect == "form":
        shares = (("shouted", s.shouted), ("doubled", s.doubled), ("bare", s.bare), ("stuttered", s.stuttered))
        names = {f"{name} {min(9, int(share * 10))}" for name, share in shares} | {f"long {min(3, len(str(s.n_words)))}"}
    else:
        names = s.vocabulary
    return {zlib.crc32(name.encode()) for name in names}


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = EM_ROUNDS) -> np.ndarray:
    """For each vote pattern (row of -1, 0, 1), the probability that its documents are bad.

    Expectation-maximisation of a two-class model in which labellers vote independently given
    the class. Not voting says nothing about a document, else the classes could come to mean
    what labellers can judge, such as a language. At the start a pattern counts as bad if anyone votes so.
    """
    bad = np.where((votes == 1).any(axis=1), 0.9, 0.1)
    cast = np.stack([votes == v for v in (-1, 1)], axis=2)  # pattern, labeller, vote
    for _ in range(rounds):
        logs = []
        for share in (1 - bad, bad):
            weight = counts * share
            rates = np.einsum("p,plv->lv", weight, cast) + 1
            rates /= rates.sum(axis=1, keepdims=True)
            logs.append(math.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", cast, np.log(rates)))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        done = np.abs(new - bad).max() < 1e-6
        bad = new
        if done:
            break
    return bad


@dataclass
class Scorer:
    """By aspect: the log-odds of being bad before looking, and the weight of each feature."""

    bias: dict[str, float]
    weights: dict[str, dict[int, float]]

    def log_odds(self, text: str) -> tuple[float, ...]:
        s = statistics(text)
        return tuple(
            self.bias[a] + sum(map(self.weights[a].get, features(s, a) & self.weights[a].keys())) for a in ASPECTS
        )


def cast_votes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, form, tone)``: each document's votes as arrays. The last vote of each is that of
    ``labels (doc_id, quality, toxic)``; contradicting or null labels don't vote."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # votes alone are kept, not the vocabulary of every text
            votes = [[[f(s) for f in LABELLERS[a]] for a in ASPECTS] for s in map(statistics, batch["text"].to_pylist())]
            columns = [pa.array([v[k] for v in votes], pa.list_(pa.int32())) for k in range(len(ASPECTS))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *ASPECTS])

    def agreed(name: str, bad: int) -> Column:
        return F.when(F.min(name) == F.max(name), F.when(F.max(name) == bad, 1).otherwise(-1)).otherwise(0)

    people = labels.groupBy("doc_id").agg(agreed("quality", 0).alias("_form"), agreed("toxic", 1).alias("_tone"))
    votes = texts(docs).mapInArrow(run, "doc_id long, form array<int>, tone array<int>")
    return votes.join(people, "doc_id", "left").select(
        "doc_id", *(F.concat(a, F.array(F.coalesce(f"_{a}", F.lit(0)))).alias(a) for a in ASPECTS)
    )


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Scorer:
    """The label model over all ``docs``, and a scorer trained on ``training_rows`` of them."""
    votes = staged(cast_votes(docs, labels), "votes")
    scorer = Scorer({}, {})
    for aspect in ASPECTS:
        patterns = votes.groupBy(aspect).count().collect()  # at most three votes to the power of labellers
        if not patterns:
            scorer.bias[aspect], scorer.weights[aspect] = -1.0, {}
            continue
        counts = np.array([p["count"] for p in patterns], float)
        bad = posteriors(np.array([p[aspect] for p in patterns]), counts)
        table = docs.sparkSession.createDataFrame(
            [(p[aspect], float(b)) for p, b in zip(patterns, bad)], f"{aspect} array<int>, bad double"
        )
        voted = votes.filter(F.exists(aspect, lambda v: v != 0)).select("doc_id", aspect)
        sample = voted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).join(F.broadcast(table), aspect)
        scorer.bias[aspect], scorer.weights[aspect] = _fit(docs, sample.select("doc_id", "bad"), aspect)
    return scorer


def _fit(docs: DataFrame, sample: DataFrame, aspect: str) -> tuple[float, dict[int, float]]:
    """Weights of features that are clearly commoner in bad or in good documents. Equal texts
    count once."""

    @F.pandas_udf("array<long>")
    def hashed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: list(features(statistics(t), aspect)))

    # the sample is bounded, so it can go to every executor
    rows = texts(docs).join(F.broadcast(sample), "doc_id").groupBy(F.sha2("text", 256).alias("copy")).agg(
        F.min("text").alias("text"), F.avg("bad").alias("bad")
    )
    rows = staged(rows.select("bad", hashed("text").alias("features")), "features")
    n_bad, n = rows.select(F.coalesce(F.sum("bad"), F.lit(0.0)), F.count("bad")).first()
    n_good = n - n_bad
    odds = lambda bad, good: F.log((bad + 0.5) / (n_bad + 1)) - F.log((good + 0.5) / (n_good + 1))
    weights = (
        rows.select("bad", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
        .withColumn("weight", odds(F.col("bad"), F.col("good")))
        .filter(F.abs("weight") > MIN_WEIGHT[aspect])
        .filter(F.abs("weight") > MIN_EVIDENCE * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5)))
        .select("feature", "weight").collect()
    )
    bias = math.log((n_bad + 1) / (n_good + 1))
    return bias, {r["feature"]: max(-MAX_WEIGHT, min(MAX_WEIGHT, r["weight"])) for r in weights}


def _scores(text: Column, scorer: Scorer) -> Column:
    @F.pandas_udf("form double, tone double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scorer.log_odds(t) for t in texts], columns=ASPECTS, dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def judge(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, form_score, tone_score, kept)`` for every document.

    Scores are log-odds of being bad; a document is kept if neither exceeds REJECT_ABOVE. Null
    and empty texts are bad in form. Without documents the result is empty; without labels the
    heuristics decide alone.
    """
    scorer = train(docs, labels, training_rows)
    return docs.select("doc_id", _scores(docs["text"], scorer).alias("s")).select(
        "doc_id", F.col("s.form").alias("form_score"), F.col("s.tone").alias("tone_score"),
        ((F.col("s.form") <= REJECT_ABOVE) & (F.col("s.tone") <= REJECT_ABOVE)).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` without the documents that ``judge`` rejects, all columns unchanged."""
    s = _scores(docs["text"], train(docs, labels, training_rows))
    return docs.filter(F.greatest(s["form"], s["tone"]) <= REJECT_ABOVE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores and decision for the whole ``documents`` table."""
    return judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
