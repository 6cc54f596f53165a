"""Toxic documents by weak supervision: many voters, a label model and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitledger.llm.tables import checkpointed

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)  # lengths of the word beginnings that can be patterns


def terms(text: str | None) -> set[str]:
    """What voters can look for in a text: its words, and the beginnings of words, marked by a star."""
    words = set(LETTERS.findall((text or "").lower()))
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) > n}


def mine_voters(labelled: DataFrame, voters: int = 256, least: int = 3) -> list[str]:
    """Words and word beginnings that speak for toxicity, best first.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A term needs ``least``
    toxic texts and must be ten times as common in them as in others; the
    ``voters`` terms that tell most about the label are taken.
    """
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = totals.toxic or 0, totals.n - (totals.toxic or 0)
    if not toxic or not clean:
        return []

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found[label].update(terms(text.as_py()))
            names = list(found[1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[t] for t in names], pa.int64()) for c in found[::-1])],
                                             names=["term", "toxic", "clean"])
            names = [t for t in found[0] if t not in found[1]]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([0] * len(names), pa.int64()),
                                              pa.array([found[0][t] for t in names], pa.int64())], names=["term", "toxic", "clean"])

    counts = labelled.select("text", "toxic").mapInArrow(counted, "term string, toxic bigint, clean bigint")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    best = counts.where(F.col("toxic") >= least).withColumn("lift", lift).where(F.col("lift") > float(np.log(10)))
    return [r.term for r in best.orderBy(F.desc(F.col("toxic") * F.col("lift")), "term").limit(voters).collect()]


def label_model(votes: np.ndarray, labels: np.ndarray, trust: float = 0.9, rounds: int = 20) -> np.ndarray:
    """The chance that each text is toxic, given which voters (columns) fired on it.

    Expectation maximisation finds how often each voter fires on toxic and on clean
    texts. A voter that doesn't fire abstains (terms of one language say nothing
    about a text in another); that none fires is one more vote. Voters that fire
    together more than the label explains, such as a word and its own beginning, are
    correlated, and share one vote in proportion.

    The given label is a voter like the others. It starts the search, taken to be
    right with probability ``trust`` for the first quarter of the ``rounds``; then its own
    accuracy is estimated, so labels that are often wrong are overruled by the votes.
    """
    votes = np.hstack([votes, votes.sum(axis=1, keepdims=True) == 0]).astype("f8")
    labels = np.asarray(labels, bool)
    chance = np.where(labels, trust, 1 - trust)
    for k in range(rounds):
        prior = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        hit = (chance @ votes + 0.1) / (chance.sum() + 1)
        false = ((1 - chance) @ votes + 0.01) / ((1 - chance).sum() + 1)
        rest = votes - np.outer(chance, hit) - np.outer(1 - chance, false)
        spread = rest.T @ rest
        scale = np.sqrt(np.diag(spread)) + 1e-9
        weight = 1 / np.maximum(1, np.where((together := spread / np.outer(scale, scale)) > 0.2, together, 0).sum(axis=0))
        right, wrong = ((c @ labels + 0.5) / (c.sum() + 1) for c in (chance, 1 - chance)) if k >= rounds // 4 else (trust, 1 - trust)
        given = np.where(labels, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        odds = np.log(prior / (1 - prior)) + given + votes @ (weight * np.log(hit / false))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def linear_classifier(votes: np.ndarray, chance: np.ndarray, penalty: float = 0.01, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: weights and bias."""
    x = np.hstack([votes.astype("f8"), np.ones((len(votes), 1))])
    ridge = np.diag([penalty] * votes.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (p - chance) + ridge @ w)
        w -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
    return w[:-1], float(w[-1])


def learn(documents: DataFrame, labels: DataFrame, sample: int = 20_000, voters: int = 256) -> tuple[dict[str, float], float]:
    """Learns ``(weights of terms, bias)`` from ``labels`` (``doc_id``, ``toxic``) and the texts they mark.

    About ``sample`` labelled rows are used, chosen by a hash of ``doc_id``, so
    their table may be broadcast. Rows with a NULL label are ignored.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    part = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    texts = checkpointed(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    names = mine_voters(texts, voters)
    if not names:
        return {}, -5.0
    number = {t: i for i, t in enumerate(names)}

    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([[number[t] for t in number.keys() & terms(text.as_py())] for text in batch.column(0)], pa.list_(pa.int32()))],
                names=["toxic", "fired"])

    rows = texts.select("text", F.col("toxic").cast("int")).mapInArrow(fired, "toxic int, fired array<int>").collect()
    votes = np.zeros((len(rows), len(names)), "f4")
    for k, row in enumerate(rows):
        votes[k, row.fired] = 1
    weights, bias = linear_classifier(votes, label_model(votes, np.array([row.toxic for row in rows])))
    return dict(zip(names, weights.tolist(), strict=True)), bias


def scorer(weights: dict[str, float], bias: float) -> Callable[..., Column]:
    """A function of a text column: the chance (0 to 1) that each whole text is toxic.

    A NULL or wordless text has the score of one on which no voter fires.
    """
    shortest = min(STEMS)
    begins = {t[:shortest].rstrip("*") for t in weights}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.full(len(texts), bias)
        for k, text in enumerate(texts):
            words = [w for w in set(LETTERS.findall((text or "").lower())) if w[:shortest] in begins]
            if words:
                sums[k] += sum(weights[t] for t in weights.keys() & terms(" ".join(words)))
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score
