"""Toxicity scores from a sparse logistic regression, trained by FTRL-proximal.

Features are hashed single words, pairs of neighbouring words and pairs that
skip one word. FTRL-proximal gives each coordinate its own learning rate and
sets most weights to exactly zero, so the model is small enough to go to every
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.text import mix, words_of

FEATURE_BITS = 20

# Most labelled documents of each class that training reads, and their greatest length.
ROWS_PER_CLASS = 6_000
TRAINING_CHARS = 50_000

EPOCHS = 3
# L1 lies above EPOCHS, so that a word of a single document never gets a weight.
ALPHA, BETA, L1 = 2.0, 1.0, 3.5


class Weights(NamedTuple):
    """Non-zero weights of a trained model; feature 0 is the intercept."""

    features: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.values
        return table


def features_of(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Feature numbers of each text; a feature can occur several times."""
    keep = np.uint64((1 << FEATURE_BITS) - 1)
    for words in words_of((t and t.lower() for t in texts), plain=True):
        pairs = words[:-1] * np.uint64(3) + words[1:]
        skips = words[:-2] * np.uint64(5) + words[2:]
        yield (np.concatenate([words, mix(pairs), mix(skips)]) & keep).astype(np.int32)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(examples: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Weights:
    """FTRL-proximal over examples given as arrays of distinct feature numbers."""
    z = np.zeros(1 << FEATURE_BITS)
    n = np.zeros(1 << FEATURE_BITS)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        return np.where(
            np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) * ALPHA / (BETA + np.sqrt(n[at]))
        )

    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            gradient = sigmoid(w.sum()) - labels[i]
            rate = (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - rate * w
            n[at] += gradient * gradient
    everything = weights(np.arange(len(z)))
    used = np.flatnonzero(everything)
    return Weights(used.astype(np.int32), everything[used].astype(np.float32))


def train(docs: DataFrame, labels: DataFrame, learn_from: Column) -> Weights:
    """Trains on a bounded sample of the labelled documents for which ``learn_from`` holds.

    ``labels`` holds doc_id and toxic (0 or 1). At most ROWS_PER_CLASS documents
    of each class are taken, by hash of doc_id, and texts of more than
    TRAINING_CHARS characters are left out. Without labelled documents the model
    is empty and gives 0.5 less a margin to every text.
    """
    usable = labels.where(learn_from & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    by_class = [
        usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(ROWS_PER_CLASS)
        for label in (0, 1)
    ]
    sample = F.broadcast(by_class[0].unionByName(by_class[1]))
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(sample, "doc_id")

    def prepare(batches):
        for rows in batches:
            packed = [np.unique(np.append(f, 0)).astype(np.int32).tobytes() for f in features_of(rows.text)]
            yield pd.DataFrame({"doc_id": rows.doc_id, "features": packed, "toxic": rows.toxic})

    rows = texts.mapInPandas(prepare, "doc_id long, features binary, toxic int").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return fit([np.frombuffer(f, np.int32) for f in rows.features], rows.toxic.to_numpy(float))


def _scores(texts: Iterable[str | None], table: np.ndarray) -> np.ndarray:
    sums = []
    for features in features_of(texts):
        hits = features[table[features] != 0]
        sums.append(table[np.unique(np.append(hits, 0))].sum())
    return sigmoid(np.array(sums, float))


def toxicity(text: Column, model: Weights) -> Column:
    """Score of a text column, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.dense()
        for texts in batches:
            yield pd.Series(_scores(texts, table))

    return score(text)


def toxicity_scores(docs: DataFrame, model: Weights) -> DataFrame:
    """Score (0 to 1) and predicted label for each document, from its whole text.

    A feature counts once however often it occurs. Null and blank texts have no
    feature but the intercept. Rows are scored alone; repeated rows give
    repeated results, and other columns are ignored.
    """
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_accepted(docs: DataFrame, model: Weights) -> DataFrame:
    """The documents with a score below 0.5, with all their columns."""
    return docs.where(toxicity(F.col("text"), model) < 0.5)
