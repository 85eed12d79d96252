"""Language identification with string kernels.

The kernel of two pieces of text is the share of character runs of two to four
letters that occur in both (blended spectrum, presence only). Landmark pieces
give a Nystroem approximation of it, on which one ridge regression for each
language is solved. As the kernel is a product of presence vectors, landmarks
and regressions fold into one matrix, and texts are scored by batched matrix
products.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.text import mix

RUNS = (2, 3, 4)
DIMENSION = 1 << 15

# Texts are scored in pieces of this many characters, which all count.
PIECE = 2_000
BATCH = 64

# Training reads one piece of this many documents of each language, for at most so many languages.
PIECES_PER_LANGUAGE = 400
MAX_LANGUAGES = 200
LANDMARKS = 300
RIDGE = 0.1

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """``matrix`` maps normalised presence vectors to one value for each language."""

    languages: list[str]
    matrix: np.ndarray


def presence(pieces: list[str]) -> np.ndarray:
    """Normalised presence vectors of hashed character runs, one row for each piece."""
    rows = np.zeros((len(pieces), DIMENSION), np.float32)
    for row, piece in enumerate(pieces):
        letters = np.frombuffer(piece.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        run = letters
        for size in range(2, max(RUNS) + 1):
            run = run[:-1] * np.uint64(0x10FFFF + 2) + letters[size - 1 :]
            if size in RUNS:
                rows[row, (mix(run) >> np.uint64(49)).astype(np.intp)] = 1
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def fit(pieces: list[str], languages: list[str], seed: int = 11) -> LanguageModel:
    """Nystroem kernel ridge regression, one language against the rest."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((DIMENSION, 0), np.float32))
    order = np.random.default_rng(seed).permutation(len(pieces))
    landmarks = presence([pieces[i] for i in order[:LANDMARKS]])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    useful = values > 1e-5
    root = vectors[:, useful] / np.sqrt(values[useful])
    mapped = [presence(pieces[i : i + BATCH]) @ landmarks.T @ root for i in range(0, len(pieces), BATCH)]
    x = np.concatenate(mapped)
    y = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    weights = np.linalg.solve(x.T @ x + RIDGE * np.eye(x.shape[1]), x.T @ y)
    return LanguageModel(names, (landmarks.T @ (root @ weights)).astype(np.float32))


def train(docs: DataFrame, learn_from: Column) -> LanguageModel:
    """Trains on a bounded sample of the documents with a language for which ``learn_from`` holds.

    The sample has one piece, at a hashed place, of about PIECES_PER_LANGUAGE
    documents of each of the MAX_LANGUAGES commonest languages.
    """
    known = docs.select("doc_id", "text", "lang").where(learn_from & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    rates = counts.select("lang", (F.lit(PIECES_PER_LANGUAGE) / F.col("count")).alias("rate"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1)
    sample = known.join(F.broadcast(rates), "lang").where(drawn < F.col("rate")).select(
        "doc_id", "lang", F.col("text").substr(place.cast("int") + 1, F.lit(PIECE)).alias("piece")
    )
    rows = sample.toPandas().sort_values("doc_id", kind="stable")
    return fit(rows.piece.tolist(), rows.lang.tolist())


def language_of(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Language and certainty of whole texts: the mean over their pieces, weighted by length."""
    totals = np.zeros((len(texts), len(model.languages)))
    pieces, owners = [], []

    def flush() -> None:
        lengths = np.array([[len(p)] for p in pieces])
        np.add.at(totals, owners, presence(pieces) @ model.matrix * lengths)
        pieces.clear(), owners.clear()

    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            pieces.append(text[at : at + PIECE])
            owners.append(i)
            if len(pieces) == BATCH:
                flush()
    if pieces:
        flush()
    names, scores = [], []
    for text, total in zip(texts, totals):
        if not model.languages or not text or not _LETTER.search(text):
            names.append(UNKNOWN)
            scores.append(0.0)
        else:
            best = int(total.argmax())
            names.append(model.languages[best])
            scores.append(float(np.clip((total[best] / len(text) + 1) / 2, 0, 1)))
    return names, scores


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language and a score from 0 to 1 for each document.

    Texts that are null or without a letter give ``und`` and 0. Rows are judged
    alone, from their text only; repeated rows give repeated results.
    """

    def detect(batches):
        for rows in batches:
            names, scores = language_of(rows.text.tolist(), model)
            yield pd.DataFrame({"doc_id": rows.doc_id, "lang_pred": names, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(detect, "doc_id long, lang_pred string, score double")
