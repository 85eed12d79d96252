"""Language-model scores of documents, next to a word-count baseline.

Words are runs of characters other than ASCII white space, with A-Z lower-cased;
the end of a text counts as one more token, stored as the empty word. The model
scores the words, joined by single spaces, as subwords (see ``attention``). Texts
are split into subwords once; counting, training and scoring read the stored ids.

Word counts of the whole training corpus stay distributed. Only words so common
that their number is bounded go to every task; the rare words of each document
meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm import attention
from rackwatch.llm.byte_bpe import encoding
from rackwatch.llm.storage import saved

# A word is common if it makes up at least one in so many tokens; there can't be more such words.
COMMON_ONE_IN = 1 << 19

# Bytes of words counted together in one task.
WORDS_HELD = 32 << 20

# Tasks train apart from one another, so they start from common weights, learned from one piece
# of this many subwords from about so many documents.
SAMPLE_TEXTS = 1_500
SAMPLE_SUBWORDS = 500

# How fast the weights then change while they learn from all documents.
LATER_RATE = 0.002

# Subwords counted, or learned from, together.
SUBWORDS_HELD = 1_000_000

# Subwords scored together.
SCORED_TOGETHER = 100_000

_WORDS = "doc_id long, learn boolean, n_tokens long, common_known long, common_log10 double, rare array<binary>, times array<int>, ids binary"
_SCORED = "row long, doc_id long, n_tokens long, common_known long, common_log10 double, score double"


def tokens_in(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of each text, then an empty word for its end; null texts have only the end."""
    text = pc.ascii_trim_whitespace(pc.fill_null(pc.ascii_lower(texts), ""))
    ended = pc.binary_join_element_wise(text, "", " ")
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(text, ""), text, ended))


def _subwords(tokens: pa.ListArray, codec, kind: np.dtype) -> list[bytes]:
    """Packed subword ids of the words of each text, joined by single spaces."""
    texts = pc.binary_join(tokens, " ").to_pylist()
    return [np.array(codec.encode_ordinary(" " + text[:-1]) if text else [], kind).tobytes() for text in texts]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs; the empty word stands for the ends of texts."""

    def counted(held: list[pa.Array]) -> pa.RecordBatch:
        found = pa.chunked_array(held, pa.string()).value_counts()
        return pa.RecordBatch.from_arrays([found.field("values").cast(pa.binary()), found.field("counts")], ["word", "n"])

    def count(batches):
        held: list[pa.Array] = []
        for batch in batches:
            held.append(tokens_in(batch.column("text")).flatten())
            if sum(words.nbytes for words in held) > WORDS_HELD:
                yield counted(held)
                held = []
        yield counted(held)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _id_type(codec) -> np.dtype:
    """The smallest type that holds all subword ids and the end of a text."""
    return np.min_scalar_type(codec.n_vocab)


def _groups(batches: Iterable[pd.DataFrame], kind: np.dtype) -> Iterator[list[np.ndarray]]:
    """The stored ids of some texts at a time, about SUBWORDS_HELD in all."""
    waiting, held = [], 0
    for rows in batches:
        for ids in rows.ids:
            waiting.append(np.frombuffer(ids, kind))
            held += len(waiting[-1]) + 1
            if held > SUBWORDS_HELD:
                yield waiting
                waiting, held = [], 0
    if waiting:
        yield waiting


def _summed(texts: DataFrame, count: Callable[[list[np.ndarray]], np.ndarray], size: int, kind: np.dtype) -> np.ndarray:
    """Adds up a table of ``size`` counts over the subwords of all texts."""

    def add(batches):
        total = np.zeros(size, np.int64)
        for group in _groups(batches, kind):
            total += count(group)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    found = texts.select("ids").mapInPandas(add, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(size)
    result[found.cell] = found.n
    return result


def _first_pieces(texts: DataFrame, kind: np.dtype) -> list[np.ndarray]:
    """One piece, at a hashed place, of each of about SAMPLE_TEXTS texts."""
    share = SAMPLE_TEXTS / max(texts.count(), 1)
    drawn = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("lm")), F.lit(1_000_003)) < share * 1_000_003)
    spare = F.greatest((F.length("ids") / kind.itemsize).cast("int") - SAMPLE_SUBWORDS, F.lit(0))
    place = F.pmod(F.xxhash64("doc_id"), spare + 1).cast("int") * kind.itemsize
    pieces = drawn.select("doc_id", F.col("ids").substr(place + 1, F.lit(SAMPLE_SUBWORDS * kind.itemsize)).alias("piece"))
    return [np.frombuffer(piece, kind) for piece in pieces.toPandas().sort_values(["doc_id", "piece"]).piece]


def _improved(batches: Iterable[pd.DataFrame], model: attention.AttentionModel, kind: np.dtype) -> Iterator[pd.DataFrame]:
    """The weights of ``model`` after learning from all of some texts, times the number of subwords learned from."""
    learned = 0
    for group in _groups(batches, kind):
        model = attention.train(model, group, None, LATER_RATE)
        learned += sum(len(ids) + 1 for ids in group)
    if learned:
        values = attention.packed(model).astype(float)
        yield pd.DataFrame({"cell": np.arange(len(values)), "total": values * learned, "learned": learned})


def _trained(texts: DataFrame, end: int, kind: np.dtype) -> attention.AttentionModel:
    """The attention model of all ``texts``, given by their subword ids.

    Subwords, their neighbours and class transitions are counted in all texts.
    Then every task trains with the whole of each of its texts, and the results
    are averaged by the number of subwords learned from.
    """
    counts = _summed(texts, lambda group: attention.count_subwords(group, end), end + 1, kind)
    place = attention.clustered(counts)
    near = _summed(texts, lambda group: attention.count_neighbours(group, place), (place.max() + 1) * 2 * attention.NEIGHBOURS, kind)
    class_of = attention.classes(near, counts)
    transitions = (attention.CLASSES + 1) * attention.CLASSES
    follow = _summed(texts, lambda group: attention.count_transitions(group, class_of), transitions, kind)
    model = attention.train(attention.untrained(class_of, counts, follow), _first_pieces(texts, kind))

    learned = texts.select("ids").mapInPandas(lambda batches: _improved(batches, model, kind), "cell int, total double, learned long")
    means = learned.groupBy("cell").agg((F.sum("total") / F.sum("learned")).alias("mean")).toPandas().sort_values("cell")
    return attention.unpacked(model, means["mean"].to_numpy()) if len(means) else model


def language_model_scores(docs: DataFrame, learn_from: Column, ranks_path: str) -> DataFrame:
    """Scores every document with what the documents chosen by ``learn_from`` teach.

    base_score adds log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens, for
    c occurrences of the token among the N training tokens, V of them distinct.
    score is the attention model's log10 probability of the text. Null texts
    count as empty: one token, the end. Repeated rows give repeated results.
    """
    counts = saved(word_counts(docs.where(learn_from)), "word-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") * COMMON_ONE_IN >= tokens).toPandas()
    known = pa.array(common.word, pa.binary()).cast(pa.string()), np.append(np.log10(common.n.to_numpy(float) + 0.5), 0.0)
    codec = encoding(ranks_path)
    end, kind = codec.n_vocab, _id_type(codec)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def split(batches):
        codec = encoding(ranks_path)
        common, logs = shared.value
        for batch in batches:
            if not len(batch):
                continue
            tokens = tokens_in(batch.column("text"))
            words = tokens.flatten()
            lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            place = pc.fill_null(pc.index_in(words, common), -1).to_numpy()
            unmet = place < 0
            rare = pa.table({"text": np.repeat(np.arange(len(batch)), lengths)[unmet], "word": words.filter(pa.array(unmet))})
            rare = rare.group_by(["text", "word"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
            ends = np.append(0, np.cumsum(np.bincount(rare["text"].to_numpy(), minlength=len(batch))))
            offsets = pa.array(ends, pa.int32())
            arrays = [
                batch.column("doc_id"),
                batch.column("learn"),
                pa.array(lengths),
                pa.array(np.add.reduceat(~unmet, starts, dtype=np.int64)),
                pa.array(np.add.reduceat(logs[place], starts)),
                pa.ListArray.from_arrays(offsets, rare["word"].combine_chunks().cast(pa.binary())),
                pa.ListArray.from_arrays(offsets, rare["count_all"].combine_chunks().cast(pa.int32())),
                pa.array(_subwords(tokens, codec, kind), pa.binary()),
            ]
            names = ["doc_id", "learn", "n_tokens", "common_known", "common_log10", "rare", "times", "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    learn = F.coalesce(learn_from, F.lit(False)).alias("learn")
    texts = docs.select("doc_id", "text", learn).mapInArrow(split, _WORDS)
    texts = saved(texts.withColumn("row", F.monotonically_increasing_id()), "text-subwords")
    trained = docs.sparkSession.sparkContext.broadcast(_trained(texts.where("learn"), end, kind))

    def score(batches):
        for rows in batches:
            ids = [np.frombuffer(packed, kind) for packed in rows.pop("ids")]
            groups = np.cumsum([len(i) for i in ids]) // SCORED_TOGETHER
            parts = np.split(np.arange(len(ids)), np.flatnonzero(np.diff(groups)) + 1)
            chances = [attention.log10_chances(trained.value, [ids[i] for i in part]) for part in parts]
            yield rows.assign(score=np.concatenate(chances))

    partial = texts.select("row", "doc_id", "n_tokens", "common_known", "common_log10", "ids").mapInPandas(score, _SCORED)
    partial = saved(partial, "text-scores")
    rare = texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("token"))
    met = rare.select("row", F.col("token.rare").alias("word"), F.col("token.times").alias("times")).join(counts, "word", "left")
    logs = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    sums = met.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * logs).alias("rare_log10"),
    )
    floor = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return partial.join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_log10") + F.coalesce("rare_log10", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        "score",
    )
