"""Byte-level BPE: texts to token ids and back to the same bytes.

Ids are kept as binary columns of little-endian unsigned 32-bit integers, the
form in which training jobs map token files into memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are cut into pieces of about this many characters, so that one very
# long text needs little memory beyond its own ids.
PIECE_CHARS = 200_000

# Texts tokenised before their ids are passed on.
TEXTS_TOGETHER = 200

# No match of the split pattern reaches over the end of a word into the white
# space after it, so both sides of such a place are split as in the whole text.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=[ \t\r\n])")


@lru_cache(maxsize=4)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, built once in each Python process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS):
    """Cuts ``text`` at safe places only; the pieces joined give the text again."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, ranks_path: str, piece_chars: int = PIECE_CHARS) -> bytes:
    """Packed ids of one text; null counts as empty."""
    codec = encoding(ranks_path)
    ids = [np.array(codec.encode_ordinary(p), "<u4").tobytes() for p in pieces(text or "", piece_chars)]
    return b"".join(ids)


def decode_ids(packed: bytes | None, ranks_path: str) -> bytes:
    """The bytes that packed ids stand for; null counts as no ids."""
    return encoding(ranks_path).decode_bytes(np.frombuffer(packed or b"", "<u4").tolist())


def encoded(text: Column, ranks_path: str) -> Column:
    """Binary column of packed ids. ``ranks_path`` must be readable on every executor."""

    @F.pandas_udf(T.BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode_text(t, ranks_path))

    return encode(text)


def decoded(ids: Column, ranks_path: str) -> Column:
    """Binary column with the raw bytes that packed ids stand for."""

    @F.pandas_udf(T.BinaryType())
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(lambda b: decode_ids(b, ranks_path))

    return decode(ids)


def tokenised(text: Column, ranks_path: str) -> Column:
    """Struct column with the packed ``ids`` of each text, and whether they decode to it (``exact``).

    Each text is encoded once. Ids are passed on after a few texts, so that a
    task holds no second copy of all the rows that reach it together.
    """

    @F.arrow_udf("ids binary, exact boolean")
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_TOGETHER):
                texts = batch.slice(start, TEXTS_TOGETHER).to_pylist()
                ids = [encode_text(t, ranks_path) for t in texts]
                exact = [decode_ids(i, ranks_path) == (t or "").encode() for i, t in zip(ids, texts)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return tokenise(text)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for each document.

    Null texts count as empty (no tokens, digests of nothing). Each row is
    handled alone: repeated rows give repeated results, other columns are
    ignored, and an empty table gives an empty result.
    """
    ids = docs.select("doc_id", encoded(F.col("text"), ranks_path).alias("ids"))
    return ids.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks_path), 256).alias("decoded_sha256"),
    )
