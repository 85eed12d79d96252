"""Words and hashes of whole texts, vectorised over their UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Words are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[_SPACES] = False

# For readers that ignore punctuation: ASCII letters and digits, and all of the other alphabets.
_PLAIN_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BYTE_VALUE = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]

# Odd, so that multiplication by it can be undone modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_ORDER = np.uint64(0xD6E8FEB86659FD93)

_tables: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2**64."""
    table = _tables.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, 4096) * 3 // 2, base, np.uint64)
        factors[0] = 1
        table = _tables[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


def inverse_powers(n: int) -> np.ndarray:
    """What undoes a multiplication by each of ``powers(n)``."""
    return powers(n, pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_words(data: bytes, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first byte positions of the words in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    inside = word_byte[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[:1].any():
        edges = np.concatenate([[0], edges])
    if inside[-1:].any():
        edges = np.concatenate([edges, [len(raw)]])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    first = np.cumsum(lengths) - lengths
    letters = raw[inside]
    offset = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _BYTE_VALUE[letters] * powers(int(lengths.max()))[offset]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), starts


def words_of(texts: Iterable[str | None], plain: bool = False, chunk: int = 200_000) -> Iterator[np.ndarray]:
    """For each text one 64-bit hash for each of its words, in order; none for null and blank texts.

    With ``plain``, ASCII punctuation separates words too. Short texts are
    hashed together, about ``chunk`` bytes at a time.
    """
    word_byte = _PLAIN_BYTE if plain else _WORD_BYTE
    waiting: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashes, starts = _hash_words(b"\n".join(waiting), word_byte)
        ends = np.cumsum([len(data) + 1 for data in waiting])
        bounds = [0, *np.searchsorted(starts, ends).tolist()]
        return (hashes[a:b] for a, b in zip(bounds, bounds[1:]))

    for text in texts:
        waiting.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(waiting[-1])
        if size >= chunk:
            yield from flush()
            waiting, size = [], 0
    if waiting:
        yield from flush()


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words give the whole sequence as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = words[: len(words) - size + 1] + np.uint64(size)
    for i in range(1, size):
        total = total * _ORDER + words[i : len(words) - size + 1 + i]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
