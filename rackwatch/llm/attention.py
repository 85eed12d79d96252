"""A small causal self-attention language model over subword ids, in numpy.

Subwords are grouped into classes by the company they keep. Attention over the
classes of the preceding subwords gives the chance of the next class, and counts
over the whole corpus give the chance of a subword within its class. Sequences
are cut into blocks; each block also sees the block before it, so that windows
overlap and every token is scored exactly once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CLASSES = 128
WIDTH = 16
BLOCK = 16

# Subwords clustered by their neighbours; all others are dealt to classes by frequency.
CLUSTERED = 3_000
NEIGHBOURS = 512
STEPS = 400
BATCH_BLOCKS = 256
RATE = 0.01

# Blocks scored at a time, and rows of class scores worked on at a time; their arrays fit a processor's cache.
SCORED_BLOCKS = 64
ROWS = 1024

# Once an array of this many bytes was freed, the C library keeps the memory of smaller ones for the
# next, instead of getting it from the system again in every step. Larger arrays have no such effect.
KEPT_BYTES = 31 << 20

# Powers of two are faster to compute than those of e.
_LOG2_E = np.float32(np.log2(np.e))


class AttentionModel(NamedTuple):
    """Parameters; ``class_of`` maps subword ids to classes, the last id being the end of a text.

    ``within`` is the log10 chance of each id within its class. Class number
    CLASSES stands for "before the text" and is never attended to. ``previous``
    scores the next class by the one before it. It comes from counts; what stands
    between ``within`` and ``previous`` is trained.
    """

    class_of: np.ndarray
    within: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray
    previous: np.ndarray


def _window() -> tuple[np.ndarray, np.ndarray]:
    """Distance of each key from each query of a block, and which keys it may see."""
    apart = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)[None, :]
    return np.clip(apart, 0, 2 * BLOCK - 1), apart >= 0


def clustered(counts: np.ndarray) -> np.ndarray:
    """Place of each subword id among those clustered by their neighbours, commonest first; -1 for others."""
    order = np.argsort(-counts[:-1], kind="stable")[:CLUSTERED]
    place = np.full(len(counts), -1)
    place[order] = np.arange(len(order))
    return place


def _joined(texts: list[np.ndarray], end: int) -> np.ndarray:
    """All texts in a row, with the end id before, between and after them."""
    return np.concatenate([np.array([end]), *(part for ids in texts for part in (ids, [end]))]).astype(np.int64)


def count_subwords(texts: list[np.ndarray], end: int) -> np.ndarray:
    """How often each subword id occurs; the end of a text is the last."""
    return np.bincount(_joined(texts, end)[1:], minlength=end + 1)


def count_neighbours(texts: list[np.ndarray], place: np.ndarray) -> np.ndarray:
    """How often each clustered subword precedes and follows each of the NEIGHBOURS commonest, as one flat table."""
    at = place[_joined(texts, len(place) - 1)]
    cells = []
    for shift, a, b in ((0, at[:-1], at[1:]), (NEIGHBOURS, at[1:], at[:-1])):
        known = (a >= 0) & (b >= 0) & (b < NEIGHBOURS)
        cells.append(a[known] * 2 * NEIGHBOURS + b[known] + shift)
    return np.bincount(np.concatenate(cells), minlength=(place.max() + 1) * 2 * NEIGHBOURS)


def count_transitions(texts: list[np.ndarray], class_of: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, as one flat table; the end of a text also precedes it."""
    at = class_of[_joined(texts, len(class_of) - 1)].astype(np.int64)
    return np.bincount(at[:-1] * CLASSES + at[1:], minlength=(CLASSES + 1) * CLASSES)


def classes(near: np.ndarray, counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """Groups subword ids by their neighbours, as counted; the end of a text has a class of its own."""
    end = len(counts) - 1
    order = np.argsort(-counts[:end], kind="stable")
    top = order[: min(CLUSTERED, end)]
    near = near.reshape(len(top), 2 * NEIGHBOURS).astype(np.float32)
    near = np.sqrt(near / np.maximum(near.sum(1, keepdims=True), 1))
    random = np.random.default_rng(seed)
    direction = near @ np.linalg.svd(near[:1000], full_matrices=False)[2][:24].T
    groups = CLASSES - 1
    centres = direction[np.minimum(np.arange(groups), len(top) - 1)] + 1e-6 * random.standard_normal((groups, direction.shape[1]))
    for _ in range(15):
        nearest = np.argmin((centres**2).sum(1) - 2 * direction @ centres.T, axis=1)
        for g in range(groups):
            if (nearest == g).any():
                centres[g] = direction[nearest == g].mean(0)
    class_of = np.empty(len(counts), np.int32)
    class_of[order] = np.arange(end) % groups
    class_of[top] = nearest
    class_of[end] = CLASSES - 1
    return class_of


def within_class(class_of: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 chance of each id within its class, with half a count added to each."""
    smooth = counts + 0.5
    return np.log10(smooth / np.bincount(class_of, smooth, CLASSES)[class_of])


def _blocks(texts: list[np.ndarray], class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs by block, all that each block sees, targets, and the number of tokens of each text.

    Each text is preceded and followed by the end id; unused places hold class CLASSES.
    """
    lengths = np.array([len(ids) + 1 for ids in texts])
    blocks = -(-lengths // BLOCK)
    first = np.cumsum(blocks) - blocks
    total = int(blocks.sum())
    inputs = np.full(total * BLOCK, CLASSES, np.uint8)
    targets = np.full(total * BLOCK, CLASSES, np.uint8)
    small = class_of.astype(np.uint8)
    for ids, start in zip(texts, (first * BLOCK).tolist()):
        end = start + len(ids)
        targets[start:end] = small.take(ids)
        targets[end] = inputs[start] = CLASSES - 1
        inputs[start + 1 : end + 1] = targets[start:end]
    inputs = inputs.reshape(total, BLOCK)
    before = np.vstack([np.full((1, BLOCK), CLASSES, np.uint8), inputs[:-1]])
    before[first] = CLASSES
    return inputs, np.hstack([before, inputs]), targets.reshape(total, BLOCK), lengths


def _affinity(m: AttentionModel) -> np.ndarray:
    """How strongly each class attends to each other one, before their distance counts."""
    affinity = np.exp(m.query @ m.key.T)
    affinity[:, CLASSES] = 0
    return affinity


def _nearness(m: AttentionModel) -> np.ndarray:
    """What the distance of each key from each query of a block multiplies their affinity by."""
    apart, visible = _window()
    return np.where(visible, np.exp(m.distance[apart]), 0).astype(np.float32)


def _pairs(inputs: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Places in a table of all pairs of classes. All are valid, so ``take`` may clip them, which is faster than checking."""
    return (inputs.astype(np.intp) * (CLASSES + 1))[:, :, None] + seen.astype(np.intp)[:, None, :]


def _hidden(m: AttentionModel, inputs: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """What attention makes of all that each block sees: one row for each token, with a one at its end."""
    affinity, nearness = _affinity(m), _nearness(m)
    value = np.hstack([m.value, np.ones((CLASSES + 1, 1), np.float32)])  # the last column adds up the weights
    hidden = np.empty((*inputs.shape, WIDTH + 1), np.float32)
    for at in range(0, len(inputs), SCORED_BLOCKS):
        part = slice(at, at + SCORED_BLOCKS)
        weights = affinity.take(_pairs(inputs[part], seen[part]), mode="clip")
        weights *= nearness
        mixed = weights @ value.take(seen[part], axis=0, mode="clip")
        hidden[part] = mixed / (mixed[:, :, -1:] + np.float32(1e-9))
    hidden = hidden.reshape(-1, WIDTH + 1)
    np.tanh(hidden, out=hidden)
    hidden[:, -1] = 1
    return hidden


def untrained(class_of: np.ndarray, counts: np.ndarray, follow: np.ndarray, seed: int = 5) -> AttentionModel:
    """A model that knows the counts of subwords and of class transitions, but doesn't attend to anything yet."""
    random = np.random.default_rng(seed)
    start = lambda *shape: (0.1 * random.standard_normal(shape)).astype(np.float32)
    table = CLASSES + 1
    follow = follow.reshape(table, CLASSES)
    share = (follow.sum(0) + 1) / (follow.sum() + CLASSES)
    previous = np.log((follow + 5 * share) / (follow.sum(1, keepdims=True) + 5)).astype(np.float32)
    parts = [start(table, WIDTH), start(table, WIDTH), start(table, WIDTH), start(2 * BLOCK), start(WIDTH, CLASSES)]
    return AttentionModel(class_of, within_class(class_of, counts), *parts, previous)


def packed(model: AttentionModel) -> np.ndarray:
    """All trained parameters in one array."""
    return np.concatenate([p.ravel() for p in model[2:-1]])


def unpacked(model: AttentionModel, values: np.ndarray) -> AttentionModel:
    """``model`` with other parameters, as ``packed`` gives them."""
    parts = np.split(values.astype(np.float32), np.cumsum([p.size for p in model[2:-1]])[:-1])
    return AttentionModel(*model[:2], *(v.reshape(p.shape) for v, p in zip(parts, model[2:-1])), model.previous)


def _add_rows(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows, each the sum of those ``rows`` whose place in ``at`` is its own."""
    order = np.argsort(at, kind="stable")
    places = at[order]
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    table = np.zeros((size, rows.shape[1]), np.float32)
    table[places[starts]] = np.add.reduceat(rows.take(order, axis=0), starts, axis=0)
    return table


def _output_slopes(m: AttentionModel, hidden: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the mean loss changes with ``hidden`` and with the output weights, for inputs ``x`` and targets ``y``."""
    output, previous = m.output * _LOG2_E, m.previous * _LOG2_E
    back = np.hstack([m.output.T, np.ones((CLASSES, 1), np.float32)])  # the last column adds up the chances
    real = (y != CLASSES).astype(np.float32)
    real /= real.sum()
    d_hidden = np.empty_like(hidden)
    d_output = -_add_rows(hidden * real[:, None], y, CLASSES + 1)[:CLASSES].T
    room = np.empty((ROWS, CLASSES), np.float32)
    for at in range(0, len(hidden), ROWS):
        part = slice(at, at + ROWS)
        chances = np.matmul(hidden[part], output, out=room[: len(hidden) - at])
        chances += previous.take(x[part], axis=0, mode="clip")
        np.exp2(chances, out=chances)
        mean = chances @ back
        share = (real[part] / mean[:, -1])[:, None]
        d_hidden[part] = mean[:, :-1] * share
        d_output += (hidden[part] * share).T @ chances
    d_hidden -= m.output.T.take(y, axis=0, mode="clip") * real[:, None]
    return d_hidden, d_output


def _slopes(m: AttentionModel, x: np.ndarray, s: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """How the mean loss over some blocks changes with each trained parameter."""
    apart, visible = _window()
    table = CLASSES + 1
    pairs = _pairs(x, s)
    weights = _affinity(m).take(pairs, mode="clip")
    weights *= _nearness(m)
    weights /= (weights @ np.ones(2 * BLOCK, np.float32) + np.float32(1e-9))[:, :, None]
    value = m.value.take(s, axis=0, mode="clip")
    mixed = weights @ value
    hidden = np.tanh(mixed).reshape(-1, WIDTH)
    d_hidden, d_output = _output_slopes(m, hidden, x.ravel(), y.ravel())
    d_mixed = (d_hidden * (1 - hidden**2)).reshape(mixed.shape)
    d_scores = d_mixed @ value.transpose(0, 2, 1)
    d_scores -= np.einsum("bqw,bqw->bq", d_mixed, mixed)[:, :, None]
    d_scores *= weights
    d_affinity = np.bincount(pairs.ravel(), d_scores.ravel(), table * table).reshape(table, table).astype(np.float32)
    return (
        d_affinity @ m.key,
        d_affinity.T @ m.query,
        _add_rows((weights.transpose(0, 2, 1) @ d_mixed).reshape(-1, WIDTH), s.ravel(), table),
        np.bincount(apart[visible], d_scores.sum(0)[visible], 2 * BLOCK).astype(np.float32),
        d_output,
    )


def train(model: AttentionModel, texts: list[np.ndarray], steps: int | None = STEPS, rate: float = RATE, seed: int = 5) -> AttentionModel:
    """Goes on training a model with sequences of subword ids.

    Every block is learned from before any is for another time. If ``steps`` is
    None, training ends when all blocks have had their turn.
    """
    if not texts:
        return model
    np.empty(KEPT_BYTES, np.uint8)
    random = np.random.default_rng(seed)
    parts = [p.copy() for p in model[2:-1]]
    inputs, seen, targets, _ = _blocks(texts, model.class_of)
    turns = -(-steps * BATCH_BLOCKS // len(inputs)) if steps else 1
    steps = steps or -(-len(inputs) // BATCH_BLOCKS)
    order = np.concatenate([random.permutation(len(inputs)) for _ in range(turns)])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        pick = order[(step - 1) * BATCH_BLOCKS : step * BATCH_BLOCKS]
        slopes = _slopes(AttentionModel(*model[:2], *parts, model.previous), inputs[pick], seen[pick], targets[pick])
        speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (mean, square) in zip(parts, slopes, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= speed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(*model[:2], *parts, model.previous)


def _class_chances(m: AttentionModel, hidden: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """log chance of each target class ``y``, 0 where it is CLASSES.

    Tokens are taken by their input class ``x``, so that those worked on
    together share one row of ``previous``, added as part of the product.
    """
    order = np.argsort(x, kind="stable")
    hidden = hidden.take(order, axis=0)
    wanted = y[order]
    ones = np.ones(CLASSES, np.float32)
    room = np.empty((ROWS, CLASSES), np.float32)
    found = np.empty(len(x), np.float32)
    ends = np.cumsum(np.bincount(x, minlength=CLASSES + 1)).tolist()
    for previous, start, end in zip(m.previous, [0, *ends], ends):
        output = np.vstack([m.output, previous]) * _LOG2_E
        for at in range(start, end, ROWS):
            part = slice(at, min(at + ROWS, end))
            scores = np.matmul(hidden[part], output, out=room[: end - at])
            picked = scores.ravel().take(np.arange(len(scores)) * CLASSES + wanted[part], mode="clip")
            found[part] = picked - np.log2(np.exp2(scores, out=scores) @ ones)
    found[wanted == CLASSES] = 0
    chances = np.empty_like(found)
    chances[order] = found / _LOG2_E
    return chances


def log10_chances(m: AttentionModel, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each sequence of ids, its end included."""
    if not texts:
        return np.empty(0)
    inputs, seen, targets, lengths = _blocks(texts, m.class_of)
    chosen = _class_chances(m, _hidden(m, inputs, seen), inputs.ravel(), targets.ravel()).reshape(targets.shape)
    blocks = -(-lengths // BLOCK)
    by_block = chosen.sum(1, dtype=float)
    total = np.add.reduceat(by_block, np.cumsum(blocks) - blocks) / np.log(10)
    ids = np.concatenate(texts)
    owner = np.repeat(np.arange(len(texts)), lengths - 1)
    return total + np.bincount(owner, m.within[ids], len(texts)) + m.within[-1]
