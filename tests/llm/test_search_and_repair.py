"""Ranked search, near-duplicates and conversation repair against plain-Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rackwatch.llm import conversation_repair as repair
from rackwatch.llm import lexical_search, near_duplicates
from tests.llm.test_text_operators import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, best):
    """Scores every document for every item, as the docstring of the search states it."""
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    held_by = Counter(term for _, counts in counted for term in counts)
    n_docs, total = len(counted), sum(sum(counts.values()) for _, counts in counted)
    for item, text in items:
        scores = []
        for i, counts in counted:
            m = 50 + 50 * sum(counts.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(terms(text)) & set(counts)
            )
            scores += [(-score, i)] if score else []
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best]))


@pytest.mark.parametrize("first_read", [1, 128])
def test_search_equals_scoring_every_document(spark, monkeypatch, first_read):
    monkeypatch.setattr(lexical_search, "FIRST_READ", first_read)
    texts = ODD + [" ".join(prose(seed, 5 + seed % 60, 90)) for seed in range(300)]
    texts += texts[-40:]  # ties
    # Items with repeated words, other letter cases, unknown words, no words and no text.
    items = [(1, " ".join(prose(1, 30, 90))), (2, "W1 w1, w2!"), (3, "unknown"), (4, "..."), (5, None), (6, "A É 1")]
    queries = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = lexical_search.best_documents(documents(spark, texts), queries, best=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranked(enumerate(texts), items, 20))


def test_search_in_blocks_and_without_rows(spark, monkeypatch):
    texts = [" ".join(prose(seed, 20, 50)) for seed in range(30)]
    items = [(f"q{n}", " ".join(prose(100 + n, 5, 50))) for n in range(7)]
    queries = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(lexical_search, "TERMS_TOGETHER", 12)
    found = lexical_search.best_documents(documents(spark, texts), queries, best=5)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(enumerate(texts), items, 5))
    assert lexical_search.best_documents(documents(spark, texts).limit(0), queries).count() == 0
    assert lexical_search.best_documents(documents(spark, texts), queries.limit(0)).count() == 0


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for seed in range(40):
        words = prose(seed, rng.choice([3, 8, 40, 41, 150]), 5000)
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    ids = [rng.randrange(10**6) for _ in texts]
    ids[-1], ids[-8], ids[-9] = None, None, ids[-20]  # missing and repeated ids
    sets = [shingle_set(text, 5) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = []
    for i, s, g in zip(ids, sets, group):
        known = [other for other, h in zip(ids, group) if h == g and other is not None]
        smallest = min(known, default=None)
        expected.append((i, len(s), smallest, i == smallest))
    found = near_duplicates.near_duplicates(documents(spark, texts, ids))
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert near_duplicates.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    for share in (0.5, 0.85):
        errors = []
        for _ in range(60):
            both = rng.integers(0, 2**64, 400, dtype=np.uint64)
            own = round(400 * (1 - share) / share / 2)
            a, b = (np.append(both, rng.integers(0, 2**64, own, dtype=np.uint64)) for _ in range(2))
            first, second = near_duplicates.registers([a, b])
            errors.append(near_duplicates.estimate(np.array([(first == second).sum()]), len(a), np.array([len(b)]))[0] - share)
        assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def cheapest(signature):
    """Cost and audit by a search over all edits in order of cost and audit, on a signature in reading order."""
    waiting = [(0, "", 0, "")]
    done = set()
    while True:
        cost, audit, place, built = heapq.heappop(waiting)
        last = built[-1:]
        if place == len(signature) and last in ("", "a"):
            return cost, audit
        if (place, last) in done:
            continue
        done.add((place, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for new in set(follows) & set("ua"):
            heapq.heappush(waiting, (cost + 3, audit + "I", place, new))
        if place < len(signature):
            letter = signature[place]
            heapq.heappush(waiting, (cost + 4, audit + "D", place + 1, last))
            if letter != "x":
                extra = 3 if letter.isupper() else 0
                for new in set(follows) & set("ua"):
                    heapq.heappush(waiting, (cost + 3 + extra, audit + "R", place + 1, new))
                if letter.lower() in follows:
                    heapq.heappush(waiting, (cost + extra, audit + "K", place + 1, letter.lower()))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(2)
    signatures = ["".join(rng.choices("suaoSUAOx", [2, 9, 9, 1, 1, 2, 2, 1, 2], k=rng.randrange(9))) for _ in range(3000)]
    backwards = sorted(s[::-1] for s in signatures)
    for found, letters in zip(repair.best_edits(backwards), backwards, strict=True):
        assert found == cheapest(letters[::-1]), letters[::-1]


def test_conversations_are_repaired(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 4, "assistant", "Hel"),
        (3, None, None, "Who?"), (3, 5, "assistant", None),
        (4, 0, "assistant", " \n"),
        (None, 1, "user", "Lost."),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in repair.repair_report(rows, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 7, "KDK", digest("user:Hi!", "assistant:Hel")),
        3: (0, 1, 0, 0, 1, 8, "DD", digest()),
        4: (0, 1, 0, 0, 0, 4, "D", digest()),
        5: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Lost.", "assistant:")),
    }
    repaired = repair.repaired_turns(rows, repair.plan_repairs(rows)).where("conv_id = 2").orderBy("turn")
    assert [tuple(r) for r in repaired.collect()] == [(2, 0, "user", "Hi!", "K"), (2, 1, "assistant", "Hel", "K")]
    assert repair.repair_report(rows.limit(0), ids.limit(0)).count() == 0
