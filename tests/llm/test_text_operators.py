"""The text operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rackwatch.llm import (
    attention,
    byte_bpe,
    components,
    decontamination,
    exact_dedup,
    jaccard_join,
    jobs,
    language_id,
    language_model,
    line_dedup,
    personal_data,
    secrets,
    similar_sets,
    storage,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    """Documents with the given texts; the other columns hold nulls and a clash-prone extra column."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, None, None, "x") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, DOCS + ", component string")


# Invented texts: null, blank, very short, very long, repeated, and with odd white space.
ODD = [None, "", " \n\t ", "a", "a", "x" * 30_000, "word " * 20_000, "É é \x0b z", "1 2 3", "😀 ok\r\nok"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def test_bpe_round_trip_and_cuts(spark, ranks):
    codec = byte_bpe.encoding(ranks)
    rng = random.Random(1)
    made = ["".join(rng.choice(["it's", "  ", "\n", " a", "9", "'s", "!?", "é", "\t", "漢"]) for _ in range(200)) for _ in range(50)]
    for text in made:
        whole = np.array(codec.encode_ordinary(text), "<u4").tobytes()
        assert byte_bpe.encode_text(text, ranks, piece_chars=7) == whole
    got = byte_bpe.token_digests(documents(spark, ODD), ranks).collect()
    assert len(got) == len(ODD)
    for row in got:
        data = (ODD[row.doc_id] or "").encode()
        ids = codec.encode_ordinary(ODD[row.doc_id] or "")
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), hashlib.sha256(data).hexdigest())
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        yield from (pd.DataFrame({"n": [rows.text.str.len().sum()]}) for rows in batches)

    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    found = [row.n for row in storage.saved(texts.mapInPandas(sizes, "n long"), "sizes").collect()]
    assert sum(found) == 60_000_000 and max(found) < 10_000_000


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=4)
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(3_000)]
    for i, digest in enumerate(digests):
        index.insert(digest, [i, 1])
    assert index.buckets > 4 and all(index.get(d) == [i, 1] for i, d in enumerate(digests))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) is None for d in digests] == [i % 2 == 0 for i in range(3_000)]
    assert index.size == 1_500


def test_exact_duplicates(spark):
    texts = ODD + ["a  b", "a\n\tb", "a b ", None]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    norm = lambda t: " ".join((t or "").replace(" ", "\0").translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" "))
    import re

    norm = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if norm(other) == norm(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(same), len(same), i == min(same))
        assert got[i].text_sha256 == hashlib.sha256(norm(text).encode()).hexdigest()


def test_index_update_forgets_withdrawn_texts(spark):
    schema = "doc_id long, text_sha256 string"
    name = lambda s: hashlib.sha256(s.encode()).hexdigest()
    index = exact_dedup.build_index(spark.createDataFrame([(1, name("a")), (2, name("a")), (3, name("b"))], schema))
    new = spark.createDataFrame([(9, name("a")), (8, name("b"))], schema)
    gone = spark.createDataFrame([(1, name("a"))], schema)
    rows = exact_dedup.update_index(index, new, gone).collect()
    assert sorted((r.text_sha256, r.keep_id, r.group_size) for r in rows) == sorted([(name("a"), 9, 1), (name("b"), 3, 2)])


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(50, 60), (60, 70), (70, 50), (5, 5), (3, 2), (2, 3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**{i: 10 for i in range(11, 41)}, 60: 50, 70: 50, 3: 2}


def brute_components(sets, percent):
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similarity_join_finds_every_link(spark, size, percent):
    rng = random.Random(size)
    texts = list(ODD)
    for seed, length in enumerate([4, 9, 12, 15, 21, 30, 45, 70, 120, 300]):
        base = prose(seed, length)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy[rng.randrange(2) :]))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    got = {r.doc_id: r for r in jaccard_join.similar_documents(documents(spark, texts), size, percent).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == brute_components(sets, percent)


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_the_most_different_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), *range(60, 2000, 37)]:
        common = rng.random(2**jaccard_join.SLOT_BITS) < rng.choice([0, 0.3, 0.9, 1])
        for share in (0, 0.5, 1):
            # ``own`` of the first set's elements are missing from the second, which has ``other`` more.
            differ = max(d for d in range(size + 1) if 100 * (size - round(d * share)) >= percent * (size + d - round(d * share)))
            own = round(differ * share)
            pool = rng.integers(0, 2**64, size + differ - own, dtype=np.uint64)
            first, second = np.sort(pool[:size]), np.sort(pool[own:])
            if differ:
                kept = [jaccard_join._signatures(x, common, percent) for x in (first, second)]
                assert len(np.intersect1d(*kept)), (size, own, differ)


def test_large_candidate_clusters_are_split_without_parting_similar_documents(spark, monkeypatch):
    from rackwatch.llm import similar_sets

    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(400, 60).astype(str)) for _ in range(300)]
    texts += [text + " end" for text in texts[:40]]
    docs = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    together = docs.select("id", F.lit(0).cast("long").alias("cluster"), F.lit(56).cast("long").alias("size"))
    common = np.zeros(2**jaccard_join.SLOT_BITS, bool)
    salted = lambda salt: partial(jaccard_join._signed, common=common, words=5, percent=80, salt=salt)
    monkeypatch.setattr(similar_sets, "LARGE_CLUSTER", 100)
    found = {r.id: r.cluster for r in similar_sets.split_clusters(docs, together, salted).collect()}
    first = min(found)
    assert all(found[first + i] == found[first + 300 + i] for i in range(40))
    assert max(Counter(found.values()).values()) < 100


def test_blocks_of_a_large_cluster_give_the_same_groups(spark, monkeypatch):
    from rackwatch.llm import similar_sets

    base = prose(1, 60)
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(60)]
    expected = [r.component_id for r in jaccard_join.similar_documents(documents(spark, texts)).orderBy("doc_id").collect()]
    monkeypatch.setattr(similar_sets, "BLOCK_SIZE", 400)
    blocked = [r.component_id for r in jaccard_join.similar_documents(documents(spark, texts)).orderBy("doc_id").collect()]
    assert blocked == expected


def test_reordered_benchmark_passages(spark):
    item = prose(5, 40)
    texts = [
        " ".join(prose(6, 200, 9_000) + item[20:] + prose(7, 9, 9_000) + item[:20]),
        " ".join(item[:20] + prose(8, 100, 9_000)),
        None,
        " ".join(item).upper(),
    ]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert set(got) == {0, 3} and got[0].item_id == 7 and len(got[0].tiles) == 2 and got[0].coverage == 1
    assert decontamination.benchmark_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_fuzzy_lines(spark):
    line = "The committee approved the budget for the northern harbour on Tuesday afternoon, after a long debate"
    texts = [f"first\n{line}\n\nunique here", f"{line}!\nsecond\n\n", f"third words\n{line.replace('long', 'Long')}", None, ""]
    docs = documents(spark, texts)
    found = line_dedup.duplicate_lines(docs)
    got = {r.doc_id: (r.n_lines, r.dropped) for r in found.collect()}
    assert got == {0: (4, []), 1: (4, [0]), 2: (2, [1]), 3: (1, []), 4: (1, [])}
    cleaned = {r.doc_id: r.text for r in line_dedup.remove_lines(docs, found).collect()}
    assert cleaned == {0: texts[0], 1: "second\n\n", 2: "third words", 3: None, 4: ""}


def test_short_lines_that_differ_by_a_word(spark):
    # Invented lines: one pair differs by a short word, the other by half a line.
    texts = ["The night train to Hamburg leaves at 9 from platform four", "The night train to Hamburg leaves at 8 from platform four"]
    texts += ["Please keep the door of the boat house shut", "Please keep the door to the boat house shut at all times when it rains"]
    got = {r.doc_id: r.dropped for r in line_dedup.duplicate_lines(documents(spark, texts)).collect()}
    assert got == {0: [], 1: [0], 2: [], 3: []}


def test_lines_of_repeated_and_missing_ids(spark):
    line = "The harbour office opens at nine and closes at five on weekdays"
    texts = [f"{line}\nA first\nB first", f"C second\n{line}", f"D third\n\n{line}!", f"{line}\nE fourth", f"{line}\nE fourth"]
    docs = documents(spark, texts, [None, 7, 7, 9, 9])
    found = line_dedup.duplicate_lines(docs)
    got = sorted((r.doc_id or 0, r.n_lines, len(r.dropped)) for r in found.collect())
    # One of the two documents 7 keeps the line; rows equal in id and text count as one.
    assert got in ([(0, 3, 1), (7, 2, 0), (7, 3, 1), (9, 2, 1), (9, 2, 1)], [(0, 3, 1), (7, 2, 1), (7, 3, 0), (9, 2, 1), (9, 2, 1)])
    cleaned = line_dedup.remove_lines(docs, found)
    assert cleaned.columns == docs.columns
    assert sum(r.text.count(line) for r in cleaned.collect()) == 1


def test_large_clusters_compare_only_lines_that_agree(spark, monkeypatch):
    # Invented lines in groups of three that differ by a word, all put into one cluster.
    lines = [" ".join([*prose(seed, 30, 5_000), f"end{i}"]) for seed in range(40) for i in range(3)]
    ids = [int(line_dedup.hash_lines([line]).names.view(np.int64)[0]) for line in lines]
    texts = spark.createDataFrame(list(zip(ids, lines)), "id long, text string")
    clusters = texts.select("id", F.lit(1).cast("long").alias("cluster"), F.lit(200).alias("size"))
    assert line_dedup._compared(texts, clusters).select("cluster").distinct().count() == 1
    monkeypatch.setattr(line_dedup, "BLOCK_SIZE", 1_000)
    groups = line_dedup._compared(texts, clusters)
    assert groups.groupBy("cluster").count().agg(F.max("count")).first()[0] <= 3
    linked = components.connected_components(similar_sets.cluster_links(texts, groups, line_dedup.line_sets, 80), "a", "b")
    assert linked.count() == 80 and linked.select("component").distinct().count() == 40


@pytest.mark.parametrize("shortest, longest", [(4, 12), (8, 40), (40, 200)])
def test_most_similar_lines_share_a_band(shortest, longest):
    rng = random.Random(5)
    pairs = []
    for seed in range(2000):
        words = prose(seed, rng.randrange(shortest, longest), 5000)
        other = list(words)
        for _ in range(1 + len(words) // 25):
            other[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
        pairs.append((" ".join(words), " ".join(other)))
    similar, found = 0, 0
    for pair in pairs:
        a, b = line_dedup.line_sets(pair)
        if len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)):
            similar += 1
            first, second = (np.concatenate([keys.ravel() for keys, _ in line_dedup.line_signatures([line])]) for line in pair)
            found += len(np.intersect1d(first, second)) > 0
    assert similar > 300 and found >= 0.98 * similar


def test_long_unrelated_lines_share_no_band():
    lines = [" ".join(prose(seed, 3000, 800)) for seed in range(200)]
    keys = np.concatenate([keys.ravel() for keys, _ in line_dedup.line_signatures(lines)])
    assert len(np.unique(keys)) == len(keys) == 200 * line_dedup.LONG.bands


def test_secret_forms(spark):
    # Invented credentials.
    texts = [None, "api_key = 'abcd1234' é AKIAABCDEFGHIJKL password: short", "x " + "0f" * 20, "secret=token : abcdefghij"]
    got = {r.doc_id: r for r in secrets.secret_digests(documents(spark, texts)).collect()}
    assert got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[1].spans == "assign:0:19,access:23:39" and (got[1].n_assign, got[1].n_access) == (1, 1)
    assert got[2].spans == "hex:2:42" and got[3].spans == ""


def test_random_tokens_stand_out(spark):
    rng = random.Random(3)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Invented keys, and tokens with a regular pattern.
    texts = ["".join(rng.choice(alphabet) for _ in range(40)) for _ in range(30)] + ["ab1" * 14] * 30 + ["plainwords" * 4] * 5
    got = {r.doc_id: "random" in r.spans for r in secrets.secret_digests(documents(spark, texts)).collect()}
    assert sum(got[i] for i in range(30)) >= 25 and not any(got[i] for i in range(30, 65))


def test_personal_data(spark):
    # Invented addresses and numbers.
    texts = [None, "é ann.lee@mail.example.com 10.0.0.1 300.1.1.1", "4111 1111 1111 1111 and +44 20 7946 0958.", "a@b @c.d x@y..z"]
    got = {r.doc_id: r for r in personal_data.personal_data_digests(documents(spark, texts)).collect()}
    assert got[1].spans == "email:2:26,ip:27:35" and got[2].spans == "card:0:19,phone:24:40"
    assert got[0].spans == "" and got[3].spans == ""


def test_neighbours_do_not_hide_personal_data(spark):
    # Invented numbers: two cards, and a phone number before an address.
    texts = ["7536784127813050 4845168114407329", "+1 (826) 555-4081 190.137.223.204"]
    got = {r.doc_id: r.spans for r in personal_data.personal_data_digests(documents(spark, texts)).collect()}
    assert got == {0: "number:0:16,number:17:33", 1: "ip:18:33,number:0:17"}


@pytest.mark.parametrize(
    "numbers",
    [
        # Invented numbers.
        ["7536784127813050", "4845168114407329"],
        ["4111 1111 1111 1112", "4222 2222 2222 2223", "5105 1051 0510 5101"],
        ["+1 (826) 555-4081", "190.137.223.204"],
        ["826 555 4081", "843 555 7672", "826-555-4082"],
        ["030 1234 5678", "040 8765 4321"],
        ["30 1234 5678", "40 8765 4321", "89 1122 3344"],
        ["01 23 45 67 89", "01 98 76 54 32"],
        ["10.0.0.1", "0171 2345678", "10.0.0.2"],
        ["1 8265554081"],
        ["100 000 000 000"],
    ],
)
def test_numbers_side_by_side_are_told_apart(numbers):
    text = "See " + " ".join(numbers) + " there"
    exact = personal_data.exact_spans(text)
    found = [text[a:b] for a, b in personal_data.number_runs(text, exact)]
    assert found == [n for n in numbers if n.count(".") < 3]


def test_labeler_reliabilities_follow_agreement():
    rng = np.random.default_rng(2)
    truth = rng.random(4_000) < 0.5
    right = np.array([0.95, 0.9, 0.8, 0.6])
    agree = rng.random((4_000, 4)) < right
    votes = np.where(agree == truth[:, None], 1, -1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = personal_data.fit(patterns.astype(float), counts.astype(float))
    assert np.abs(model.accuracy - right).max() < 0.1
    assert ((model.chance(votes) > 0.5) == truth).mean() > 0.9


def test_language_model_counts(spark, ranks):
    texts = ["The cat", "the the dog", None, "cat fish " * 30, "the cat"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in language_model.language_model_scores(docs, F.col("doc_id") != 4, ranks).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    train = [w for ws in tokens[:4] for w in ws]
    total, kinds = len(train), len(set(train))
    for i, words in enumerate(tokens):
        base = sum(np.log10((train.count(w) + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in train for w in words)) and rows[i].score < 0


def test_context_is_learned_from_all_documents(spark, ranks, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE_TEXTS", 0)
    texts = ["cat dog fish " * 40] * 30 + ["cat dog fish " * 10, "fish dog cat " * 10]
    scores = language_model.language_model_scores(documents(spark, texts), F.col("doc_id") < 30, ranks)
    usual, reversed_ = [r.score for r in scores.where("doc_id >= 30").orderBy("doc_id").collect()]
    assert usual > reversed_ + 10


def test_weights_learn_from_the_whole_of_each_text(monkeypatch):
    texts = [np.arange(1 + 900 * (i % 5), dtype=np.uint16) % 300 for i in range(60)]
    counts = np.bincount(np.concatenate(texts), minlength=301).astype(float)
    model = attention.untrained(np.arange(301) % attention.CLASSES, counts, np.zeros((attention.CLASSES + 1) * attention.CLASSES))
    slopes, met = attention._slopes, []

    def noted(m, inputs, seen, targets):
        met.append((targets != attention.CLASSES).sum())
        return slopes(m, inputs, seen, targets)

    monkeypatch.setattr(attention, "_slopes", noted)
    monkeypatch.setattr(language_model, "SUBWORDS_HELD", 5_000)
    rows = pd.DataFrame({"ids": [ids.tobytes() for ids in texts]})
    found = pd.concat(language_model._improved([rows[:25], rows[25:]], model, np.dtype(np.uint16)))
    # Every subword and every end of a text is learned from once.
    assert sum(met) == sum(len(ids) + 1 for ids in texts) == found.learned.iloc[0]


def test_attention_chances_add_up_to_one():
    rng = np.random.default_rng(1)
    sample = [rng.integers(0, 6, 50).astype(np.int32) for _ in range(20)]
    counts = np.append(np.bincount(np.concatenate(sample), minlength=6), 20.0)
    class_of = attention.classes(attention.count_neighbours(sample, attention.clustered(counts)), counts)
    model = attention.train(attention.untrained(class_of, counts, attention.count_transitions(sample, class_of)), sample)
    # All texts of up to two subwords, together with everything longer, can't exceed a chance of one.
    short = [np.array(t, np.int32) for t in [[], *([a] for a in range(6)), *([a, b] for a in range(6) for b in range(6))]]
    assert 0 < (10 ** attention.log10_chances(model, short)).sum() <= 1 + 1e-6


def test_words_are_runs_without_ascii_white_space():
    texts = [None, "", " \t", "a", " A\x0bÄ\x0cB\r\nc ", "\x1cA\x1d b\x1f", "x\xa0y\x85 z", "İ K"]
    plain = [[w.decode() for w in (t or "").encode().lower().split()] + [""] for t in texts]
    assert language_model.tokens_in(pa.array(texts, pa.string())).to_pylist() == plain


def test_slopes_tell_how_chances_change():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 200, n) for n in (0, 1, 15, 16, 40, 900)]
    model = attention.untrained(np.arange(201) % attention.CLASSES, np.ones(201), np.ones((attention.CLASSES + 1) * attention.CLASSES))
    model = model._replace(output=model.output * 5, value=model.value * 5)
    inputs, seen, targets, lengths = attention._blocks(texts, model.class_of)
    for name, slope in zip(model._fields[2:-1], attention._slopes(model, inputs, seen, targets)):
        size = np.sqrt((slope**2).sum())
        step = 0.05 * slope / size
        more, less = (attention.log10_chances(model._replace(**{name: getattr(model, name) + s}), texts).sum() for s in (step, -step))
        assert (less - more) * np.log(10) / lengths.sum() / 0.1 == pytest.approx(size, rel=0.05, abs=1e-4), name


def test_blocks_take_few_bytes_for_each_subword():
    texts = [np.arange(1_000, dtype=np.uint16)] * 200
    class_of = np.arange(1_001) % attention.CLASSES
    tracemalloc.start()
    attention._blocks(texts, class_of)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * 200_000


def test_held_out_accuracy(spark, sf01):
    found = jobs.languages(spark, sf01).join(jobs.table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_learns_words_seen_often():
    rng = random.Random(4)
    texts = [" ".join(prose(i, 60, 2_000) + (["vile", "scum"] if i % 4 == 0 else [])) for i in range(800)]
    rng.shuffle(texts)
    labels = np.array([float("vile" in t) for t in texts])
    examples = [np.unique(np.append(f, 0)) for f in toxicity.features_of(texts)]
    model = toxicity.fit(examples[:600], labels[:600])
    scores = toxicity._scores(texts[600:], model.dense())
    assert ((scores >= 0.5) == labels[600:]).mean() > 0.98 and len(model.features) < 200


def test_empty_tables(spark, ranks):
    none = documents(spark, [])
    assert byte_bpe.token_digests(none, ranks).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0
    assert line_dedup.duplicate_lines(none).count() == 0
    assert secrets.secret_digests(none).count() == 0
    assert personal_data.personal_data_digests(none).count() == 0
    assert language_id.detect_languages(none, language_id.train(none, F.lit(True))).count() == 0
    assert language_model.language_model_scores(none, F.lit(True), ranks).count() == 0


def test_rows_without_an_id(spark, ranks):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "a b c d e f"], ids=[None, 4, None])
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.exact_duplicates(docs).collect()} == {(None, 4), (4, 4)}
    assert sorted(str(r.component_id) for r in jaccard_join.similar_documents(docs).collect()) == ["4", "None", "None"]
    assert line_dedup.duplicate_lines(docs).count() == 3 and secrets.find_secrets(docs).count() == 3
    assert personal_data.find_personal_data(docs).count() == 3
