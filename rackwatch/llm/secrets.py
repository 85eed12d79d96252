"""Secrets in texts: known forms, and tokens that look random.

Everything is built from Spark SQL functions. Known forms are password and key
assignments, cloud access keys and long hexadecimal runs. Other long tokens go
through a battery of randomness tests under the encoding that their characters
suggest: a chi-squared test for uniform use of the alphabet, a runs test about
its middle and a test of serial correlation. Tokens are compared with others of
the same encoding and similar length: those for which randomness is rejected at
a controlled false-discovery rate (Benjamini-Hochberg) are ordinary text; the
others are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.llm.storage import saved

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SHORTEST_VALUE = 8

# Kind, pattern. Runs below the stated length never match, and neither does any part of them.
FORMS = (("assign", ASSIGNMENT), ("access", r"AKIA[A-Z0-9]{12,}"), ("hex", r"[0-9a-f]{32,}"))

RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

# Encoding, pattern of its tokens, alphabet in the order that the runs and correlation tests use.
ENCODINGS = (
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base36", r"^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base62", r"^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", r"^[0-9A-Za-z+/_-]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_"),
)

FALSE_DISCOVERY_RATE = 0.05

# Chances are counted in steps of a tenth of a power of ten, down to 10**-30.
SMALLEST_CHANCE = 300


def _spans(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their places, as code points, in order; null without a match."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gaps"])
        end = start + F.length(pair["hits"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hits"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(hits.alias("hits"), gaps.alias("gaps")), lambda p: p["hits"].isNotNull())
    none = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int,value:string>>) AS spans)")
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, none, add)["spans"])


def _tail(z: Column) -> Column:
    """Chance that a normal variable lies further from 0 than ``z`` (error below 1e-7, at least 1e-30)."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.5 * x)
    terms = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587)
    power = F.lit(0.17087277)
    for c in (-0.82215223, *reversed(terms)):
        power = power * t + c
    return F.greatest(t * F.exp(F.greatest(power - x * x, F.lit(-80.0))), F.lit(1e-30))


def _ranks(value: Column, alphabet: str) -> Column:
    """Place of each character in the alphabet, from 0."""
    text = F.lower(value) if alphabet.upper() != alphabet and alphabet.lower() == alphabet else value
    return F.transform(F.split(text, "(?!^)"), lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("double"))


def _chance(ranks: Column, size: Column) -> Column:
    """Chance of characters at least this uneven or regular if they were drawn at random."""
    n = F.size(ranks).cast("double")
    counts = F.transform(F.array_distinct(ranks), lambda r: F.size(F.filter(ranks, lambda x: x == r)).cast("double"))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    degrees = size - 1
    chi = squares * size / n - n
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / degrees, F.lit(1 / 3)) - (1 - 2 / (9 * degrees))) / F.sqrt(2 / (9 * degrees))

    high = F.transform(ranks, lambda r: (r >= size / 2).cast("int"))
    above = F.aggregate(high, F.lit(0.0), lambda a, h: a + h)
    pairs = F.zip_with(F.slice(ranks, 1, F.size(ranks) - 1), F.slice(ranks, 2, F.size(ranks) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    runs = 1.0 + F.size(F.filter(pairs, lambda p: (p["a"] >= size / 2) != (p["b"] >= size / 2)))
    product = 2 * above * (n - above)
    spread = product * (product - n) / (n * n * (n - 1))
    uneven_runs = F.when(spread > 0, (runs - 1 - product / n) / F.sqrt(spread)).otherwise(F.lit(30.0))

    mean = F.aggregate(ranks, F.lit(0.0), lambda a, r: a + r) / n
    around = F.aggregate(ranks, F.lit(0.0), lambda a, r: a + r * r) - n * mean * mean
    serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["a"] * p["b"]) - n * mean * mean
    correlation = F.when(around > 0, serial / around * F.sqrt(n)).otherwise(F.lit(30.0))
    uniform = F.when(uneven > 0, _tail(uneven) / 2).otherwise(F.lit(1.0))
    return F.least(F.lit(1.0), 3 * F.least(uniform, _tail(uneven_runs), _tail(correlation)))


def _tested(tokens: DataFrame) -> DataFrame:
    """Adds encoding, length class and rounded chance to tokens; ordinary words have no encoding."""
    value = F.col("token.value")
    mixed = F.regexp_like(value, F.lit("[0-9]")) & F.regexp_like(value, F.lit("[A-Za-z]"))
    encoding = ranks = size = F.lit(None)
    for name, pattern, alphabet in reversed(ENCODINGS):
        fits = F.regexp_like(value, F.lit(pattern))
        encoding = F.when(fits, F.lit(name)).otherwise(encoding)
        ranks = F.when(fits, _ranks(value, alphabet)).otherwise(ranks)
        size = F.when(fits, F.lit(float(min(len(alphabet), 64)))).otherwise(size)
    known = tokens.where(mixed).withColumns({"encoding": encoding, "ranks": ranks, "size": size})
    chance = known.withColumn("chance", _chance(F.col("ranks"), F.col("size"))).drop("ranks", "size")
    return chance.withColumns({
        "length_class": F.floor(F.log2(F.length(value))).cast("int"),
        "step": F.least(F.floor(-10 * F.log10("chance")), F.lit(SMALLEST_CHANCE)).cast("int"),
    })


def _cutoffs(tested: DataFrame) -> DataFrame:
    """The chance (as a step) from which on randomness is rejected, by encoding and length class.

    Works on counts by step, at most SMALLEST_CHANCE + 1 of them in each class.
    """
    group = ["encoding", "length_class"]
    counts = tested.groupBy(*group, "step").count()
    smaller = F.sum("count").over(Window.partitionBy(*group).orderBy(F.desc("step")))
    total = F.sum("count").over(Window.partitionBy(*group))
    passes = F.pow(F.lit(10.0), -F.col("step") / 10) <= FALSE_DISCOVERY_RATE * smaller / total
    return counts.withColumn("passes", passes).where("passes").groupBy(*group).agg(F.min("step").alias("cutoff"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For each document an array ``secrets`` of (start, form, end, kind), in order.

    Places are code points, ends are exclusive. ``form`` numbers the kinds:
    assign, access, hex, random. A random token that overlaps a span of a known
    form isn't reported again. Null texts have no spans; repeated rows give
    repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        *[_spans(text, pattern).alias(kind) for kind, pattern in FORMS],
        _spans(text, TOKEN).alias(RANDOM),
    )
    valid = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= SHORTEST_VALUE)
    found = saved(found.withColumn("assign", valid), "secret-candidates")

    def named(kind: str, number: int) -> Column:
        spans = F.coalesce(F.col(kind), F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)"))
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(number).alias("form"), s["end"].alias("end"), F.lit(kind).alias("kind")
            ),
        )

    known = found.select("row", "doc_id", F.concat(*[named(kind, i) for i, (kind, _) in enumerate(FORMS)]).alias("known"))
    tokens = found.where(F.col(RANDOM).isNotNull()).select("row", F.explode(RANDOM).alias("token"))
    tested = saved(_tested(tokens), "token-tests")
    cutoffs = F.broadcast(_cutoffs(tested))
    random = tested.join(cutoffs, ["encoding", "length_class"], "left").where("cutoff IS NULL OR step < cutoff")
    span = F.struct(
        F.col("token.start").alias("start"), F.lit(len(FORMS)).alias("form"), F.col("token.end").alias("end"), F.lit(RANDOM).alias("kind")
    )
    random = random.groupBy("row").agg(F.collect_list(span).alias("more"))
    apart = F.filter(
        "more", lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    )
    every = F.when(F.col("more").isNull(), F.col("known")).otherwise(F.concat("known", apart))
    return known.join(random, "row", "left").select("doc_id", F.array_sort(every).alias("secrets"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of the known forms, a digest of their places, and all places for each document."""
    spans = find_secrets(docs)
    known = F.filter("secrets", lambda s: s["form"] < len(FORMS))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["form"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, (kind, _) in enumerate(FORMS)]
    return spans.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
