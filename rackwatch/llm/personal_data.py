"""Personal data in texts: exact patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers
that follow their exact form are always reported, also where only their
neighbours hide it. Other runs of digits may be personal as well. Several weak
labelers vote on each run: its shape (regular expressions), its first digits (a
gazetteer of issuers and area codes), a check digit, and the words before it
(context). Expectation-maximisation estimates from the votes alone how far each
labeler can be trusted, and the resulting chances train a small logistic
classifier that decides on the runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.storage import saved

KINDS = ("email", "ip", "card", "phone")
NUMBER = "number"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

# Every address, card or phone number lies inside one of these stretches.
_STRETCH = re.compile(r"\+?[0-9][0-9 ().-]*|\+[0-9 ().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SHAPE = re.compile(r"(?:(?:\+[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})")
_PLAIN_COUNT = re.compile(r"[0-9]{1,3}(?:[ .][0-9]{3})+")
# Numbers that are complete in themselves, whatever stands next to them: cards in groups, phone
# numbers in groups, and long runs of digits, the shorter ones with a country or area code.
_COMPLETE = re.compile(
    r"(?<![0-9])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5}"
    r"|(?:\+?[0-9]{1,3}[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
    r"|[0-9]{13,}|(?:\+?\(?(?:[0-9]{1,3}|0[0-9]{3,4})\)?[ .-])?[0-9]{9,12})(?![0-9])"
)
_WORD = re.compile(r"[^ ]*[0-9][^ ]*")
_AREA_CODE = re.compile(r"\(|0[1-9]")
LEAST_DIGITS, MOST_DIGITS = 9, 19

# First digits of the common card issuers, of national phone numbers, and of mobile numbers.
_GAZETTEER = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "0", "15", "16", "17", "06", "07")
_PERSONAL_CONTEXT = re.compile(
    r"(?:phone|tel|call|mobile|fax|card|visa|ssn|account|iban|passport|telefon|handy|karte|konto|téléphone|carte|compte|teléfono|móvil|tarjeta|cuenta)\W*(?:\w+\W+)?$",
    re.I,
)
_OTHER_CONTEXT = re.compile(r"(?:order|page|id|no|version|isbn|price|total|copyright|seite|bestellung|prix|precio)\W*$", re.I)
CONTEXT_CHARS = 40

LABELERS = ("shape", "gazetteer", "check_digit", "context")
ROUNDS = 50


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ outwards in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the spans that follow an exact form, in order."""
    found = [(0, start, end) for start, end in emails(text)]
    for stretch in _STRETCH.finditer(text):
        low, high = stretch.span()
        if high - low < 7:
            continue
        for m in _IP.finditer(text, low, high):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text, low, high):
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        for m in _PHONE.finditer(text, low, high):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append((3, *m.span()))
    return sorted(found)


def votes(text: str, start: int, end: int) -> list[int]:
    """What each labeler says of a run of digits: 1 personal, -1 not, 0 no opinion."""
    run = text[start:end]
    digits = _digits(run)
    before = text[max(0, start - CONTEXT_CHARS) : start]
    shape = 1 if _SHAPE.fullmatch(run) else -1 if _PLAIN_COUNT.fullmatch(run) else 0
    known = 1 if run[0] == "+" or digits.startswith(_GAZETTEER) else -1
    check = 0 if len(digits) < 13 else 1 if luhn(digits) else -1
    context = 1 if _PERSONAL_CONTEXT.search(before) else -1 if _OTHER_CONTEXT.search(before) else 0
    return [shape, known, check, context]


def _grouped(text: str, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Tells apart numbers written in short groups: by a repeated pattern of groups, or else by area codes and length."""
    words = [(*m.span(), len(_digits(m[0]))) for m in _WORD.finditer(text, low, high)]
    sizes = [n for *_, n in words]
    period = 0
    for p in range(1, min(len(sizes) // 2, MOST_DIGITS) + 1):
        if LEAST_DIGITS <= sum(sizes[:p]) <= MOST_DIGITS and len(sizes) % p == 0 and sizes[p:] == sizes[:-p]:
            period = p
            break
    first = digits = 0
    for i, (start, _, n) in enumerate(words):
        new = i % period == 0 if period else digits >= LEAST_DIGITS and _AREA_CODE.match(text, start)
        if i > first and (new or digits + n > MOST_DIGITS):
            yield words[first][0], words[i - 1][1]
            first, digits = i, 0
        digits += n
    if words:
        yield words[first][0], words[-1][1]


def number_runs(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Numbers of 9 to 19 digits outside the exact spans, each on its own where several stand side by side."""
    pieces, free = [], 0
    for start, end in sorted(span[1:] for span in taken):
        if end > free:
            pieces += [text[free:start], "\n" * (end - max(start, free))]
            free = end
    rest = "".join(pieces) + text[free:]
    for stretch in _STRETCH.finditer(rest):
        at, high = stretch.span()
        if high - at < LEAST_DIGITS:
            continue
        found = []
        for m in _COMPLETE.finditer(rest, at, high):
            found += [*_grouped(rest, at, m.start()), m.span()]
            at = m.end()
        for start, end in [*found, *_grouped(rest, at, high)]:
            end = start + len(rest[start:end].rstrip(" ().-+"))
            if LEAST_DIGITS <= len(_digits(rest[start:end])) <= MOST_DIGITS:
                yield start, end


def has_exact_form(run: str) -> bool:
    """Whether a number cut out of its surroundings follows an exact form as a whole."""
    return any((start, end) == (0, len(run)) for _, start, end in exact_spans(run))


class Supervision(NamedTuple):
    """``weights`` of the span classifier (intercept, then one for each labeler) and labeler ``accuracy``."""

    weights: np.ndarray
    accuracy: np.ndarray

    def chance(self, votes_: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + votes_ @ self.weights[1:])))


def fit(patterns: np.ndarray, counts: np.ndarray) -> Supervision:
    """Labeler reliabilities by expectation-maximisation, then the classifier.

    ``patterns`` holds distinct vote rows and ``counts`` how often each occurs.
    Without any run the classifier reports nothing.
    """
    accuracy, prior = np.full(patterns.shape[1], 0.7), 0.5
    if not len(patterns):
        return Supervision(np.array([-10.0] + [0.0] * len(accuracy)), accuracy)
    for _ in range(ROUNDS):
        odds = np.log(accuracy / (1 - accuracy))
        personal = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + patterns @ odds)))
        right = np.where(patterns == 1, personal[:, None], 1 - personal[:, None]) * (patterns != 0)
        voted = (patterns != 0) * counts[:, None]
        accuracy = np.clip(((right * counts[:, None]).sum(0) + 7) / (voted.sum(0) + 10), 0.55, 0.99)
        prior = float(np.clip((personal @ counts + 1) / (counts.sum() + 2), 0.02, 0.98))
    x = np.column_stack([np.ones(len(patterns)), patterns])
    weights = np.zeros(x.shape[1])
    for _ in range(ROUNDS):
        guess = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (counts * (personal - guess)) - 0.01 * weights
        curve = (x * (counts * guess * (1 - guess))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return Supervision(weights, accuracy)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Two arrays for each document: ``exact`` and ``more``, both of (form, start, end).

    ``form`` numbers the kinds: email, ip, card, phone, then number for what is
    found besides. Places are code points, ends are exclusive. Null texts have
    no spans; repeated rows give repeated results.
    """
    span = "struct<form:int,start:int,end:int>"
    voted = "struct<start:int,end:int,votes:array<int>,certain:boolean>"

    def scan(batches):
        for rows in batches:
            exact, runs = [], []
            for text in rows.text:
                text = text or ""
                spans = exact_spans(text)
                exact.append([{"form": k, "start": a, "end": b} for k, a, b in spans])
                runs.append([
                    {"start": a, "end": b, "votes": votes(text, a, b), "certain": has_exact_form(text[a:b])}
                    for a, b in number_runs(text, spans)
                ])
            yield pd.DataFrame({"doc_id": rows.doc_id, "exact": exact, "runs": runs})

    schema = f"doc_id long, exact array<{span}>, runs array<{voted}>"
    found = saved(docs.select("doc_id", "text").mapInPandas(scan, schema), "personal-data")
    patterns = found.select(F.explode("runs.votes").alias("votes")).groupBy("votes").count().orderBy("votes").toPandas()
    rows = np.array(patterns.votes.tolist(), float).reshape(-1, len(LABELERS))
    model = fit(rows, patterns["count"].to_numpy(float))

    weights = [float(w) for w in model.weights]
    margin = lambda run: sum((run["votes"][i] * w for i, w in enumerate(weights[1:])), F.lit(weights[0]))
    more = F.transform(
        F.filter("runs", lambda run: run["certain"] | (margin(run) > 0)),
        lambda run: F.struct(F.lit(len(KINDS)).alias("form"), run["start"].alias("start"), run["end"].alias("end")),
    )
    return found.select("doc_id", "exact", more.alias("more"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of the exact kinds, a digest of their places, and all places for each document."""
    names = F.array(*[F.lit(k) for k in (*KINDS, NUMBER)])

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["form"]], s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("exact", lambda s: s["form"] == number)).cast("long")

    return find_personal_data(docs).select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(listed("exact"), 256).alias("base_sha256"),
        listed(F.concat("exact", "more")).alias("spans"),
    )
