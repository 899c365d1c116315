"""Personal data in texts: exact patterns for common kinds, and weak supervision for credentials that have no pattern.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their patterns. Every other run of
characters around digits is a candidate span. Labelers vote on it: its shape, a list of field names before it, known key
prefixes, an assignment sign before it, and plain-number forms. Expectation-maximisation over the corpus's vote counts
estimates how reliable each labeler is; the resulting span probabilities train a logistic classifier on the spans' features,
which decides. Its spans have the kind ``secret`` and never overlap the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import identified_texts, map_batches

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
KINDS = ("email", "ip", "card", "phone", "secret")

#: Field names that announce a credential or an identifier.
FIELD_NAMES = ("password", "passwd", "pwd", "token", "secret", "key", "auth", "account", "iban", "passport", "ssn", "login")
FIELD = re.compile(r"(?:" + "|".join(FIELD_NAMES) + r")\W{0,4}$", re.IGNORECASE)
#: Prefixes of access keys that services issue.
KEY_PREFIXES = ("AKIA", "ASIA", "sk-", "ghp_", "gho_", "xoxb-", "xoxp-", "AIza", "eyJ")
PLAIN_NUMBER = re.compile(r"[A-Za-z]{0,3}[0-9]{1,6}(?:[.,:/-][0-9]{1,6})*[A-Za-z%]{0,3}")
QUOTES = "\"'`()[]{}<>,;.!?"
SPACE = re.compile(r"\s")
#: Signs between a name and its value, with the name if another value stands before it in the same run.
ASSIGNED = re.compile(r"(?:[&,;?][\"']?([A-Za-z_][\w-]{0,63})[\"']?)?[=:]+(?=[^=:])")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches: each @ with a domain after it, and the address characters before it since the last match."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield Span("email", start, done)
        at = text.find("@", max(at + 1, done))


def ips(text: str) -> Iterator[Span]:
    """Numbers joined by dots, taken four at a time from the left."""
    for run in NUMBERS.finditer(text):
        parts = list(DIGITS.finditer(text, run.start(), run.end()))
        for four in zip(*[iter(parts)] * 4):
            if all(len(value := p.group().lstrip("0")) <= 3 and int(value or 0) <= 255 for p in four):
                yield Span("ip", four[0].start(), four[3].end())


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(match: re.Match) -> str:
    return "".join(DIGITS.findall(match.group()))


def patterned(text: str) -> list[Span]:
    """All spans with a pattern, in the order of ``KINDS`` and then by place; spans of different kinds may overlap."""
    spans = list(emails(text))
    if DIGITS.search(text):
        spans += ips(text)
        spans += [Span("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m)) <= 19 and passes_luhn(d)]
        spans += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m)) <= 15]
    return spans


def runs(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Runs of characters between white space and ``known`` spans that hold digits, each character read once."""
    at = 0
    for low, high in [*sorted((s.start, s.end) for s in known), (len(text), len(text))]:
        while at < low and (digit := DIGITS.search(text, at, low)):
            start = digit.start()
            while start > at and not text[start - 1].isspace():
                start -= 1
            space = SPACE.search(text, digit.end(), low)
            end = space.start() if space else low
            yield start, end
            at = end
        at = max(at, high)


def fields(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """A run's values and names, parted at assignment signs."""
    for sign in ASSIGNED.finditer(text, start, end):
        yield start, sign.start()
        if sign[1]:
            yield sign.span(1)
        start = sign.end()
    yield start, end


def candidates(text: str, known: list[Span]) -> Iterator[tuple[Span, str, str]]:
    """Spans around digits that no pattern covers, with votes and features as keys."""
    for start, end in (field for run in runs(text, known) for field in fields(text, *run)):
        while start < end and text[start] in QUOTES:
            start += 1
        while end > start and text[end - 1] in QUOTES:
            end -= 1
        if end - start < 2 or not DIGITS.search(text, start, end):
            continue
        value, before = text[start:end], text[max(0, start - 16) : start]
        yield Span("secret", start, end), votes(value, before), features(value, before)


def votes(value: str, before: str) -> str:
    """One character per labeler: + for personal or secret, - against, 0 for no opinion."""
    n_digits = sum(map(str.isdigit, value))
    dense = len(value) >= 16 and n_digits >= 3 and not value.isdigit()
    shape = "+" if dense else "-" if len(value) < 6 else "0"
    return shape + ("+" if FIELD.search(before) else "0") + ("+" if value.startswith(KEY_PREFIXES) else "0") + ("+" if before.rstrip(" \"'")[-1:] == "=" else "0") + ("-" if PLAIN_NUMBER.fullmatch(value) else "0")


def features(value: str, before: str) -> str:
    """Length, share of digits, letters' case and the sign before, each in a few classes."""
    n_digits = sum(map(str.isdigit, value))
    case = "n" if n_digits == len(value) else "u" if value.isupper() else "l" if value.islower() else "m"
    return f"{min(len(value) // 6, 5)}{min(4 * n_digits // len(value), 3)}{case}{'s' if before.rstrip(' \"' + chr(39))[-1:] in ('=', ':') else 'p'}"


def labeler_posteriors(patterns: list[str], weight: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that spans with each vote pattern are true, by expectation-maximisation."""
    signs = np.array([["-0+".index(v) for v in p] for p in patterns])
    true = np.array([0.9 if p.count("+") > p.count("-") else 0.1 for p in patterns])
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for side, sign in ((true, 1), (1 - true, -1)):
            mass = side * weight
            odds += sign * np.log(mass.sum() + 1)
            for votes_of_one in signs.T:
                table = np.bincount(votes_of_one, mass, 3) + 0.5
                odds += sign * np.log(table / table.sum())[votes_of_one]
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return true


class SpanClassifier:
    """Logistic regression on span features, trained on the labelers' joint probabilities."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.weights: dict[str, float] = {}
        if not counts:
            return
        patterns = sorted({p for p, _ in counts})
        weight = np.array([sum(n for (p, _), n in counts.items() if p == q) for q in patterns], float)
        posterior = dict(zip(patterns, labeler_posteriors(patterns, weight)))
        names = sorted({name for _, f in counts for name in self.names(f)})
        place = {name: i for i, name in enumerate(names)}
        x = np.zeros((len(counts), len(names)))
        for row, (_, f) in zip(x, counts):
            row[[place[name] for name in self.names(f)]] = 1
        y, n = np.array([posterior[p] for p, _ in counts]), np.array([*counts.values()], float)
        beta = np.zeros(len(names))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (n * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(names))
            beta += np.clip(np.linalg.solve(hessian, x.T @ (n * (y - p)) - 0.5 * beta), -4, 4)
        self.weights = dict(zip(names, beta.tolist()))

    @staticmethod
    def names(f: str) -> list[str]:
        return ["any", *(f"{i}{c}" for i, c in enumerate(f)), f]

    def accepts(self, f: str) -> bool:
        return sum(self.weights.get(name, 0.0) for name in self.names(f)) > 0 if self.weights else False


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Votes and features of every candidate span of every document, counted; at most a few thousand distinct pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if DIGITS.search(text):
                    found.update((v, f) for _, v, f in candidates(text, patterned(text)))
        yield {"votes": [v for v, _ in found], "features": [f for _, f in found], "n": [*found.values()]}

    counts = map_batches(identified_texts(documents).select("text"), count, "votes string, features string, n bigint")
    rows = counts.groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").collect()
    return SpanClassifier({(r.votes, r.features): r.n for r in rows})


def spans_of(text: str, classifier: SpanClassifier) -> list[Span]:
    spans = patterned(text)
    if DIGITS.search(text):
        spans += [span for span, _, f in candidates(text, spans) if classifier.accepts(f)]
    return spans


def joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: places in characters, ends exclusive. Texts that are NULL
    or empty have no spans."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = [spans_of(t, shared.value) for t in batch.column("text").to_pylist()]
            base = [[s for s in spans if s.kind != "secret"] for spans in found]
            counts = {f"n_{kind}": [sum(s.kind == kind for s in spans) for spans in base] for kind in KINDS[:4]}
            yield {"doc_id": batch.column("doc_id"), **counts, "base_sha256": [sha256(joined(b).encode()).hexdigest() for b in base], "spans": [joined(s) for s in found]}

    return map_batches(identified_texts(documents), find, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first by place covers the rest."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done : span.start], f"[{span.kind}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def mask_personal_data(documents: DataFrame, classifier: SpanClassifier, text_column: str = "text") -> DataFrame:
    """All columns, with personal data in ``text_column`` masked. NULL stays NULL; texts without spans stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = [t and masked(t, spans_of(t, shared.value)) for t in batch.column(text_column).to_pylist()]
            yield {name: batch.column(name) for name in batch.schema.names} | {text_column: texts}

    return map_batches(documents, mask, documents.schema)
