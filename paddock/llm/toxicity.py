"""Toxicity by a string-kernel support vector machine that also recognises insults with inserted or changed characters.

Words are compared by the characters they share in order, gaps allowed: every three characters within a short span count,
the less the further apart they stand. A few landmark words span the kernel's space (Nystroem), where a linear support
vector machine separates words. Its training bags are labelled sentences: no word of a clean document is toxic, and each toxic
document has a sentence with at least one toxic word, which training picks anew in each round. A document scores as its
most toxic word, as a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paddock.llm.batches import identified_texts, map_batches

#: Distances between the first and second, and the second and third of three characters.
GAPS = [(a, b) for a in range(1, 5) for b in range(1, 5) if a + b <= 5]
DECAY = 0.6
#: Letters a to z are themselves, other characters share the codes above; 0 is no character.
CODES = 64
#: Longer words are read in overlapping windows of this length.
WINDOW = 24
SENTENCE_END = re.compile(r"[.!?\n]+")
EDGES = ".,;:!?\"'()[]{}*#$%&-_"


def windows(word: str) -> list[str]:
    return [word[i : i + WINDOW] for i in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2)]


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word (one row) the codes of its character triples and their weights, in unit length."""
    points = np.array([*words, "x" * WINDOW], f"U{WINDOW}").view(np.uint32).reshape(-1, WINDOW)[:-1].astype(np.int64)
    codes = np.where((points >= 97) & (points <= 122), points - 96, np.where(points > 0, 27 + points % (CODES - 27), 0))
    keys, weights = [], []
    for a, b in GAPS:
        first, second, third = codes[:, : WINDOW - a - b], codes[:, a : WINDOW - b], codes[:, a + b :]
        keys.append((first * CODES + second) * CODES + third)
        weights.append(np.where(third > 0, DECAY ** (a + b - 2), 0))
    weights = np.concatenate(weights, 1).astype(np.float32)
    return np.concatenate(keys, 1), weights / np.maximum(1e-9, np.sqrt((weights**2).sum(1, keepdims=True)))


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel between words and landmarks."""
    keys, weights = triples(landmarks)
    known = np.unique(keys[weights > 0])
    place = np.zeros(CODES**3, np.int32)  # row 0 stands for all triples that no landmark has
    place[known] = np.arange(1, len(known) + 1)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(table, (place[keys], np.arange(len(landmarks))[:, None]), weights)
    table[0] = 0
    out = np.empty((len(words), len(landmarks)), np.float32)
    for i in range(0, len(words), 1000):
        keys, weights = triples(words[i : i + 1000])
        for j, (k, w) in enumerate(zip(place[keys], weights)):
            there = k > 0
            out[i + j] = w[there] @ table[k[there]]
    return out


def separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear support vector machine (squared hinge), by Newton steps on the rows inside the margin."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        squares, sums = ridge * np.eye(x.shape[1]), np.zeros(x.shape[1])
        inside = np.flatnonzero(y * (x @ beta) < 1)
        for part in np.split(inside, range(2000, len(inside), 2000)):
            a = x[part].astype(float)
            squares += (a * weight[part, None]).T @ a
            sums += a.T @ (weight[part] * y[part])
        new = np.linalg.solve(squares, sums)
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta


@dataclass
class ToxicityModel:
    #: Weight of each character triple, and of a word as such.
    weights: np.ndarray
    offset: float
    #: From a document's highest word score to log odds.
    slope: float
    shift: float

    @property
    def trained(self) -> bool:
        """False if there was no toxic or no clean document to learn from."""
        return self.slope != 0

    def word_scores(self, words: list[str]) -> np.ndarray:
        out = [np.zeros(0)]
        for i in range(0, len(words), 1000):
            keys, weights = triples(words[i : i + 1000])
            out.append((self.weights[keys] * weights).sum(1) + self.offset)
        return np.concatenate(out)

    def probability(self, highest: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * highest + self.shift, -30, 30))))


def split_words(text: str) -> list[str]:
    return [w.strip(EDGES) for w in text.lower().split()]


def train(texts: list[str], toxic: list[int], landmarks: int = 200, rounds: int = 4) -> ToxicityModel:
    """``texts`` with labels 1 (toxic) and 0. With one label only, every document scores as that label's share."""
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(CODES**3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    number: dict[str, int] = {}
    bags = [[np.array([*{number.setdefault(w, len(number)) for word in split_words(s) for w in windows(word)}]) for s in SENTENCE_END.split(t) if s.strip()] for t in texts]
    words = list(number)
    counts = np.zeros((2, len(words)))
    for bag, label in zip(bags, toxic):
        if bag:
            counts[label, np.unique(np.concatenate(bag))] += 1
    n_clean, n_toxic = toxic.count(0), toxic.count(1)
    score = np.log((counts[1] + 0.5) / (n_toxic + 1)) - np.log((counts[0] + 0.5) / (n_clean + 1))
    first = lambda values, n: np.argsort(-values, kind="stable")[:n]
    clean = np.flatnonzero(counts[0])
    clean = clean[first(counts[0, clean], len(clean))]
    marks = [words[i] for i in dict.fromkeys([*first(score * counts[1] ** 0.5, landmarks * 3 // 4), *clean[: landmarks // 4]])]
    inner = similarities(marks, marks).astype(float)
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    spread = np.concatenate([clean[:6_000], clean[6_000 :: max(1, len(clean) // 6_000)]])
    rows = np.zeros((len(words), 0), np.float32)
    place = np.full(len(words), -1)
    for _ in range(rounds):
        worst = [max(bag, key=lambda s: score[s].max()) for bag, label in zip(bags, toxic) if label and bag]
        witnesses, times = np.unique([s[np.argmax(score[s])] for s in worst], return_counts=True)
        negative = np.setdiff1d(np.union1d(spread, clean[first(score[clean], 6_000)]), witnesses[counts[0, witnesses] == 0])
        chosen = np.concatenate([witnesses, negative]).astype(int)
        if len(new := np.unique(chosen[place[chosen] < 0])):
            made = (similarities([words[i] for i in new], marks) @ root).astype(np.float32)
            place[new] = np.arange(len(new)) + (len(rows) if rows.shape[1] else 0)
            rows = np.concatenate([rows, made]) if rows.shape[1] else made
        y = np.repeat([1.0, -1.0], [len(witnesses), len(negative)])
        weight = np.concatenate([times / times.sum(), np.full(len(negative), 1 / max(1, len(negative)))])
        beta = separate(np.column_stack([rows[place[chosen]], np.ones(len(chosen), np.float32)]), y, weight)
        keys, values = triples(marks)
        weights = np.zeros(CODES**3)
        np.add.at(weights, keys, values * (root @ beta[:-1])[:, None])
        model = ToxicityModel(weights.astype(np.float32), float(beta[-1]), 1.0, 0.0)
        score = model.word_scores(words)
    highest = np.array([max((score[s].max() for s in bag), default=model.offset) for bag in bags])
    x, y = np.column_stack([highest, np.ones(len(highest))]), np.array(toxic, float)
    fit = np.array([1.0, 0.0])
    for _ in range(50):  # logistic regression of labels on documents' highest scores
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (y - p) - 1e-2 * fit)
        fit = fit + np.clip(step, -5, 5)
    return ToxicityModel(model.weights, model.offset, float(fit[0]), float(fit[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = 2500) -> ToxicityModel:
    """Train on at most ``most`` toxic and ``most`` clean labelled documents, chosen by a hash of their ids."""
    marked = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [marked.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * most pairs of numbers
    rows = identified_texts(documents).join(chosen, "doc_id").orderBy("doc_id", "text").collect()
    return train([r.text for r in rows], [r.toxic for r in rows])


class DocumentScorer:
    """Scores texts by their most toxic word; remembers the scores of words seen before."""

    def __init__(self, model: ToxicityModel, most: int = 400_000):
        self.model, self.most, self.known = model, most, {}

    def scores(self, texts: list[str], characters: int = 2_000_000) -> list[float]:
        """One score per text. Words are made for about ``characters`` of text at a time."""
        out, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= characters or end == len(texts):
                out += self.slice_scores(texts[start:end])
                start, size = end, 0
        return out

    def slice_scores(self, texts: list[str]) -> list[float]:
        words = [text.lower().split() for text in texts]
        new = list(set().union(*words) - self.known.keys())
        if len(self.known) + len(new) > self.most:
            self.known = {}
            new = list(set().union(*words))
        parts = [(i, part) for i, word in enumerate(new) for part in windows(word.strip(EDGES))]
        highest = np.full(len(new), -np.inf)
        np.maximum.at(highest, np.array([i for i, _ in parts], int), self.model.word_scores([part for _, part in parts]))
        self.known.update(zip(new, highest.tolist()))
        score = self.known.__getitem__
        return [self.model.probability(max(map(score, own), default=self.model.offset)) for own in words]


def add_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """All columns and ``score_column``, from 0 to 1. Empty and NULL texts score like a text without toxic words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [c for c in documents.columns if c != score_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        scorer = DocumentScorer(shared.value)
        for batch in batches:
            columns = {name: batch.column(name) for name in others}
            yield columns | {score_column: scorer.scores([t or "" for t in batch.column(text_column).to_pylist()])}

    schema = StructType([*documents.select(*others).schema.fields, StructField(score_column, DoubleType())])
    return map_batches(documents.select(*others), score, schema)


def without_toxic(documents: DataFrame, model: ToxicityModel, toxic_from: float, text_column: str = "text") -> DataFrame:
    """The documents that score below ``toxic_from``, in all their columns. An untrained model rejects none."""
    if not model.trained:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        scorer = DocumentScorer(shared.value)
        for batch in batches:
            scores = scorer.scores([t or "" for t in batch.column(text_column).to_pylist()])
            kept = batch.filter(pa.array([s < toxic_from for s in scores], pa.bool_()))
            yield {name: kept.column(name) for name in kept.schema.names}

    return map_batches(documents, keep, documents.schema)


def held_out(doc_id: Column) -> Column:
    """Every fourth document by a checksum of its id: labels of these are never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
