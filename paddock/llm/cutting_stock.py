"""Pack documents into training sequences without padding, by cutting as few of them as possible.

This is a cutting-stock problem: sequences are the stock, and a pattern is a set of document lengths that fills one exactly. A linear
program over the histogram of lengths finds how often to use each pattern. Its patterns are not listed in advance: the program's
prices say what a document of each length is worth, and a knapsack over token positions finds the patterns that these prices favour.
Documents find their places by their rank among those of equal length. What no pattern takes is laid end to end and cut where
a sequence is full; the last of it fills sequences of 1024, 512, ... tokens, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import identified_texts, map_batches, tokenizer_file
from paddock.llm.tokens import folded_reader
from paddock.session import save_rows

#: How often new patterns are priced, and steps towards the program's solution in between. Fewer only leave more documents to be cut.
PRICINGS, STEPS = 80, 30
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACED = f"{PIECES}, sequence_id bigint, offset bigint"


class Plan(NamedTuple):
    """Where the pieces of every length go. All pieces are numbered in one row, shorter ones first; a slot takes the numbers below its ``ends``."""

    before: np.ndarray  # pieces shorter than each length
    ends: np.ndarray
    each: np.ndarray  # pieces of this length side by side in one sequence; 0: the slot is laid end to end
    first: np.ndarray  # its first sequence, or its first token position in the row of what is cut
    offset: np.ndarray
    borders: np.ndarray  # where the row is cut near its end
    sequences: int  # sequences filled by patterns


def cheapest_patterns(prices: np.ndarray, lengths: np.ndarray, capacity: int, most: float) -> list[tuple[int, ...]]:
    """For each length the cheapest pattern that has it, if that costs less than ``most``: a knapsack over token positions.

    A pattern lists places in ``lengths``.
    """
    cost, choice = np.full(capacity + 1, np.inf), np.zeros(capacity + 1, int)
    cost[0] = 0
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        if n := fitting[c]:
            total = cost[c - lengths[:n]] + prices[:n]
            choice[c] = k = int(total.argmin())
            cost[c] = total[k]
    found = {}
    for k in np.flatnonzero(prices + cost[capacity - lengths] < most).tolist():
        pattern, room = [k], capacity - lengths[k]
        while room:
            pattern.append(int(choice[room]))
            room -= lengths[choice[room]]
        found[tuple(sorted(pattern))] = None
    return list(found)


def fit_patterns(lengths: np.ndarray, stock: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], float]]:
    """Patterns with repeats that together fill nearly the most sequences that ``stock`` allows.

    The linear program (most repeats, no length used more often than it is there) is solved by small steps of repeats and
    prices in turn. Lengths that run short grow dear, so the next patterns avoid them; unused patterns are dropped.
    """
    m, noise = len(lengths), np.random.default_rng(0)  # equal prices would make the patterns of one pricing alike
    prices, patterns, repeats = lengths / capacity, [], np.zeros(0)
    pace = max(1.0, stock.mean())
    for _ in range(PRICINGS):
        known = set(patterns)
        new = [p for p in cheapest_patterns(prices + 1e-3 * noise.random(m), lengths, capacity, 1.05) if p not in known]
        if not new:
            break
        patterns, repeats = patterns + new, np.concatenate([repeats, np.zeros(len(new))])
        n = len(patterns)
        part, owner = np.concatenate(patterns), np.repeat(np.arange(n), [len(p) for p in patterns])
        rate, price_rate = pace / np.bincount(owner, minlength=n), 1 / pace / np.maximum(1, np.bincount(part, minlength=m))
        for _ in range(STEPS):
            next_repeats = np.maximum(0, repeats + rate * (1 - np.bincount(owner, prices[part], n)))
            ahead, repeats = 2 * next_repeats - repeats, next_repeats
            prices = np.maximum(0, prices + price_rate * (np.bincount(part, ahead[owner], m) - stock))
        used = np.flatnonzero(repeats > 1e-3)
        patterns, repeats = [patterns[k] for k in used], repeats[used]
    return list(zip(patterns, repeats.tolist()))


def plan_sequences(histogram: np.ndarray, capacity: int) -> Plan:
    """A place for every piece counted in ``histogram`` (by length, 0 to ``capacity``)."""
    left = histogram.astype(np.int64).copy()
    slots = [(capacity, int(left[capacity]), 1, 0, 0)] if left[capacity] else []
    sequences, left[capacity] = int(left[capacity]), 0
    lengths = np.flatnonzero(left)
    patterns = sorted(fit_patterns(lengths, left[lengths], capacity), key=lambda p: -p[1]) if len(lengths) else []
    for rounded in (True, False):  # the fitted repeats first, then as many more as the stock allows
        for pattern, repeats in patterns:
            places, pieces = np.unique(pattern, return_counts=True)
            stock = int((left[lengths[places]] // pieces).min())
            repeats = min(round(repeats), stock) if rounded else stock
            if not repeats:
                continue
            offset = 0
            for length, each in zip(lengths[places].tolist(), pieces.tolist()):
                slots.append((length, repeats * each, each, sequences, offset))
                offset += length * each
                left[length] -= repeats * each
            sequences += repeats
    position = 0
    for length in np.flatnonzero(left)[::-1].tolist():
        slots.append((length, int(left[length]), 0, position, 0))
        position += length * int(left[length])
    table = np.array(slots or np.zeros((0, 5)), np.int64)
    table = table[np.argsort(table[:, 0], kind="stable")]
    rest = position % capacity
    parts = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    borders = position - rest + np.cumsum([0, *parts])
    return Plan(np.concatenate([[0], np.cumsum(histogram)]), np.cumsum(table[:, 1]), *table[:, 2:].T, borders, sequences)


def cut_points(plan: Plan, capacity: int, start: int, end: int) -> list[int]:
    """Positions between ``start`` and ``end`` where one sequence of the row that is cut ends and the next begins."""
    full = range((start // capacity + 1) * capacity, min(end, int(plan.borders[0]) + 1), capacity)
    return sorted({*full, *plan.borders[(plan.borders > start) & (plan.borders < end)].tolist()})


def row_place(plan: Plan, capacity: int, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of token positions in the row that is cut."""
    full = plan.borders[0]
    late = np.searchsorted(plan.borders, position, side="right") - 1
    sequence = np.where(position < full, position // capacity, full // capacity + late)
    return plan.sequences + sequence, np.where(position < full, position % capacity, position - plan.borders[np.maximum(late, 0)])


def measured_documents(documents: DataFrame, vocabulary_file: str, capacity: int, end_id: int, folder: str | None) -> DataFrame:
    """One row per full sequence of a long document and per remainder or short document; only the latter keep their ids.

    ``place`` numbers the rows of one length within a task, ``task, row`` names each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_file(documents.sparkSession, vocabulary_file, folder))
    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "row", "place", "ids")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        reader, task, places, n = folded_reader(shared.value), TaskContext.get().partitionId(), [0] * (capacity + 1), 0
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = b"".join([*reader.values(text), end])
                for at in range(0, len(ids), size):
                    own = ids[at : at + size]
                    length = len(own) // 4
                    rows.append((doc_id, at // 4, length, zlib.crc32(own), len(ids) // 4, task, n, places[length], own if length < capacity else None))
                    places[length] += 1
                    n += 1
                if len(rows) >= 2000:  # ids of a few MB at most
                    yield dict(zip(names, zip(*rows)))
                    rows = []
            if rows:
                yield dict(zip(names, zip(*rows)))

    return map_batches(identified_texts(documents), measure, f"{PIECES}, task int, row bigint, place bigint, ids binary")


def pack_without_padding(documents: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Every document's pieces, ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, in sequences of ``capacity`` tokens.

    ``capacity`` is a power of two. Each document's ids end with ``end_id``; NULL texts are empty, and a row is a document even if its id
    is NULL or repeated. Documents longer than a sequence first fill whole ones. Only the numbers of documents by length reach Spark's driver.
    """
    measured = save_rows(measured_documents(documents, vocabulary_file, capacity, end_id, folder))
    counts = measured.groupBy("task", "length").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row.length] = row.n
    plan = plan_sequences(histogram, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            length = columns["length"].to_numpy()
            number = plan.before[length] + columns["place"].to_numpy() + columns["earlier"].to_numpy()
            slot = np.searchsorted(plan.ends, number, side="right")
            within = number - np.where(slot > 0, plan.ends[slot - 1], 0)
            each, first = plan.each[slot], plan.first[slot]
            position = np.where(each > 0, 0, first + within * length)
            sequence, offset = row_place(plan, capacity, position)
            last, _ = row_place(plan, capacity, position + length - 1)
            side = np.maximum(each, 1)
            yield columns | {
                "sequence_id": np.where(each > 0, first + within // side, sequence),
                "offset": np.where(each > 0, plan.offset[slot] + within % side * length, offset),
                "position": pa.array(position, mask=(each > 0) | (sequence == last)),
            }

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for piece in batch.to_pylist():
                start, end = piece["position"], piece["position"] + piece["length"]
                points = [start, *cut_points(plan, capacity, start, end), end]
                for a, b in zip(points, points[1:]):
                    own = piece["ids"][4 * (a - start) : 4 * (b - start)]
                    sequence, offset = row_place(plan, capacity, np.array([a]))
                    rows.append((piece["doc_id"], piece["start"] + a - start, b - a, zlib.crc32(own), piece["doc_tokens"], sequence[0], offset[0]))
            if rows:
                yield dict(zip([c.split()[0] for c in PLACED.split(", ")], zip(*rows)))

    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    ranked = measured.drop("ids").join(counts.select("task", "length", earlier.alias("earlier")), ["task", "length"])
    placed = save_rows(map_batches(ranked, place, f"{PLACED}, task int, row bigint, position bigint"))
    names = [c.split()[0] for c in PLACED.split(", ")]
    whole = placed.filter("position IS NULL").select(*names)
    # stored on their own, so that Spark knows their size before it plans the join: there are few unless lengths hardly ever fit
    severed = save_rows(placed.filter("position IS NOT NULL").select(*names[:5], "task", "row", "position"))
    severed = severed.join(measured.select("task", "row", "ids"), ["task", "row"])
    return whole.unionByName(map_batches(severed, cut, PLACED))
