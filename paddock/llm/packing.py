"""Pack documents into training sequences of a fixed length, cutting only documents longer than a sequence.

The corpus enters the plan as its histogram of piece lengths, so planning costs the same for any number of documents. Patterns
of two or three lengths that fill a sequence exactly are fitted to the histogram by non-negative least squares; their
rounded repeat counts are used up first, and what is left is packed best-fit, longest pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.batches import identified_texts, map_batches, tokenizer_file
from paddock.llm.tokens import library_reader
from paddock.session import save_rows

FIT_ROUNDS = 300


class Slots(NamedTuple):
    """``each`` pieces of one length stand one after the other from ``offset`` on in each of ``repeats`` sequences."""

    length: int
    each: int
    repeats: int
    first_sequence: int
    offset: int


def exact_patterns(lengths: np.ndarray, capacity: int, step: int = 64) -> np.ndarray:
    """Pairs of lengths that fill a sequence, and triples whose smallest part stands near a multiple of ``step``."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    a = lengths[(lengths * 2 <= capacity) & there[capacity - lengths]]
    patterns = [np.stack([a, capacity - a, np.zeros_like(a)], 1)]
    for k in range(0, capacity // 3, step):
        if len(near := lengths[np.searchsorted(lengths, k) :][:1]) and near[0] * 3 <= capacity:
            rest = capacity - near[0]
            b = lengths[(lengths >= near[0]) & (lengths * 2 <= rest)]
            b = b[there[rest - b]]
            patterns.append(np.stack([np.full_like(b, near[0]), b, rest - b], 1))
    return np.unique(np.concatenate(patterns), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose pieces come closest to the histogram (accelerated projected gradient)."""
    uses = np.bincount(patterns.ravel(), minlength=len(histogram))
    uses[0] = 0
    wanted, rate = histogram.astype(float), 1 / max(1, 3 * uses.max())
    x = y = np.zeros(len(patterns))
    for k in range(1, FIT_ROUNDS + 1):
        made = sum(np.bincount(part, y, len(histogram)) for part in patterns.T)
        off = made - wanted
        off[0] = 0
        new = np.maximum(0, y - rate * off[patterns].sum(1))
        x, y = new, new + (k - 1) / (k + 2) * (new - x)
    return x


def plan_sequences(histogram: np.ndarray, capacity: int) -> tuple[list[Slots], int]:
    """Slots for every piece counted in ``histogram`` (by length, 0 to ``capacity``), and the number of sequences."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    slots, sequences = [], 0
    if left[capacity]:
        slots.append(Slots(capacity, 1, int(left[capacity]), 0, 0))
        sequences, left[capacity] = int(left[capacity]), 0
    lengths = np.flatnonzero(left)
    patterns = exact_patterns(lengths, capacity) if len(lengths) else np.zeros((0, 3), int)
    for pattern, repeats in zip(patterns, fit_repeats(patterns, left).round().astype(int) if len(patterns) else []):
        parts, need = np.unique(pattern[pattern > 0], return_counts=True)
        repeats = min(int(repeats), int((left[parts] // need).min()))
        if repeats > 0:
            offset = 0
            for length, each in zip(parts.tolist(), need.tolist()):
                slots.append(Slots(length, each, repeats, sequences, offset))
                offset += length * each
                left[length] -= repeats * each
            sequences += repeats
    # sequences with equal room are kept as runs (first, number), so a step packs many pieces at once
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}

    def add_run(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, number))

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            if (at := bisect_left(rooms, length)) < len(rooms):
                room = rooms[at]
                first, number = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, number = capacity, sequences, -(-count // (capacity // length))
                sequences += number
            each = min(room // length, count)
            used = min(number, count // each)
            slots.append(Slots(length, each, used, first, capacity - room))
            count -= used * each
            add_run(room - each * length, first, used)
            add_run(room, first + used, number - used)
    return slots, sequences


def tokenized_pieces(documents: DataFrame, vocabulary_file: str, capacity: int, end_id: int, folder: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, shard, place``; ``place`` numbers the pieces of equal
    length within a shard."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_file(documents.sparkSession, vocabulary_file, folder))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        reader, shard, places = library_reader(shared.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = b"".join([*reader.values(text), end])
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), shard, places[len(own) // 4]))
                    places[len(own) // 4] += 1
            yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "shard", "place"), zip(*rows) if rows else [[]] * 7))

    return map_batches(identified_texts(documents), pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, shard int, place bigint")


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``pieces`` must read the same each time (a stored table).

    The plan is a few thousand slots, bounded by the number of lengths; pieces find their slots by their number among all
    pieces of their length, which needs no shuffle of the pieces.
    """
    counts = pieces.groupBy("shard", "length").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row.length] = row.n
    slots = np.array(plan_sequences(histogram, capacity)[0] or np.zeros((0, 5)), np.int64)
    slots = slots[np.argsort(slots[:, 0], kind="stable")]
    # pieces of all lengths in one numbering: those of shorter lengths come first
    ends = np.cumsum(slots[:, 1] * slots[:, 2])
    before = np.concatenate([[0], np.cumsum(histogram)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            length = columns["length"].to_numpy()
            number = before[length] + columns["place"].to_numpy() + columns["earlier"].to_numpy()
            slot = np.searchsorted(ends, number, side="right")
            _, each, repeats, first, offset = slots[slot].T
            within = number - (ends[slot] - each * repeats)
            yield columns | {"sequence_id": first + within // each, "offset": offset + within % each * length}

    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")
    ranked = pieces.join(counts.select("shard", "length", earlier.alias("earlier")), ["shard", "length"])
    return map_batches(ranked, place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def packed_documents(documents: DataFrame, vocabulary_file: str, capacity: int = 4096, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens."""
    return pack_sequences(save_rows(tokenized_pieces(documents, vocabulary_file, capacity, end_id, folder)), capacity)
