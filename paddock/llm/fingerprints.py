"""Document fingerprints from content-defined chunks: an edit changes the chunks around it and no others.

Chunk borders depend on the last 32 bytes only (a gear hash), so text that moves keeps its chunks. A strict condition
holds until a chunk has its normal size and a loose one after it, which keeps sizes close together. A fingerprint is the set of
distinct chunk digests with the chunks' lengths; likeness is the length of the shared chunks over that of the smaller set.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import identified_texts, map_batches
from paddock.llm.rolling import mixed, prefix_hashes, span_hashes

LEAST, NORMAL, MOST = 16, 48, 192
STRICT, LOOSE = np.uint64(0x7F << 24), np.uint64(0x0F << 24)
GEAR = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
LENGTH_BITS = np.uint64(16)


def chunk_ends(data: np.ndarray) -> list[int]:
    gear = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        gear[step:] = gear[step:] + (gear[:-step] << np.uint64(step))
    loose = np.flatnonzero((gear & LOOSE) == 0)
    ends, start = [], 0
    for at, strict in zip((loose + 1).tolist(), ((gear[loose] & STRICT) == 0).tolist()):
        while at - start > MOST:
            start += MOST
            ends.append(start)
        if at - start >= NORMAL or strict and at - start >= LEAST:
            ends.append(at)
            start = at
    ends.extend(range(start + MOST, len(data), MOST))
    if len(data) and (not ends or ends[-1] < len(data)):
        ends.append(len(data))
    return ends


def fingerprint(text: str) -> np.ndarray:
    """Sorted distinct chunks: 48 bits of digest over 16 bits of length."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.array(chunk_ends(data), np.int64)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    digests = mixed(span_hashes(prefix_hashes(data), starts, ends))
    return np.unique(digests >> LENGTH_BITS << LENGTH_BITS | (ends - starts).astype(np.uint64))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1; two empty texts are alike, an empty and another text are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    length = lambda chunks: int((chunks & np.uint64(0xFFFF)).sum())
    return length(np.intersect1d(a, b, assume_unique=True)) / min(length(a), length(b))


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint``: the chunks of every whole text in hexadecimal, equal for equal texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch.column("doc_id"), "fingerprint": [fingerprint(t).tobytes().hex() for t in batch.column("text").to_pylist()]}

    return map_batches(identified_texts(documents), each, "doc_id bigint, fingerprint string")


def with_followers(documents: DataFrame) -> DataFrame:
    """``part, doc_id, text, is_follower``, in tasks of one or more parts sorted by id: each part holds a range of ids and,
    marked, the first document of the next range (after the last: of the first), so neighbours meet in one task.

    Texts are shuffled once. Only the ranges' borders, one for each shuffle partition, come to the driver.
    """
    spark = documents.sparkSession
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    texts = identified_texts(documents).withColumn("key", key)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted({int(x) for x in texts.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)}) if parts > 1 else []
    part = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b < F.col("key"))) if borders else F.lit(0)
    texts = texts.withColumn("part", part)
    firsts = sorted((r.part, r.key) for r in texts.groupBy("part").agg(F.min("key").alias("key")).collect())
    next_of = [(p, firsts[(i + 1) % len(firsts)][1]) for i, (p, _) in enumerate(firsts)]
    wanted = spark.createDataFrame(next_of, "next_part int, key bigint")
    followers = texts.join(F.broadcast(wanted), "key").groupBy("next_part").agg(F.min(F.struct("doc_id", "text")).alias("d"))
    rows = texts.select("part", "doc_id", "text", F.lit(False).alias("is_follower")).unionByName(
        followers.select(F.col("next_part").alias("part"), "d.doc_id", "d.text", F.lit(True).alias("is_follower"))
    )
    return rows.repartition(parts, "part").sortWithinPartitions("part", "is_follower", "doc_id", "text")


def edit_resistance(documents: DataFrame, share: int = 4) -> DataFrame:
    """How well fingerprints recognise an edited text, and tell it from the next document's.

    The edit replaces the last ``1/share`` of a text's characters by the first as many of the next document in id order.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        last = None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text", "is_follower"))):
                part, _, following, _ = row
                own = fingerprint(following)
                if last and last[0][0] == part:
                    (_, doc_id, text, _), chunks = last
                    changed = len(text) // share
                    edited = text[: len(text) - changed] + following[:changed]
                    new = fingerprint(edited)
                    out.append((doc_id, len(text), sha256(edited.encode()).hexdigest(), chunks.tobytes().hex(), new.tobytes().hex(), likeness(chunks, new), likeness(chunks, own)))
                last = row, own
            yield dict(zip(names, zip(*out) if out else [[]] * len(names)))

    names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kinds = ("bigint", "bigint", "string", "string", "string", "double", "double")
    return map_batches(with_followers(documents), compare, ", ".join(map(" ".join, zip(names, kinds))))
