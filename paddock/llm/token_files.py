"""Token ids of a corpus as shards of one long id array, with document boundaries in Elias-Fano form.

A shard table has one row per block of about a million ids: ``shard, block, n_ids, doc_ids, ids, ends``. ``ids`` holds the
block's ids as little-endian unsigned integers of ``width`` bytes (two while the vocabulary fits), ``ends`` the position
after each document's last id. Blocks in the order (shard, block) are the corpus in ascending document id. Rows travel in
Parquet files, so writing is atomic on any storage that Spark reaches, and a repeated task leaves no half-written shard.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.batches import identified_texts, map_batches, tokenizer_file
from paddock.llm.tokens import library_reader

BLOCK_IDS = 1 << 20
#: Every so many values, the position of a value's bit is stored, so that ``select`` scans a short stretch only.
SAMPLED = 256
HEADER = struct.Struct("<QBQ")


class EliasFano:
    """A non-decreasing sequence: low bits packed side by side, high bits as gaps in a bit vector.

    ``select(i)`` gives the i-th value from a sampled position and a short scan; it takes about two bits a value more
    than the low bits, and no table of 64-bit offsets.
    """

    def __init__(self, content: bytes):
        self.n, self.low_bits, n_high = HEADER.unpack_from(content)
        n_low, at = math.ceil(self.n * self.low_bits / 8), HEADER.size
        self.low = np.frombuffer(content, np.uint8, n_low, at)
        self.high = np.frombuffer(content, np.uint8, n_high, at + n_low)
        self.samples = np.frombuffer(content, "<u4", offset=at + n_low + n_high)

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        set_at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(set_at[-1]) + 1 if n else 0, np.uint8)
        high[set_at] = 1
        high = np.packbits(high, bitorder="little")
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        return HEADER.pack(n, low_bits, len(high)) + low.tobytes() + high.tobytes() + set_at[::SAMPLED].astype("<u4").tobytes()

    def _low(self, i: int) -> int:
        start, stop = i * self.low_bits, (i + 1) * self.low_bits
        word = int.from_bytes(self.low[start // 8 : stop // 8 + 1].tobytes(), "little")
        return word >> start % 8 & (1 << self.low_bits) - 1

    def select(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLED]), i % SAMPLED
        byte, seen = at // 8, -bin(int(self.high[at // 8]) & (1 << at % 8) - 1).count("1")
        while seen + (ones := int(self.high[byte]).bit_count()) <= left:
            seen, byte = seen + ones, byte + 1
        bit = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[left - seen]
        return (byte * 8 + int(bit) - i) << self.low_bits | self._low(i)

    def values(self) -> np.ndarray:
        """All values at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (high << self.low_bits) | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1, dtype=np.int64)


def write_token_shards(documents: DataFrame, path: str, vocabulary_file: str, end_id: int | None = 0, folder: str | None = None) -> None:
    """Encode every whole text and write the shards to ``path``; ``end_id`` follows each document's ids.

    Documents are ordered by id, equal ids by a hash of their texts; NULL ids come first.
    """
    content = tokenizer_file(documents.sparkSession, vocabulary_file, folder)
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        reader = library_reader(shared.value)
        width = 2 if reader.largest_id < 1 << 16 and (end_id or 0) < 1 << 16 else 4
        end = np.array([] if end_id is None else [end_id], "<u4").tobytes()
        shard, block, total, doc_ids, parts, ends = TaskContext.get().partitionId(), 0, 0, [], [], []

        def row() -> dict:
            ids = np.frombuffer(b"".join(parts), "<u4").astype(f"<u{width}").tobytes()
            return {"shard": [shard], "block": [block], "n_ids": [total], "width": [width], "doc_ids": [doc_ids], "ids": [ids], "ends": [EliasFano.pack(np.array(ends))]}

        for batch in batches:
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = b"".join([*reader.values(text), end])
                total += len(ids) // 4
                parts.append(ids)
                doc_ids.append(doc_id)
                ends.append(total)
                if total >= BLOCK_IDS:
                    yield row()
                    block, total, doc_ids, parts, ends = block + 1, 0, [], [], []
        if doc_ids:
            yield row()

    ordered = identified_texts(documents).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    schema = "shard int, block int, n_ids bigint, width int, doc_ids array<bigint>, ids binary, ends binary"
    map_batches(ordered, blocks, schema).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``first``, the number of ids before each block in the whole corpus."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("shard", "block", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per writing task
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    firsts = sizes.withColumn("within", within).join(before, "shard").select("shard", "block", (F.col("before") + F.col("within")).alias("first"))
    return blocks.join(firsts, ["shard", "block"])


def document_spans(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the shards in ``path``."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                boundaries, start, columns = EliasFano(row["ends"]), 0, {"start": [], "n_tokens": [], "ids_crc32": []}
                for i in range(boundaries.n):
                    end = boundaries.select(i)
                    for name, value in zip(columns, (row["first"] + start, end - start, zlib.crc32(ids[start:end]))):
                        columns[name].append(value)
                    start = end
                yield {"doc_id": row["doc_ids"], **columns}

    return map_batches(read_token_shards(spark, path), spans, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
