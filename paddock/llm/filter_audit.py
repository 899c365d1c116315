"""What every order of a chain of text filters would remove, without running the chain once per order.

A document's fate under all orders depends only on which filters it fails: its mask. Each mask has one big integer with a field
for every outcome of every step of every order. A field is wide enough for any number of documents, so a part's documents
are added up with one multiplication per mask and one sum, and the fields are read off at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import map_batches
from paddock.session import save_rows

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(1, len(FILTERS) + 1)]
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
#: Bits of a field: row numbers fit into 63 bits, so no sum reaches the next field.
FIELD = 64
AUDIT = "part string, filter_order string, step int, " + ", ".join(
    f"{c} bigint" for c in (*OUTCOMES, "good_lost", "toxic_lost", "shapley")
)


def failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D: too short, too repetitive, too many capitals, unusual characters."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        capitals * 100 > F.length(text) * 2,
        text.rlike(r"[#$%&*|]"),
    ]


def packed_outcomes() -> list[int]:
    """For each mask (bit k: fails filter k) the integer whose fields hold its outcomes, in the order of STEPS and OUTCOMES."""
    packed = []
    for mask in range(1 << len(FILTERS)):
        fields = bytearray(len(STEPS) * len(OUTCOMES) * FIELD // 8)
        for at, (order, step) in enumerate(STEPS):
            fails = [mask >> FILTERS.index(f) & 1 for f in order[:step]]
            before, here = any(fails[:-1]), fails[-1]
            outcome = (not before and not here, here and not before, here and before, mask == 1 << FILTERS.index(order[step - 1]))
            for k, true in enumerate(outcome):
                fields[(at * len(OUTCOMES) + k) * FIELD // 8] = bool(true)
        packed.append(int.from_bytes(fields, "little"))
    return packed


def unpack(total: int) -> list[tuple[int, ...]]:
    """The outcomes of every step in a sum of packed integers."""
    data = memoryview(total.to_bytes(len(STEPS) * len(OUTCOMES) * FIELD // 8, "little")).cast("Q").tolist()
    return [tuple(data[i : i + len(OUTCOMES)]) for i in range(0, len(data), len(OUTCOMES))]


def audit_rows(part: str, masks: list[tuple[int, int, int, int]]) -> list[tuple]:
    """All steps of one part from ``(mask, documents, good ones, toxic ones)``."""
    packed = packed_outcomes_once()
    every, good, toxic = (unpack(sum(row[k] * packed[row[0]] for row in masks)) for k in (1, 2, 3))
    shares = dict.fromkeys(FILTERS, 0)
    for (order, step), outcome in zip(STEPS, every):
        shares[order[step - 1]] += outcome[1]
    return [
        (part, order, step, *a, g[1], t[1], shares[order[step - 1]]) for (order, step), a, g, t in zip(STEPS, every, good, toxic)
    ]


_packed: list[int] = []


def packed_outcomes_once() -> list[int]:
    if not _packed:
        _packed.extend(packed_outcomes())
    return _packed


def audit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    names = [c.split()[0] for c in AUDIT.split(", ")]
    for batch in batches:
        for part, masks in zip(batch.column("part").to_pylist(), batch.column("masks").to_pylist()):
            rows = audit_rows(part, [(m["mask"], m["n"], m["good"], m["toxic"]) for m in masks])
            yield dict(zip(names, zip(*rows)))


def mask_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by source and failed filters.

    Filter E fails for every copy of a text but its first. So all documents are counted as failing it, and the first ones,
    found by one grouping of text digests, move from there to the masks without E: no row is joined to its copies.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    mask = sum((F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(failures(text))), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("int").alias("toxic"),
    )
    narrow = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    )
    rows = save_rows(narrow.join(marks, F.col("doc_id") == F.col("_id"), "left").drop("_id").fillna(0, ["good", "toxic"]))
    copy = 1 << FILTERS.index("E")
    count = lambda df: df.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    first = count(rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*"))
    moved = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.lit(1).alias("sign")), F.struct(F.lit(copy).alias("bit"), F.lit(-1).alias("sign"))))
    firsts = first.withColumn("moved", moved).select(
        "part", (F.col("mask") + F.col("moved.bit")).alias("mask"), *[(F.col(c) * F.col("moved.sign")).alias(c) for c in ("n", "good", "toxic")]
    )
    every = count(rows).withColumn("mask", F.col("mask") + copy)
    return every.unionByName(firsts).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).filter("n > 0")


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters A to E and step: what the step keeps and removes there, and how that depends on the order.

    ``documents`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality, toxic``. NULL texts are empty and a NULL source is the
    part ''. Of equal texts, the one with the smallest id is no copy (NULL ids come first); of rows that share even the id, one is none. A document
    without labels is neither good nor toxic. An empty table has no parts.
    """
    masks = mask_counts(documents, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return map_batches(masks, audit_parts, AUDIT)  # at most 32 masks a part
