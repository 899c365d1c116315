"""Near-duplicate documents: many universal hash minima, banding, verification, and linked groups.

A document is the set of its word shingles. Documents with equal sets form one class, and classes are compared. Minima of 160 universal hash
functions in 32 bands of 5 bring classes with a similarity of 0.8 together in at least one band but for 3 in a million. Within a band's
bucket, every class is first compared with one centre, not with all others; groups of linked classes then leave few
classes that are not connected yet, and only those are compared with the rest of their bucket. So a group of many copies
costs as many comparisons as it has members, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.batches import map_batches, numbered_rows, numbered_texts
from paddock.llm.rolling import mixed
from paddock.operators.repair import connected_components
from paddock.session import save_rows

BANDS, BAND_ROWS = 32, 5
_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)
BAND_FACTORS = _random.integers(0, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles hashed at a time.
SLICE = 4096
#: Classes on each side of a tile of comparisons.
TILE = 256
#: Signatures agreeing in a smaller share than the wanted similarity less this margin (six deviations) cannot pass.
MARGIN = 0.2


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words, lower-cased in a to z; of all words if there are fewer."""
    tokens = text.encode().lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(out)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over the set."""
    parts = [((shingles[i : i + SLICE, None] * FACTORS + SHIFTS) >> np.uint64(32)).min(0) for i in range(0, len(shingles), SLICE)]
    return np.minimum.reduce(parts)


def signed_documents(texts: DataFrame, words: int) -> DataFrame:
    """``row, n_shingles, class, bands, signature``; ``class`` is NULL for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            columns: dict[str, list] = {"n_shingles": [], "class": [], "bands": [], "signature": []}
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, words)
                columns["n_shingles"].append(len(shingles))
                if len(shingles):
                    least = minima(shingles)
                    bands = mixed((least.reshape(BANDS, BAND_ROWS) * BAND_FACTORS).sum(1) + np.arange(BANDS, dtype=np.uint64))
                    found = blake2b(shingles.tobytes(), digest_size=16).digest(), bands.view(np.int64), least.astype(np.uint8).tobytes()
                else:
                    found = None, None, None
                for name, value in zip(("class", "bands", "signature"), found):
                    columns[name].append(value)
            yield columns | {"row": batch.column("row")}

    return map_batches(texts, sign, "row bigint, n_shingles bigint, class binary, bands array<bigint>, signature binary")


def class_sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``class, shingles``: full shingle sets of the ``wanted`` classes, each from one of its documents (``row, class``)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"class": batch.column("class"), "shingles": [shingle_set(t, words).tobytes() for t in batch.column("text").to_pylist()]}

    return map_batches(texts.join(wanted, "row").select("class", "text"), sets, "class binary, shingles binary")


def with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    side = lambda end: values.select(F.col("class").alias(end), F.col(column).alias(f"of_{end}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose signatures allow the similarity and whose full sets have it."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ends = zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist())
            likely = [np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) >= percent / 100 - MARGIN for a, b in ends]
            yield {end: batch.column(end).filter(pa.array(likely, pa.bool_())) for end in ("a", "b")}

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(a) + len(b) - len(np.union1d(a, b))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield {end: batch.column(end).filter(pa.array(linked, pa.bool_())) for end in ("a", "b")}

    likely = map_batches(with_both(pairs, signatures, "signature"), alike, "a binary, b binary")
    return save_rows(map_batches(with_both(likely, sets, "shingles"), exact, "a binary, b binary"))


def centre_pairs(members: DataFrame, seed: int) -> DataFrame:
    """Each bucket's classes with one of them, the centre, where they are not in one group yet."""
    mark = F.struct(F.xxhash64("class", F.lit(seed)).alias("h"), "class", "group")
    centres = members.groupBy("band").agg(F.min(mark).alias("centre"))
    pairs = members.join(centres, "band").filter(F.col("group") != F.col("centre.group"))
    return ordered(pairs.select(F.col("class").alias("x"), F.col("centre.class").alias("y")))


def remaining_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the classes outside their bucket's largest group with the buckets' classes in other groups.

    Buckets with the same largest group are compared together, in tiles of two blocks of classes: a set travels once per
    block on the other side, not once per pair, and a tile returns one link at most between a class and a group.
    """
    sizes = members.groupBy("band", "group").count()
    largest = sizes.groupBy("band").agg(F.max(F.struct("count", "group")).alias("m"), F.count(F.lit(1)).alias("groups"))
    split = largest.filter("groups > 1").select("band", F.col("m.group").alias("main"))
    inside = save_rows(members.join(split, "band").select("main", "class", "group").distinct())
    blocks = lambda n: F.ceil(n / TILE).cast("int")
    outside = F.count_if(F.col("group") != F.col("main"))
    counts = inside.groupBy("main").agg(blocks(outside).alias("rows"), blocks(F.count(F.lit(1))).alias("columns"))
    full = inside.join(counts, "main").join(sets, "class")

    def side(own: str, other: str, rows: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("class"), F.col(own)).cast("int").alias(own)
        across = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.select(*(F.col(c).alias(c) for c in ("main", "class", "group", "shingles")), block, across)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[bytes, bytes]] = []
        if len(left) and len(right):
            shared = overlaps(*([np.frombuffer(s, np.uint64) for s in t["shingles"].to_pylist()] for t in (left, right)))
            n_left, n_right = (np.array([len(s) // 8 for s in t["shingles"].to_pylist()]) for t in (left, right))
            names = {g: i for i, g in enumerate({*left["group"].to_pylist(), *right["group"].to_pylist()})}
            own, others = (np.array([names[g] for g in t["group"].to_pylist()]) for t in (left, right))
            linked = 100 * shared >= percent * (n_left[:, None] + n_right - shared)
            a, b = left["class"].to_pylist(), right["class"].to_pylist()
            for i, row in enumerate(linked & (own[:, None] != others)):
                places = np.flatnonzero(row)
                found += [(a[i], b[places[j]]) for j in np.unique(others[places], return_index=True)[1]]
        return pa.table({"a": [x for x, _ in found], "b": [y for _, y in found]}, schema=pa.schema([("a", pa.binary()), ("b", pa.binary())]))

    left = side("rows", "columns", full.filter(F.col("group") != F.col("main"))).groupBy("main", "rows", "columns")
    right = side("columns", "rows", full).groupBy("main", "rows", "columns")
    return save_rows(left.cogroup(right).applyInArrow(compare, "a binary, b binary"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each set on the left with each on the right, through their incidence matrices."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)))
    for i in range(0, len(shared), SLICE):
        part = shared[i : i + SLICE]
        matrices = []
        for sets in (left, right):
            matrix = np.zeros((len(sets), len(part)), np.float32)
            for row, values in zip(matrix, sets):
                row[np.searchsorted(part, values[np.isin(values, part, assume_unique=True)])] = 1
            matrices.append(matrix)
        out += matrices[0] @ matrices[1].T
    return out


def ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicate_groups(numbered: DataFrame, words: int = 5, percent: int = 80, text_column: str = "text") -> DataFrame:
    """``row, n_shingles, group`` for each document of ``numbered_rows``.

    Documents are linked if their shingle sets share at least ``percent`` per cent of their union; linked documents, and
    those linked through others, have the same ``group``. NULL, empty and blank texts have no group (NULL).
    """
    texts = numbered_texts(numbered, text_column)
    signed = save_rows(signed_documents(texts, words))
    firsts = signed.filter("class IS NOT NULL").groupBy("class").agg(F.min("row").alias("row"))
    classes = save_rows(signed.join(firsts.select("row"), "row", "left_semi").drop("n_shingles"))
    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().filter("count > 1").select("band")
    members = save_rows(banded.join(shared, "band"))
    wanted = classes.select("row", "class").join(members.select("class").distinct(), "class", "left_semi")
    sets = save_rows(class_sets(texts, wanted, words))
    signatures = classes.select("class", "signature")

    groups = None
    for step in range(3):
        if groups is None:
            grouped = members.withColumn("group", F.col("class"))
        else:
            grouped = members.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
        found = confirmed(centre_pairs(grouped, step), signatures, sets, percent) if step < 2 else remaining_links(grouped, sets, percent)
        if groups is not None:
            if found.isEmpty():
                continue
            found = found.unionByName(groups.select(F.col("class").alias("a"), F.col("group").alias("b")))
        groups = connected_components(found).select(F.col("node").alias("class"), F.col("component").alias("group"))
    return signed.select("row", "n_shingles", "class").join(groups, "class", "left").select("row", "n_shingles", F.coalesce("group", "class").alias("group"))


def near_duplicate_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the smallest id of each group, and whether a document has it."""
    numbered = numbered_rows(documents.select("doc_id", "text"))
    rows = near_duplicate_groups(numbered, words, percent).join(numbered.select("row", "document.doc_id"), "row")
    least = rows.groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return rows.join(least, "group", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The first row of each group, in all columns; texts without words all stay."""
    numbered = numbered_rows(documents)
    groups = near_duplicate_groups(numbered, words, percent)
    first = groups.filter("group IS NOT NULL").groupBy("group").agg(F.min("row").alias("first"))
    repeated = groups.join(first, "group").filter(F.col("row") != F.col("first")).select("row")
    return numbered.join(repeated, "row", "left_anti").select("document.*")
