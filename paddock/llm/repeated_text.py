"""Remove text that stands in more than one place: every byte of a repeated string of at least ``length`` bytes.

Sorting all suffixes of a corpus would move many times its size, so suffixes are sorted where repeats can be. Of each window of
``length`` bytes, the stretch half as long with the smallest hash is its anchor. Equal windows have equal anchors, so a repeat
needs an anchor that occurs twice. Neighbouring windows with one anchor form a string; strings that occur twice are repeated as a
whole, and the few that share only their anchor with others have their suffixes sorted, group by group. The sort
is a merge sort that compares suffixes by binary search over prefix hashes, and the bytes of equal neighbours are compared
to rule out hash collisions. Where an anchor is so common that its group is too large to sort in one task, longer anchors
split the group until its parts are small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.batches import map_batches, numbered_rows, numbered_texts
from paddock.llm.rolling import mixed, prefix_hashes, span_hashes
from paddock.session import save_rows, temporary_rows

#: Low bits of a hash that give way to its place in the stretch.
PLACE = np.uint64((1 << 24) - 1)
#: Windows of a text that are hashed at once, so that memory does not grow with the text.
STRETCH = 1 << 18
#: Strings whose suffixes are sorted in one task. Longer anchors split larger groups.
SORTED_TOGETHER = 2000


def window_strings(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: first window, number of windows, hash of the anchor, two hashes of all their bytes."""
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    prefixes = prefix_hashes(data)
    starts = np.arange(len(data) - anchor + 1)
    hashes = mixed(span_hashes(prefixes, starts, starts + anchor))
    least = hashes & ~PLACE | starts.astype(np.uint64)  # the leftmost of equal stretches counts
    span, width = 1, length - anchor + 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [len(least)]]) - 1
    at = (least[first] & PLACE).astype(np.int64)
    return first, last - first + 1, hashes[at], mixed(span_hashes(prefixes, first, last + length)), digests(data, first, last + length)


def digests(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of stretches, independent of the prefix hashes: strings count as equal only if both kinds agree."""
    view = memoryview(data)
    return np.fromiter((xxh64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, len(starts))


class Suffixes:
    """Suffixes of one byte string, compared over their first ``length`` bytes through prefix hashes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.prefixes = data, length, prefix_hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The lengths of common beginnings, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            equal = span_hashes(self.prefixes, a, a + middle) == span_hashes(self.prefixes, b, b + middle)
            low, high = np.where(open_ & equal, middle, low), np.where(open_ & ~equal, middle - 1, high)
        return low

    def order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the suffixes at ``a`` come before, with or after those at ``b``."""
        common = self.common(a, b)
        differ = common < self.length
        at = np.where(differ, common, 0)
        return np.where(differ, np.sign(self.data[a + at].astype(int) - self.data[b + at]), 0)

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Merge sort, all pairs of runs at a time: a suffix moves up by the number of those before it in the other run."""
        run, places = 1, np.arange(len(starts))
        while run < len(starts):
            own = places // run
            pair = own // 2 * 2 * run
            other = np.minimum(np.where(own % 2, own - 1, own + 1) * run, len(starts))
            low, high = other.copy(), np.minimum(other + run, len(starts))
            while (searched := np.flatnonzero(low < high)).size:
                middle = (low[searched] + high[searched]) // 2
                order = self.order(starts[middle], starts[searched])
                before = (order < 0) | ((order == 0) & (own[searched] % 2 == 1))
                low[searched[before]] = middle[before] + 1
                high[searched[~before]] = middle[~before]
            merged = np.empty_like(starts)
            merged[pair + places % run + (low - other)] = starts
            starts, run = merged, run * 2
        return starts

    def equal_neighbours(self, ordered: np.ndarray) -> np.ndarray:
        """Whether each suffix in sorted order equals the next one, byte by byte."""
        same = np.flatnonzero(self.common(ordered[:-1], ordered[1:]) == self.length)
        out = np.zeros(max(0, len(ordered) - 1), bool)
        out[same] = [np.array_equal(self.data[a : a + self.length], self.data[b : b + self.length]) for a, b in zip(ordered[same], ordered[same + 1])]
        return out


def repeated_ends(strings: list[bytes], length: int) -> list[tuple[int, int] | None]:
    """For each of some distinct strings, its first and last window that also stands elsewhere among them.

    Window hashes name the ends, and the sorted suffixes confirm them; after a collision, the next windows are tried.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) - length + 1 for s in strings])
    offsets = np.concatenate([[0], np.cumsum(sizes + length - 1)[:-1]])
    owner = np.repeat(np.arange(len(strings)), sizes)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[owner]
    suffixes = Suffixes(data, length)
    _, group, counts = np.unique(span_hashes(suffixes.prefixes, starts, starts + length), return_inverse=True, return_counts=True)
    found: list[tuple[int, int] | None] = [None] * len(strings)
    likely = np.flatnonzero(counts[group] > 1)
    while likely.size:
        new = np.concatenate([[True], owner[likely][1:] != owner[likely][:-1]])
        ends = np.unique(np.concatenate([likely[new], likely[np.concatenate([new[1:], [True]])]]))
        peers = np.flatnonzero(np.isin(group, group[ends]))
        ordered = suffixes.sort(starts[peers])
        equal = suffixes.equal_neighbours(ordered)
        true = np.isin(starts[ends], ordered[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])])
        if true.all():
            for i in ends:
                at = int(starts[i] - offsets[owner[i]])
                found[owner[i]] = (found[owner[i]] or (at, at))[0], at
            break
        likely = np.setdiff1d(likely, ends[~true])
    return found


def anchored_strings(pieces: DataFrame, length: int, anchor: int) -> DataFrame:
    """``row, piece, start, windows, anchor, string, digest``: the strings of ``pieces``, which are bytes (``data``) from place ``piece`` of a text on."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            columns: dict[str, list] = {name: [np.zeros(0, np.int64)] for name in ("row", "piece", "start", "windows", "anchor", "string", "digest")}
            for row in batch.to_pylist():
                data = np.frombuffer(row["data"], np.uint8)
                for start in range(0, len(data) - length + 1, STRETCH):
                    first, number, *hashes = window_strings(data[start : start + STRETCH + length - 1], length, anchor)
                    same = (np.full(len(first), row[name]) for name in ("row", "piece"))
                    for name, values in zip(columns, (*same, first + start + row["piece"], number, *(h.view(np.int64) for h in hashes))):
                        columns[name].append(values)
            yield {name: np.concatenate(values) for name, values in columns.items()}

    return map_batches(pieces, strings, "row bigint, piece int, start int, windows int, anchor bigint, string bigint, digest bigint")


def cut_strings(pieces: DataFrame, strings: DataFrame, length: int) -> DataFrame:
    """``anchor, members, row, piece, data``: the bytes of ``strings``, cut from their pieces, as pieces of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for p in row["places"]:
                    at = p["start"] - row["piece"]
                    rows.append((p["anchor"], p["members"], row["row"], p["start"], row["data"][at : at + p["windows"] + length - 1]))
            yield dict(zip(("anchor", "members", "row", "piece", "data"), zip(*rows) if rows else [[]] * 5))

    places = strings.groupBy("row", "piece").agg(F.collect_list(F.struct("anchor", "members", "start", "windows")).alias("places"))
    return map_batches(pieces.join(places, ["row", "piece"]), cut, "anchor bigint, members bigint, row bigint, piece int, data binary")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row, start, stop``: stretches of bytes, possibly overlapping, that are covered by repeated windows.

    Of strings that occur several times, one stands for all in the further comparison, as each is repeated as a whole.
    """
    anchor, spans = max(1, length // 2), []
    pieces = texts.select("row", F.lit(0).alias("piece"), F.col("text").cast("binary").alias("data"))
    while True:
        # grouped sides are stored before their joins, so that Spark can split the rows of a common anchor
        with temporary_rows(anchored_strings(pieces, length, anchor)) as strings:
            twice = save_rows(strings.groupBy("anchor").count().filter("count > 1").select("anchor"))
            shared = save_rows(strings.join(twice, "anchor"))
        one = F.min(F.struct("row", "piece", "start", "windows")).alias("one")
        kinds = save_rows(shared.groupBy("anchor", "string", "digest").agg(F.count(F.lit(1)).alias("n"), one))
        whole = shared.join(kinds.filter("n > 1").select("anchor", "string", "digest"), ["anchor", "string", "digest"])
        spans.append(whole.select("row", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop")))
        groups = save_rows(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"))
        compared = save_rows(cut_strings(pieces, kinds.select("anchor", "one.*").join(groups, "anchor"), length))
        is_large = F.col("members") > SORTED_TOGETHER
        spans.append(sorted_spans(compared.filter(~is_large), length))
        if anchor == length or groups.filter(is_large).isEmpty():  # strings with a whole window as anchor are equal or have nothing in common
            return reduce(DataFrame.unionByName, spans)
        pieces, anchor = compared.filter(is_large).select("row", "piece", "data"), length - (length - anchor) // 8


def sorted_spans(strings: DataFrame, length: int) -> DataFrame:
    """``row, start, stop``: from the first to the last repeated window of each string, found by sorting the suffixes of each anchor's strings."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("anchor")):
            members = list(group)
            ends = repeated_ends([m["data"] for m in members], length)
            found = [(m["row"], m["piece"] + e[0], m["piece"] + e[1] + length) for m, e in zip(members, ends) if e]
            yield dict(zip(("row", "start", "stop"), zip(*found) if found else [[]] * 3))

    ordered = strings.select("anchor", "row", "piece", "data").repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(ordered, compare, "row bigint, start int, stop int")


def merged_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def kept_bytes(text: str, spans: list[tuple[int, int]]) -> bytes:
    data, done, out = text.encode(), 0, []
    for start, stop in spans:
        out.append(data[done:start])
        done = stop
    return b"".join([*out, data[done:]])


def spans_by_row(numbered: DataFrame, length: int, text_column: str) -> DataFrame:
    spans = repeated_spans(numbered_texts(numbered, text_column), length)
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def repeated_text_report(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``. NULL texts count as empty; texts shorter than ``length`` bytes
    lose nothing."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            spans = [merged_spans(s) for s in batch.column("spans").to_pylist()]
            texts = batch.column("text").to_pylist()
            kept = [kept_bytes(t, s) for t, s in zip(texts, spans)]
            removed = [sum(b - a for a, b in s) for s in spans]
            yield {"doc_id": batch.column("doc_id"), "n_bytes": [len(k) + r for k, r in zip(kept, removed)], "n_removed": removed, "n_spans": [len(s) for s in spans], "kept_sha256": [sha256(k).hexdigest() for k in kept]}

    numbered = numbered_rows(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = numbered.join(spans_by_row(numbered, length, "text"), "row", "left").select("document.*", "spans")
    return map_batches(rows, digest, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeated_text(documents: DataFrame, length: int = 400, text_column: str = "text") -> DataFrame:
    """All columns, with every repeated passage cut from ``text_column`` wherever it stands.

    Characters that reach over a passage's end stay whole. Texts without repeats, and NULL, stay as they are; a text that
    consists of repeats becomes empty.
    """
    columns, numbered = documents.columns, numbered_rows(documents)
    rows = numbered.join(spans_by_row(numbered, length, text_column), "row", "left").select("document", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts, document = [], batch.column("document")
            for text, spans in zip(document.field(text_column).to_pylist(), batch.column("spans").to_pylist()):
                if spans:
                    data = text.encode()
                    text = kept_bytes(text, [whole_characters(data, *span) for span in merged_spans(spans)]).decode()
                texts.append(text)
            yield {name: document.field(name) for name in columns} | {text_column: texts}

    return map_batches(rows, cut, documents.schema)


def whole_characters(data: bytes, start: int, stop: int) -> tuple[int, int]:
    """The part of a stretch that holds whole UTF-8 characters only."""
    while start < stop and data[start] & 0xC0 == 0x80:
        start += 1
    while stop > start and stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop
