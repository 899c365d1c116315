"""The prefix trie of a table of conversations: which openings they share, and what caching each opening would save.

Conversations are sorted by their turns, so those with a common opening are neighbours. The number of turns that two
neighbours share links them: taking these links from the longest to the shortest, each one joins two groups at the node where
they branch. Every partition builds the part of the trie that lies within it. Only the nodes on the way to its first and its
last conversation can go on in the partitions beside it; these few are kept open and joined in a second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import map_batches
from paddock.session import save_rows

#: Bytes of a turn's digest; a conversation's path is the digests of its turns, one after the other.
STEP = 16
#: Paths that a task holds at once.
BLOCK = 20_000
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: ``key`` names a node that was open at some time, ``parent_key`` the open parent of a finished node.
LINKS = "key binary, parent_key binary"
MARK = "depth: int, members: bigint, smallest: bigint, children: bigint, leaves: bigint, saved: bigint, ends: string, key: binary"
OPEN = f"place bigint, path binary, sizes array<int>, marks array<struct<{MARK}>>"
NODE_NAMES, OPEN_NAMES, MARK_NAMES = (
    [c.split()[0].rstrip(":") for c in ddl.split(", ")] for ddl in (f"{NODE}, {LINKS}", "place bigint, path binary, sizes array, marks array", MARK)
)


@dataclass
class Totals:
    """What is known of a node: conversations that end there, and everything under its finished children."""

    members: int = 0
    smallest: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[str] = field(default_factory=list)
    #: Digest of ``ends`` so far, where their text is not kept.
    digest: object = None
    key: bytes | None = None
    #: Rows of finished children, which wait for this node's smallest conversation.
    waiting: list[int] = field(default_factory=list)

    def add(self, other: Totals) -> None:
        self.members += other.members
        if self.smallest is None or other.smallest is not None and other.smallest < self.smallest:
            self.smallest = other.smallest
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends += other.ends
        self.digest = self.digest or other.digest
        self.key = self.key or other.key
        self.waiting += other.waiting

    def digest_ends(self) -> None:
        """Replace the text of ``ends`` by its digest."""
        if self.ends:
            text = ",".join(self.ends).encode()
            if self.digest:
                self.digest.update(b"," + text)
            else:
                self.digest = hashlib.sha256(text)
            self.ends = []


@dataclass
class Path:
    """Conversations with equal turns, or a way into the trie that is still open: totals by depth, and text sizes by turn."""

    path: bytes
    sizes: list[int]
    marks: list[tuple[int, Totals]]


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // STEP
    low, high = 0, most // STEP  # the first ``low`` turns are equal, the first ``high`` are not
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * STEP : middle * STEP] == b[low * STEP : middle * STEP]:
            low = middle
        else:
            high = middle
    return low


class Forest:
    """Joins sorted paths into a trie. ``rows`` gets the finished nodes as lists in the order of ``NODE_NAMES``."""

    def __init__(self, paths: list[Path], whole: bool):
        self.paths, self.whole, self.rows = paths, whole, []
        n = len(paths)
        self.group, self.last = list(range(n)), list(range(n))  # a group is named after its first path
        self.depth, self.totals = [len(p.path) // STEP for p in paths], [Totals() for _ in paths]
        self.open: tuple[list, list] = ([], [])

    def find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def build(self) -> list[Path]:
        """The ways that stay open: none if the paths are the whole table."""
        links = [(-shared_turns(a.path, b.path), 0, i) for i, (a, b) in enumerate(zip(self.paths, self.paths[1:]))]
        marks = [(-depth, 1, i, k) for i, p in enumerate(self.paths) for k, (depth, _) in enumerate(p.marks)]
        for depth, is_mark, i, *k in sorted([*links, *marks]):
            a = self.find(i)
            self.rise(a, -depth)
            if is_mark:
                self.totals[a].add(self.paths[i].marks[k[0]][1])
                if self.whole:
                    self.totals[a].digest_ends()
            else:
                b = self.find(i + 1)
                self.rise(b, -depth)
                self.totals[a].add(self.totals[b])
                self.group[b], self.last[a] = a, self.last[b]
        self.rise(0, -1)
        ends = (self.paths[0], self.paths[-1])
        return [Path(p.path, p.sizes, marks) for p, marks in zip(ends, self.open) if marks]

    def rise(self, a: int, depth: int) -> None:
        """Finish the nodes of group ``a`` that lie deeper than ``depth``, or keep them if they are open."""
        top, totals, path = self.depth[a], self.totals[a], self.paths[a]
        if top == depth:
            return
        self.depth[a], self.totals[a] = depth, Totals()
        at_start, at_end = a == 0, self.last[a] == len(self.paths) - 1
        if not self.whole and (at_start or at_end):
            if totals.members:
                totals.key = hashlib.md5(path.path[: top * STEP]).digest()
                for row in totals.waiting:
                    self.rows[row][-1] = totals.key
                totals.waiting = []
                self.open[0 if at_start else 1].append((top, totals))
            return
        members, smallest, leaves, saved = totals.members, totals.smallest, max(1, totals.leaves), totals.saved
        totals.digest_ends()
        ends, children, key, waiting = (totals.digest or hashlib.sha256()).hexdigest(), totals.children, totals.key, totals.waiting
        for d in range(top, depth, -1):
            saved += (members - 1) * (path.sizes[d - 1] if d else 0)
            for row in waiting:
                self.rows[row][2] = smallest
            waiting = [len(self.rows)]
            self.rows.append([smallest, d, None, members, children, leaves, saved, ends, key, None])
            ends, children, key = NO_ENDS, 1, None
        self.totals[a] = Totals(members, smallest, 1, leaves, saved, waiting=waiting)


NO_ENDS = hashlib.sha256().hexdigest()


def join_paths(paths: Iterator[Path], whole: bool, block: int = BLOCK) -> Iterator[tuple[list[list], list[Path]]]:
    """Finished nodes, and last the open ways, of sorted paths. ``whole``: no other paths lie before or after these."""
    held: list[Path] = []
    for path in paths:
        if len(held) >= block:
            forest = Forest(held, whole=False)
            held = forest.build()
            if whole:
                for way in held:
                    for _, totals in way.marks:
                        totals.digest_ends()
            yield forest.rows, []
        held.append(path)
    if held:
        forest = Forest(held, whole)
        ways = forest.build()
        yield forest.rows, ways


def to_columns(rows: list[list], ways: list[Path], place: int) -> dict[str, list]:
    """Finished nodes and open ways as one table, the columns of the other kind being NULL."""
    marks = lambda way: [
        dict(zip(MARK_NAMES, (d, t.members, t.smallest, t.children, t.leaves, t.saved, ",".join(t.ends) or None, t.key))) for d, t in way.marks
    ]
    nodes = [list(c) for c in zip(*rows)] or [[] for _ in NODE_NAMES]
    opened = [list(c) for c in zip(*[(2 * place + i, w.path, w.sizes, marks(w)) for i, w in enumerate(ways)])] or [[] for _ in OPEN_NAMES]
    return {n: c + [None] * len(ways) for n, c in zip(NODE_NAMES, nodes)} | {n: [None] * len(rows) + c for n, c in zip(OPEN_NAMES, opened)}


def sorted_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """One path for all neighbouring conversations with equal turns."""
    last = None
    for batch in batches:
        for path, sizes, conv_id in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "conv_id"))):
            if last and last.path == path:
                totals = last.marks[0][1]
                totals.members += 1
                totals.ends.append(str(conv_id))
                continue
            if last:
                yield last
            last = Path(path, sizes, [(len(path) // STEP, Totals(1, conv_id, ends=[str(conv_id)]))])
    if last:
        yield last


def local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    place = TaskContext.get().partitionId()
    for rows, ways in join_paths(sorted_paths(batches), whole=False):
        yield to_columns(rows, ways, place)


def stored_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    for batch in batches:
        for way in batch.to_pylist():
            marks = [(m["depth"], Totals(*(m[c] for c in MARK_NAMES[1:6]), [m["ends"]] if m["ends"] else [], key=m["key"])) for m in way["marks"]]
            yield Path(way["path"], way["sizes"], marks)


def joined_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for rows, ways in join_paths(stored_ways(batches), whole=True, block=1000):
        yield {name: column for name, column in to_columns(rows, ways, 0).items() if name in NODE_NAMES}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes`` of every conversation: its turns' digests in order, and the UTF-8 size of each text."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    one = F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.col("turn"),
        F.md5(F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")).cast("binary")).alias("digest"),
        F.octet_length(text("text")).alias("size"),
    )
    rows = turns.select("conv_id", one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    ordered = rows.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("own"))
    return ordered.select(F.col("conv_id").cast("bigint"), F.unhex(F.array_join("own.digest", "")).alias("path"), F.col("own.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (node) of the conversations in ``turns``: ``conv_id, turn, role, text``.

    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id`` that of the opening one turn shorter,
    ``n_convs`` counts them, ``n_leaves`` the longest openings under it, ``saved_tokens`` sums over it and everything under it what
    all conversations but one need not read again, in UTF-8 bytes of the node's last text. ``ends_sha256`` is the digest of the ids of
    conversations that end there.

    Turns stand in the order of ``turn``, NULL first; turns with an equal number stand in an order of their own that only depends
    on their contents. NULL roles and texts are empty. Rows without ``conv_id`` belong to no conversation. ``conversations`` may name more ids:
    those without any turn end at the root. No conversation at all gives no row. Only digests of turns are sorted and gathered.
    """
    paths = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = save_rows(map_batches(paths, local_forests, f"{NODE}, {LINKS}, {OPEN}"))
    # two rows per partition: the ways to its first and its last conversation
    ways = parts.filter("place IS NOT NULL").select(*OPEN_NAMES).repartition(1).sortWithinPartitions("place")
    nodes = parts.filter("place IS NULL").select(*NODE_NAMES).unionByName(save_rows(map_batches(ways, joined_forests, f"{NODE}, {LINKS}")))
    names = NODE_NAMES[:-2]
    parents = nodes.filter("key IS NOT NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    waiting = nodes.filter("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return nodes.filter("parent_key IS NULL").select(*names).unionByName(waiting.select(*names))
