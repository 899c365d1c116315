"""Byte-pair encoding of whole texts: a merge queue for single pieces, remembered results for whole corpora.

A text is cut into pieces at white space (never inside a token), each distinct piece is encoded once per worker, and the
document's ids are joined from the remembered pieces. NULL texts count as empty; an empty text has no tokens.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.batches import identified_texts, map_batches, map_columns, tokenizer_file
from paddock.session import save_rows

#: How byte-level vocabularies split a text into pre-tokens.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space between two white-space characters lies inside a pre-token, so a text holding one is not cut at spaces.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: Marks that often end a word; each is a pre-token of its own there.
END_MARKS = frozenset(".,;:!?")
#: Letters below this code point have one composed form and one lower-case form in every Unicode version.
FIRST_UNSTABLE = "\u0250"
#: Distinct pre-tokens that a worker remembers, about 200 bytes each.
PIECES_KEPT = 1_200_000
#: (document, pre-token) entries that a worker gathers in one block, of 8 bytes each.
BLOCK_ENTRIES = 1 << 21
#: Positions within a piece fit below this shift in a queue entry; the merge rank stands above.
POSITION_BITS = 40


class Remembered(dict):
    """Results by piece. It is emptied when full, and long pieces are not kept, so a worker's memory stays bounded."""

    def __init__(self, compute: Callable, most: int = 600_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, piece: str):
        value = self.compute(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[piece] = value
        return value


def pre_tokens(piece: str) -> list[str]:
    """``PRE_TOKEN.findall``, with a short way for plain words."""
    word = piece[piece[:1] == " " :]
    if word.isalpha():
        return [piece]
    if word[-1:] in END_MARKS and word[:-1].isalpha():
        return [piece[:-1], piece[-1]]
    return PRE_TOKEN.findall(piece)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, by rule: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class MergeVocabulary:
    """A byte-level vocabulary with ranked merges, as stored in a ``tokenizer.json`` file."""

    def __init__(self, content: str):
        data = json.loads(content)
        ids, symbols = data["model"]["vocab"], byte_symbols()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.strings = [b""] * self.size
        for token, i in ids.items():
            self.strings[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.of_byte = [0] * 256
        for character, byte in symbols.items():
            self.of_byte[byte] = ids[character]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.pair_of = [ids[a] * self.size + ids[b] for a, b in pairs]
        self.merged = [ids[a + b] for a, b in pairs]
        self.rank_of = {pair: rank for rank, pair in reversed(list(enumerate(self.pair_of)))}

    def encode_piece(self, piece: str) -> list[int]:
        """Merge the lowest-ranked pair first, the leftmost of equals: a queue of ranks over a doubly linked list.

        A merge leaves the entries of its old neighbours in the queue; they are stale and skipped when they come up.
        """
        symbols = [self.of_byte[b] for b in piece.encode()]
        n, size, rank_of = len(symbols), self.size, self.rank_of.get
        queue = [rank << POSITION_BITS | i for i in range(n - 1) if (rank := rank_of(symbols[i] * size + symbols[i + 1])) is not None]
        if not queue:
            return symbols
        heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> POSITION_BITS, entry & (1 << POSITION_BITS) - 1
            j = after[i]
            if j >= n or symbols[i] * size + symbols[j] != self.pair_of[rank]:
                continue
            symbols[i], symbols[j] = merged, _ = self.merged[rank], -size  # no pair with a removed symbol has a rank
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(merged * size + symbols[k])) is not None:
                    heappush(queue, rank << POSITION_BITS | i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] * size + merged)) is not None:
                heappush(queue, rank << POSITION_BITS | h)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The vocabulary's strings, concatenated."""
        return b"".join(map(self.strings.__getitem__, ids))


class PieceReader:
    """Looks up a value for every piece of a text; ``value_of`` computes it from a piece's text once."""

    def __init__(self, value_of: Callable[[str], object], special: dict[str, object], largest_id: int = 0):
        self.value_of, self.largest_id = value_of, largest_id
        self.alone = Remembered(value_of)
        self.spaced = Remembered(lambda piece: value_of(" " + piece))
        self.special = special
        self.special_text = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def values(self, text: str) -> list:
        if self.special_text and any(token in text for token in self.special):
            parts = self.special_text.split(text)
            return [v for k, part in enumerate(parts) for v in ([self.special[part]] if k % 2 else self.values(part))]
        if INNER_SPACE.search(text):
            return [self.value_of(text)]
        first, *rest = text.split(" ")
        return [self.alone[first], *map(self.spaced.__getitem__, rest)]


def id_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@functools.lru_cache(1)
def merge_reader(content: str) -> tuple[MergeVocabulary, PieceReader]:
    vocabulary = MergeVocabulary(content)
    pieces = Remembered(lambda piece: id_bytes(vocabulary.encode_piece(piece)), most=PIECES_KEPT)
    special = {token: id_bytes([i]) for token, i in vocabulary.special.items()}
    return vocabulary, PieceReader(lambda text: b"".join(map(pieces.__getitem__, pre_tokens(text))), special)


@functools.lru_cache(2)
def library_reader(content: str) -> PieceReader:
    """Texts encoded by the tokenizers library, plain words straight by its model and everything else by the whole
    tokenizer. For byte-level vocabularies, and for those that also lower-case words and drop white space."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model, folds_words = tokenizer.model, tokenizer.normalizer is not None
    as_symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
    words = Remembered(lambda w: id_bytes([t.id for t in model.tokenize(w.encode().decode("latin-1").translate(as_symbols))]), most=PIECES_KEPT)

    def encode(text: str) -> bytes:
        space = text[:1] == " "
        word = text[space:]
        mark = word[-1:] if word[-1:] in END_MARKS else ""
        word = word[: len(word) - len(mark)]
        word = word.lower() if folds_words else word
        if not word.isalpha() or max(word) >= FIRST_UNSTABLE:
            return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        known = words[word if folds_words else " " * space + word]
        return known + words[mark] if mark else known

    return PieceReader(encode, {t.content: id_bytes([i]) for i, t in tokenizer.get_added_tokens_decoder().items()}, max(tokenizer.get_vocab().values()))


#: How vocabularies of lower-case words split a text without its white space.
FOLDED_PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


@functools.lru_cache(1)
def folded_reader(content: str) -> PieceReader:
    """Like ``library_reader``, for vocabularies of lower-case words only: texts of many different words take half its time.

    Every piece is split here, and its pre-tokens are encoded by the library's model. Only pieces with letters whose lower-case or
    composed form may differ between Unicode versions go through the whole tokenizer.
    """
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    as_symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
    as_bytes = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]

    def encode_pre_token(token: str) -> bytes:
        symbols = token if token.isalpha() and token.isascii() else token.encode().decode("latin-1").translate(as_symbols)
        return b"".join([as_bytes[t.id] for t in tokenize(symbols)])

    others = Remembered(encode_pre_token, most=PIECES_KEPT // 6)

    def encode(text: str) -> bytes:
        word = text.strip(" ").lower()
        if word.isascii() or word and max(word) < FIRST_UNSTABLE and text.isprintable():
            if word.isalpha():
                return encode_pre_token(word)
            if word[-1:] in END_MARKS and word[:-1].isalpha():
                return encode_pre_token(word[:-1]) + others[word[-1]]
            return b"".join(map(others.__getitem__, FOLDED_PRE_TOKEN.findall(word)))
        return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)

    reader = PieceReader(encode, {t.content: id_bytes([i]) for i, t in tokenizer.get_added_tokens_decoder().items()}, len(as_bytes) - 1)
    reader.spaced = Remembered(encode, most=PIECES_KEPT)  # white space is dropped, so no piece needs its space
    return reader


def encode_texts(documents: DataFrame, vocabulary_file: str, folder: str | None = None) -> DataFrame:
    """``doc_id, ids array<int>``: the ids of every whole text, by ranked merges."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_file(documents.sparkSession, vocabulary_file, folder))

    def encode(columns: dict[str, list]) -> dict[str, list]:
        _, reader = merge_reader(shared.value)
        return {"doc_id": columns["doc_id"], "ids": [np.frombuffer(b"".join(reader.values(t)), "<u4").astype("i4") for t in columns["text"]]}

    return map_columns(identified_texts(documents), encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_file: str, folder: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; bytes that are no valid UTF-8 become replacement characters."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_file(encoded.sparkSession, vocabulary_file, folder))

    def decode(columns: dict[str, list]) -> dict[str, list]:
        vocabulary, _ = merge_reader(shared.value)
        return {"doc_id": columns["doc_id"], "text": [vocabulary.decode(ids or []).decode("utf-8", "replace") for ids in columns["ids"]]}

    return map_columns(encoded.select("doc_id", "ids"), decode, "doc_id bigint, text string")


def token_round_trip(documents: DataFrame, vocabulary_file: str, folder: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: encode and decode in one pass and keep digests only, to compare
    tokenizer builds without storing a corpus of ids."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_file(documents.sparkSession, vocabulary_file, folder))

    def digest(columns: dict[str, list]) -> dict[str, list]:
        vocabulary, reader = merge_reader(shared.value)
        decimal = decimals(vocabulary.size)
        out: dict[str, list] = {"doc_id": columns["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in columns["text"]:
            ids = np.frombuffer(b"".join(reader.values(text)), "<u4").tolist()
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
            decoded = vocabulary.decode(ids).decode("utf-8", "replace")
            out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
        return out

    return map_columns(identified_texts(documents), digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


@functools.lru_cache(1)
def decimals(size: int) -> list[str]:
    return [str(i) for i in range(size)]


def packed(numbers: np.ndarray) -> bytes:
    """Small 32-bit numbers, compressed byte by byte: all lowest bytes come first."""
    return pa.compress(numbers.astype("<i4").view("u1").reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(content: bytes, n: int) -> np.ndarray:
    in_order = np.frombuffer(pa.decompress(content, decompressed_size=4 * n, codec="zstd", asbytes=True), "u1").reshape(4, n).T
    return np.ascontiguousarray(in_order).view("<i4").ravel()


def pre_token_blocks(documents: DataFrame, special: list[str]) -> DataFrame:
    """Pre-token frequencies of documents, in blocks of about ``BLOCK_ENTRIES`` (document, pre-token) entries.

    A block lists its distinct ``pieces`` once. Each document has the entries before its place in ``ends``: ``places`` in that list, ascending and
    stored as differences, and ``times``.
    """
    special_text = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def frequencies(text: str) -> Counter:
        if not special_text or not special_text.search(text):
            return Counter(PRE_TOKEN.findall(text))
        parts = special_text.split(text)
        return sum((Counter(PRE_TOKEN.findall(part)) for part in parts[::2]), Counter(parts[1::2]))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        number, task = 0, TaskContext.get().partitionId()

        def new_block() -> tuple:
            place_of: defaultdict[str, int] = defaultdict()
            place_of.default_factory = place_of.__len__
            return place_of, array("I"), array("I"), {"doc_ids": [], "n_bytes": [], "ends": []}

        def row() -> dict:
            at, ends = np.frombuffer(places, "u4").astype("i8"), of_documents["ends"]
            order = np.argsort(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) << 32 | at)
            entries = {"places": [packed(np.diff(at[order], prepend=0))], "times": [packed(np.frombuffer(times, "u4")[order])]}
            return {"block": [task << 32 | number], "pieces": [list(place_of)], **entries, **{k: [v] for k, v in of_documents.items()}}

        place_of, places, times, of_documents = new_block()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = frequencies(text)
                places.extend(map(place_of.__getitem__, found))
                times.extend(found.values())
                for name, value in zip(of_documents, (doc_id, len(text.encode()), len(places))):
                    of_documents[name].append(value)
                if len(places) >= BLOCK_ENTRIES:
                    yield row()
                    number, (place_of, places, times, of_documents) = number + 1, new_block()
        if of_documents["doc_ids"]:
            yield row()

    schema = "block bigint, pieces array<string>, places binary, times binary, doc_ids array<bigint>, n_bytes array<bigint>, ends array<int>"
    return map_batches(identified_texts(documents), blocks, schema)


def count_tokens(documents: DataFrame, vocabulary_file: str, limit: int = 1024, folder: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``: token numbers without token ids.

    All blocks of documents ask for the tokens of their pre-tokens, once for each, however many documents have it. The questions are sorted by pre-token, so
    each distinct one is encoded once (again only where a batch of rows ends). The answers are joined to the blocks, where a document's number
    is the sum over its pre-tokens' frequencies.
    """
    content = tokenizer_file(documents.sparkSession, vocabulary_file, folder)
    shared, special = documents.sparkSession.sparkContext.broadcast(content), [t["content"] for t in json.loads(content)["added_tokens"]]

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        vocabulary, _ = merge_reader(shared.value)
        for batch in batches:
            pieces = batch.column("piece").dictionary_encode()
            n = np.array([1 if p in vocabulary.special else len(vocabulary.encode_piece(p)) for p in pieces.dictionary.to_pylist()], "<i4")
            block, place = (batch.column(c).to_numpy() for c in ("block", "place"))
            order = np.argsort(block, kind="stable")
            blocks, first = np.unique(block[order], return_index=True)
            split = lambda values: [part.tobytes() for part in np.split(values[order], first[1:])]
            yield {"block": blocks, "asked": split(place.astype("<i4")), "n": split(n[pieces.indices.to_numpy()])}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, n = (np.frombuffer(b"".join([a[c] for a in row["answers"] or []]), "<i4") for c in ("asked", "n"))
                tokens_of, entries = np.zeros(len(asked), np.int64), row["ends"][-1]
                tokens_of[asked] = n
                counts = tokens_of[np.cumsum(unpacked(row["places"], entries))] * unpacked(row["times"], entries)
                n_tokens = np.diff(np.concatenate([[0], np.cumsum(counts)])[[0, *row["ends"]]])
                yield {"doc_id": row["doc_ids"], "n_bytes": row["n_bytes"], "n_tokens": n_tokens, "over_limit": n_tokens > limit}

    blocks = save_rows(pre_token_blocks(documents, special))
    asked = blocks.select("block", F.posexplode("pieces").alias("place", "piece")).repartition("piece").sortWithinPartitions("piece")
    answered = map_batches(asked, answers, "block bigint, asked binary, n binary").groupBy("block").agg(F.collect_list(F.struct("asked", "n")).alias("answers"))
    rows = blocks.drop("pieces").join(answered, "block", "left")  # a block of empty texts asks for nothing
    return map_batches(rows, sums, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
