"""Tokens, token shards, counts and packing against the tokenizers library."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import packing, token_files, tokens

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
# made-up texts: special strings, white-space runs, letters outside ASCII, long words, nothing
TEXTS = [None, "", " ", "It's the end.\n\n  And a new  start", "a<|endoftext|> b", "Ça été, İstanbul ΑΣ 中文 😀", "x" * 3000, "one two " * 2500, "same", "same", "a\n \nb \t c "]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [*((i, t, "clash") for i, t in enumerate(TEXTS)), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def ids_of(text, name=BYTES):
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_ids_and_decoded_texts(documents):
    encoded = tokens.encode_texts(documents, BYTES)
    got = {r.doc_id: list(r.ids) for r in encoded.collect()}
    assert got == {i: ids_of(t) for i, t in [*enumerate(TEXTS), (None, "no id")]}
    assert {r.doc_id: r.text for r in tokens.decode_ids(encoded, BYTES).collect()} == {i: t or "" for i, t in [*enumerate(TEXTS), (None, "no id")]}


def test_round_trip_digests_and_counts(documents):
    digests = {r.doc_id: r for r in tokens.token_round_trip(documents, BYTES).collect()}
    counts = {r.doc_id: r for r in tokens.count_tokens(documents, BYTES, limit=10).collect()}
    for i, text in enumerate(TEXTS):
        ids = ids_of(text)
        assert digests[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len((text or "").encode()), len(ids), len(ids) > 10)


def test_folded_reader_equals_the_library():
    reader, tokenizer = tokens.folded_reader(open(os.path.join(os.environ["TOKENIZER_DIR"], WORDS)).read()), library(WORDS)
    pick, parts = random.Random(0), [*"abXY'st re  \t\n\x0b\x85\xa0.,;!-$%09éÉßÅ²ªº×İıΣÖ中\u0301", "'re", "'LL", "<|endoftext|>"]
    for text in [*filter(None, TEXTS), *("".join(pick.choices(parts, k=pick.choice([1, 3, 9, 30]))) for _ in range(3000))]:
        assert np.frombuffer(b"".join(reader.values(text)), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_boundaries_round_trip():
    random = np.random.default_rng(1)
    for n, most in ((0, 1), (1, 0), (700, 5), (700, 10**7)):
        values = np.sort(random.integers(0, most + 1, n))
        packed = token_files.EliasFano(token_files.EliasFano.pack(values))
        assert packed.values().tolist() == values.tolist() == [packed.select(i) for i in range(n)]


def test_shards_read_back(spark, documents, tmp_path, monkeypatch):
    token_files.write_token_shards(documents, str(tmp_path / "shards"), BYTES)
    rows = sorted(token_files.document_spans(spark, str(tmp_path / "shards")).collect(), key=lambda r: r.start)
    start = 0
    for row, (i, text) in zip(rows, [(None, "no id"), *enumerate(TEXTS)], strict=True):
        ids = [*ids_of(text), 0]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packed_pieces_fill_sequences_without_gaps(documents):
    rows = packing.packed_documents(documents, WORDS, capacity=1000).collect()
    wanted = {i: [*ids_of(t, WORDS), 1] for i, t in [*enumerate(TEXTS), (None, "no id")]}
    assert sum(r.length for r in rows) == sum(map(len, wanted.values()))
    sequences = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(wanted[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        assert r.start == 1000 * r.piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1000
    assert len(sequences) <= -(-sum(map(len, wanted.values())) // 1000) + 1


def test_plan_stays_near_the_bound():
    lengths = np.clip(np.random.default_rng(3).lognormal(6, 1, 20_000).astype(int), 1, 4096)
    _, sequences = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    assert sequences <= 1.001 * lengths.sum() / 4096 + 1


def test_empty_table(documents):
    nothing = documents.limit(0)
    assert tokens.token_round_trip(nothing, BYTES).count() == packing.packed_documents(nothing, WORDS).count() == 0


def test_counts_without_pre_tokens_and_over_several_blocks(spark, monkeypatch):
    rows = lambda *texts: spark.createDataFrame([(1, t) for t in texts], "doc_id bigint, text string")
    assert tokens.count_tokens(rows(), BYTES).count() == 0
    assert [(r.n_bytes, r.n_tokens) for r in tokens.count_tokens(rows("", None), BYTES).collect()] == [(0, 0), (0, 0)]
    monkeypatch.setattr(tokens, "BLOCK_ENTRIES", 3)
    texts = ["to be or not to be", "to be", "", "or else <|endoftext|>", "be" * 5000]
    got = tokens.count_tokens(rows(*texts).coalesce(1), BYTES)
    assert sorted(r.n_tokens for r in got.collect()) == sorted(len(ids_of(t)) for t in texts)
