import zlib

import numpy as np
import pytest

from paddock.llm.batches import tokenizer_file
from paddock.llm.cutting_stock import fit_patterns, pack_without_padding, plan_sequences
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"


def check_packing(spark, rows, capacity):
    """Every id lies in one piece, and sequences are gapless and full, or a power of two."""
    tokenizer = Tokenizer.from_str(tokenizer_file(spark, VOCABULARY))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, length string").repartition(3)
    pieces = pack_without_padding(table, VOCABULARY, capacity).collect()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == capacity or n < capacity and n & (n - 1) == 0 for n in sequences.values())
    assert sum(n < capacity for n in sequences.values()) < capacity.bit_length()
    return pieces


@pytest.mark.parametrize("capacity", [16, 64])
def test_pieces_cover_all_ids_without_padding(spark, capacity):
    texts = [None, "", "word", "a b c " * 40, "Été ! " * 7, "x y z"]
    rows = [(i, " ".join(["word"] * (i * i % 23))) for i in range(150)] + [(1000 + i, t) for i, t in enumerate(texts * 3)]
    check_packing(spark, rows, capacity)


def test_documents_that_fit_together_stay_whole(spark):
    rows = [(i, " ".join(["word"] * (n - 1))) for i, n in enumerate([5, 11, 3, 13, 4, 4, 8, 16, 7, 9] * 4)]
    assert len(check_packing(spark, rows, 16)) == len(rows)


def test_program_reaches_the_best_filling():
    lengths, stock = np.array([2, 3, 5, 7, 8]), np.array([100, 20, 40, 10, 30])
    # 2+8, 3+7, 5+5 and 2*5 use everything up; nothing can fill more than all tokens do
    assert sum(n for _, n in fit_patterns(lengths, stock, 10)) == pytest.approx(lengths @ stock / 10, rel=0.02)


def test_plan_of_lengths_that_never_fit():
    histogram = np.zeros(17, int)
    histogram[11] = 5
    plan = plan_sequences(histogram, 16)
    assert plan.sequences == 0 and plan.borders.tolist() == [48, 52, 54, 55]


def test_odd_rows(spark):
    table = spark.createDataFrame([(None, "a"), (None, "a"), (7, "b"), (7, "b")], "doc_id bigint, text string")
    assert pack_without_padding(table, VOCABULARY, 4).groupBy("doc_id").sum("length").orderBy("doc_id").collect() == [(None, 4), (7, 4)]
    assert pack_without_padding(table.limit(0), VOCABULARY).count() == 0
