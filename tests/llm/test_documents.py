"""Duplicates, repeated text, vectors, personal data, toxicity and fingerprints against brute-force versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paddock.llm import fingerprints, near_duplicates, personal_data, repeated_text, toxicity, vector_search

SCHEMA = "doc_id long, text string, row string"  # a column named like an internal one


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, edited copies, shared passages, periodic, short, empty and missing texts."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 70)
    texts = [None, "", "  \n", "one two", "One  TWO", "é" * 500, "ab " * 300, base, base]
    for k in range(25):
        words = base.split()
        for _ in range(k % 6):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(6)] + [prose(rng, 200) for _ in range(6)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_equal_all_pairs(documents):
    sets, group = {}, {}
    for i, text, _ in documents.collect():
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
        group[i] = i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_components(documents, 4).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_one_document_of_each_group_stays(documents):
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 2, 3, 7} <= ids and not {4, 8} & ids


def test_files_split_anew_between_readings(spark, tmp_path, monkeypatch):
    """Every table written changes how the next reading of the documents is split, as a changed cluster does."""
    rng, write, splits = random.Random(8), DataFrameWriter.parquet, ["1g", "1k"]
    texts = [prose(rng, 60) for _ in range(18)]
    rows = [(i, texts[i % 18]) for i in range(24)]  # made up: the first six texts stand twice
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6, "doc_id").write.parquet(str(tmp_path / "documents"))
    stored = spark.read.parquet(str(tmp_path / "documents"))

    def write_and_split(self, *args, **options):
        write(self, *args, **options)
        splits.reverse()
        spark.conf.set("spark.sql.files.maxPartitionBytes", splits[0])

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_split)
    try:
        groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(stored).collect()}
        firsts = sorted(r.text for r in near_duplicates.without_near_duplicates(stored).collect())
        removed = {r.doc_id: r.n_removed for r in repeated_text.repeated_text_report(stored, 100).collect()}
        cut = {r.doc_id: r.text for r in repeated_text.without_repeated_text(stored, 100).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert groups == {i: i % 18 for i, _ in rows} and firsts == sorted(texts)
    assert removed == {i: len(t) if i % 18 < 6 else 0 for i, t in rows}
    assert cut == {i: "" if i % 18 < 6 else t for i, t in rows}


@pytest.mark.parametrize("together, stretch", [(2000, 1 << 18), (3, 1 << 18), (1, 150)])
def test_repeated_text_equals_all_windows(documents, monkeypatch, together, stretch):
    """Also where longer anchors split the groups, and texts are read in several stretches."""
    monkeypatch.setattr(repeated_text, "SORTED_TOGETHER", together)
    monkeypatch.setattr(repeated_text, "STRETCH", stretch)
    rows, length = [(i, (t or "").encode()) for i, t, _ in documents.collect()], 100
    times = Counter(t[k : k + length] for _, t in rows for k in range(len(t) - length + 1))
    wanted = {}
    for i, text in rows:
        covered = {k + j for k in range(len(text) - length + 1) if times[text[k : k + length]] > 1 for j in range(length)}
        wanted[i] = len(text), len(covered), sum(k - 1 not in covered for k in covered)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeated_text.repeated_text_report(documents, length).collect()}
    assert got == wanted
    cut = {r.doc_id: r.text for r in repeated_text.without_repeated_text(documents, length).collect()}
    assert cut[0] is None and cut[7] == cut[8] == cut[5] == "" and cut[3] == "one two"


def test_strings_with_colliding_hashes_stay_apart(spark, monkeypatch):
    """Made-up texts around one passage, with the first hash of all strings equal."""
    rng, plain = random.Random(3), repeated_text.window_strings
    passage = prose(rng, 40)
    rows = [(i, f"{prose(rng, 40)}{a}{passage}{b}{prose(rng, 40)}") for i, (a, b) in enumerate(["12", "34"])]

    def colliding(*args):
        first, number, anchor, string, *rest = plain(*args)
        return first, number, anchor, string * 0, *rest

    monkeypatch.setattr(repeated_text, "window_strings", colliding)
    report = repeated_text.repeated_text_report(spark.createDataFrame(rows, "doc_id long, text string"), 100)
    assert [r.n_removed for r in report.collect()] == [len(passage)] * 2


def test_best_products_equal_all_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-3, 3) / 2 for _ in range(4)]) for i in range(120)] + [(200, None), (201, [None] * 4), (202, [float("nan")] * 4), (None, [1.0] * 4), (50, [1.0] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = [(k, i, [int(256 * x // 1) for x in v]) for k, (i, v) in enumerate(rows) if i is not None and v and None not in v and v[0] == v[0]]
    wanted = []
    for k, query, a in whole:
        if query % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for j, i, b in whole if j != k)[:5]
            wanted += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    got = vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    assert vector_search.top_inner_products(vectors.limit(0), F.col("vec_id") % 50 == 0).isEmpty()


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def test_patterns_equal_plain_searches():
    rng = random.Random(9)
    parts = ["a", "b.c", "@", "x@y.zz", ".", "1", "25", "256", "4111111111111111", " ", "-", "+1", "(555)", "555-1234", "é", "_"]
    for _ in range(4000):
        text, wanted = "".join(rng.choices(parts, k=rng.randint(1, 14))), []
        for kind, pattern in PATTERNS.items():
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "card" and 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15:
                    wanted.append((kind, *m.span()))
        assert personal_data.patterned(text) == wanted, text


def test_long_credentials_are_whole_candidates():
    """A made-up token with long stretches without digits, alone and next to other fields."""
    token = "eyJ1" + "x" * 900 + "7" + "y" * 900
    for text, others in ((f"see token={token} ok", []), (f'{{"password":"{token}","id":12345}}', ["12345"]), (f"me@here.org;key={token}", [])):
        found = list(personal_data.candidates(text, personal_data.patterned(text)))
        assert [text[s.start : s.end] for s, _, _ in found] == [token, *others]
        assert found[0][1].startswith("0++")


def test_credentials_are_learned_and_masked(spark):
    """Made-up credentials between plain numbers."""
    rng = random.Random(1)
    code = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    rows = [(i, f"in {1900 + i} we sold {i * 3} items, password={code()} ok") for i in range(60)] + [(98, None), (99, "mail me@here.org or +1 (555) 555-0100")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents, personal_data.fit_span_classifier(documents)).collect()}
    assert masked[7] == "in 1907 we sold 21 items, password=[secret] ok"
    assert masked[98] is None and masked[99] == "mail [email] or [phone]"


def test_toxicity_on_held_out_sentences(spark):
    """Made-up words stand for insults; held-out ones have characters put in."""
    rng = random.Random(6)
    insults = ["grobnix", "tralfuz", "wimplok"]
    rows = [(i, f"{prose(rng, 12)} {rng.choice(insults) if i % 3 == 0 else ''} {prose(rng, 5)}. {prose(rng, 8)}", int(i % 3 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled, labelled.select("doc_id", "toxic"))
    tests = spark.createDataFrame([(1, f"{prose(rng, 20)} grob-nix!"), (2, "such a tral.fuz"), (3, prose(rng, 40)), (4, ""), (5, None)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.add_toxicity(tests, model).collect()}
    assert min(scores[1], scores[2]) > 0.3 > max(scores[3], scores[4], scores[5])


def test_fingerprints_resist_edits(documents):
    rows = {r.doc_id: r for r in fingerprints.edit_resistance(documents).collect()}
    assert len(rows) == documents.count() and rows[7].fingerprint == rows[8].fingerprint and rows[7].near_next == 1
    assert all(rows[i].near_edited > 0.5 and rows[i].near_next < 0.1 for i in range(41, 45))
    assert rows[0].near_edited == rows[0].near_next == 1 and rows[0].n_chars == 0


def test_empty_tables(documents):
    nothing = documents.limit(0)
    assert near_duplicates.near_duplicate_components(nothing).isEmpty() and repeated_text.repeated_text_report(nothing).isEmpty()
    assert fingerprints.edit_resistance(nothing).isEmpty()
    assert personal_data.find_personal_data(nothing, personal_data.fit_span_classifier(nothing)).isEmpty()
