import re
from itertools import permutations

from paddock.llm.filter_audit import filter_interactions


def plain_audit(documents, labels):
    """Run every order of the filters over every part."""
    first = {}
    for doc_id, text, _ in documents:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = {}
    for doc_id, text, _ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(set(text) & set("#$%&*|")), "E": first[text] < doc_id,
        }
    out = {}
    for part in {d[2] or "" for d in documents}:
        ids = [d[0] for d in documents if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if fails[i][f]}
                redundant = sum(fails[i][f] for i in ids) - len(gone)
                left -= gone
                unique = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                out[part, "".join(order), step] = [len(left), len(gone), redundant, unique, good, toxic]
    for part in {k[0] for k in out}:
        for f in "ABCDE":
            own = [k for k in out if k[0] == part and k[1][k[2] - 1] == f]
            total = sum(out[k][1] for k in own)
            for k in own:
                out[k].append(total)
    return out


def test_every_order_equals_running_it(spark):
    plain = " ".join(f"word{i}" for i in range(220))
    texts = [plain, plain, plain + " $", plain.upper(), "a a a a\tb", "", None, "a b Été", "x " * 300, plain, "100%", "\x1ca\x0bb", "x " * 300]
    documents = [(3 * i % 13, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 13, 2)}
    got = filter_interactions(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id bigint, text string, source string, mask int"),
        spark.createDataFrame([(i, *v, "x") for i, v in labels.items()], "doc_id bigint, quality int, toxic int, part string"),
    ).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == plain_audit(documents, labels) and len(got) == 3 * 600


def test_odd_rows(spark):
    documents = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (1, "a", "s"), (1, "a", "s")], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([(1, None, 1), (1, 1, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    step = filter_interactions(documents, labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (step.kept, step.removed, step.good_lost, step.toxic_lost) == (1, 3, 2, 2)
    assert filter_interactions(documents.limit(0), labels.limit(0)).count() == 0
