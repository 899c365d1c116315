import pytest

from paddock.functions import replace_text
from paddock.plans import spelling
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables
from tests.oracle import assert_same_rows, duck


def test_names_match_sql_and_sheets_take_them(spark, odd_dir):
    names = spelling.standardize_typed_names(spark, odd_dir)
    assert_same_rows(names, duck(odd_dir, spelling.STANDARDIZE_TYPED_NAMES_SQL))
    new = {(r.kind, r.typed_name): r.new_name for r in names.collect()}
    t, store = Tables(spark, odd_dir), TableStore(spark)
    for sheet, columns in spelling.NAME_COLUMNS.items():
        renamed = [tuple(new.get((columns.get(c), v), v) for c, v in r.asDict().items()) for r in getattr(t, sheet).collect()]
        assert sorted(map(str, renamed)) == sorted(str(tuple(r)) for r in store.read_table(f"{sheet}_standardized").collect())


@pytest.mark.parametrize("text, old, new, expected", [
    ("Old Monza old ", "OLD ", "", "Monza "), ("a.b axb", "a.b", "$1\\", "$1\\ axb"), ("ÉCOLE", "école", "x", "x"), ("abc", "", "x", "abc"), (None, "a", "b", None),
])
def test_replaced_text_is_no_pattern(spark, text, old, new, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(replace_text("text", old, new)).first()[0] == expected


def test_only_unknown_names_are_replaced_and_shared_ones_kept(spark):
    names = spark.createDataFrame([("team", t, 1) for t in ("Red Ltd", "Blue Ltd", " TWO", "none")], "kind string, typed_name string, uses bigint")
    known = spark.createDataFrame([("team", "red", 1, "Red"), ("team", "blue ltd", 2, "BLUE Ltd"), ("team", "blue", 3, "Blue"), ("team", "two", None, None)],
                                  "kind string, key string, feed_id bigint, new_name string")
    got = spelling.matched_names(names, known, [("team", " ltd", ""), ("driver", "none", "red")]).orderBy("typed_name").collect()
    assert [(r.typed_name, r.feed_id, r.new_name) for r in got] == [(" TWO", None, " TWO"), ("Blue Ltd", 2, "BLUE Ltd"), ("Red Ltd", 1, "Red"), ("none", None, "none")]
