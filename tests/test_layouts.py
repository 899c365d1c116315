import datetime as dt

import pytest

from paddock.plans.layouts import LAYOUTS, OLD_NAMES, load_result_files
from paddock.sources.store import TableStore
from paddock.sources.tables import SCHEMAS


def old_file(spark, *rows):
    """Made-up rows of an old file, columns in reverse order; values not named are \\N."""
    names = list(OLD_NAMES.values())[::-1]
    return spark.createDataFrame([tuple(r.get(n, r"\N") for n in names) for r in rows], ", ".join(f"{n} string" for n in names))


def test_both_layouts_load_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old = old_file(
        spark, {"resultId": "1", "loadedAt": "2018-01-01 10:00:00.123456", "points": "0.1", "time": " ", "status": ""},
        {"resultId": "2", "loadedAt": "2018-01-01 10:00:00", "grid": "first", "number": "4.5", "points": "", "time": r"\n"},
        {"resultId": "99999999999999999999", "loadedAt": "yesterday"},
    )
    columns = SCHEMAS["feed_results"].names
    new = {"result_id": 3, "loaded_at": dt.datetime(2020, 1, 1), "laps": 50, "time": r"\N"}
    files = {"old": old, "new": spark.createDataFrame([tuple(new.get(c) for c in columns)], SCHEMAS["feed_results"]).select(*columns[::-1])}
    rows = {r.result_id: r for r in load_result_files(store, files).collect()}
    assert rows.keys() == {1, 2, 3, None}
    assert (rows[1].loaded_at, rows[1].points, rows[1].time, rows[1].status, rows[1].grid, rows[1].laps) == (dt.datetime(2018, 1, 1, 10, 0, 0, 123456), 0.1, " ", "", None, None)
    assert (rows[2].grid, rows[2].time, rows[3].layout, rows[3].laps, rows[3].time) == (None, r"\n", "new", 50, r"\N")
    rejects = {(r.result_id, r.column_name, r.original) for r in store.read_table("mixed_results_rejects").collect()}
    assert rejects == {(2, "grid", "first"), (2, "number", "4.5"), (2, "points", ""), (None, "result_id", "9" * 20), (None, "loaded_at", "yesterday")}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_files_without_a_column_are_refused(spark, tmp_path, layout):
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        load_result_files(TableStore(spark, str(tmp_path)), {layout: spark.createDataFrame([("1",)], "other string")})
