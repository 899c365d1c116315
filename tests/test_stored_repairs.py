from paddock.plans import stored_repairs
from paddock.plans.merged import merged_results_by_id
from paddock.sources.parts import PartedTable
from paddock.sources.store import TableStore

COLUMNS = ("entry_id bigint, result_id bigint, driver_id bigint, constructor_id bigint, race_id bigint, season_year int, car_number int, "
           "quali_position int, start_position int, finish_position int, fused bigint, moved boolean")


def test_rows_of_one_result_are_fused(spark):
    rows = [
        (1, None, 5, 1, 1, 2024, 7, 3, 4, None, 1, False), (2, None, 5, 1, 1, 2024, 7, 9, 4, 6, 1, True),  # typed twice: the smaller entry stays
        (3, 80, 6, 1, 1, 2024, None, None, 1, None, 1, False), (4, None, 6, 1, 1, 2024, None, 2, 1, 8, 1, False),  # the feed's missing finish is its own
        (None, 90, 7, 1, 1, 2024, 7, None, 1, 1, 1, False), (9, None, 7, 1, 1, 2024, 8, 5, 1, 1, 1, False),  # another car
    ]
    got = {tuple(r) for r in stored_repairs.fuse_results(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {(1, None, 5, 1, 1, 2024, 7, 3, 4, 6, 2, True), (3, 80, 6, 1, 1, 2024, None, 2, 1, None, 2, False), *rows[4:]}


def test_repairs_keep_every_row_and_untouched_seasons(spark, odd_dir):
    got = stored_repairs.repair_merged_results(spark, odd_dir)
    assert got.agg({"fused": "sum"}).first()[0] == merged_results_by_id(spark, odd_dir).count()
    assert got.groupBy(*stored_repairs.RESULT_KEY).count().filter("count > 1").isEmpty()


def test_only_named_parts_change(spark, tmp_path):
    table = PartedTable(TableStore(spark, str(tmp_path)), "points", "year")
    assert table.versions() == {}
    table.write(spark.createDataFrame([(2020, 1), (2021, 2), (2022, 3), (None, 4)], "year int, n int"))
    first = table.versions()
    table.write(spark.createDataFrame([(2021, 5)], "year int, n int"), ["2021", "2022"])
    assert sorted(map(tuple, table.read().collect()), key=str) == [(2020, 1), (2021, 5), (None, 4)]
    changed = table.versions()
    assert {p for p in first if first[p] != changed[p]} == {"2021", "2022"}
