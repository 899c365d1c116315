r"""Result files whose layout changed over the years, loaded into one table of declared types."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import save_rows
from paddock.sources.store import TableStore
from paddock.sources.tables import SCHEMAS

#: Column of the results table: its name in old files. These hold text only, with \N for a missing value, and lack the other columns.
OLD_NAMES = {
    "result_id": "resultId", "race_id": "raceId", "driver_id": "driverId", "constructor_id": "constructorId", "number": "number", "grid": "grid",
    "position": "position", "points": "points", "time": "time", "status": "status", "loaded_at": "loadedAt",
}
#: Layout: the names of its columns, and its text for a missing value.
LAYOUTS: dict[str, tuple[Mapping[str, str], str | None]] = {"old": (OLD_NAMES, r"\N"), "new": ({c: c for c in SCHEMAS["feed_results"].names}, None)}
_FIRST = ["result_id", "loaded_at", "layout"]


def in_declared_types(rows: DataFrame, layout: str) -> DataFrame:
    """Rows of one layout as results, with the values that do not fit their column's type in ``rejects`` (column, original text).

    A column that the layout should have must be there; one that it lacks becomes NULL. The order of columns does not matter.
    """
    names, missing = LAYOUTS[layout]
    columns, lost = {}, []
    for field in SCHEMAS["feed_results"]:
        if field.name not in names:
            columns[field.name] = F.lit(None).cast(field.dataType)
            continue
        given = F.col(names[field.name])
        if missing is not None:
            given = F.when(given != missing, given)
        columns[field.name] = given.try_cast(field.dataType)
        text = given.cast("string")
        lost.append(F.when(given.isNotNull() & columns[field.name].isNull(), F.struct(F.lit(field.name).alias("column_name"), text.alias("original"))))
    order = [*_FIRST, *[c for c in columns if c not in _FIRST]]
    typed = rows.select(*[e.alias(c) for c, e in columns.items()], F.lit(layout).alias("layout"), F.array_compact(F.array(*lost)).alias("rejects"))
    return typed.select(*order, "rejects")


def load_result_files(store: TableStore, files: Mapping[str, DataFrame]) -> DataFrame:
    """Load files of each layout (``files``: layout to rows) together; every row stays.

    Writes the table ``mixed_results``, and ``mixed_results_rejects`` with one row per value that did not fit.
    """
    rows = save_rows(reduce(DataFrame.unionByName, [in_declared_types(df, layout) for layout, df in files.items()]))
    rejects = rows.filter(F.size("rejects") > 0).select(*_FIRST, F.inline("rejects"))
    return store.write_tables({"mixed_results": rows.drop("rejects"), "mixed_results_rejects": rejects})["mixed_results"]
