import pytest
from pyspark.sql import Row

from paddock.operators.evolve import remap_column


def test_remap_applies_once(spark):
    # mapping 1->2 and 2->3 must give 2 and 3, not 3 and 3
    df = spark.createDataFrame([Row(k=1), Row(k=2), Row(k=5)])
    m = spark.createDataFrame([Row(old_id=1, new_id=2), Row(old_id=2, new_id=3)])
    assert sorted(r.k for r in remap_column(df, "k", m).collect()) == [2, 3, 5]
