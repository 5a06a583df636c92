"""Range-partitioned group rank equals the window rank, also with one dominant group and ties."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.operators.ranking import rank_within_group


def test_rank_matches_window_rank(spark):
    # Made-up values: group "a" holds most rows, with many ties and a NULL group.
    rows = [(i, "a", float(i % 37)) for i in range(2000)]
    rows += [(5000 + i, "b", float(i % 5)) for i in range(40)]
    rows += [(9000 + i, None, float(i)) for i in range(7)]
    rows.append((9999, "b", None))
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r.id: r.rk for r in rank_within_group(df, "g", "v", "rk", partitions=16).collect()}
    expected = {
        r.id: r.rk
        for r in df.withColumn("rk", F.rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v")))).collect()
    }
    assert got == expected
