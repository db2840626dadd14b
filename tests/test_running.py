"""Two-level numbering and running totals against plain windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from barlab.operators.running import number_rows, running_max, running_sum


def test_chunked_operators_match_plain_windows(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), i, rng.randint(-5, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, pos bigint, v int")
    chunk = (F.col("pos") / 37).cast("bigint")
    got = number_rows(df, ["g"], ["pos"], chunk, out="n")
    got = running_sum(got, ["g"], ["pos"], chunk, "v", "s")
    got = running_max(got, ["g"], ["pos"], chunk, "v", "m")
    w = Window.partitionBy("g").orderBy("pos")
    want = df.select(
        "g", "pos", "v",
        F.row_number().over(w).alias("n"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
    )
    cols = ["g", "pos", "v", "n", "s", "m"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(map(tuple, want.select(cols).collect()), key=repr)
