"""Two-level running values equal the plain ordered windows."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from kontor.functions.scan import running

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                min_size=0, max_size=40)


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_running_equals_windows(spark, rows, chunk):
    data = [(k, i * 3 + (hash(k) % 3), v, t) for i, (k, v, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, pos int, v int, t string")
    got = running(df, ["k"], "pos", sums={"s": F.col("v")}, lasts={"l": F.col("t")},
                  prevs={"p": F.col("t")}, chunk_rows=chunk)
    w = Window.partitionBy("k").orderBy("pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "pos", F.sum("v").over(upto).alias("s"), F.last("t", ignorenulls=True).over(upto).alias("l"),
                     F.lag(F.struct(F.col("t").alias("v"))).over(w).alias("p"))
    def as_set(d):
        return sorted((r["k"], r["pos"], r["s"], r["l"], None if r["p"] is None else (r["p"]["v"],))
                      for r in d.collect())
    assert as_set(got.select("k", "pos", "s", "l", "p")) == as_set(want)
