"""Distinct values per column, on odd values and on an empty table."""

from ridetime.operators.events import distinct_profile


def test_distinct_values_with_nulls_and_equal_texts(spark):
    rows = [("a", 0.0, 1), ("A", -0.0, None), (None, None, 1), ("", float("nan"), 2), ("a", 1.5, 2), ("a ", float("nan"), 2)]
    df = spark.createDataFrame(rows, "`odd name.x` string, number double, n int")
    count = {r.column_name: r.n_distinct for r in distinct_profile(df).collect()}
    assert count == {"odd name.x": 5, "number": 4, "n": 3}
    assert {r.n_distinct for r in distinct_profile(df.limit(0)).collect()} == {0}
