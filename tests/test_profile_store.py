"""Stored file profiles: merged ones equal a profile of all rows, and no file is profiled twice."""

from datetime import date, datetime

import pytest

from ridetime.sources.profile_store import ProfileStore

ROWS = "source_file string, name string, number int"
FILES = "file_name string, landed_at timestamp_ntz"


def test_profiles_merge_over_runs_and_months(spark, tmp_path):
    # Values that differ in case or are empty or null count apart; file c is empty.
    rows = spark.createDataFrame([("a", "x", 1), ("a", "X", 1), ("a", "", None), ("b", None, 1), ("b", "x", 2), ("d", "y", 3)], ROWS)
    landed = [("a", datetime(2025, 1, 31, 23)), ("b", datetime(2025, 2, 1)), ("c", datetime(2025, 3, 1)), ("d", datetime(2025, 2, 9))]
    files = spark.createDataFrame(landed, FILES)
    store = ProfileStore(spark, str(tmp_path / "profiles"))
    store.add(rows, files.where("file_name = 'a'"))
    # The first file's rows are gone now: it must not be read again.
    store.add(rows.where("source_file <> 'a'"), files.union(files))
    assert sorted((r.file_name, r.n_rows) for r in store.profiles().collect()) == [("a", 3), ("b", 2), ("c", 0), ("d", 1)]

    def found(column, **days):
        return {r.month: tuple(r)[2:] for r in store.by_month(**days).where(f"column_name = '{column}'").collect()}

    january, february = date(2025, 1, 1), date(2025, 2, 1)
    assert found("name") == {january: (3, 0, 3), february: (3, 1, 3), None: (6, 1, 5)}
    assert found("number") == {january: (3, 1, 2), february: (3, 0, 3), None: (6, 1, 4)}
    assert found("name", first=date(2025, 2, 1), last=date(2025, 2, 8)) == {february: (2, 1, 2), None: (2, 1, 2)}


def test_a_stopped_run_is_profiled_again(spark, tmp_path):
    rows = spark.createDataFrame([("a", "x", 1)], ROWS)
    files = spark.createDataFrame([("a", datetime(2025, 1, 31))], FILES)
    store = ProfileStore(spark, str(tmp_path / "profiles"))
    store.add(rows, files)
    [run] = (tmp_path / "profiles").iterdir()
    (run / "_SUCCESS").unlink()
    assert store.profiles().isEmpty()
    store.add(rows, files)
    assert store.profiles().count() == 1


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_estimates_are_near_the_exact_counts(spark, data_root, tables):
    from ridetime.plans import queries as q

    total = {r.column_name: r for r in q.monthly_feed_profiles(spark, f"{data_root}/{tables}").where("month is null").collect()}
    listed = spark.read.parquet(f"{data_root}/{tables}/feed_files.parquet").select("file_name").distinct()
    events = spark.read.parquet(f"{data_root}/{tables}/stop_events.parquet")
    from ridetime.operators.events import distinct_profile, null_profile

    events = events.join(listed, events["source_file"] == listed["file_name"], "left_semi")
    for r in distinct_profile(events).collect():
        near = total[r.column_name].n_distinct_approx
        assert near == r.n_distinct if r.n_distinct <= 100 else abs(near - r.n_distinct) <= 0.05 * r.n_distinct
    assert {r.column_name: r.nulls for r in null_profile(events).collect()} == {k: r.n_nulls for k, r in total.items()}
