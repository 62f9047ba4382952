"""Network model: Pareto choice of trials, save/load round trip, planted signal."""

import json
import math
import random

from pyspark.sql import functions as F

from ridetime.operators import models as mo


def test_pareto_front_and_choice(spark):
    trials = spark.createDataFrame(
        [(1, "{}", 1.0, 5.0), (2, "{}", 2.0, 2.0), (3, "{}", 3.0, 3.0), (4, "{}", 2.0, 2.0)],
        "trial int, params string, rmse_weekday double, rmse_weekend double",
    )
    got = {r["trial"]: (r["on_front"], r["chosen"]) for r in mo.pareto_choice(trials).collect()}
    assert got == {1: (True, False), 2: (True, True), 3: (False, False), 4: (True, False)}


def test_search_space_is_seeded_and_in_bounds():
    a, b = mo.sample_space(6, seed=1), mo.sample_space(6, seed=1)
    assert a == b
    for p in a:
        assert 0.03 <= p.step_size <= 0.5 and 1 <= p.min_instances_per_node <= 2000 and 8 <= p.max_depth <= 11
        assert 0.7 <= float(p.feature_subset) <= 1.0
        assert mo.params_from_json(json.dumps(p.__dict__)) == p


def _planted(spark, n=1500, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        route = f"R{i % 3}"
        code = i % 3
        minute = rnd.randrange(0, 1440)
        weekday = rnd.randrange(0, 7)
        mean = 20.0 + 10 * code
        # Rush hours and weekends change the duration: the signal a model should find.
        rush = 15.0 if 420 <= minute <= 600 else 0.0
        label = mean + rush + (5.0 if weekday >= 5 else 0.0) + rnd.gauss(0, 1)
        rows.append((route, code, 1, 2, mean, minute, weekday, 2.0 if weekday >= 5 else 1.0, label))
    return spark.createDataFrame(
        rows, "route string, route_code int, depart_id int, dest_id int, mean_minutes double, minutes_from_midnight int, "
              "weekday int, weight double, label double",
    )


def test_model_beats_segment_mean_and_round_trips(spark, tmp_path):
    df = _planted(spark)
    train, test = df.filter("minutes_from_midnight % 2 = 0"), df.filter("minutes_from_midnight % 2 = 1")
    vocab = spark.createDataFrame([("R0", 0), ("R1", 1), ("R2", 2)], "route string, route_code int")
    means = spark.createDataFrame([("R0", 1, 2, 20.0), ("R1", 1, 2, 30.0), ("R2", 1, 2, 40.0)],
                                  "route string, depart_id int, dest_id int, mean_minutes double")
    m = mo.fit_network_model(train, vocab, means, mo.GBTParams(max_iter=15, max_depth=4))
    scored = m.score(test)
    rmse = scored.select(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("label"), 2)))).first()[0]
    base = scored.select(F.sqrt(F.avg(F.pow(F.col("mean_minutes") - F.col("label"), 2)))).first()[0]
    assert math.isfinite(rmse) and rmse < base
    path = str(tmp_path / "model")
    m.save(path)
    again = mo.NetworkModel.load(spark, path).score(test)
    a = sorted(r["predicted"] for r in scored.collect())
    b = sorted(r["predicted"] for r in again.collect())
    assert a == b
    imp = m.feature_importance().collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9 and [r["rank"] for r in imp] == [1, 2, 3, 4]


def test_many_routes_and_stops_need_few_bins(spark, tmp_path, monkeypatch):
    """Each of 30 made-up routes runs at its own pace. With 8 bins at most, trees still tell them apart."""
    monkeypatch.setattr(mo, "MOST_BINS", 8)
    df = spark.range(6000).select(
        F.concat(F.lit("R"), F.col("id") % 30).alias("route"), (F.col("id") % 30).cast("int").alias("route_code"),
        (F.col("id") % 30).cast("int").alias("depart_id"), (F.col("id") % 30 + 1).cast("int").alias("dest_id"), F.lit(20.0).alias("mean_minutes"),
        (F.col("id") % 1440).cast("int").alias("minutes_from_midnight"), (F.col("id") % 7).cast("int").alias("weekday"), F.lit(1.0).alias("weight"),
        (20 + F.col("id") * 7 % 30).cast("double").alias("label"))
    vocab = df.select("route", "route_code").distinct()
    means = df.select("route", "depart_id", "dest_id", "mean_minutes").distinct()
    params = mo.GBTParams(max_iter=30, max_depth=5, step_size=0.3, min_instances_per_node=20)
    m = mo.fit_network_model(df, vocab, means, params)
    assert m.model.stages[-1].getMaxBins() == 32 and m.model.stages[-1].numFeatures == 5
    m.save(str(tmp_path / "model"))
    again = mo.NetworkModel.load(spark, str(tmp_path / "model")).score(df)
    assert set(again.columns) == {*df.columns, "predicted"}
    naive = mo.fit_feature_set(df, "naive_network", params, 30)
    assert naive.stages[-1].getMaxBins() == 32 and naive.stages[-1].numFeatures == 8
    for scored in (m.score(df), again, naive.transform(mo.feature_frame(df, "naive_network", 30))):
        assert scored.agg(F.max(F.abs(F.col("predicted") - F.col("label")))).first()[0] < 2
    imp = {r.feature: r.importance for r in m.feature_importance().collect()}
    assert set(imp) == set(mo.FEATURES) and imp["route_code"] > 0.9 and abs(sum(imp.values()) - 1) < 1e-9


def test_missing_mean_falls_back_to_route_then_global(spark):
    enc = spark.createDataFrame([("R0", None), ("R9", None), ("R0", 5.0)], "route string, mean_minutes double")
    route_means = spark.createDataFrame([("R0", 11.0)], "route string, route_mean double")
    got = sorted((r["route"], r["mean_minutes"]) for r in mo.fill_mean(enc, route_means, 7.0).collect())
    assert got == [("R0", 5.0), ("R0", 11.0), ("R9", 7.0)]


def test_feature_sets_fit_and_score(spark):
    df = _planted(spark, n=600).withColumn("is_holiday", F.col("weekday") == 6).withColumn("is_long_holiday", F.lit(False))
    for fs in mo.FEATURE_SETS:
        m = mo.fit_feature_set(df, fs, mo.GBTParams(max_iter=3, max_depth=3), n_routes=3)
        out = m.transform(mo.feature_frame(df, fs, 3))
        assert out.filter(F.col("predicted").isNull()).count() == 0
    seg = df.filter("route = 'R0'")
    m = mo.fit_segment_model(seg, mo.GBTParams(max_iter=5, max_depth=5, step_size=0.05, min_instances_per_node=20))
    assert m.transform(mo.feature_frame(seg, "single_segment")).count() == seg.count()
