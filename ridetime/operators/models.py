"""Boosted-tree travel-time models with Spark ML.

One network-wide ``GBTRegressor`` is trained on target-encoded features:
route code (categorical), segment training mean, minute of day and weekday
(categorical). Travel times scale with the segment: rush hours and weekends
change them by a factor. The trees therefore learn the ratio of a trip's
minutes to its segment's training mean (``scale``, at least one minute), with
row weights multiplied by scale², which makes the squared error of the ratio
exactly the squared error in minutes; scoring multiplies back by the scale.
This starts the boosting from the mean baseline, which trees could not
reproduce by themselves because continuous features are cut into ``maxBins``
bins. Categorical columns carry nominal ML attribute metadata, so
``VectorAssembler`` passes their arity to the trees. Missing segment means
fall back to the route's training mean, then the global training mean; the
fallbacks are saved next to the model so serving applies the same rule.
"""

from __future__ import annotations

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ridetime.operators.trips import SEG

FEATURES = ["route_code", "mean_minutes", "minutes_from_midnight", "weekday"]

#: Most values of a category, and most intervals of a number, that a tree weighs in one split.
#: Every node sums up each of them, so without a bound the fit grows with trips times routes.
MOST_BINS = 1024


@dataclass(frozen=True)
class GBTParams:
    """Boosted-tree settings (Spark names); defaults are the network preset.

    Shallow, well-populated trees with a small step: the ratio to the segment
    mean varies smoothly with the clock and the weekday, while trips carry
    heavy-tailed noise (missed records) that deep trees would chase.
    """

    max_iter: int = 60
    max_depth: int = 3
    step_size: float = 0.05
    min_instances_per_node: int = 200
    feature_subset: str = "all"
    subsampling_rate: float = 1.0
    seed: int = 42


# Preset for one segment's model: 500 trees, about 31 leaves, rate 0.05, 20 rows per leaf.
SEGMENT_PRESET = GBTParams(max_iter=500, max_depth=5, step_size=0.05, min_instances_per_node=20)
# Preset for comparing feature sets: fewer, faster steps, and the same for every set.
COMPARISON_PRESET = GBTParams(max_iter=20, max_depth=4, step_size=0.2, min_instances_per_node=20)


def _nominal(col: str, n: int):
    return F.col(col).cast("double").alias(col, metadata={"ml_attr": {"type": "nominal", "num_vals": int(n), "name": col}})


def model_frame(encoded: DataFrame, n_routes: int) -> DataFrame:
    """Feature columns with categorical metadata, ready for the pipeline."""
    return encoded.withColumn("route_code", _nominal("route_code", max(n_routes, 2))).withColumn(
        "weekday", _nominal("weekday", 7)
    ).withColumn("mean_minutes", F.col("mean_minutes").cast("double")).withColumn(
        "minutes_from_midnight", F.col("minutes_from_midnight").cast("double")
    )


def category_inputs(col: str, n: int) -> tuple[list, list[str], int]:
    """How trees take a category with codes 0 to ``n - 1``: pipeline stages, input columns and the bins these need.

    More than ``MOST_BINS`` codes are written as two digits, each a category of
    about √n values. Together they still tell every code from all others.
    """
    if n <= MOST_BINS:
        return [], [col], n
    base = math.isqrt(n - 1) + 1
    digits = {f"{col}_high": f"floor({col} / {base})", f"{col}_low": f"{col} % {base}"}
    values = ", ".join(f"CAST({value} AS INT) AS {name}_value" for name, value in digits.items())
    stages = [SQLTransformer(statement=f"SELECT *, {values} FROM __THIS__")]
    stages += [StringIndexer(inputCol=f"{name}_value", outputCol=name, handleInvalid="keep") for name in digits]
    return stages, list(digits), max(MOST_BINS, base + 1)


def _scale():
    """Per-row scale of the ratio target: the segment mean, at least one minute."""
    return F.greatest(F.col("mean_minutes"), F.lit(1.0))


def build_pipeline(params: GBTParams, n_routes: int) -> Pipeline:
    """Assembler and boosted trees on the ratio target, weighted by ``fit_weight``."""
    stages, route, bins = category_inputs("route_code", n_routes)
    gbt = GBTRegressor(
        featuresCol="features", labelCol="ratio", predictionCol="predicted_ratio", lossType="squared",
        maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
        minInstancesPerNode=params.min_instances_per_node, featureSubsetStrategy=params.feature_subset,
        subsamplingRate=params.subsampling_rate, seed=params.seed, maxBins=max(32, bins),
    )
    gbt = gbt.setWeightCol("fit_weight")
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=[*route, *FEATURES[1:]], outputCol="features", handleInvalid="error"), gbt])


def fallback_means(train_encoded: DataFrame) -> tuple[DataFrame, float]:
    """Per-route training mean of the label and the global training mean."""
    route = train_encoded.groupBy("route").agg(F.avg("label").alias("route_mean"))
    glob = train_encoded.agg(F.avg("label")).first()[0]
    return route, float(glob) if glob is not None else 0.0


def fill_mean(encoded: DataFrame, route_means: DataFrame, global_mean: float) -> DataFrame:
    """Replace a null segment mean by the route's training mean, else the global one."""
    return (
        encoded.join(route_means, "route", "left")
        .withColumn("mean_minutes", F.coalesce("mean_minutes", "route_mean", F.lit(global_mean)))
        .drop("route_mean")
    )


class NetworkModel:
    """A fitted pipeline plus what serving needs: vocabulary, segment means and fallbacks."""

    def __init__(self, model: PipelineModel, vocabulary: DataFrame, means: DataFrame, route_means: DataFrame, global_mean: float):
        self.model = model
        self.vocabulary = vocabulary
        self.means = means
        self.route_means = route_means
        self.global_mean = global_mean

    @property
    def n_routes(self) -> int:
        return int(self.vocabulary.agg(F.max("route_code")).first()[0] or 0) + 1

    def score(self, encoded: DataFrame) -> DataFrame:
        """Adds ``predicted`` to encoded rows (route_code, mean_minutes, minutes_from_midnight, weekday)."""
        df = fill_mean(encoded, self.route_means, self.global_mean)
        df = model_frame(df, self.n_routes)
        out = self.model.transform(df).select(*df.columns, "predicted_ratio")
        return out.withColumn("predicted", _scale() * F.col("predicted_ratio")).drop("predicted_ratio")

    def score_segments(self, rows: DataFrame) -> DataFrame:
        """Score rows keyed by segment with ``minute_of_day`` and ``weekday`` (codes and means looked up)."""
        seg = ["route", "depart_id", "dest_id"]
        df = (
            rows.join(self.vocabulary, "route", "left")
            .join(self.means.select(*seg, "mean_minutes"), seg, "left")
            .withColumn("minutes_from_midnight", F.col("minute_of_day"))
        )
        return self.score(df)

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        self.means.write.mode("overwrite").parquet(f"{path}/segment_means")
        self.route_means.write.mode("overwrite").parquet(f"{path}/route_means")
        spark = self.vocabulary.sparkSession
        spark.createDataFrame([(self.global_mean,)], "global_mean double").write.mode("overwrite").parquet(f"{path}/global_mean")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NetworkModel:
        return cls(
            PipelineModel.load(f"{path}/model"),
            spark.read.parquet(f"{path}/vocabulary"),
            spark.read.parquet(f"{path}/segment_means"),
            spark.read.parquet(f"{path}/route_means"),
            float(spark.read.parquet(f"{path}/global_mean").first()[0]),
        )

    def feature_importance(self) -> DataFrame:
        """Split-gain importances of the fitted trees, normalised to sum to 1, ranked. A route's digits count as one."""
        imp = self.model.stages[-1].featureImportances.toArray().tolist()
        spark = self.vocabulary.sparkSession
        rows = [("route_code", float(sum(imp[:-3]))), *zip(FEATURES[1:], imp[-3:])]
        df = spark.createDataFrame(rows, "feature string, importance double")
        w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
        return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def fit_network_model(train_encoded: DataFrame, vocabulary: DataFrame, means: DataFrame,
                      params: GBTParams = GBTParams(), weighted: bool = True) -> NetworkModel:
    """Fit one squared-error model for all routes (row weights from ``weight`` when ``weighted``)."""
    n_routes = int(vocabulary.agg(F.max("route_code")).first()[0] or 0) + 1
    route_means, global_mean = fallback_means(train_encoded)
    df = model_frame(fill_mean(train_encoded, route_means, global_mean), n_routes)
    base_w = F.col("weight") if weighted else F.lit(1.0)
    df = df.withColumn("ratio", F.col("label") / _scale()).withColumn("fit_weight", base_w * _scale() * _scale())
    model = build_pipeline(params, n_routes).fit(df)
    return NetworkModel(model, vocabulary, means, route_means, global_mean)


# ---------------------------------------------------------------- tuning


def sample_space(n_trials: int, seed: int = 42, max_iter: int = 20) -> list[GBTParams]:
    """Seeded random draws from the search space.

    learning rate 0.03-0.5 (log scale), minimum rows per leaf 1-2000, tree
    depth 8-11 (about 255-2047 leaves), feature fraction 0.7-1.0.
    """
    rng = random.Random(seed)
    out = []
    for _ in range(n_trials):
        lr = math.exp(rng.uniform(math.log(0.03), math.log(0.5)))
        out.append(GBTParams(
            max_iter=max_iter, max_depth=rng.randint(8, 11), step_size=round(lr, 6),
            min_instances_per_node=rng.randint(1, 2000), feature_subset=f"{rng.uniform(0.7, 1.0):.3f}", seed=42,
        ))
    return out


def _rmse_by_subset(scored: DataFrame) -> dict[str, float]:
    rows = scored.groupBy("subset").agg(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("label"), 2))).alias("rmse")).collect()
    return {r["subset"]: float(r["rmse"]) for r in rows}


def run_trials(fit_rows: DataFrame, valid_rows: DataFrame, vocabulary: DataFrame, means: DataFrame,
               space: list[GBTParams], parallelism: int = 2) -> DataFrame:
    """Fit each parameter set (distributed fits, a few at a time) and measure weekday/weekend RMSE."""
    spark = fit_rows.sparkSession
    fit_rows = fit_rows.persist()

    def one(i_p):
        i, p = i_p
        m = fit_network_model(fit_rows, vocabulary, means, p)
        r = _rmse_by_subset(m.score(valid_rows))
        return (i, json.dumps(asdict(p), sort_keys=True), r.get("weekday"), r.get("weekend"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as ex:
        results = list(ex.map(one, list(enumerate(space, start=1))))
    fit_rows.unpersist()
    return spark.createDataFrame(results, "trial int, params string, rmse_weekday double, rmse_weekend double")


def pareto_choice(trials: DataFrame) -> DataFrame:
    """Marks the Pareto front of (rmse_weekday, rmse_weekend) and the chosen front trial.

    A trial is dominated when another is <= in both and < in one. Computed
    with a running minimum over trials sorted by weekday RMSE (no pairwise
    join); the trials table holds one row per trial.
    """
    a, b = F.col("rmse_weekday"), F.col("rmse_weekend")
    per_a = trials.groupBy("rmse_weekday").agg(F.min("rmse_weekend").alias("_min_b_same"))
    w = Window.orderBy("rmse_weekday").rowsBetween(Window.unboundedPreceding, -1)
    per_a = per_a.withColumn("_min_b_before", F.min("_min_b_same").over(w))
    t = trials.join(per_a, "rmse_weekday")
    dominated = F.coalesce(F.col("_min_b_before") <= b, F.lit(False)) | (F.col("_min_b_same") < b)
    t = t.withColumn("on_front", ~dominated & a.isNotNull() & b.isNotNull())
    best = t.filter("on_front").agg(F.min(F.struct(((a + b) / 2).alias("m"), F.col("trial").alias("trial"))).alias("c"))
    t = t.join(best.select(F.col("c.trial").alias("_chosen")), F.col("trial") == F.col("_chosen"), "left")
    return t.select("trial", "params", "rmse_weekday", "rmse_weekend", "on_front", F.col("_chosen").isNotNull().alias("chosen"))


def params_from_json(text: str) -> GBTParams:
    return GBTParams(**json.loads(text))


# ---------------------------------------------------------------- feature sets

# Model inputs of each feature set, in order; names marked categorical carry nominal metadata.
FEATURE_SETS = {
    "single_segment": ["minutes_from_midnight", "weekday"],
    "holiday": ["minutes_from_midnight", "weekday", "is_holiday", "is_long_holiday"],
    "naive_network": ["route_code", "origin_code", "dest_code", "minutes_from_midnight", "weekday"],
    "target_encoded": FEATURES,
    "weighted": FEATURES,
}
CATEGORICAL = {"route_code", "origin_code", "dest_code", "weekday"}


def feature_stages(feature_set: str, n_routes: int = 2) -> list:
    """Pipeline stages that build the ``features`` vector of a feature set.

    Stop ids of the naive network set are indexed with ``StringIndexer``
    (fitted on the training rows; unseen stops get their own code).
    """
    cols = FEATURE_SETS[feature_set]
    stages = []
    if feature_set == "naive_network":
        stages += [
            StringIndexer(inputCol="depart_id", outputCol="origin_code", handleInvalid="keep", stringOrderType="alphabetAsc"),
            StringIndexer(inputCol="dest_id", outputCol="dest_code", handleInvalid="keep", stringOrderType="alphabetAsc"),
        ]
    stages.append(VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="error"))
    return stages


def feature_frame(df: DataFrame, feature_set: str, n_routes: int = 2) -> DataFrame:
    """Casts the inputs of a feature set to double, marking route and weekday codes as categorical."""
    out = df
    for c in FEATURE_SETS[feature_set]:
        if c in ("origin_code", "dest_code"):
            continue
        if c == "route_code":
            out = out.withColumn(c, _nominal(c, max(n_routes, 2)))
        elif c == "weekday":
            out = out.withColumn(c, _nominal(c, 7))
        else:
            out = out.withColumn(c, F.col(c).cast("double"))
    return out


def fit_feature_set(train: DataFrame, feature_set: str, params: GBTParams = GBTParams(), n_routes: int = 2) -> PipelineModel:
    """Fit a boosted-tree pipeline on one feature set; 'weighted' uses the ``weight`` column.

    Routes and indexed stops are categories, see ``category_inputs``.
    """
    stages = feature_stages(feature_set, n_routes)
    frame = feature_frame(train, feature_set, n_routes)
    indexers = PipelineModel(stages=[]) if len(stages) == 1 else Pipeline(stages=stages[:-1]).fit(frame)
    sizes = {"route_code": n_routes} | {m.getOutputCol(): len(m.labelsArray[0]) + 1 for m in indexers.stages}
    categories = {c: category_inputs(c, n) for c, n in sizes.items()}
    used = [categories.get(c, ([], [c], 0)) for c in FEATURE_SETS[feature_set]]
    split = [stage for more, _, _ in used for stage in more]
    assembler = stages[-1].setInputCols([c for _, columns, _ in used for c in columns])
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="predicted", lossType="squared",
        maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
        minInstancesPerNode=params.min_instances_per_node, featureSubsetStrategy=params.feature_subset,
        subsamplingRate=params.subsampling_rate, seed=params.seed, maxBins=max(32, *(bins for _, _, bins in categories.values())),
    )
    if feature_set == "weighted":
        gbt = gbt.setWeightCol("weight")
    head = Pipeline(stages=[*split, assembler, gbt]).fit(indexers.transform(frame))
    return PipelineModel(stages=list(indexers.stages) + list(head.stages))


def feature_set_predictions(rows: DataFrame, segments: list[Row], n_routes: int, params: GBTParams, parallelism: int = 4) -> DataFrame:
    """Test trips of ``segments`` as each feature set predicts them: ``(feature_set, segment, actual, predicted, travel_s)``.

    ``rows`` are encoded trips with holiday flags. 'single' and 'holiday' are
    fitted for each segment on its own training trips, 'naive' and 'encoded'
    once on those of all segments. All sets predict the same trips, and no
    model sees a test trip. A segment (``n``: its training trips) too small for
    a tree to split is predicted by its training mean.
    """

    def of(df: DataFrame, some: list[Row]) -> DataFrame:
        return df.filter(reduce(Column.__or__, (reduce(Column.__and__, (F.col(c) == s[c] for c in SEG)) for s in some)))

    train, test = rows.filter("split = 'train'"), of(rows.filter("split = 'test'"), segments)

    def predict(name: str, features: str, own: Row | None = None) -> DataFrame:
        fit_rows, new_rows = (train, test) if own is None else (of(train, [own]), of(test, [own]))
        if own is not None and own["n"] < 2 * params.min_instances_per_node:
            scored = new_rows.withColumn("predicted", F.col("mean_minutes"))
        else:
            model = fit_feature_set(fit_rows, features, params, n_routes)
            scored = model.transform(feature_frame(new_rows, features, n_routes))
        return scored.select(F.lit(name).alias("feature_set"), *SEG, F.col("label").alias("actual"), "predicted", "travel_s")

    fits = [("naive", "naive_network"), ("encoded", "target_encoded")]
    fits += [(name, features, s) for s in segments for name, features in (("single", "single_segment"), ("holiday", "holiday"))]
    with ThreadPoolExecutor(parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(lambda fit: predict(*fit), fits))


def fit_segment_model(train_one_segment: DataFrame, params: GBTParams = SEGMENT_PRESET) -> PipelineModel:
    """The single-segment preset (minute of day, weekday): one stop pair's own boosted model."""
    return fit_feature_set(train_one_segment, "single_segment", params)


def single_pair_model(trips: DataFrame, last_train_date: str, n_trees: int, model_dir: str) -> DataFrame:
    """Fit one stop pair's model on its training trips, save it to ``model_dir`` and predict the later trips.

    ``trips`` has plate, departure_time and label (minutes). ``baseline`` is the
    training mean; with under 40 training trips it is the prediction too, as no
    leaf could have 20. No training trips: no rows.
    """
    clock = F.hour("departure_time") * 60 + F.minute("departure_time")
    rows = trips.withColumns({"minutes_from_midnight": clock, "weekday": F.weekday("departure_time")})
    early = F.to_date("departure_time") <= F.lit(last_train_date).cast("date")
    train, test = rows.filter(early), rows.filter(~early)
    known = train.agg(F.count("*").alias("n"), F.avg("label").alias("mean")).first()
    test = test.filter(F.lit(known.n > 0)).withColumn("baseline", F.lit(known["mean"]).cast("double"))
    if known.n < 2 * SEGMENT_PRESET.min_instances_per_node:
        return test.select("plate", "departure_time", "label", "baseline", F.col("baseline").alias("predicted"))
    model = fit_segment_model(train.checkpoint(), replace(SEGMENT_PRESET, max_iter=n_trees))
    model.write().overwrite().save(model_dir)
    return model.transform(feature_frame(test, "single_segment")).select("plate", "departure_time", "label", "baseline", "predicted")
