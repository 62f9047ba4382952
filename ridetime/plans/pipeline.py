"""The travel-time pipeline as a chain of materialised stage tables.

Each stage writes a Parquet table under a work folder inside the cluster's
``spark.checkpoint.dir`` and later stages read that table back. This

* cuts lineage, so a lost executor only recomputes the current stage;
* lets a stopped run resume from the last completed table (a stage is
  complete when Spark committed its ``_SUCCESS`` marker);
* gives the planner real file sizes, so joins against small stage tables
  (segments, tolerances, means, vocabulary) are broadcast only when their
  measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and fall
  back to a shuffle join otherwise.

Stages over the same source tables share a folder, keyed by those tables'
files (sizes and modification times), the pipeline parameters and
``STAGE_VERSION``: a new ping file leaves the ingest as it is, and a changed
input never meets stale tables. Raise the version when a stage's contents
change. The session option ``ridetime.run_tag`` gives a run its own set of
stage tables (to time a cold run or to rebuild everything).
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.operators import events as ev
from ridetime.operators import network as net
from ridetime.operators import trips as tr
from ridetime.schemas import LAST_TRAIN_DATE, MAX_TOLERANCE_H, MIN_STOP_SPACING_M
from ridetime.sources import catalogue as cat
from ridetime.sources import feed
from ridetime.sources.landed import landed_manifest, read_events_csv
from ridetime.sources.tables import checkpoint_root, is_complete, listing_signature, path_exists, read_table, write_table

STAGE_VERSION = 2

FEED = ("stop_events", "feed_files")
NETWORK = (*FEED, "bus_stops", "network_overrides")
REQUESTS = (*NETWORK, "journey_requests")
HOLIDAYS = (*NETWORK, "holiday_calendar")
#: Source tables of the stages that do not read all of ``NETWORK``, or read more.
STAGE_SOURCES = dict.fromkeys(
    ["file_audit", "rejected_files", "accepted_events", "clean_events", "cleaning_counts", "route_vocabulary", "stop_traffic", "stop_sequences", "file_profiles"], FEED
) | dict.fromkeys(["validated_requests", "rejected_requests", "baseline_journey_legs", "predicted_journey_legs", "predicted_journeys"], REQUESTS) | {"feature_set_predictions": HOLIDAYS}


@dataclass(frozen=True)
class Params:
    """Pipeline parameters that change stage contents."""

    last_train_date: str = LAST_TRAIN_DATE
    min_stop_spacing_m: float = MIN_STOP_SPACING_M
    max_tolerance_h: int = MAX_TOLERANCE_H


class Pipeline:
    """Stage tables of one source folder. Methods return DataFrames over written tables."""

    def __init__(self, spark: SparkSession, source_dir: str, params: Params | None = None, work_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.params = params or Params()
        self.work_dir = work_dir
        self._folders: dict[tuple[str, ...], str] = {}
        self._memo: dict[str, DataFrame] = {}

    # -- infrastructure -------------------------------------------------
    def _folder(self, sources: tuple[str, ...]) -> str:
        if self.work_dir:
            return self.work_dir
        if sources in self._folders:
            return self._folders[sources]
        folders = [f"{t}.parquet" for t in sources] + ["landed"] * self._feed_is_csv()
        sig = {
            "source": os.path.abspath(self.source_dir) if "://" not in self.source_dir else self.source_dir,
            "files": {f: listing_signature(self.spark, f"{self.source_dir}/{f}") for f in folders},
            "params": asdict(self.params),
            "version": STAGE_VERSION,
            "run_tag": self.spark.conf.get("ridetime.run_tag", ""),
        }
        key = hashlib.sha256(json.dumps(sig, sort_keys=True, default=str).encode()).hexdigest()[:20]
        self._folders[sources] = f"{checkpoint_root(self.spark)}/ridetime-stages/{key}"
        return self._folders[sources]

    def source(self, name: str) -> DataFrame:
        """A source table. Where there is no ``stop_events.parquet``, the feed is read from the CSV files in ``landed/``."""
        if name in FEED and self._feed_is_csv():
            read = read_events_csv if name == "stop_events" else landed_manifest
            return read(self.spark, f"{self.source_dir}/landed")
        return read_table(self.spark, self.source_dir, name)

    def _feed_is_csv(self) -> bool:
        return not path_exists(self.spark, f"{self.source_dir}/stop_events.parquet")

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
        """Read stage ``name``, building and writing it first unless a completed table exists."""
        if name in self._memo:
            return self._memo[name]
        path = self.stage_path(name)
        if not is_complete(self.spark, path):
            write_table(build(), path, partition_by)
        df = self.spark.read.parquet(path)
        self._memo[name] = df
        return df

    def stage_path(self, name: str) -> str:
        return f"{self._folder(STAGE_SOURCES.get(name.split("/")[0], NETWORK))}/{name}"

    # -- ingest ---------------------------------------------------------
    def file_audit(self) -> DataFrame:
        return self.stage("file_audit", lambda: feed.audit_files(self.source("stop_events"), self.source("feed_files")))

    def rejected_files(self) -> DataFrame:
        return self.stage("rejected_files", lambda: feed.rejection_report(self.file_audit()))

    def accepted_events(self) -> DataFrame:
        """Typed rows of accepted files, stored partitioned by file date.

        Each task writes the rows it reads, one file for each date among them. The feed
        keeps the rows of a landed file together, so these are few, and no row is shuffled.
        """
        self.rejected_files()

        def build() -> DataFrame:
            return feed.accepted_events(self.source("stop_events"), self.file_audit(), self.source("feed_files"))

        return feed.feed_columns_only(self.stage("accepted_events", build, partition_by=["file_date"]))

    def clean_events(self) -> DataFrame:
        return self.stage("clean_events", lambda: ev.clean_events(self.accepted_events()))

    def cleaning_counts(self) -> DataFrame:
        return self.stage("cleaning_counts", lambda: ev.cleaning_counts(self.accepted_events()))

    # -- network --------------------------------------------------------
    def stop_catalogue(self) -> DataFrame:
        """One record per stop id (a small dimension, derived on read)."""
        return cat.stop_catalogue(self.source("bus_stops"))

    def route_vocabulary(self) -> DataFrame:
        return self.stage("route_vocabulary", lambda: net.route_vocabulary(self.accepted_events()))

    def supported_routes(self) -> DataFrame:
        """Vocabulary routes not excluded by hand (written as the supported route list)."""
        return self.stage("supported_routes", lambda: net.supported_routes(self.route_vocabulary(), self.source("network_overrides")))

    def stop_traffic(self) -> DataFrame:
        return self.stage("stop_traffic", lambda: net.stop_traffic(self.clean_events()))

    def stop_sequences(self) -> DataFrame:
        return self.stage("stop_sequences", lambda: net.stop_sequences(self.clean_events()))

    def thinned_stops(self) -> DataFrame:
        return self.stage(
            "thinned_stops",
            lambda: net.thin_stops(self.stop_traffic(), self.stop_catalogue(), self.stop_sequences(),
                                   self.supported_routes(), self.params.min_stop_spacing_m),
        )

    def selected_stops(self) -> DataFrame:
        return self.stage("selected_stops", lambda: net.select_stops(self.thinned_stops()))

    def segments(self) -> DataFrame:
        return self.stage("segments", lambda: net.segments(self.selected_stops()))

    # -- tolerances and trips --------------------------------------------
    def departure_matches(self, window_h: int | None = None) -> DataFrame:
        h = max(window_h or 0, self.params.max_tolerance_h)
        return self.stage(f"departure_matches_{h}h", lambda: tr.departure_matches(self.clean_events(), self.segments(), h * 3600))

    def tolerance_curve(self) -> DataFrame:
        return self.stage("tolerance_curve", lambda: tr.tolerance_curve(self.departure_matches(), self.segments(), self.params.max_tolerance_h))

    def tolerances(self) -> DataFrame:
        return self.stage("tolerances", lambda: tr.ideal_tolerances(self.tolerance_curve(), self.params.max_tolerance_h))

    def trip_samples(self) -> DataFrame:
        return self.stage(
            "trip_samples",
            lambda: tr.trip_samples(self.departure_matches(), self.tolerances(), self.params.last_train_date),
            partition_by=["split"],
        )

    # -- features, models -------------------------------------------------
    def segment_means(self) -> DataFrame:
        from ridetime.operators.features import segment_means

        return self.stage("segment_means", lambda: segment_means(self.trip_samples()))

    def encoded(self) -> DataFrame:
        from ridetime.operators.features import encode

        return self.stage(
            "encoded_samples",
            lambda: encode(self.trip_samples(), self.route_vocabulary(), self.segment_means()),
            partition_by=["split"],
        )

    def model_dir(self) -> str:
        return self.stage_path("network_model")

    def network_model(self, params=None):
        """The fitted network model, trained once and saved with its vocabulary and means."""
        from ridetime.operators.models import GBTParams, NetworkModel, fit_network_model

        path = self.model_dir()
        if "network_model" not in self._memo:
            if not is_complete(self.spark, f"{path}/global_mean"):
                train = self.encoded().filter("split = 'train'")
                m = fit_network_model(train, self.route_vocabulary(), self.segment_means(), params or GBTParams())
                m.save(path)
            self._memo["network_model"] = NetworkModel.load(self.spark, path)
        return self._memo["network_model"]

    def test_predictions(self) -> DataFrame:
        def build():
            test = self.encoded().filter("split = 'test'")
            return self.network_model().score(test).select(
                "route", "depart_id", "dest_id", "plate", "departure_time", "subset", "label", "predicted", "travel_s"
            )

        return self.stage("test_predictions", build)

    # -- corrections ------------------------------------------------------
    def corrected_stops(self) -> DataFrame:
        from ridetime.operators.corrections import remove_stops

        return self.stage("corrected_stops", lambda: remove_stops(self.selected_stops(), self.source("network_overrides")))

    def corrected_tolerances(self) -> DataFrame:
        from ridetime.operators.corrections import carry_tolerances
        from ridetime.operators.network import segments as make_segments

        def build():
            segs = make_segments(self.corrected_stops())
            matches = tr.departure_matches(self.clean_events(), segs, self.params.max_tolerance_h * 3600)
            return carry_tolerances(segs, self.tolerances(), matches, self.params.max_tolerance_h)

        return self.stage("corrected_tolerances", build)
