"""Concurrent retraining and scoring streams that share only a folder of versioned models."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.models.base import FittedModel
from tillcast.models.calendar_trees import (
    BAG,
    CELL,
    CELL_SUM_COLUMNS,
    CalendarModel,
    CalendarTrees,
)
from tillcast.operators.features import select_model_inputs
from tillcast.operators.requests import RESPONSE_COLUMNS, score_requests
from tillcast.operators.upserts import add_rows
from tillcast.schema import CALENDAR, HOURLY_HISTORY, SCORE_REQUESTS, to_ddl
from tillcast.sources import files
from tillcast.sources.model_store import (
    ModelUnreadable,
    has_model,
    load_model,
    save_model,
)
from tillcast.sources.sinks import write_table
from tillcast.sources.snapshots import Batch, SnapshotTable
from tillcast.streaming.runner import Pace, StreamRun, batch_folder, read_batches


class Retrainer:
    """Merges each batch of hourly data into the stored cell sums and saves a model refitted on the totals.

    The sums are sufficient statistics for the full history, so refit cost does not grow with its length.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = files.join_path(folder, "model_versions")
        self.trees = CalendarTrees()
        self.sums = SnapshotTable(
            spark, files.join_path(folder, "cell_sums"), CELL_SUM_COLUMNS
        )

    def __call__(self, hours: DataFrame, batch: Batch) -> None:
        self.sums.merge(
            self.trees.cell_sums(select_model_inputs(hours, CALENDAR)),
            partial(add_rows, keys=[CELL, BAG]),
            batch,
        )
        model_path = files.join_path(self.versions, f"{batch.number + 1:010d}")
        if has_model(self.spark, model_path):
            return
        fit_results = self.trees.fit_cell_sums(
            self.sums.read().withColumn("chain", F.lit(0)), ["chain"]
        ).collect()
        if fit_results:
            save_model(
                self.spark,
                CalendarModel(CALENDAR, forecasts=fit_results[0].forecasts),
                model_path,
            )


class LatestModelScorer:
    """Scores each batch of requests with the latest fully saved model."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = files.join_path(folder, "model_versions")
        self.location = files.join_path(folder, "versioned_answers")
        self._loaded: tuple[str, FittedModel] | None = None

    def __call__(self, requests: DataFrame, batch: Batch) -> None:
        output_path = batch_folder(self.location, batch)
        # Never overwrite committed responses, even if a newer model is saved before their batch is replayed.
        if not files.is_write_complete(self.spark, output_path):
            version, model = self._newest()
            write_table(
                score_requests(requests, model).withColumn(
                    "model_version", F.lit(int(version))
                ),
                output_path,
            )

    def answers(self) -> DataFrame:
        return read_batches(
            self.spark,
            self.location,
            to_ddl({**RESPONSE_COLUMNS, "model_version": "int"}),
        )

    def _newest(self) -> tuple[str, FittedModel]:
        for version in reversed(files.list_names(self.spark, self.versions)):
            if self._loaded and self._loaded[0] == version:
                return self._loaded
            if has_model(self.spark, files.join_path(self.versions, version)):
                self._loaded = version, load_model(
                    self.spark, files.join_path(self.versions, version)
                )
                return self._loaded
        raise ModelUnreadable(f"no model has been saved in {self.versions} yet")


class ModelRefreshRun(NamedTuple):
    training: StreamingQuery
    scoring: StreamingQuery
    scorer: LatestModelScorer


@contextmanager
def refreshing(
    hours: DataFrame, requests: DataFrame, folder: str, pace: Pace = Pace()
) -> Iterator[ModelRefreshRun]:
    """Start the retraining and scoring queries and stop them on exit.

    Scoring starts after training has processed the existing hourly data, so that a model is available.
    """
    spark = hours.sparkSession
    with StreamRun(spark, "retrainer", folder, pace).running(
        hours, Retrainer(spark, folder)
    ) as training_query:
        training_query.processAllAvailable()
        scorer = LatestModelScorer(spark, folder)
        with StreamRun(spark, "scorer", folder, pace).running(
            requests, scorer
        ) as scoring_query:
            yield ModelRefreshRun(training_query, scoring_query, scorer)


def model_refresh_stream(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Retrain as hourly data arrives, and score requests with the latest model without a restart.

    Each batch of hourly data adds a model to `model_versions`. Every request gets exactly one response in
    `versioned_answers`, tagged with the `model_version` that was current when its batch began.
    """
    run = StreamRun(spark, "refresh", output, pace)
    with refreshing(
        run.read(source, HOURLY_HISTORY),
        run.read(source, SCORE_REQUESTS),
        run.folder,
        pace,
    ) as streams:
        streams.scoring.processAllAvailable()
        # Poll both queries so that a failure in either terminates the job.
        while pace.every and not (
            streams.training.awaitTermination(1) or streams.scoring.awaitTermination(1)
        ):
            pass
    return streams.scorer.answers()
