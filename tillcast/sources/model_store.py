"""Model persistence in the native Spark ML format, with one folder per model type."""

import uuid

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.base import FittedModel
from tillcast.models.calendar_trees import CalendarModel
from tillcast.models.catalog import FINAL_MODEL_TYPE
from tillcast.schema import CALENDAR, STORE
from tillcast.sources import files
from tillcast.sources.sinks import write_table

_STORE_MODELS = f"{FINAL_MODEL_TYPE}_by_store"
_PROMOTED = "promoted"


class ModelUnreadable(RuntimeError):
    """Raised when a saved model is missing or corrupt."""


def model_path(folder: str, model_type: str = FINAL_MODEL_TYPE) -> str:
    return files.join_path(folder, f"{model_type}_model")


def has_model(
    spark: SparkSession, folder: str, model_type: str = FINAL_MODEL_TYPE
) -> bool:
    return files.is_write_complete(
        spark, files.join_path(model_path(folder, model_type), "metadata")
    )


def save_model(
    spark: SparkSession, model: Model, folder: str, model_type: str = FINAL_MODEL_TYPE
) -> None:
    """Save a model, creating the folder if needed and overwriting any existing model of the same type."""
    model.write().session(spark).overwrite().save(model_path(folder, model_type))


def promote_model(
    spark: SparkSession, model: Model, folder: str, model_type: str = FINAL_MODEL_TYPE
) -> None:
    """Atomically promote a model to be the active version, retaining previous versions."""
    promoted_path = files.join_path(model_path(folder, model_type), _PROMOTED)
    staging_path = files.join_path(promoted_path, f"_draft-{uuid.uuid4().hex}")
    model.write().session(spark).save(staging_path)
    files.commit_path(
        spark,
        staging_path,
        files.join_path(
            promoted_path, f"{len(files.list_names(spark, promoted_path)) + 1:010d}"
        ),
    )


def load_model(
    spark: SparkSession, folder: str, model_type: str = FINAL_MODEL_TYPE
) -> Model:
    """Load the active model. If it cannot predict, fail at load time rather than during scoring."""
    path = model_path(folder, model_type)
    for latest_version in files.list_names(spark, files.join_path(path, _PROMOTED))[
        -1:
    ]:
        path = files.join_path(path, _PROMOTED, latest_version)
    try:
        model = DefaultParamsReader.loadParamsInstance(path, spark)
        if isinstance(model, FittedModel):
            model.prediction()
    except Exception as error:
        raise ModelUnreadable(f"cannot load the model at {path}: {error}") from error
    return model


def save_store_models(models: DataFrame, folder: str) -> DataFrame:
    """Overwrite the per-store model table, writing from the executors, and return the stored table."""
    return write_table(models, files.join_path(folder, _STORE_MODELS))


def load_store_model(spark: SparkSession, folder: str, store_id: int) -> CalendarModel:
    path = files.join_path(folder, _STORE_MODELS)
    if not files.is_write_complete(spark, path):
        raise ModelUnreadable(f"there are no store models at {path}")
    model_row = (
        spark.read.parquet(path)
        .filter(F.col(STORE) == store_id)
        .select("forecasts")
        .first()
    )
    if model_row is None:
        raise ModelUnreadable(f"there is no model for store {store_id} at {path}")
    return CalendarModel(CALENDAR, forecasts=model_row.forecasts)
