"""Base classes and shared helpers for estimators and fitted models."""

from abc import abstractmethod
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.concurrency import run_concurrently
from tillcast.functions.dates import timestamp_ntz_literal
from tillcast.operators.evaluation import PREDICTION
from tillcast.operators.folds import RowSets
from tillcast.schema import HOUR, STORE


class ConvergenceError(ArithmeticError):
    """Raised when a solver fails to converge within its iteration limit."""


class FittedModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a `prediction` column. Features are bound by name, and the names are saved with the model."""

    numbers = Param(Params._dummy(), "numbers", "the fitted arrays, by name")
    heldOutFrom = Param(
        Params._dummy(), "heldOutFrom", "the first hour that was kept out of training"
    )

    def __init__(self, input_cols: Sequence[str] = (), **numbers):
        super().__init__()
        self._set(
            inputCols=list(input_cols),
            numbers={k: np.asarray(v).tolist() for k, v in numbers.items()},
        )

    def fitted(self, name: str) -> np.ndarray:
        return np.asarray(self.getOrDefault(self.numbers)[name])

    def holding_out(self, first_hour: datetime) -> Self:
        """Record the start of the holdout period, so that monitoring scores the model on unseen hours only."""
        return self._set(heldOutFrom=str(first_hour))

    def unseen(self) -> Column:
        """Return a predicate for rows after the training period. Always true if no holdout start was recorded."""
        if not self.isSet(self.heldOutFrom):
            return F.lit(True)
        return F.col(HOUR) >= timestamp_ntz_literal(self.getOrDefault(self.heldOutFrom))

    def prediction(self) -> Column:
        return self.choose({0: self}, "0")

    @classmethod
    @abstractmethod
    def choose(cls, models: Mapping[int, Self], key_expr: str) -> Column:
        """Return each row's prediction from the model selected by the SQL expression `key_expr`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTION, self.prediction())


class FormulaModel(FittedModel):
    """A model evaluated as a single SQL expression, so scoring stays inside whole-stage code generation."""

    @abstractmethod
    def formula(self) -> str: ...

    @classmethod
    def choose(cls, models: Mapping[int, Self], key_expr: str) -> Column:
        cases = " ".join(
            f"WHEN {model_id} THEN {model.formula()}"
            for model_id, model in models.items()
        )
        return F.expr(f"CASE {key_expr} {cases} END")


class ArrayModel(FittedModel):
    """A model that is too large for a SQL expression, and is evaluated on Arrow batches instead."""

    @abstractmethod
    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to one prediction per row."""

    @classmethod
    def choose(cls, models: Mapping[int, Self], key_expr: str) -> Column:
        (features,) = {tuple(model.getInputCols()) for model in models.values()}
        predictors = {model_id: model.predictor() for model_id, model in models.items()}

        @F.pandas_udf("double")
        def predict(model_ids: pd.Series, inputs: pd.DataFrame) -> pd.Series:
            predictions = pd.Series(np.nan, index=inputs.index)
            for model_id, group in inputs.groupby(model_ids):
                predictions[group.index] = predictors[model_id](group.to_numpy())
            return predictions

        return predict(
            F.expr(key_expr), F.expr(f"struct({', '.join(as_doubles(features))})")
        )


class SharedPassEstimator(Estimator):
    """Base class for dataclass estimators that fit multiple training sets in shared passes over the data."""

    def __post_init__(self):
        Estimator.__init__(self)

    @abstractmethod
    def fit_each(
        self, df: DataFrame, training_sets: RowSets
    ) -> dict[Hashable, FittedModel]:
        """Fit one model per training set. Each model depends only on the rows in its own set."""

    @classmethod
    def fit_several(
        cls, estimators: Mapping[Hashable, Self], df: DataFrame, training_sets: RowSets
    ) -> dict[Hashable, dict[Hashable, FittedModel]]:
        """Run `fit_each` concurrently for several estimators of this class. Override to share passes between them."""
        fit_tasks = {
            name: partial(estimator.fit_each, df, training_sets)
            for name, estimator in estimators.items()
        }
        return run_concurrently(df.sparkSession, fit_tasks)

    def _fit(self, df: DataFrame) -> FittedModel:
        return self.fit_each(df, {"all": F.lit(True)})["all"]


def as_doubles(columns: Iterable[str]) -> list[str]:
    """Build SQL casts to double that raise on null, which would become NaN in NumPy and silently corrupt a fit."""
    return [
        f"coalesce(double(`{name}`), raise_error('{name} must not be null')) AS `{name}`"
        for name in columns
    ]


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a pseudorandom hash per row that is stable across repartitioning and task retries."""
    key_cols = (
        [name for name in (STORE, HOUR) if name in df.columns]
        if HOUR in df.columns
        else df.columns
    )
    return F.xxhash64(F.lit(seed), *key_cols)


def require_rows(training_sets: RowSets, non_empty_indices: Iterable[int]) -> None:
    non_empty = set(non_empty_indices)
    empty_sets = [
        name for index, name in enumerate(training_sets) if index not in non_empty
    ]
    if empty_sets:
        raise ValueError(f"there are no rows to train on in {empty_sets}")
