"""Helpers for running vectorised Python functions over a text column in bounded-size slices."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import SLICE_BYTES, slice_by_bytes

Batches = Iterator[pa.RecordBatch]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It must return one value per element of its input array."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, slice_bytes)]
        )

    return apply(F.col("text").cast("string"))


def map_text_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` on batches containing about `slice_bytes` of `text` each."""

    def apply(batches: Batches) -> Batches:
        return func(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], slice_bytes)
        )

    return df.withColumn("text", F.col("text").cast("string")).mapInArrow(apply, schema)


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object together with its code. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(cloudpickle.dumps(model)))


class _PickledWithCode(bytes):
    def __reduce_ex__(self, protocol: int):
        return pickle.loads, (bytes(self),)
