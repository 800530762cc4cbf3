"""Run this package's Python code on Arrow batches inside Spark tasks.

Python workers are reused across jobs and would otherwise stay at their peak memory usage. Whenever
a worker switches to another function, it first releases the memory left by the previous one.
"""

import ctypes
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from dialgraph.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Per-worker cache, cleared when the worker switches to another function.
worker_cache: dict[Any, Any] = {}


def make_batch_udf(
    spark: SparkSession, function: Callable[[list], Sequence], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a list of values to one result per value.

    ``function`` is broadcast along with any model bound to it, which must be of bounded size.
    """
    ship_package(spark)
    broadcast_function = spark.sparkContext.broadcast(function)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    function_id = uuid.uuid4()

    def apply(values: pa.Array) -> pa.Array:
        _switch_worker_function(function_id)
        return pa.array(broadcast_function.value(values.to_pylist()), arrow_type)

    # The UDF is deterministic. Marking it otherwise stops Catalyst from duplicating it in filters.
    return arrow_udf(apply, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""
    ship_package(df.sparkSession)
    function_id = uuid.uuid4()

    def apply(batches: Batches) -> Batches:
        _switch_worker_function(function_id)
        return function(batches)

    return df.mapInArrow(apply, schema)


def _switch_worker_function(function_id: uuid.UUID) -> None:
    if function_id in worker_cache:
        return
    worker_cache.clear()
    worker_cache[function_id] = True
    pa.default_memory_pool().release_unused()
    # Only glibc provides malloc_trim, and only its allocator needs an explicit trim.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
