"""Scratch storage in the cluster's shared checkpoint folder, deleted when the application exits."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, collect_set, to_json

from grainhouse.session import configured
from grainhouse.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, a finished query's shuffle files remain until its plan is garbage-collected.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_working_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch files when it exits, so that long-running applications do not accumulate them."""
    with Folder(
        spark.sparkContext, _get_working_folder(spark)
    ).temporary_child() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def frugal_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scratch scope in which Spark also deletes each query's shuffle files as soon as it finishes."""
    with scratch_scope(spark), configured(spark, _SHUFFLE_CLEANUP_CONFIG):
        yield


def staged(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass DataFrame job to materialize its result and clean up its intermediate files."""

    @wraps(job)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, "result")
        with frugal_scope(spark):
            result = job(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to shared storage and reading it back.

    The copy survives executor loss, and its file sizes give the optimizer accurate statistics
    in iterative jobs, where size estimates would otherwise grow without bound.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_partitions(
    df: DataFrame, partition_col: Column | str
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and collect its distinct partition values, for partition pruning in a merge."""
    # Wrapping each value in an array preserves nulls, and JSON formats dates to match the partition folder names.
    materialized_df, metrics = materialize_measured(
        df, values=to_json(collect_set(array(partition_col)))
    )
    return materialized_df, [value for (value,) in json.loads(metrics["values"])]


def get_application_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder that outlives all scopes and is deleted when the application exits."""
    return _create_application_folder(spark.sparkContext, _get_shared_folder(spark))


def _get_working_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or get_application_folder(spark)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _create_application_folder(context: SparkContext, shared_folder: str) -> str:
    return Folder(context, shared_folder).child_until_exit()
