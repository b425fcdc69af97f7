"""File stream sources and exactly-once micro-batch processing."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grainhouse.sources.raw import read_table, get_table_path
from grainhouse.sources.scratch import new_scratch_path, scratch_scope
from grainhouse.sources.table import Table
from grainhouse.sources.warehouse import Warehouse

# Called with a warehouse, a micro-batch and its 1-based batch number.
BatchLoad = Callable[[Warehouse, DataFrame, int], None]

# Keep files small enough that a large micro-batch can be read by many tasks in parallel.
_MAX_ROWS_PER_FILE = 125_000


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the table's declared schema."""
    # Override maxFileAge: by default Spark skips late files more than a week older than the newest one.
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, source_dir: str, table: Table, batches: int = 3
) -> DataFrame:
    """Replay a raw table as a stream of approximately ``batches`` micro-batches.

    A file cannot be split across micro-batches, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, source_dir, table)
    path = get_table_path(source_dir, table)
    if len(df.inputFiles()) < batches:
        path = new_scratch_path(spark, table.name)
        rows_per_file = min(math.ceil(df.count() / batches), _MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(table.schema).parquet(path)
    return read_stream(spark, path, table, math.ceil(len(df.inputFiles()) / batches))


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    loader: BatchLoad,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies ``loader`` to each micro-batch.

    The query triggers at ``trigger_interval`` (e.g. ``"1 minute"``) or, if that is omitted, processes all
    available input and stops.

    Each micro-batch is a separate warehouse run, so committed steps are skipped when Spark replays it after a
    restart. The checkpoint is stored in the warehouse because neither is usable without the other.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            loader(
                Warehouse(
                    batch_df.sparkSession,
                    warehouse.root,
                    f"stream {name}, batch {batch_id}",
                ),
                batch_df,
                batch_id + 1,
            )

    writer = stream_df.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
