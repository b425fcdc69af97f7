"""Corpus table definitions and helpers for passing input columns through operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from grainhouse.sources.table import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
LABELS = Table(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, key=("doc_id",)
)
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    key=("conv_id", "turn"),
)

# Non-null composite key used to identify and sort documents.
KEY = ("id", "version")
TEXT = "document.text"

_MAX_ID = 2**63 - 1


def scan_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``item_id`` (in its source type) and ``text`` of the benchmark items to exclude from training."""
    return spark.read.parquet(f"{source_dir}/benchmark.parquet").select(
        "item_id", "text"
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct and add its key, so intermediate columns cannot collide with inputs."""
    return docs.select(
        struct("*").alias("document"),
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("version"),
    )


def wrap_distinct_documents(docs: DataFrame) -> DataFrame:
    """Apply :func:`wrap_documents` and deduplicate on the document key."""
    return wrap_documents(docs).dropDuplicates(list(KEY))


def unwrap_documents(
    wrapped_df: DataFrame, *names: str, **columns: Column
) -> DataFrame:
    """Restore the input columns and add the named and computed columns, replacing any with the same name."""
    result_columns = {name: col(name) for name in names} | columns
    input_names = wrapped_df.schema["document"].dataType.names
    input_columns = {
        name.lower() if name.lower() in result_columns else name: col("document")[name]
        for name in input_names
    }
    return wrapped_df.select(
        *(
            column.alias(name)
            for name, column in (input_columns | result_columns).items()
        )
    )
