"""Sharding by extendible hashing.

See Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", TODS 1979. A bucket holds the rows whose
hash begins with its prefix, and is split on the next bit only if it exceeds the size limit. A directory,
indexed by as many bits as the longest prefix (the global depth), maps hashes to buckets. When a corpus grows,
only the buckets that overflow change; all other shards keep their ids and their rows.

A prefix is encoded as an integer with a leading sentinel 1 bit. The empty prefix is 1, and the children of
bucket ``b`` are ``2 * b`` and ``2 * b + 1``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from grainhouse.llm.corpus import TEXT, unwrap_documents, wrap_documents
from grainhouse.operators.skew import join_summary, repartition_for_fanout, with_offsets
from grainhouse.sources.scratch import materialize, materialize_measured, staged

# Bytes counted towards the shard size for each row, in addition to its text.
ROW_OVERHEAD = 64
SHARD_BYTES = 32 << 20

_HASH_BITS = 59
_BITS_PER_PASS = 12


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build the directory that maps each non-empty ``slot`` to its ``shard``, ``local_depth`` and ``global_depth``.

    Each entry also includes its bucket's ``bucket_bytes``, ``bucket_rows`` and maximum row size (``largest``).
    """
    return _directory_from_hashes(
        _with_hash_and_size(docs).select("hash", "bytes"), max_bytes
    )


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, directory: DataFrame | None = None
) -> DataFrame:
    """Add the columns ``n_bytes``, ``shard``, ``local_depth`` and ``page``, with at most ``max_bytes`` per page.

    Rows are hashed on ``doc_id``, or on the text if the id is null, and duplicates are preserved. Each shard
    has only page 0, unless rows with the same hash together exceed the limit. Those cannot be split by prefix,
    so they go to overflow pages. A page exceeds the limit only if it consists of a single oversized row.
    """
    directory = (
        build_shard_directory(docs, max_bytes) if directory is None else directory
    )
    is_overflow = (col("bucket_bytes") > max_bytes) & (col("bucket_rows") > 1)
    depth, has_overflow = directory.agg(
        F.max("global_depth"), bool_or(is_overflow)
    ).first()
    assigned = join_summary(
        _with_hash_and_size(docs).withColumn(
            "slot", _truncate_prefix(col("hash"), depth or 0)
        ),
        directory,
        ["slot"],
    )

    paged = assigned.filter(~is_overflow).withColumn("page", lit(0).cast("bigint"))
    if has_overflow:
        overflow_rows = materialize(
            assigned.filter(is_overflow).withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        # Rows are assigned to pages by start offset, so reserve enough headroom for the largest row.
        page = expr(f"offset DIV greatest({max_bytes} - largest + 1, 1)").alias("page")
        paged = paged.union(
            with_offsets(overflow_rows, ["shard"], ["serial"], "bytes").select(
                *assigned.columns, page
            )
        )
    return unwrap_documents(paged, "shard", "page", "local_depth", n_bytes=col("bytes"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per page, then the shard directory, to a new ``path``. Return the written rows."""
    directory = build_shard_directory(docs, max_bytes)
    sharded = repartition_for_fanout(
        assign_shards(docs, max_bytes, directory), "shard", "page"
    )
    sharded.sortWithinPartitions("shard", "page", "doc_id").write.partitionBy(
        "shard", "page"
    ).parquet(f"{path}/shards")
    directory.write.parquet(f"{path}/directory")
    return docs.sparkSession.read.schema(sharded.schema).parquet(f"{path}/shards")


def find_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame | None:
    """Look up rows by ``doc_id``, reading only the shard it hashes to. Return None if its slot has no directory entry."""
    directory = spark.read.parquet(f"{path}/directory")
    slot = _truncate_prefix(_hash_key(lit(doc_id).cast("bigint")), col("global_depth"))
    entry = directory.filter(col("slot") == slot).first()
    return entry and spark.read.parquet(f"{path}/shards/shard={entry['shard']}").filter(
        col("doc_id") == doc_id
    )


def _with_hash_and_size(docs: DataFrame) -> DataFrame:
    shard_key = when(col("document.doc_id").isNull(), col("version")).otherwise(
        col("id")
    )
    row_bytes = coalesce(octet_length(TEXT), lit(0)).cast("bigint") + ROW_OVERHEAD
    return wrap_documents(docs).select(
        "document", _hash_key(shard_key).alias("hash"), row_bytes.alias("bytes")
    )


def _hash_key(key: Column) -> Column:
    """Hash the key and encode the result as a full-length prefix."""
    return shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS) + (1 << _HASH_BITS)


def _truncate_prefix(
    prefix: Column, depth: Column | int, prefix_depth: int = _HASH_BITS
) -> Column:
    return call_function("shiftright", prefix, prefix_depth - lit(depth))


@staged
def _directory_from_hashes(hashes: DataFrame, max_bytes: int) -> DataFrame:
    hashes = materialize(hashes)
    buckets, depth_stats = materialize_measured(
        _split_buckets(hashes, max_bytes),
        least=F.min("local_depth"),
        greatest=F.max("local_depth"),
    )
    min_depth = depth_stats["least"] or 0
    max_depth = depth_stats["greatest"] or 0
    slots = hashes.select(
        _truncate_prefix(col("hash"), max_depth).alias("slot")
    ).distinct()
    prefixes = array(
        *(
            _truncate_prefix(col("slot"), depth, max_depth)
            for depth in range(min_depth, max_depth + 1)
        )
    )
    entries = slots.withColumn("shard", explode(prefixes)).join(buckets, "shard")
    return entries.withColumn("global_depth", lit(max_depth))


def _split_buckets(hashes: DataFrame, max_bytes: int) -> DataFrame:
    """Split buckets top-down from the empty prefix. Each pass aggregates several levels below the oversized buckets."""
    aggregations = (
        F.sum("bucket_bytes").alias("bucket_bytes"),
        F.sum("bucket_rows").alias("bucket_rows"),
        F.max("largest").alias("largest"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    rows = hashes.selectExpr(
        "bytes AS bucket_bytes",
        "1 AS bucket_rows",
        "bytes AS largest",
        "hash AS low",
        "hash AS high",
    )
    leaf_buckets = []
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS - 1
        rows = rows.withColumn("shard", _truncate_prefix(col("low"), max_depth))
        levels = (
            rows.groupBy("shard")
            .agg(*aggregations)
            .selectExpr(
                "*", f"explode(sequence({min_depth}, {max_depth})) AS local_depth"
            )
        )
        tree = levels.groupBy(
            _truncate_prefix(col("low"), col("local_depth")).alias("shard"),
            "local_depth",
        ).agg(*aggregations)

        needs_next_pass = col("splits") & (col("local_depth") == max_depth)
        should_split = (col("bucket_bytes") > max_bytes) & (col("low") < col("high"))
        tree, metrics = materialize_measured(
            tree.withColumn("splits", should_split), going_on=count_if(needs_next_pass)
        )
        children = tree.filter("splits").selectExpr(
            "explode(array(2 * shard, 2 * shard + 1)) AS shard"
        )
        reachable = children.union(
            tree.filter(col("local_depth") == min_depth).select("shard")
        )
        leaf_buckets.append(
            tree.filter("NOT splits")
            .join(reachable, "shard")
            .drop("low", "high", "splits")
        )
        if not metrics["going_on"]:
            break
        rows = join_summary(rows, tree.filter(needs_next_pass), ["shard"], "left_semi")
    return reduce(DataFrame.union, leaf_buckets)
