"""Token sequences stored in training order.

Documents are packed into fixed-length sequences, a keyed permutation assigns each sequence a slot (its position
in training order), and each range of slots is written as one binary file of fixed-size records::

    <path>/shards/shard=<n>/part-*    one record per slot: little-endian token ids, then a terminator
    <path>/index/                     Parquet: the non-padding token count and document ids of each slot
    <path>/manifest.json              the layout, written last

A trainer reads the shards sequentially. It only needs to checkpoint the next slot, and resumes with a single seek.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, xxhash64

from grainhouse.llm.batches import (
    Columns,
    from_byte_buffer,
    apply_batch_udf,
    map_batch_stream,
    column_to_numpy,
    split_stream_by_key,
)
from grainhouse.llm.permutations import feistel
from grainhouse.llm.tokenizer import Tokenizer
from grainhouse.operators.skew import with_offsets
from grainhouse.session import get_shuffle_partitions
from grainhouse.sources.folder import Folder
from grainhouse.sources.scratch import frugal_scope, materialize, materialize_measured

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Every document ends in ``end_id``, and ``pad_id`` pads partial sequences."""

    sequence_length: int
    shard_sequences: int
    end_id: int
    pad_id: int
    key: int
    sequences: int = 0

    @property
    def dtype(self) -> np.dtype:
        """The dtype of a stored token id."""
        return np.dtype("<u2" if self.pad_id < 1 << 16 else "<u4")

    @property
    def terminator(self) -> str:
        """The record terminator. It is as wide as a token id and lets readers detect misaligned reads."""
        return "\n" * self.dtype.itemsize

    @property
    def stride(self) -> int:
        """The record size in bytes, including the terminator."""
        return (self.sequence_length + 1) * self.dtype.itemsize

    @property
    def shards(self) -> int:
        """The number of shard files. All but the last are full."""
        return math.ceil(self.sequences / self.shard_sequences)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    run_documents: int = 2048,
    passes: int = 3,
) -> ShardLayout:
    """Tokenize all rows and write them in training order to the new directory ``path``.

    Rows are hash-partitioned into runs of about ``run_documents``. Each run is packed contiguously, with documents
    spanning sequence boundaries, so only its last sequence is padded. Duplicate rows are kept, and null and empty
    texts are dropped. The output depends only on the rows and the arguments, not on input partitioning.

    The shards are written in ``passes`` sequential ranges, so shuffle files hold only one range's tokens
    at a time.
    """
    spark = docs.sparkSession
    layout = ShardLayout(
        sequence_length, shard_sequences, tokenizer.size, tokenizer.size + 1, key
    )
    with frugal_scope(spark):
        packed = materialize(
            _pack_sequences(docs, tokenizer, layout, run_documents), compression="zstd"
        )
        runs = with_offsets(
            materialize(packed.groupBy("run").count()), [], ["run"], "count"
        )
        runs, metrics = materialize_measured(runs, sequences=F.sum("count"))
        layout = replace(layout, sequences=metrics["sequences"] or 0)

        permute = partial(_permute_slots, layout=layout)
        slot = apply_batch_udf(
            spark, permute, "slot bigint", number=col("offset") + col("position")
        )["slot"]
        sequences = packed.join(runs, "run").select(
            explode(array(slot)).alias("slot"), "n_tokens", "doc_ids", "ids"
        )
        sequences.drop("ids").write.parquet(f"{path}/index")
        for shard_ids in np.array_split(np.arange(layout.shards), passes):
            if len(shard_ids):
                _write_shard_range(
                    sequences,
                    f"{path}/shards",
                    layout,
                    int(shard_ids[0]),
                    len(shard_ids),
                )
    Folder(spark.sparkContext, path).add_text(
        _MANIFEST, json.dumps(asdict(layout), indent=1)
    )
    return layout


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard files as one row per ``slot``, with its ``shard``, ``byte_offset`` and binary ``ids``."""
    layout = ShardLayout(
        **json.loads(Folder(spark.sparkContext, path).read_text(_MANIFEST))
    )
    if layout.shards:
        files = spark.read.format("binaryFile").load(f"{path}/shards")
    else:
        files = spark.range(0).selectExpr(
            "int(NULL) AS shard", "bigint(NULL) AS length", "binary(NULL) AS content"
        )
    records = files.selectExpr(
        "shard",
        "content",
        f"explode(sequence(0, length - 1, {layout.stride})) AS byte_offset",
    )
    return records.selectExpr(
        f"bigint(shard) * {layout.shard_sequences} + byte_offset DIV {layout.stride} AS slot",
        "shard",
        "byte_offset",
        f"substring(content, int(byte_offset) + 1, {layout.stride - len(layout.terminator)}) AS ids",
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per ``slot``, with ``n_tokens`` excluding padding and the source ``doc_ids`` in order."""
    return spark.read.parquet(f"{path}/index")


def stream_sequences(folder: str | Path, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences from a local or mounted directory, starting at ``first_slot``. Does not use Spark."""
    layout = ShardLayout(**json.loads(Path(folder, _MANIFEST).read_text()))
    first_shard, records_to_skip = divmod(first_slot, layout.shard_sequences)
    for shard in range(first_shard, layout.shards):
        (file,) = Path(folder, "shards", f"shard={shard}").glob("part-*")
        with file.open("rb") as reader:
            reader.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := reader.read(layout.stride):
                if len(record) < layout.stride or not record.endswith(
                    layout.terminator.encode()
                ):
                    raise ValueError(f"{file} is damaged before byte {reader.tell()}")
                yield np.frombuffer(record, layout.dtype, layout.sequence_length)


def _pack_sequences(
    docs: DataFrame, tokenizer: Tokenizer, layout: ShardLayout, run_documents: int
) -> DataFrame:
    num_runs = max(1, math.ceil(docs.count() / run_documents))
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter("text <> ''")
    ranked = texts.withColumn("rank", xxhash64("doc_id", "text")).withColumn(
        "run", pmod("rank", lit(num_runs))
    )
    pack = partial(_pack_runs, tokenizer=tokenizer, layout=layout)
    schema = (
        "run bigint, position bigint, n_tokens int, doc_ids array<bigint>, ids binary"
    )
    partitioned = ranked.repartitionById(
        min(num_runs, get_shuffle_partitions(docs.sparkSession)), col("run").cast("int")
    )
    return map_batch_stream(
        partitioned.sortWithinPartitions("run", "rank", "doc_id"), pack, schema
    )


def _pack_runs(
    stream: Iterator[pa.RecordBatch], tokenizer: Tokenizer, layout: ShardLayout
) -> Iterator[Columns]:
    for run, batches in split_stream_by_key(stream, "run"):
        packer = _SequencePacker(run, layout)
        for batch in batches:
            ids, offsets = tokenizer.encode_all(batch["text"])
            for doc_id, doc_tokens in zip(
                batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                packer.add(doc_id, doc_tokens)
            yield packer.take(pad=False)
        yield packer.take(pad=True)


class _SequencePacker:
    """Incrementally packs the tokens of one run into fixed-length sequences."""

    def __init__(self, run: int, layout: ShardLayout):
        self._run, self._layout = run, layout
        self._end = np.array([layout.end_id], layout.dtype)
        self._held = [self._end[:0]]
        self._n_held = 0
        self._doc_ids = []
        self._position = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Buffer a document's tokens, followed by the end-of-document token."""
        length = self._layout.sequence_length
        first_seq = self._n_held // length
        last_seq = (self._n_held + len(ids)) // length
        self._doc_ids += [[] for _ in range(len(self._doc_ids), last_seq + 1)]
        for seq_index in range(first_seq, last_seq + 1):
            self._doc_ids[seq_index].append(doc_id)
        self._held += [ids.astype(self._layout.dtype), self._end]
        self._n_held += len(ids) + 1

    def take(self, pad: bool) -> Columns:
        """Flush and return the complete sequences. With ``pad``, also pad and flush the remaining tokens."""
        length = self._layout.sequence_length
        dtype = self._layout.dtype
        ids = np.concatenate(
            [
                *self._held,
                np.full(-self._n_held % length * pad, self._layout.pad_id, dtype),
            ]
        )
        count = len(ids) // length
        sequences = {
            "run": np.full(count, self._run),
            "position": self._position + np.arange(count),
            "n_tokens": np.minimum(length, self._n_held - length * np.arange(count)),
            "doc_ids": self._doc_ids[:count],
            "ids": from_byte_buffer(
                ids.view(np.uint8), np.arange(count + 1) * length * dtype.itemsize
            ),
        }
        self._held, self._doc_ids = [ids[count * length :]], self._doc_ids[count:]
        self._n_held, self._position = len(self._held[0]), self._position + count
        return sequences


def _permute_slots(piece: pa.RecordBatch, layout: ShardLayout) -> Columns:
    return {
        "slot": feistel(column_to_numpy(piece, "number"), layout.sequences, layout.key)
    }


def _write_shard_range(
    sequences: DataFrame,
    path: str,
    layout: ShardLayout,
    first_shard: int,
    num_shards: int,
) -> None:
    """Sort and write each shard in one task. Spark's text writer passes the bytes through and commits the files."""
    df = sequences.select(
        "slot", "ids", expr(f"int(slot DIV {layout.shard_sequences})").alias("shard")
    )
    df = df.filter(col("shard").between(first_shard, first_shard + num_shards - 1))
    sorted_df = df.repartitionById(
        num_shards, col("shard") - first_shard
    ).sortWithinPartitions("shard", "slot")
    writer = (
        sorted_df.select("shard", col("ids").cast("string"))
        .write.mode("append")
        .partitionBy("shard")
    )
    writer.text(path, compression="none", lineSep=layout.terminator)
