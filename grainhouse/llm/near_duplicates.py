"""Near-duplicate detection using a Jaccard similarity self-join on word shingles.

The Chosen Path search groups texts into candidate neighbourhoods. Within each, the shingle sets are compared exactly,
one tile (pair of blocks) at a time. A tile emits only a link count and a component label for each of its texts, so
the full edge list is never materialized.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from grainhouse.llm.batches import Columns, map_groups, map_batches, column_to_numpy
from grainhouse.llm.chosen_path import ChosenPathConfig, candidate_labels, embedding
from grainhouse.llm.corpus import (
    KEY,
    TEXT,
    unwrap_documents,
    wrap_documents,
    wrap_distinct_documents,
)
from grainhouse.llm.expressions import WORD_PATTERN
from grainhouse.llm.shingles import Shingles
from grainhouse.llm.vectors import component_labels, random_keys
from grainhouse.operators.graph.components import connected_components
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import materialize, staged

BLOCK_BYTES = 2 << 20

# Small batches keep their shingles in the CPU cache while each signature token is computed.
_SIGNATURE_BATCH_BYTES = 256 << 10
# Fixed overhead added to each text's byte size, to limit the row count in blocks of short texts.
_TEXT_OVERHEAD = 1024


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents by linking those whose ``shingle_words``-word shingle sets meet the Jaccard threshold.

    Text is split on ASCII whitespace with A to Z lowercased, and a text shorter than a shingle forms a single one.
    Adds ``n_links``, the number of other documents a row is linked to, including exact duplicates, and the
    ``class_id`` (the smallest ``doc_id``) and ``class_size`` of its connected component. A text without words
    has no links. There are no false positives, and each link is found with at least the configured recall.

    Exact duplicates are compared once. Distinct but similar texts take quadratic work, which is
    distributed across tiles of two blocks of about ``block_bytes`` each.
    """
    classes = _compute_classes(docs, shingle_words, search, block_bytes)
    return unwrap_documents(
        wrap_documents(docs)
        .withColumn("digest", _text_digest())
        .join(_force_shuffle_join(classes), "digest", "left"),
        class_id=when(isnull("first"), col("document.doc_id").cast("bigint")).otherwise(
            col("first.doc_id")
        ),
        class_size=coalesce("class_size", lit(1)),
        n_links=coalesce("n_links", lit(0)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate documents, keeping one row for the first document in each of the :func:`similarity_classes`."""
    classes = _compute_classes(docs, shingle_words, search, block_bytes)
    linked_docs = (
        wrap_documents(docs)
        .select(*KEY, _text_digest().alias("digest"))
        .join(classes, "digest")
    )
    duplicate_keys = (
        linked_docs.filter("id <> first.id OR version <> first.version")
        .select(*KEY)
        .distinct()
    )
    return unwrap_documents(
        wrap_distinct_documents(docs).join(duplicate_keys, list(KEY), "left_anti")
    )


def _text_digest() -> Column:
    """Return two hashes that identify a text. The search uses only one, as a collision just merges neighbourhoods."""
    return struct(col("version").alias("member"), xxhash64(lit(1), TEXT).alias("check"))


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, so the plan never switches to a broadcast."""
    return df.hint("merge")


@staged
def _compute_classes(
    docs: DataFrame, width: int, search: ChosenPathConfig, block_bytes: int
) -> DataFrame:
    """Return the ``digest`` and ``n_links`` of each linked text, with the ``first`` document and size of its class."""
    non_blank_docs = wrap_documents(docs).filter(col(TEXT).rlike(WORD_PATTERN))
    non_blank_docs = non_blank_docs.select(
        *KEY,
        col("document.doc_id").cast("bigint").alias("doc_id"),
        _text_digest().alias("digest"),
        TEXT,
    )
    size = octet_length("text") + lit(_TEXT_OVERHEAD).cast("bigint")
    doc_digests = non_blank_docs.select(
        "digest", size.alias("size"), struct(*KEY, "doc_id").alias("first")
    ).distinct()
    texts = materialize(
        doc_digests.groupBy("digest", "size").agg(
            F.min("first").alias("first"), count("*").alias("copies")
        )
    )

    verified = _verify_candidates(
        non_blank_docs.select(*KEY, "text"),
        _find_candidates(texts, non_blank_docs, width, search),
        width,
        search,
        block_bytes,
    )
    linked = texts.join(
        _merge_labels(verified, F.sum("links").alias("links")),
        col("digest") == col("member"),
        "left",
    )
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    linked = linked.select(
        "digest",
        "first",
        "copies",
        coalesce("part", "digest").alias("part"),
        n_links.alias("n_links"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    classes = linked.groupBy("part").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return join_summary(
        linked.select("digest", "part", "n_links"), classes, ["part"]
    ).drop("part")


@staged
def _find_candidates(
    texts: DataFrame, worded: DataFrame, width: int, search: ChosenPathConfig
) -> DataFrame:
    """Return the ``texts`` that have at least one candidate near-duplicate, each with its ``neighbourhood``."""
    signature_fn = partial(
        _compute_signatures, width=width, keys=random_keys(search.seed, search.tokens)
    )
    schema = "member bigint, check bigint, signature binary, sketch binary"
    signatures = map_batches(
        worded.select("digest", "text"), signature_fn, schema, _SIGNATURE_BATCH_BYTES
    )
    distinct_signatures = materialize(
        signatures.dropDuplicates(["member", "check"]).drop("check")
    )
    neighbourhoods = _merge_labels(
        candidate_labels(distinct_signatures, search)
    ).withColumnRenamed("part", "neighbourhood")
    return texts.join(neighbourhoods, col("digest.member") == col("member")).drop(
        "member"
    )


def _merge_labels(member_labels: DataFrame, *aggregations: Column) -> DataFrame:
    """Return one row per ``member`` with its component ID (``part``), connecting members that share a ``label``.

    A member has at most one label per bucket or tile, and they nearly always agree. Connected components
    are therefore computed only over the conflicting labels.
    """
    members = materialize(
        member_labels.groupBy("member").agg(
            collect_set("label").alias("labels"), *aggregations
        )
    )
    conflicts = members.filter(F.size("labels") > 1).selectExpr(
        "array_min(labels) AS group", "explode(labels) AS member"
    )
    components = connected_components(materialize(conflicts.distinct())).selectExpr(
        "member AS label", "part"
    )
    merged = members.withColumn("label", array_min("labels")).join(
        components, "label", "left"
    )
    return merged.withColumn("part", coalesce("part", "label")).drop("label", "labels")


def _compute_signatures(piece: pa.RecordBatch, width: int, keys: np.ndarray) -> Columns:
    member_hash, check_hash = piece["digest"].flatten()
    return {
        "member": member_hash,
        "check": check_hash,
        **embedding(Shingles(piece["text"], width).signatures(keys)),
    }


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    width: int,
    search: ChosenPathConfig,
    block_bytes: int,
) -> DataFrame:
    """Compare candidates exactly, returning a ``links`` count and component ``label`` per linked text (``member``) and tile."""
    block_counts = candidates.groupBy("neighbourhood").agg(
        ceil(F.sum("size") / block_bytes).alias("blocks")
    )
    sized_candidates = join_summary(candidates, block_counts, ["neighbourhood"]).select(
        "*", "first.id", "first.version"
    )
    tiles = (
        docs.join(_force_shuffle_join(sized_candidates), list(KEY))
        .dropDuplicates(list(KEY))
        .withColumn("block", pmod("digest.check", "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("neighbourhood", "low", "high", "block", "digest", "copies", "text")
    )
    compare_fn = partial(_compare_tiles, width=width, threshold=search.threshold)
    digest_type = "struct<member:bigint,check:bigint>"
    schema = f"member {digest_type}, label {digest_type}, links bigint"
    return map_groups(
        tiles, ["neighbourhood", "low", "high"], compare_fn, schema, order=["block"]
    ).filter("links > 0")


def _compare_tiles(
    piece: pa.RecordBatch, bounds: np.ndarray, width: int, threshold: float
) -> Columns:
    shingles = Shingles(piece["text"], width)
    copy_counts = column_to_numpy(piece, "copies")
    in_low_block = column_to_numpy(piece, "block") == column_to_numpy(piece, "low")
    link_counts = np.zeros(len(piece), np.int64)
    labels = np.arange(len(piece))
    is_diagonal = column_to_numpy(piece, "low") == column_to_numpy(piece, "high")
    for start, stop in pairwise(bounds.tolist()):
        split = start + in_low_block[start:stop].sum()
        # Skip tiles with an empty block, which can occur when a neighbourhood consists of a few long texts.
        if not is_diagonal[start] and split in (start, stop):
            continue
        is_similar = shingles.similarities(start, split, stop) >= threshold
        left, right = np.nonzero(
            np.triu(is_similar, 1) if is_diagonal[start] else is_similar
        )
        right += 0 if is_diagonal[start] else split - start
        for src, dst in ((left, right), (right, left)):
            np.add.at(link_counts[start:stop], src, copy_counts[start:stop][dst])
        labels[start:stop] = start + component_labels(stop - start, left, right)
    return {
        "member": piece["digest"],
        "label": piece["digest"].take(labels),
        "links": link_counts,
    }
