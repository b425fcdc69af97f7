"""Queries that run each operator on a full corpus with default settings and return results without the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    crc32,
    length,
    lit,
    row_number,
    sha2,
    size,
    transform,
    when,
)

from grainhouse.llm.chat_template import ChatTemplate
from grainhouse.llm.chat_trees import format_trees, read_conversations
from grainhouse.llm.corpus import DOCUMENTS, LABELS, scan_benchmark
from grainhouse.llm.decontamination import mark_contamination
from grainhouse.llm.expressions import words
from grainhouse.llm.language import identify_languages, train_languages
from grainhouse.llm.line_rules import MEASURES, apply_rules
from grainhouse.llm.mixing import sample_mix
from grainhouse.llm.near_duplicates import similarity_classes
from grainhouse.llm.ordinal import fit_grades, score_grades
from grainhouse.llm.sharding import write_shards
from grainhouse.llm.substrings import remove_repeats
from grainhouse.llm.token_shards import (
    read_token_index,
    read_token_shards,
    write_token_shards,
)
from grainhouse.llm.tokenizer import Tokenizer
from grainhouse.sources.raw import read_table
from grainhouse.sources.scratch import materialize, new_scratch_path

TOXIC, POOR, GOOD = range(3)


def conversation_digests(
    conversations: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Round-trip conversations through prefix-tree storage and return checksums for each ``conv_id``."""
    template = ChatTemplate(Tokenizer.load(vocabulary))
    restored = read_conversations(
        materialize(format_trees(conversations, template), compression="zstd"), template
    )
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return restored.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _sha256(transcript, "").alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "tree_id",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and checksum each document's remaining words."""
    deduplicated = remove_repeats(_scan_texts(spark, source_dir)).select(
        "doc_id", "n_removed", words("text").alias("kept")
    )
    n_words = size("kept") + col("n_removed")
    return deduplicated.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        _sha256("kept", " ").alias("kept_sha256"),
    )


def training_sequences(
    spark: SparkSession, source_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Write the corpus as token shards in training order and return a checksum of each stored sequence."""
    path = new_scratch_path(spark, "tokens")
    write_token_shards(_scan_texts(spark, source_dir), path, Tokenizer.load(vocabulary))
    checksums = (
        read_token_shards(spark, path)
        .withColumn("ids_sha256", sha2("ids", 256))
        .drop("ids")
    )
    return checksums.join(read_token_index(spark, path), "slot")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_classes(_scan_texts(spark, source_dir)).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    flagged = mark_contamination(
        _scan_texts(spark, source_dir), scan_benchmark(spark, source_dir)
    )
    items_hash = _sha256("item_ids", ",").alias("items_sha256")
    is_contaminated = (col("n_hit") > 0).alias("contaminated")
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        items_hash,
        is_contaminated,
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language classifier with a 20% holdout, then predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, source_dir, DOCUMENTS).withColumn("held_out", is_held_out)
    predictions = identify_languages(
        docs.select("doc_id", "held_out", "text"),
        train_languages(docs.filter("NOT held_out")),
    )
    return predictions.drop("text")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's metrics, within-source boilerplate counts, and whether it passes the quality rules."""
    rule_results = apply_rules(read_table(spark, source_dir, DOCUMENTS))
    return rule_results.select(
        "doc_id", *MEASURES, "base_failed", "kept", "n_lines_removed", "n_words_removed"
    )


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a toxic/poor/good ordinal model on the labels and flag the documents that are likely to be good."""
    docs = _scan_texts(spark, source_dir)
    model = fit_grades(
        docs, labels_to_grades(read_table(spark, source_dir, LABELS)), n_grades=GOOD + 1
    )
    return score_grades(docs, model, min_grade=GOOD).drop("text")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2 and 3, and count the words sampled from each document."""
    usage = sample_mix(
        read_table(spark, source_dir, DOCUMENTS), cycling_weights()
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as size-bounded shards and return each document's shard and page."""
    sharded = write_shards(
        read_table(spark, source_dir, DOCUMENTS), new_scratch_path(spark, "shards")
    )
    return sharded.select("doc_id", "shard", "page", "local_depth", "n_bytes")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert labels to grades. Toxic text gets the lowest grade regardless of quality; other grades need both labels."""
    non_toxic_grade = when(col("quality") == 1, GOOD).when(col("quality") == 0, POOR)
    return labels.select(
        "doc_id",
        when(col("toxic") == 1, TOXIC)
        .when(col("toxic") == 0, non_toxic_grade)
        .alias("grade"),
    )


def cycling_weights(period: int = 3) -> Column:
    """Assign the weights 1 to ``period`` round-robin to the sources, sorted by code point with nulls last."""
    return (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % period + 1


def _scan_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, DOCUMENTS).select("doc_id", "text")


def _sha256(parts: Column | str, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)
