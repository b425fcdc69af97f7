"""Mix sources to target weights, in fixed-length blocks of words.

1. The documents of each source are concatenated and split into blocks.
2. Every slot of every output shard samples a source, which gives each shard multinomial source counts.
3. A source's draws are numbered and mapped to its blocks through a separate permutation for each epoch.
4. The slots are joined to the blocks on source and block index.

Implemented entirely with built-in Spark expressions, and deterministic given the documents and the seed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from grainhouse.llm.corpus import (
    KEY,
    TEXT,
    unwrap_documents,
    wrap_documents,
    wrap_distinct_documents,
)
from grainhouse.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    collect_spans,
    let,
    count_span_words,
    word_count,
    words,
)
from grainhouse.llm.permutations import swap_or_not
from grainhouse.operators.skew import join_summary, with_offsets
from grainhouse.session import get_shuffle_partitions
from grainhouse.sources.scratch import materialize, materialize_measured


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a corpus mix.

    Attributes:
        scale: Size of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum number of times a word is sampled. A source's shortfall is redistributed by weight.
        block_words: Words per block. Only a source's final block and its last draw can be shorter.
        shard_blocks: Number of slots per output shard.
    """

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class CorpusMix:
    """A sampled mix, which can be read as blocks, documents or usage statistics.

    Attributes:
        sources: One row per ``source``, with its ``source_size``, ``weight`` and ``target`` in words.
        sizes: The key, ``source_no`` and ``size`` of every document.
        pieces: The word span (``start`` to ``stop``) that each ``slot`` takes from each of its documents.
    """

    docs: DataFrame
    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row with its ``size``, sampled word count (``taken``), and its source's ``source_size`` and ``target``."""
        sampled_counts = self.pieces.groupBy(*KEY).agg(
            F.sum(col("stop") - col("start")).alias("taken")
        )
        usage_stats = join_summary(self.sizes, self.sources, ["source_no"]).join(
            sampled_counts, list(KEY), "left"
        )
        docs_with_usage = wrap_documents(self.docs).join(usage_stats, list(KEY))
        return unwrap_documents(
            docs_with_usage,
            "size",
            "source_size",
            "target",
            taken=coalesce("taken", lit(0)),
        )

    def documents(self) -> DataFrame:
        """Return one row per document for each epoch in which it is sampled.

        If the epoch samples only some of its blocks, ``text`` holds just those words, each with its trailing whitespace.
        """
        epoch_spans = self.pieces.groupBy(*KEY, "size", "epoch").agg(
            collect_spans().alias("spans")
        )

        def concat_spans(padded_tokens: Column) -> Column:
            return array_join(
                flatten(
                    transform("spans", lambda span: _slice_words(padded_tokens, span))
                ),
                "",
            )

        partial_text = let(
            regexp_extract_all(TEXT, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
            concat_spans,
        )
        text = when(count_span_words("spans") == col("size"), col(TEXT)).otherwise(
            partial_text
        )
        return unwrap_documents(
            wrap_distinct_documents(self.docs).join(epoch_spans, list(KEY)), text=text
        )

    def blocks(self) -> DataFrame:
        """Return the ``shard``, ``source``, ``tokens`` and ``doc_ids`` of each zero-based ``slot`` in the mix."""
        span_struct = struct("shard", "slot", "source_no", "offset", "start", "stop")
        doc_spans = self.pieces.groupBy(*KEY).agg(
            collect_list(span_struct).alias("pieces")
        )

        def add_span_tokens(tokens: Column) -> Column:
            return transform(
                "pieces",
                lambda span: span.withField("tokens", _slice_words(tokens, span)),
            )

        texts = wrap_distinct_documents(self.docs.select("doc_id", "text")).join(
            doc_spans, list(KEY)
        )
        parts = sort_array(collect_list(struct("offset", "doc_id", "tokens"))).alias(
            "parts"
        )
        slots = texts.select(
            "document.doc_id", inline(let(words(TEXT), add_span_tokens))
        )
        slots = join_summary(
            slots.groupBy("shard", "slot", "source_no").agg(parts),
            self.sources,
            ["source_no"],
        )
        return slots.selectExpr(
            "shard",
            "slot",
            "source",
            "flatten(parts.tokens) AS tokens",
            "parts.doc_id AS doc_ids",
        )


def sample_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    source_col: str = "source",
    recipe: MixConfig = MixConfig(),
) -> CorpusMix:
    """Sample a mix in which each source in ``source_col`` contributes its target, rounded to a whole number of words.

    ``weights`` maps sources to their weights, or is an expression over ``source`` and ``source_size``, such as
    ``pow(source_size, 0.7)``. A source with a missing, null or negative weight contributes nothing. Null is treated
    as a regular source. Documents without words are never sampled, and a document whose rows list several sources
    is assigned to the first by name.
    """
    doc_stats = wrap_documents(docs).select(
        *KEY,
        col("document")[source_col].alias("source"),
        word_count(TEXT).alias("size"),
    )
    doc_stats = materialize(
        doc_stats.groupBy(*KEY).agg(
            F.min("source").alias("source"), F.max("size").alias("size")
        )
    )
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_measured(
        _compute_quotas(_compute_targets(source_sizes, weights, recipe), recipe),
        slots=F.sum("quota"),
    )

    # Wrap the source in an array to make the join null-safe.
    join_key = array("source").alias("name")
    doc_sizes = join_summary(
        doc_stats.select(*KEY, "size", join_key),
        sources.select(join_key, "source_no"),
        ["name"],
    ).drop("name")
    slots = _assign_slots(sources, metrics["slots"] or 0, recipe)
    return CorpusMix(
        docs,
        sources,
        doc_sizes,
        materialize(_compute_document_spans(doc_sizes, slots, recipe.block_words)),
    )


def _compute_targets(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | Column,
    recipe: MixConfig,
) -> DataFrame:
    """Allocate the word budget by weight, capping each source and redistributing the excess (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate level in words per
    unit weight, assuming that only the sources before it are capped. The true level is the largest candidate.
    """
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        weights = coalesce(*cases, lit(0))
    weight, cap = col("weight"), col("cap")
    weighted = source_sizes.withColumn(
        "weight", greatest(weights.cast("double"), lit(0.0))
    )
    capped = weighted.withColumn(
        "cap", when(weight > 0, col("source_size") * recipe.max_epochs).otherwise(0)
    )

    global_window = Window.partitionBy()
    cap_window = Window.orderBy(try_divide(cap, weight), "source")
    remaining_words = F.sum("source_size").over(
        global_window
    ) * recipe.scale - _exclusive_running_sum(cap, cap_window)
    remaining_weight = F.sum(weight).over(
        Window.orderBy(try_divide(cap, weight).desc(), desc("source"))
    )
    levels = capped.withColumn(
        "level", coalesce(try_divide(remaining_words, remaining_weight), lit(0.0))
    )
    target = least(cap.cast("double"), F.max("level").over(global_window) * weight)
    return levels.select("source", "source_size", "weight", target.alias("target"))


def _compute_quotas(targets: DataFrame, recipe: MixConfig) -> DataFrame:
    """Number the sources, and compute their ``blocks`` per epoch and the ``quota`` of draws for ``wanted`` words."""
    block_words = recipe.block_words
    return (
        targets.withColumn("source_no", row_number().over(Window.orderBy("source")))
        .withColumn("wanted", F.round("target").cast("bigint"))
        .withColumn(
            "blocks", expr(f"(source_size + {block_words - 1}) DIV {block_words}")
        )
        .withColumn("epochs", expr("wanted DIV greatest(source_size, 1)"))
        .withColumn(
            "quota",
            expr(
                f"epochs * blocks + (wanted - epochs * source_size + {block_words - 1}) DIV {block_words}"
            ),
        )
    )


def _assign_slots(sources: DataFrame, n_slots: int, recipe: MixConfig) -> DataFrame:
    """Assign a ``source_no``, ``epoch``, ``block`` and ``length`` to every ``slot``."""
    draws = join_summary(
        _sample_sources(sources, n_slots, recipe), sources, ["source_no"]
    )
    draws = draws.withColumns(
        {"epoch": expr("draw DIV blocks"), "place": expr("draw % blocks")}
    )

    # A source's partial final block comes last in each epoch, so the word count before any draw is known in advance.
    position = col("place")
    full_blocks = expr(f"source_size DIV {recipe.block_words}")
    permuted_block = swap_or_not(position, full_blocks, col("key"))
    epoch_words = least(
        "source_size", col("wanted") - col("epoch") * col("source_size")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "place"), "source_no", "draw"
    )
    return draws.withColumn(
        "key", xxhash64(lit(recipe.seed), "source_no", "epoch")
    ).select(
        "shard",
        (
            col("shard") * recipe.shard_blocks + row_number().over(shard_window) - 1
        ).alias("slot"),
        "source_no",
        "epoch",
        when(position < full_blocks, permuted_block).otherwise(position).alias("block"),
        least(
            lit(recipe.block_words), epoch_words - position * recipe.block_words
        ).alias("length"),
    )


def _sample_sources(sources: DataFrame, n_slots: int, recipe: MixConfig) -> DataFrame:
    """Sample a source for each slot, returning its ``shard``, ``source_no`` and per-source ``draw`` index.

    Random sampling leaves some sources over quota and others under. Excess draws are reassigned to the
    sources that are under quota, so that every quota is met exactly and no cap is exceeded.
    """
    spark = sources.sparkSession
    samples = spark.range(n_slots, numPartitions=get_shuffle_partitions(spark)).select(
        expr(f"id DIV {recipe.shard_blocks}").alias("shard"),
        pmod(xxhash64(lit(recipe.seed), "id"), lit(max(n_slots, 1))).alias("ticket"),
    )
    shard_counts = (
        _join_source_ranges(samples, sources, col("quota"), recipe.shard_blocks)
        .groupBy("shard", "source_no")
        .count()
    )
    first_draw = _exclusive_running_sum(
        col("count"), Window.partitionBy("source_no").orderBy("shard")
    )
    shard_counts = materialize(shard_counts.withColumn("first", first_draw))

    source_counts = shard_counts.groupBy("source_no").agg(F.sum("count").alias("drawn"))
    quota_usage = (
        sources.select("source_no", "quota")
        .join(source_counts, "source_no", "left")
        .fillna(0)
    )
    excess = greatest(col("drawn") - col("quota"), lit(0))
    quota_usage = materialize(
        quota_usage.withColumn(
            "excess_before", _exclusive_running_sum(excess, Window.orderBy("source_no"))
        )
    )

    draws = join_summary(shard_counts, quota_usage, ["source_no"]).selectExpr(
        "shard",
        "source_no",
        "quota",
        "excess_before",
        "explode(sequence(first, first + count - 1)) AS draw",
    )
    excess_draws = draws.filter("draw >= quota").selectExpr(
        "shard", "excess_before + draw - quota AS ticket"
    )
    reassigned_draws = _join_source_ranges(
        excess_draws, quota_usage, col("quota") - col("drawn"), recipe.shard_blocks
    )
    within_quota = draws.filter("draw < quota").select("shard", "source_no", "draw")
    return within_quota.union(
        reassigned_draws.selectExpr(
            "shard", "source_no", "drawn + ticket - first_ticket"
        )
    )


def _join_source_ranges(
    samples: DataFrame, sources: DataFrame, range_size: Column, bin_size: int
) -> DataFrame:
    """Assign each source ``range_size`` consecutive integers, and match each ``ticket`` with a binned range join."""
    ranges = sources.withColumn("share", range_size).filter("share > 0")
    ranges = ranges.withColumn(
        "first_ticket",
        _exclusive_running_sum(col("share"), Window.orderBy("source_no")),
    )
    bins = expr(
        f"sequence(first_ticket DIV {bin_size}, (first_ticket + share - 1) DIV {bin_size})"
    )
    binned_samples = samples.withColumn("cell", expr(f"ticket DIV {bin_size}"))
    joined = binned_samples.join(ranges.withColumn("cell", explode(bins)), "cell")
    return joined.filter("ticket >= first_ticket AND ticket < first_ticket + share")


def _compute_document_spans(
    doc_sizes: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_offsets = with_offsets(doc_sizes.filter("size > 0"), ["source_no"], KEY, "size")
    doc_blocks = doc_offsets.selectExpr(
        "*",
        f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})) AS block",
    )
    block_start = col("block") * block_words - col("offset")
    start = greatest(block_start, lit(0))
    stop = least(block_start + col("length"), "size")
    spans = slots.join(doc_blocks, ["source_no", "block"])
    return spans.withColumns(
        {"start": start.cast("int"), "stop": stop.cast("int")}
    ).filter("start < stop")


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _slice_words(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, span["start"] + 1, span["stop"] - span["start"])
