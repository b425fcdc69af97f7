"""Rule-based quality filtering: per-document text metrics and per-host boilerplate line removal.

Implemented entirely with built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from grainhouse.functions.digests import digest
from grainhouse.llm.corpus import TEXT, unwrap_documents, wrap_documents
from grainhouse.llm.expressions import let, normalize_whitespace, words
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import materialize, staged

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_PAGE_KEY = ("host", "digest_0", "digest_1")
_LINE_KEY = ("host", "line_0", "line_1")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate detection.

    Attributes:
        min_words: Minimum word count of the original text.
        max_repeat_percent: Maximum percentage of the original text's words that are in repeated trigrams.
        line_share: A line is boilerplate if it appears in more than this fraction of its host's documents.
        line_floor: A line that appears in this many documents or fewer is never boilerplate.
        line_ceiling: A line that appears in more documents than this is boilerplate regardless of ``line_share``.
        min_share_left: Minimum fraction of a document's words that must remain after boilerplate removal.
        min_words_left: Minimum number of words that must remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.005
    line_floor: int = 10
    line_ceiling: int = 10_000
    min_share_left: float = 0.5
    min_words_left: int = 25


def apply_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each document and strip per-``host`` boilerplate from its ``text``.

    Lines are split on ``\\n`` and blank lines are ignored. They are compared after lowercasing, collapsing
    whitespace and replacing every number with 0. Documents with identical text count once, so that exact
    duplicates are left for deduplication to resolve. Null hosts are grouped as a single host.

    Adds the :func:`with_measures` metrics of the original text, ``base_failed``, ``n_lines_removed``,
    ``n_words_removed`` and ``kept``, which is true unless the document fails the base rules or has too little text
    left after boilerplate removal. A null text stays null and fails like an empty one.
    """
    output_cols = (
        *MEASURES,
        "base_failed",
        "n_lines_removed",
        "n_words_removed",
        "kept",
    )
    return unwrap_documents(
        _evaluate_rules(docs, host, rules), *output_cols, text=_strip_removed_lines()
    )


def filter_by_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with their original columns and the cleaned ``text``."""
    return unwrap_documents(
        _evaluate_rules(docs, host, rules).filter("kept"), text=_strip_removed_lines()
    )


def with_measures(df: DataFrame, text: Column) -> DataFrame:
    """Add quality metrics for ``text`` to every row. All metrics are 0 for null text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (the characters ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in any
    word trigram that occurs more than once in the text).
    """
    # Spark interprets expressions inside lambdas. Projecting these steps as separate columns lets them use codegen.
    features = df.select(
        struct("*").alias("document"), coalesce(text, lit("")).alias("text")
    )
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
    )
    features = features.select(
        "document",
        words("text").alias("words"),
        non_blank_lines.alias("lines"),
        regexp_count("text", lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    features = features.select(
        "document",
        "words",
        "n_symbols",
        length(concat_ws("", "words")).alias("word_chars"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        sort_array(_encode_trigrams(col("words"))).alias("windows"),
    )
    n_repeat_words = _count_repeated_words(
        col("words"), _find_repeat_candidates(col("windows"))
    )
    counts = (
        size("words"),
        col("word_chars"),
        col("n_symbols"),
        col("n_dup_lines"),
        n_repeat_words,
    )
    metrics = struct(
        *(count.cast("bigint").alias(name) for name, count in zip(MEASURES, counts))
    )
    # Emit the metrics through a generator so they are computed once, however many filters reference them.
    return unwrap_documents(
        features.select("document", inline(array(metrics))), *MEASURES
    )


def _encode_trigrams(tokens: Column) -> Column:
    """Encode each word trigram as a long, with its hash in the upper 32 bits and its position in the lower 32."""
    start_tokens = F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0)))
    return transform(
        start_tokens,
        lambda token, i: shiftleft(xxhash64(token, tokens[i + 1], tokens[i + 2]), 32)
        + i,
    )


def _count_repeated_words(tokens: Column, candidate_starts: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting the trigrams, each suffixed with its position, makes duplicates adjacent without a shuffle.
    """
    entries = transform(
        candidate_starts,
        lambda i: concat_ws(" ", tokens[i], tokens[i + 1], tokens[i + 2], i),
    )

    def find_duplicates(sorted_entries: Column) -> Column:
        def filter_adjacent_matches(trigrams: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: trigrams[i].isin(
                    get(trigrams, i - 1), get(trigrams, i + 1)
                ),
            )

        return let(
            transform(sorted_entries, lambda entry: substring_index(entry, " ", 3)),
            filter_adjacent_matches,
        )

    starts = transform(
        let(sort_array(entries), find_duplicates),
        lambda entry: substring_index(entry, " ", -1).cast("int"),
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: sequence(start, start + 2)))
        )
    )


def _find_repeat_candidates(sorted_keys: Column) -> Column:
    """Return the start positions of trigrams that share a hash. Only these few need to be compared as strings."""
    collisions = transform(
        sorted_keys,
        lambda key, i: when(
            shiftright(key.bitwiseXOR(get(sorted_keys, i + 1)), 32) == 0, i
        ),
    )
    pairs = transform(
        array_except(collisions, array(lit(None))),
        lambda i: array(sorted_keys[i], sorted_keys[i + 1]),
    )
    return transform(
        array_distinct(flatten(pairs)),
        lambda key: key.bitwiseAND(2**32 - 1).cast("int"),
    )


def _evaluate_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    pages = wrap_documents(docs).select(
        "document", TEXT, xxhash64(col("document")[host]).alias("host")
    )
    pages = pages.select("document", "host", *digest(["text"]))
    page_metrics = with_measures(pages, col(TEXT)).join(
        _find_boilerplate(pages, rules), list(_PAGE_KEY), "left"
    )

    n_words = col("n_words")
    n_words_removed = coalesce("removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = n_words - n_words_removed < greatest(
        n_words * rules.min_share_left, lit(rules.min_words_left)
    )
    return page_metrics.withColumns(
        {
            "base_failed": base_failed,
            "n_lines_removed": coalesce(array_size("removed_lines"), lit(0)).cast(
                "bigint"
            ),
            "n_words_removed": n_words_removed,
            "kept": ~base_failed & ~too_few_words_left,
        }
    )


@staged
def _find_boilerplate(pages: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each distinct (host, text) that has any."""
    distinct_pages = materialize(
        pages.select(
            *_PAGE_KEY, _line_records(col(TEXT)).alias("lines")
        ).dropDuplicates(list(_PAGE_KEY))
    )
    lines = distinct_pages.select(*_PAGE_KEY, inline("lines"))

    # Count each line once per document. The records are sorted, so duplicates are adjacent.
    def is_first_occurrence(line: Column, i: Column) -> Column:
        previous = get("lines", i - 1)
        return ~(
            line["line_0"].eqNullSafe(previous["line_0"])
            & line["line_1"].eqNullSafe(previous["line_1"])
        )

    doc_frequencies = (
        distinct_pages.select("host", inline(F.filter("lines", is_first_occurrence)))
        .groupBy(*_LINE_KEY)
        .count()
    )
    threshold = least(F.count("*") * rules.line_share, lit(rules.line_ceiling))
    host_thresholds = distinct_pages.groupBy("host").agg(threshold.alias("limit"))
    frequent_lines = join_summary(
        doc_frequencies.filter(col("count") > rules.line_floor),
        host_thresholds,
        ["host"],
    ).filter("count > limit")
    return (
        join_summary(
            lines,
            materialize(frequent_lines.select(*_LINE_KEY)),
            _LINE_KEY,
            "left_semi",
        )
        .groupBy(*_PAGE_KEY)
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )


def _line_records(text: Column) -> Column:
    """Return a sorted array with the 128-bit hash, line number and word count of each normalized, non-blank line."""

    def build_record(line: Column, line_number: Column) -> Column:
        hashes = (xxhash64(lit(seed), line).alias(f"line_{seed}") for seed in range(2))
        n_words = octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        return when(
            line != "",
            struct(*hashes, line_number.alias("number"), n_words.alias("words")),
        )

    def collapse_spaces(line: Column) -> Column:
        return trim(
            when(line.contains("  "), regexp_replace(line, "  +", " ")).otherwise(line)
        )

    lines = transform(
        split(regexp_replace(lower(normalize_whitespace(text)), "[0-9]+", "0"), "\n"),
        collapse_spaces,
    )
    return sort_array(array_compact(transform(lines, build_record)))


def _strip_removed_lines() -> Column:
    """Return the text without its ``removed_lines`` by concatenating the slices between them."""
    removed_lines = col("removed_lines")

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(removed_lines, -1)
        stops = array_append(removed_lines, size(lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda previous, stop: F.slice(
                    lines, previous + 2, stop - previous - 1
                ),
            )
        )

    return when(removed_lines.isNull(), col(TEXT)).otherwise(
        array_join(let(split(TEXT, "\n"), get_remaining_lines), "\n")
    )
