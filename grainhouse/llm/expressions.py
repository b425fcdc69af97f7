"""Column expressions for words and word spans."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    coalesce,
    collect_list,
    concat_ws,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OTHER_WHITESPACE = "\t\v\f\r"

# Spans are ranges of zero-based word offsets, with ``start`` inclusive and ``stop`` exclusive.
SPANS_TYPE = "array<struct<start:int,stop:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each ASCII whitespace character except ``\\n`` with a space. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    needs_normalization = reduce(or_, map(text.contains, _OTHER_WHITESPACE))
    return when(
        needs_normalization, regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(text)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null becomes an empty array."""
    # Splitting on a single literal character avoids the regex engine, so two splits are faster than matching words.
    return array_remove(
        split(concat_ws(" ", split(normalize_whitespace(text), "\n")), " "), ""
    )


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in the text."""
    return size(words(text)).cast("bigint")


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return the result in sorted order."""

    # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
        )
        return arrays_zip(merged_starts, merged_stops).cast(SPANS_TYPE)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["stop"]).alias("stops"),
        ),
        merge,
    )


def collect_spans() -> Column:
    """Aggregate the ``start`` and ``stop`` columns of a document's rows into an array of merged spans."""
    return merge_spans(collect_list(struct("start", "stop")))


def count_span_words(spans: Column | str) -> Column:
    """Count the words covered by the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
