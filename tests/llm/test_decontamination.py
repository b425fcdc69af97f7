import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grainhouse.llm import queries
from grainhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from grainhouse.llm.fm_index import FMIndex, suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    read_sample_rows,
)
from tests.support import to_multiset, create_df

ITEM_SCHEMA = "item_id bigint, text string"


def tokens(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(texts, items, ngram_size):
    """Yield each text's word count, contaminated word count and matching item IDs by exhaustive n-gram lookup."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokens(text)
        for start in range(max(len(words) - ngram_size, 0) + bool(words)):
            ids_by_ngram[tuple(words[start : start + ngram_size])].add(str(item_id))
    for words in map(tokens, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), len(hit_positions), sorted(matched_ids)


@settings(max_examples=200)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=150),
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    terminated_text = [*text, 0]
    assert suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    index = FMIndex(np.array(text), sample_every=7)
    encoded_pattern = np.array([symbol * (symbol in text) for symbol in pattern])
    (first,), (count,) = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "shard_bytes, block_bytes",
    [(1 << 20, 1 << 20), (300, 150)],
    ids=["whole", "in_pieces"],
)
def test_mark_contamination_matches_brute_force(spark, shard_bytes, block_bytes):
    items = [(seed, generate_text(seed, 9, 4)) for seed in range(8, 14)]
    items += [
        (100, "A, b-C!"),
        (101, "a b c"),
        (102, None),
        (103, "?!"),
        (104, "Ünï İß"),
        (9, "line"),
        (9, "line"),
    ]
    texts = (
        [generate_text(seed, 60, 4) for seed in range(25)]
        + EDGE_CASE_TEXTS
        + ["ends in a b", "c begins", "ünï İß", "a_b.c"]
    )
    marked = mark_contamination(
        documents(spark, texts),
        create_df(spark, ITEM_SCHEMA, items),
        5,
        shard_bytes,
        block_bytes,
    )
    expected = [
        (doc_id, *stats)
        for doc_id, stats in enumerate(brute_force_contamination(texts, items, 5))
    ]
    assert to_multiset(
        marked.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == to_multiset(expected)


def test_overlapping_hits_are_removed_as_one_span_or_document_is_dropped(spark):
    docs = documents(spark, ["Intro: One two, THREE four. Outro", "one two four", None])
    items = create_df(
        spark, ITEM_SCHEMA, [(1, "one two three"), (None, "two three four")]
    )
    marked = mark_contamination(docs, items).filter("n_hit > 0")
    assert to_multiset(marked.select("hit_spans", "item_ids")) == to_multiset(
        [([(1, 5)], ["1"])]
    )
    assert to_multiset(remove_contaminated_spans(docs, items)) == to_multiset(
        [(0, "Intro: Outro"), (1, "one two four"), (2, None)]
    )
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        [(1, "one two four"), (2, None)]
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert to_multiset(
        drop_contaminated(docs, create_df(spark, ITEM_SCHEMA, []))
    ) == to_multiset(docs)


def test_benchmark_hits_query_matches_brute_force(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents")
    items = [tuple(item.values()) for item in read_sample_rows(medium_dir, "benchmark")]
    expected = [
        (row["doc_id"], n_words, n_hit, len(ids), sha256(",".join(ids)), n_hit > 0)
        for row, (n_words, n_hit, ids) in zip(
            rows, brute_force_contamination([row["text"] for row in rows], items, 10)
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_hits(spark, medium_dir)) == to_multiset(
        expected
    )
