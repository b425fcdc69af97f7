from collections import Counter

import pyarrow as pa
import pytest

from grainhouse.llm import queries, substrings
from grainhouse.llm.substrings import build_prefix_partitioner, remove_repeats
from grainhouse.llm.words import VERBATIM, TokenizedTexts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    sha256,
    split,
    read_sample_rows,
)
from tests.support import to_multiset, create_df


def brute_force_retained_words(texts, width):
    """Return each text's words, excluding those covered by an n-gram that already occurred earlier in the corpus."""
    seen_ngrams, retained_words = set(), []
    for words in map(split, texts):
        duplicate_positions = set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            if ngram in seen_ngrams:
                duplicate_positions.update(range(start, start + width))
            seen_ngrams.add(ngram)
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return retained_words


def assert_matches_brute_force(spark, texts, width, group_size):
    result = collect_by_id(remove_repeats(documents(spark, texts), width, group_size))
    for doc_id, retained_words in enumerate(brute_force_retained_words(texts, width)):
        assert split(result[doc_id].text) == retained_words
        assert result[doc_id].n_removed == len(split(texts[doc_id])) - len(
            retained_words
        )
        assert result[doc_id].n_removed or result[doc_id].text == texts[doc_id]


@pytest.mark.parametrize(
    "width, vocabulary, group_size", [(1, 900, 100_000), (5, 4, 200), (20, 2, 1000)]
)
def test_remove_repeats_matches_brute_force(spark, width, vocabulary, group_size):
    passage = generate_text(0, 45)
    texts = [
        generate_text(seed, 80, vocabulary) for seed in range(30)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 3)}"
        for seed in range(1, 9)
    ] + [passage.replace(" ", "\n\t")]
    assert_matches_brute_force(spark, texts, width, group_size)


def test_prefix_table_size_limit_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "MAX_LISTED_PREFIXES", 3)
    assert_matches_brute_force(
        spark, [generate_text(seed % 15, 60, 3) for seed in range(20)], 6, 40
    )


def test_oversized_group_is_deduplicated_incrementally():
    def make_duplicate_batch(doc_id):
        return pa.record_batch(
            {
                "group": [0],
                "id": [doc_id],
                "version": [0],
                "start": [4],
                "stop": [7],
                "text": [b"a b c"],
            }
        )

    spans = substrings._build_subtrees(
        map(make_duplicate_batch, [5, 3, 9, 8, 1, 7, 2]), depth=3, group_size=1
    )
    assert sorted(int(doc_id) for columns in spans for doc_id in columns["id"]) == [
        2,
        3,
        5,
        7,
        8,
        9,
    ]


def test_only_skewed_prefixes_are_extended_until_within_size_limit(spark):
    text = " ".join(f"the of {word}" for word in split(generate_text(1, 400)))
    partitioner = build_prefix_partitioner(
        documents(spark, [text]), depth=6, groups=8, max_suffixes=20
    )
    assert [len(level) for level in partitioner.crowded] == [2, 1]
    words = TokenizedTexts(pa.array([text]), VERBATIM)
    assert (
        max(Counter(partitioner.follow(words.hashes(), words.windows(6))[0]).values())
        <= 20
    )


def test_preserves_whitespace_in_retained_text(spark):
    result = collect_by_id(
        remove_repeats(documents(spark, ["a b c", "  x\ta  b\nc\n\ny  z a b c "]), 3)
    )
    assert result[1].text == "  x\ty  z "
    assert [tuple(span) for span in result[1].removed_spans] == [(1, 4), (6, 9)]


def test_identical_rows_do_not_self_match_and_null_ids_sort_last(spark):
    docs = create_df(spark, TEXT_SCHEMA, [(None, "a b c"), (7, "a b c"), (7, "a b c")])
    assert to_multiset(remove_repeats(docs, 3).select("doc_id", "text")) == to_multiset(
        [(None, ""), (7, "a b c"), (7, "a b c")]
    )


def test_repeated_passages_query_matches_brute_force(spark, medium_dir):
    rows = sorted(
        read_sample_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        (
            row["doc_id"],
            len(split(row["text"])),
            len(split(row["text"])) - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for row, retained_words in zip(
            rows, brute_force_retained_words([row["text"] for row in rows], 20)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, medium_dir)) == to_multiset(
        expected
    )
