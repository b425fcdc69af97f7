import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from grainhouse.llm import queries
from grainhouse.llm.chosen_path import ChosenPathConfig
from grainhouse.llm.near_duplicates import drop_near_duplicates, similarity_classes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    documents,
    generate_text,
    split,
    read_sample_rows,
)
from tests.support import to_multiset, create_df


def get_shingles(text):
    words = [word.encode().lower() for word in split(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 5, 0) + bool(words))
    }


def brute_force_similarity_classes(texts):
    """Return (doc_id, class_id, n_links, class_size) per document by comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlap_counts.items()
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    degrees = Counter(vertex for edge in edges for vertex in edge)
    return [
        (doc_id, min(component), degrees[doc_id], len(component))
        for doc_id, component in components.items()
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = split(text), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def run_similarity_classes(spark, texts, **options):
    return similarity_classes(documents(spark, texts), **options).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


@pytest.mark.parametrize(
    "bucket_size, block_bytes",
    [(250, 2 << 20), (4, 9000)],
    ids=["usual", "split_and_tiled"],
)
def test_classes_and_link_counts_match_brute_force(spark, bucket_size, block_bytes):
    dense_cluster = [
        apply_random_edits(generate_text(1, 150), seed, seed % 4) for seed in range(60)
    ]
    sliding_windows = [
        " ".join(split(generate_text(2, 400))[start : start + 100])
        for start in range(0, 300, 8)
    ]
    templated = [
        f"{generate_text(3, 50)} {generate_text(seed, 25)}" for seed in range(100, 140)
    ]
    long_pair = [
        generate_text(4, 6000),
        apply_random_edits(generate_text(4, 6000), 1, 20),
    ]
    texts = (
        dense_cluster
        + sliding_windows
        + templated
        + long_pair
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "one two", generate_text(1, 150).upper()]
    )
    result = run_similarity_classes(
        spark,
        texts,
        search=ChosenPathConfig(bucket_size=bucket_size),
        block_bytes=block_bytes,
    )
    assert to_multiset(result) == to_multiset(
        brute_force_similarity_classes(dict(enumerate(texts)))
    )


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    def make_pair(seed, shared_shingles):
        words = split(generate_text(seed, 104, 10**9))
        return " ".join(words), " ".join(words[: shared_shingles + 4])

    texts = [
        text
        for seed in range(400)
        for text in make_pair(seed, 80 if seed < 300 else 79)
    ]
    linked_ids = [
        row.doc_id
        for row in run_similarity_classes(spark, texts).filter("n_links > 0").collect()
    ]
    assert max(linked_ids) < 600
    assert len(linked_ids) >= 0.99 * 600


def test_higher_recall_requires_more_runs():
    assert (
        1
        < ChosenPathConfig(recall=0.9).runs
        < ChosenPathConfig(recall=0.99).runs
        < ChosenPathConfig(recall=0.999).runs
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (9, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, other_text),
        (1, None),
        (2, None),
    ]
    assert to_multiset(
        drop_near_duplicates(create_df(spark, TEXT_SCHEMA, rows))
    ) == to_multiset([(5, text), (5, other_text), (1, None), (2, None)])


def test_near_duplicate_classes_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_similarity_classes(
        {
            row["doc_id"]: row["text"]
            for row in read_sample_rows(medium_dir, "documents")
        }
    )
    assert to_multiset(
        queries.near_duplicate_classes(spark, medium_dir)
    ) == to_multiset(expected)
