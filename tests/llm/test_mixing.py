from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from grainhouse.llm import queries
from grainhouse.llm.mixing import MixConfig, sample_mix
from grainhouse.llm.permutations import swap_or_not
from grainhouse.session import configured
from tests.llm.samples import TEXT_WITH_SOURCE_SCHEMA, split, read_sample_rows
from tests.support import to_multiset, create_df

WEIGHTS = {"big": 1, "mid": 2, "tiny": 5, None: 1, "empty": 9}
RECIPE = MixConfig(block_words=8, shard_blocks=40)


def reference_targets(sizes, weights):
    """Allocate word targets by weight, iteratively capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped_weights
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each word encodes its document ID and position."""
    sources = (
        ["big"] * 150 + ["mid"] * 30 + ["tiny"] * 2 + [None] * 20 + ["unlisted"] * 5
    )
    texts = [
        " ".join(f"{doc_id}:{pos}" for pos in range(1 + doc_id * 7 % 60))
        for doc_id in range(len(sources))
    ]
    return [
        *zip(range(len(sources)), texts, sources),
        (900, None, "empty"),
        (901, " ", "big"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return sample_mix(
        create_df(spark, TEXT_WITH_SOURCE_SCHEMA, rows), WEIGHTS, recipe=RECIPE
    )


def test_index_permutations_are_keyed_bijections(spark):
    indices = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS number"
    )
    permutation_columns = [
        swap_or_not(col("number"), col("size"), lit(key)).alias(f"key_{key}")
        for key in range(2)
    ]
    permuted = indices.select("*", *permutation_columns)
    assert (
        to_multiset(permuted.select("size", "key_0"))
        == to_multiset(permuted.select("size", "key_1"))
        == to_multiset(indices)
    )
    assert (
        permuted.filter("key_0 = key_1 OR key_0 = number").count() < indices.count() / 5
    )


def test_sampled_word_counts_match_source_targets(mix, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
    expected = reference_targets(sizes, WEIGHTS) | {"unlisted": 0}
    assert expected["tiny"] == 3 * sizes["tiny"]
    for row in mix.usage().collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(expected[row.source]),
        )
        assert row.taken <= 3 * row.size == 3 * len(split(row.text))
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(expected, abs=0.5)


def test_blocks_documents_and_usage_have_consistent_word_counts(mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(token for block in blocks for token in block.tokens)
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in split(row.text)
    )
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter(dict(mix.usage()["doc_id", "taken"].collect()))
    assert max(word_counts.values()) == 3
    assert sorted((block.slot, block.shard) for block in blocks) == [
        (slot, slot // 40) for slot in range(len(blocks))
    ]
    assert (
        max(
            Counter(block.source for block in blocks if len(block.tokens) != 8).values()
        )
        <= 3
    )


def test_source_counts_per_shard_follow_multinomial_distribution(spark):
    docs = create_df(
        spark,
        TEXT_WITH_SOURCE_SCHEMA,
        [(doc_id, "w " * 1000, "ab"[doc_id % 2]) for doc_id in range(20)],
    )
    blocks = sample_mix(
        docs, {"a": 1, "b": 3}, recipe=MixConfig(block_words=1, shard_blocks=100)
    ).blocks()
    counts = [
        row["count"]
        for row in blocks.filter("source = 'a' AND shard < 190")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert np.mean(counts) == pytest.approx(25, abs=1)
    assert np.var(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


def test_mix_is_independent_of_partitioning(spark, mix, rows):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_mix = sample_mix(
            create_df(
                spark, TEXT_WITH_SOURCE_SCHEMA, rows[::-1] + rows[:9]
            ).repartition(5),
            WEIGHTS,
            recipe=RECIPE,
        )
        assert to_multiset(repartitioned_mix.blocks()) == to_multiset(mix.blocks())


def test_source_mix_query_assigns_weights_round_robin(spark, medium_dir):
    sizes = defaultdict(int)
    sampled_counts = Counter()
    for row in read_sample_rows(medium_dir, "documents"):
        sizes[row["source"]] += len(split(row["text"]))
    for row in queries.source_mix(spark, medium_dir).collect():
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(
        reference_targets(
            sizes, {name: 1 + index % 3 for index, name in enumerate(sorted(sizes))}
        ),
        abs=0.5,
    )
