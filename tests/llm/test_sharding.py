from collections import Counter
from pathlib import Path

from grainhouse.llm.sharding import assign_shards, find_document, write_shards
from tests.llm.samples import TEXT_SCHEMA, collect_by_id, documents
from tests.support import to_multiset, create_df


def get_page_sizes(rows):
    page_sizes = Counter()
    for row in rows:
        page_sizes[row.shard, row.page] += row.n_bytes
    return page_sizes


def test_shards_respect_size_limit_and_only_oversized_buckets_split(spark):
    rows = assign_shards(
        documents(spark, ["é" * (size % 400) for size in range(3000)]), 1000
    ).collect()
    assert len(rows) == 3000
    assert max(get_page_sizes(rows).values()) <= 1000
    assert max(row.local_depth for row in rows) > 12
    ancestor_sizes = Counter()
    for row in rows:
        assert (row.page, row.shard.bit_length()) == (0, row.local_depth + 1)
        ancestor_sizes.update(
            {row.shard >> shift: row.n_bytes for shift in range(1, row.local_depth + 1)}
        )
    assert min(ancestor_sizes.values()) > 1000
    assert not ancestor_sizes.keys() & {row.shard for row in rows}


def test_adding_documents_only_splits_existing_shards(spark):
    docs = documents(spark, ["x" * 100] * 450)
    before = collect_by_id(assign_shards(docs.filter("doc_id < 400"), 2300))
    after = collect_by_id(assign_shards(docs, 2300))
    depth_deltas = [
        after[doc_id].local_depth - row.local_depth for doc_id, row in before.items()
    ]
    assert all(
        after[doc_id].shard >> delta == row.shard
        for (doc_id, row), delta in zip(before.items(), depth_deltas)
    )
    assert 0.5 < depth_deltas.count(0) / len(depth_deltas) < 1


def test_rows_with_identical_hashes_use_overflow_pages(spark):
    rows = (
        [(7, "same id" * (n % 9)) for n in range(200)]
        + [(None, None)] * 100
        + [(1, "x" * 5000), (2, "small")]
    )
    result = assign_shards(create_df(spark, TEXT_SCHEMA, rows).repartition(4), 1000)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(rows)
    assert [
        size for size in get_page_sizes(result.collect()).values() if size > 1000
    ] == [5064]


def test_directory_lookup_reads_document_from_single_file(spark, tmp_path):
    docs = documents(spark, [f"text {n}" for n in range(100)])
    path = str(tmp_path / "corpus")
    sharded_docs = write_shards(docs, path, 1500)
    assert to_multiset(sharded_docs.select("doc_id", "text")) == to_multiset(docs)
    assert (
        len(list(Path(path, "shards").rglob("*.parquet")))
        == len(get_page_sizes(sharded_docs.collect()))
        > 4
    )
    match = find_document(spark, path, 42)
    assert [row.text for row in match.collect()] == ["text 42"]
    assert len(match.inputFiles()) == 1
