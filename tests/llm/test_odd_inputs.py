"""Every operator and pipeline stage must handle nulls, duplicates, very long text, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import create_map, explode, lit, sqrt

from corpus_pipeline import STAGES
from grainhouse.llm.corpus import DOCUMENTS
from grainhouse.llm.decontamination import mark_contamination
from grainhouse.llm.language import identify_languages, train_languages
from grainhouse.llm.line_rules import apply_rules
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
from grainhouse.sources.scratch import materialize, new_scratch_path
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import to_multiset, create_df

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "id",
    "version",
    "document",
    "spans",
    "host",
    "hash",
    "member",
    "digest",
    "offset",
    "slot",
    "epoch",
    "a.b",
)
# Output columns, which overwrite input columns of the same name.
OVERWRITTEN_COLUMNS = (
    "kept",
    "N_Words",
    "size",
    "shard",
    "class_id",
    "score",
    "n_removed",
)

ROW_PRESERVING_TRANSFORMS = {
    "repeats": remove_repeats,
    "similarity": similarity_classes,
    "contamination": lambda docs: mark_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "language": lambda docs: identify_languages(docs, train_languages(docs)),
    "rules": apply_rules,
    "grades": lambda docs: score_grades(
        docs, fit_grades(docs, docs.selectExpr("*", "doc_id % 2 AS grade"), 2), 1
    ),
    "mixing": lambda docs: sample_mix(docs, sqrt("source_size")).usage(),
    "sharding": lambda docs: write_shards(
        docs, new_scratch_path(docs.sparkSession, "shards"), 100_000
    ),
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    rows = [(doc_id, text, "en", "a", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None,) * 5,
        (None, generate_text(1, 60), None, None, None),
        (-(2**63), generate_text(2, 150_000), "de", "", -1),
    ]
    rows += [(50, generate_text(3, 60), "en", "a", 0)] * 3 + [
        (50, generate_text(4, 60), "en", "b", 0),
        (51, generate_text(3, 60), "fr", None, 0),
    ]
    extra_columns = (
        create_map(lit("name"), lit(name)).alias(name)
        for name in (*PASSTHROUGH_COLUMNS, *OVERWRITTEN_COLUMNS)
    )
    return materialize(
        create_df(
            spark, DOCUMENTS.schema, rows if request.param == "odd" else []
        ).select("*", *extra_columns)
    )


def assert_passthrough_columns_unchanged(result):
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert all(
        row[name] == {"name": name} for row in rows for name in PASSTHROUGH_COLUMNS
    )
    return rows


@pytest.mark.parametrize(
    "operator", ROW_PRESERVING_TRANSFORMS.values(), ids=ROW_PRESERVING_TRANSFORMS
)
def test_operator_preserves_all_rows(docs, operator):
    rows = assert_passthrough_columns_unchanged(operator(docs))
    assert to_multiset([(row.doc_id, row.source) for row in rows]) == to_multiset(
        docs.select("doc_id", "source")
    )


def test_token_shards_include_all_non_empty_documents(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    layout = write_token_shards(docs, path, Tokenizer.load())
    assert read_token_shards(spark, path).count() == layout.sequences
    indexed_ids = read_token_index(spark, path).select(explode("doc_ids")).distinct()
    assert to_multiset(indexed_ids) == to_multiset(
        docs.filter("text <> ''").select("doc_id").distinct()
    )


@pytest.mark.parametrize("stage", dict(STAGES).values(), ids=dict(STAGES))
def test_stage_preserves_input_columns(spark, small_dir, docs, stage):
    result = stage(spark, docs, small_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert bool(assert_passthrough_columns_unchanged(result)) != docs.isEmpty()
