import re
from collections import Counter

from pyspark.sql.functions import col, struct

from grainhouse.llm import queries
from grainhouse.llm.expressions import words
from grainhouse.llm.line_rules import (
    MEASURES,
    QualityRules,
    apply_rules,
    filter_by_rules,
    with_measures,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_WITH_SOURCE_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    split,
    read_sample_rows,
)
from tests.support import to_multiset, get_final_plan, create_df

STRICT_RULES = QualityRules(min_words=3, line_floor=2, min_words_left=3)


def measures(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40, 4) for seed in range(10)),
        "<a> #1 & $2|%*",
        "a b c\x01 a b c a b c\x01 a b c1",
    ]
    result = with_measures(documents(spark, texts), col("text")).select(
        "doc_id", struct(*MEASURES)
    )
    assert to_multiset(result) == to_multiset(enumerate(map(measures, texts)))


def test_words_are_split_only_on_ascii_whitespace(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{sep}a{sep}b {sep}{sep}c{sep}" for sep in " \t\n\v\f\r\x1c\x85\xa0\u2028"),
    ]
    result = collect_by_id(
        documents(spark, texts).select("doc_id", words("text").alias("words"))
    )
    assert [result[doc_id].words for doc_id in range(len(texts))] == list(
        map(split, texts)
    )


def test_long_text_measures_are_exact_with_hash_collisions_or_repeated_trigrams(spark):
    # Among 300,000 distinct trigrams, about ten pairs collide on a 32-bit hash.
    texts = [" ".join(f"w{number}" for number in range(300_000)), "again and " * 50_000]
    result = with_measures(documents(spark, texts), col("text")).select(
        "doc_id", struct(*MEASURES)
    )
    assert to_multiset(result) == to_multiset(enumerate(map(measures, texts)))


def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(spark):
    bodies = [generate_text(seed, 10) for seed in range(8)]
    rows = [
        (0, f"Page 1 of 20\n{bodies[0]}\n\npage 2 of 20", None),
        (1, f"{bodies[1]}\n  PAGE\t7  of 9\r", None),
        (2, "page 3 of 4\nleft with three", None),
        (3, f"page 1 of 2\n{bodies[3]}", "elsewhere"),
        (4, f"page 1 of 2\npage 2 of 2\n{bodies[4]}", "elsewhere"),
        *((doc_id, f"{bodies[5]}\n{bodies[6]}", None) for doc_id in range(5, 12)),
    ]
    docs = create_df(spark, TEXT_WITH_SOURCE_SCHEMA, rows)
    result = collect_by_id(apply_rules(docs, rules=STRICT_RULES))
    assert [result[doc_id].text for doc_id in range(3)] == [
        f"{bodies[0]}\n",
        bodies[1],
        "left with three",
    ]
    assert [
        (result[doc_id].n_lines_removed, result[doc_id].n_words_removed)
        for doc_id in range(3)
    ] == [(2, 8), (1, 4), (1, 4)]
    assert [doc_id for doc_id, row in result.items() if not row.kept] == [2]
    assert to_multiset(
        filter_by_rules(docs, rules=STRICT_RULES).where("doc_id > 1")
    ) == to_multiset(rows[3:])


def test_line_frequency_threshold_scales_with_host_size_up_to_ceiling(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed, 10)}\n{'rare line' if seed < 4 else 'common line'}",
            "a",
        )
        for seed in range(20)
    ]

    def count_modified_docs(**thresholds):
        return (
            apply_rules(
                create_df(spark, TEXT_WITH_SOURCE_SCHEMA, rows),
                rules=QualityRules(**thresholds),
            )
            .where("n_lines_removed > 0")
            .count()
        )

    assert count_modified_docs(line_floor=2, line_share=0.2) == 16
    assert count_modified_docs(line_floor=2, line_share=0.2, line_ceiling=3) == 20


def test_quality_query_measures_full_text_and_keeps_typical_documents(
    spark, medium_dir
):
    quality_df = queries.quality_verdicts(spark, medium_dir)
    assert not {"Python", "Arrow", "Pandas"} & set(
        re.findall("[A-Z][a-z]+", get_final_plan(quality_df))
    )
    result = collect_by_id(quality_df)
    for row in read_sample_rows(medium_dir, "documents"):
        actual, expected = result[row["doc_id"]], measures(row["text"])
        assert tuple(actual[name] for name in MEASURES) == expected
        assert actual.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (actual.base_failed and actual.kept)
    passing_rows = [row for row in result.values() if not row.base_failed]
    assert sum(row.kept for row in passing_rows) >= 0.98 * len(passing_rows)
