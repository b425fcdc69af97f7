import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from grainhouse.llm import queries
from grainhouse.llm.language import identify_languages, train_languages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, create_df

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(1, 300), "aa"),
    ("abracadabra öl", "bb"),
    ("cadabra", "bb"),
    ("zzz", None),
    (None, "cc"),
    ("", "dd"),
]


def iter_contexts(text, order):
    padded = b"\xff" * order + text.encode()
    for end in range(order, len(padded)):
        yield [padded[end - length : end] for length in range(order, -1, -1)], padded[
            end
        ]


def reference_code_length(training_texts, text, order):
    """Return the code length in bits under standard byte-level PPM with escape method C and exclusion."""
    counts = defaultdict(Counter)
    for example in training_texts:
        for contexts, byte in iter_contexts(example, order):
            for context in contexts:
                counts[context][byte] += 1
    bits = 0
    for contexts, byte in iter_contexts(text, order):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: n
                for symbol, n in counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                bits += math.log2(
                    (sum(candidates.values()) + len(candidates))
                    / candidates.get(byte, len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    model = train_languages(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS).repartition(2), order=order
    )
    assert list(model.trees) == ["aa", "bb"]
    texts = [
        generate_text(2, 40),
        "abracadabra",
        "radar öde",
        *filter(None, EDGE_CASE_TEXTS),
        "",
    ]
    expected = [
        [
            reference_code_length(
                [text for text, lang in TRAINING_ROWS if lang == name],
                input_text,
                order,
            )
            for name in model.trees
        ]
        for input_text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_pruned_model_respects_max_entries_and_probabilities_sum_to_one(spark):
    docs = create_df(spark, LABELLED_SCHEMA, [(generate_text(1, 5000), "aa")])
    (tree,) = train_languages(docs, order=3, max_entries=400).trees.values()
    assert 12 < len(tree) <= 400
    for context in (b" wa", b"aei", b"???"):
        ngrams = np.array(
            [
                int.from_bytes(context + bytes([byte, 1]), "little")
                for byte in range(256)
            ]
        )
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)
    with pytest.raises(ValueError, match="max_entries"):
        train_languages(docs, max_entries=100)


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    model = train_languages(
        create_df(spark, LABELLED_SCHEMA, [("same text", "yy"), ("same text", "xx")])
    )
    result = identify_languages(
        documents(spark, [None, "", "12 😀 ?", "same", "語"]), model
    )
    expected = [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "xx", 0.5),
        (4, "xx", 0.5),
    ]
    assert to_multiset(result.select("doc_id", "lang_pred", "score")) == to_multiset(
        expected
    )


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    predictions = collect_by_id(queries.document_languages(spark, medium_dir))
    rows = read_sample_rows(medium_dir, "documents")
    assert len(predictions) == len(rows)
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.97
    )
