from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grainhouse.llm import queries
from grainhouse.llm.permutations import feistel
from grainhouse.llm.token_shards import (
    read_token_index,
    read_token_shards,
    stream_sequences,
    write_token_shards,
)
from grainhouse.llm.tokenizer import Tokenizer
from grainhouse.session import configured
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)

TEXTS = [
    *(generate_text(seed, 5 + seed * 3) for seed in range(40)),
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    "one",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def write(docs, output_dir, tokenizer):
    return write_token_shards(
        docs,
        str(output_dir),
        tokenizer,
        sequence_length=32,
        shard_sequences=50,
        key=5,
        run_documents=20,
    )


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "shards"
    return output_dir, write(documents(spark, TEXTS), output_dir, tokenizer)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 257, 10_000])
def test_permutation_is_bijective(size):
    assert sorted(feistel(np.arange(size), size, key=1)) == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(10_000)
    first, second = (feistel(indices, len(indices), key) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert 2**40 < feistel(indices, 2**50 + 3, key=1).mean() < 2**50


@pytest.mark.parametrize(
    "text",
    [" " * 2_000_000 + "x", "é" * 300_000, generate_text(1, 60_000)],
    ids=["blank", "word", "prose"],
)
def test_tokenizer_round_trips_very_long_texts(tokenizer, text):
    assert tokenizer.decode(tokenizer.encode(text)) == text
    assert tokenizer.decode(tokenizer.encode_all(pa.array([text]))[0]) == text


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"a 1.\né語\xa0\u2028", " ", "'s", "<|", "|>", "the"])
        ).map("".join),
        max_size=4,
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, texts):
    token_ids, offsets = tokenizer.encode_all(pa.array(texts, pa.string()))
    assert [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        tokenizer.encode(text).tolist() for text in texts
    ]


def test_inverting_permutation_recovers_all_texts(spark, tokenizer, written):
    output_dir, layout = written
    sequences = np.array(list(stream_sequences(output_dir)))
    slots = feistel(np.arange(layout.sequences), layout.sequences, layout.key)
    token_ids = sequences[slots].ravel()
    token_ids = token_ids[token_ids != layout.pad_id]
    texts = [
        tokenizer.decode(doc_tokens[:-1])
        for doc_tokens in np.split(
            token_ids, np.flatnonzero(token_ids == layout.end_id) + 1
        )[:-1]
    ]
    assert Counter(texts) == Counter(filter(None, TEXTS))

    index = {
        row.slot: row for row in read_token_index(spark, str(output_dir)).collect()
    }
    assert [
        TEXTS[doc_id]
        for doc_id in dict.fromkeys(
            indexed_id for slot in slots for indexed_id in index[slot].doc_ids
        )
    ] == texts
    assert [index[slot].n_tokens for slot in range(len(index))] == (
        sequences != layout.pad_id
    ).sum(axis=1).tolist()


def test_shards_have_fixed_stride_and_reads_resume_at_any_slot(spark, written):
    output_dir, layout = written
    shard_sizes = [
        next(Path(output_dir, "shards", f"shard={n}").glob("part-*")).stat().st_size
        for n in range(layout.shards)
    ]
    assert len(shard_sizes) > 3
    assert set(shard_sizes[:-1]) == {50 * layout.stride}
    records = [sequence.tobytes() for sequence in stream_sequences(output_dir)]
    for slot in (49, 50, 123, layout.sequences):
        assert [
            sequence.tobytes() for sequence in stream_sequences(output_dir, slot)
        ] == records[slot:]
    assert [
        row.ids
        for row in read_token_shards(spark, str(output_dir)).orderBy("slot").collect()
    ] == records


def test_output_is_independent_of_partitioning_and_corruption_is_detected(
    spark, tokenizer, written, tmp_path
):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        write(documents(spark, TEXTS, partitions=7), tmp_path / "again", tokenizer)
    assert np.array_equal(
        list(stream_sequences(tmp_path / "again")), list(stream_sequences(written[0]))
    )
    shard_path = next(tmp_path.glob("again/shards/shard=1/part-*"))
    shard_path.write_bytes(shard_path.read_bytes()[1:])
    with pytest.raises(ValueError, match="damaged"):
        list(stream_sequences(tmp_path / "again"))


def test_training_sequences_query_preserves_token_count(spark, tokenizer, small_dir):
    sequences = queries.training_sequences(spark, small_dir).collect()
    assert sorted(row.slot for row in sequences) == list(range(len(sequences)))
    expected_token_count = sum(
        len(tokenizer.encode(row["text"])) + 1
        for row in read_sample_rows(small_dir, "documents")
        if row["text"]
    )
    assert sum(row.n_tokens for row in sequences) == expected_token_count
