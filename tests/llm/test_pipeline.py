from collections import Counter

import corpus_pipeline
from grainhouse.llm.corpus import DOCUMENTS
from tests.llm.samples import generate_text, split
from tests.support import create_df


def test_pipeline_applies_all_stages(spark, tmp_path):
    question = generate_text(500, 15)
    banner = "accept all cookies"
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
    texts = {doc_id: f"{banner}\n{text}" for doc_id, text in clean_texts.items()}
    texts |= {
        100: "too short",
        102: clean_texts[0],
        104: f"{clean_texts[2]} more",
        106: f"{generate_text(106, 99)} {question.upper()}",
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in texts.items()
    ]
    create_df(spark, DOCUMENTS.schema, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "item_id string, text string", [("q1", question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    corpus = corpus_pipeline.run(spark, str(tmp_path))

    assert corpus.columns == [
        *DOCUMENTS.columns,
        "shard",
        "page",
        "local_depth",
        "n_bytes",
    ]
    word_counts_by_source = Counter()
    for row in corpus.collect():
        assert row.text in clean_texts[row.doc_id]
        assert row.n_chars == len(row.text)
        word_counts_by_source[row.source] += len(split(row.text))
    assert word_counts_by_source == {"a": 2667, "b": 5333}
