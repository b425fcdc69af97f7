"""Build a cleaned, deduplicated, decontaminated, mixed and sharded training corpus from raw documents.

spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <source folder> <new output folder>
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from grainhouse.llm.corpus import DOCUMENTS, scan_benchmark
from grainhouse.llm.decontamination import drop_contaminated
from grainhouse.llm.line_rules import filter_by_rules
from grainhouse.llm.mixing import sample_mix
from grainhouse.llm.near_duplicates import drop_near_duplicates
from grainhouse.llm.queries import cycling_weights
from grainhouse.llm.sharding import assign_shards
from grainhouse.operators.skew import repartition_for_fanout
from grainhouse.session import build_session
from grainhouse.sources.raw import read_table
from grainhouse.sources.scratch import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return _recompute_char_count(filter_by_rules(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the text around a question may leak its answer."""
    return drop_contaminated(docs, scan_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return _recompute_char_count(sample_mix(docs, cycling_weights()).documents())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard, then repartition and sort by shard and page."""
    return repartition_for_fanout(
        assign_shards(docs), "shard", "page"
    ).sortWithinPartitions("shard", "page", "doc_id")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@staged
def _run_stage(
    docs: DataFrame,
    stage: Callable[[SparkSession, DataFrame, str], DataFrame],
    sf_dir: str,
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def main() -> None:
    """Run the pipeline from the command line and write Parquet output partitioned by shard and page."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sources", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    corpus = run(build_session("corpus-pipeline"), arguments.sources)
    corpus.write.partitionBy("shard", "page").parquet(arguments.output)


if __name__ == "__main__":
    main()
