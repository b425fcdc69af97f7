"""Small synthetic corpora and pure-Python reference helpers for testing the corpus operators."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"
TEXT_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "nul\x00 nul nul\x00\x00 no break here 😀 Ünï İß",
    "x" * 3000,
    "a " * 200,
    "a b c " * 60,
    "\n\nline\n\nline\r\nline\n",
]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a reproducible text of random synthetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def documents(spark, texts, partitions=3):
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return create_df(spark, TEXT_SCHEMA, list(enumerate(texts))).repartition(partitions)


def split(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def read_sample_rows(source_dir, table_name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()
