"""Helpers for measuring a job's file scans and shuffle volume."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from grainhouse.session import configured

PADDING_LENGTH = 4_000


def generate_padding(seed):
    """Generate seeded random text that compresses poorly, so shuffling it measurably increases shuffle size."""
    return random.Random(str(seed)).randbytes(PADDING_LENGTH // 2).hex()


def make_padded_box_scores(game_ids, player_ids=range(5), **overrides):
    """Build one box score record per game and player, each with a padded comment."""
    common_fields = {"team_id": 1, "team_abbreviation": "A", "pts": 2, **overrides}
    return [
        {
            "game_id": game_id,
            "player_id": player_id,
            "comment": generate_padding((game_id, player_id)),
            **common_fields,
        }
        for game_id in game_ids
        for player_id in player_ids
    ]


@contextmanager
def shuffled(spark):
    """Measure the shuffle bytes written within the block, with automatic broadcast joins disabled.

    Yields an object whose ``bytes`` attribute is set when the block completes.
    """
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def iter_shuffle_file_sizes():
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            try:
                yield file, file.stat().st_size
            except FileNotFoundError:
                continue

    def poll_shuffle_files():
        # Poll because Spark deletes the shuffle files of finished queries on garbage collection.
        while not stop_event.wait(0.1):
            observed_sizes.update(iter_shuffle_file_sizes())

    initial_sizes = dict(iter_shuffle_file_sizes())
    observed_sizes = {}
    stop_event = Event()
    metrics = SimpleNamespace(bytes=None)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_shuffle_files)
        try:
            yield metrics
        finally:
            stop_event.set()
        poll_future.result()
    observed_sizes.update(iter_shuffle_file_sizes())
    metrics.bytes = sum(
        size for file, size in observed_sizes.items() if file not in initial_sizes
    )


def get_scan_paths(df):
    """Return one comma-separated string of root paths per file scan in the optimized plan of ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return [leaf.relation().location().rootPaths().mkString(",") for leaf in relations]


@contextmanager
def scanned():
    """Yield a list that collects the :func:`get_scan_paths` results for every Parquet write in the block."""
    scan_paths = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, *args, **kwargs):
        scan_paths.extend(get_scan_paths(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_scans_and_write):
        yield scan_paths
