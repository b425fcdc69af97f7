"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainhouse.operators.graph.model import typed_edges, typed_vertices
from grainhouse.plans.graph import sql as graph_sql
from grainhouse.plans.graph.model import (
    EDGES,
    GAME,
    PLAYER,
    PLAYER_PAIR,
    PLAYS_IN,
    PLAYS_ON,
    TEAM,
    VERTICES,
)
from grainhouse.sources.folder import Folder
from grainhouse.sources.raw import FEED_TABLES, RAW_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(4,1)": pa.decimal128(4, 1),
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    records = _as_dicts(struct_type.names, rows)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_sources(source_dir, rows_by_table):
    """Write every raw table to ``source_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in (*RAW_TABLES, *FEED_TABLES):
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
        )
        records = _as_dicts(table.columns, rows_by_table.get(table.name, []))
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{source_dir}/{table.name}.parquet"
        )
    return str(source_dir)


def run_sql(source_dir, sql):
    """Run a DuckDB query against the raw tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in (*RAW_TABLES, *FEED_TABLES):
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{source_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(source_dir, sql):
    """Run a DuckDB query and return the rows as a list of tuples."""
    return [_normalize_value(row) for row in run_sql(source_dir, sql).to_pylist()]


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(
        _normalize_value(row)
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_matches_sql(result, source_dir, sql):
    actual = result.toArrow()
    expected = run_sql(source_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected), source_dir
    assert to_multiset(actual.to_pylist()) == to_multiset(
        expected.to_pylist()
    ), source_dir


def assert_graph_matches_sql(warehouse, source_dir, restrict_inputs):
    """Compare each stored vertex and edge type with its reference SQL, limited by ``restrict_inputs`` to the rows loaded so far."""
    for kind, sql in (
        (PLAYER, graph_sql.PLAYER_VERTICES),
        (TEAM, graph_sql.TEAM_VERTICES),
        (GAME, graph_sql.GAME_VERTICES),
    ):
        assert_matches_sql(
            typed_vertices(warehouse.read(VERTICES, [kind.type]), kind),
            source_dir,
            restrict_inputs(sql),
        )
    edge_queries = (PLAYS_IN, graph_sql.PLAYS_IN_EDGES), (
        PLAYS_ON,
        graph_sql.PLAYS_ON_EDGES,
    )
    for kind, sql in (*edge_queries, (PLAYER_PAIR, graph_sql.PLAYER_PAIR_EDGES)):
        assert_matches_sql(
            typed_edges(warehouse.read(EDGES, kind.types), kind),
            source_dir,
            restrict_inputs(sql),
        )


def count_rows_on_disk(directory):
    """Count the rows in all Parquet files under a directory, including files no table references anymore."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )


def get_final_plan(df):
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop_before_publishing(load_number):
    """Simulate a crash after the given load (1-based) is written and audited, but before it is published."""
    return _stop_at_publish(load_number, published=False)


def stop_after_publishing(load_number):
    """Simulate a crash immediately after the given load (1-based) is published."""
    return _stop_at_publish(load_number, published=True)


def _stop_at_publish(load_number, published):
    original_add_text = Folder.add_text
    load_counter = count(1)

    def patched_add_text(*args):
        should_stop = next(load_counter) == load_number
        if published or not should_stop:
            original_add_text(*args)
        if should_stop:
            raise Stopped

    return patch.object(Folder, "add_text", patched_add_text)


def _as_dicts(column_names, rows):
    return [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]


def _get_column_types(table):
    with duckdb.connect() as connection:
        relation = connection.from_arrow(table)
        return list(zip(relation.columns, map(str, relation.types)))


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return round(value, 9) if isinstance(value, float) else value
