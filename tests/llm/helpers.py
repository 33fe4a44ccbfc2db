"""DataFrame builders and edge-case texts for the corpus operator tests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meteospark.sources.extracts import extract_path

# Synthetic texts that exercise whitespace, casing, normalisation and special token handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "it's  they'LL   don't\n\n go ,.  a.b,c. \n",
    "ΟΔΟΣ İstanbul \u212a ſ ẞ ǅ",
    "cafe\u0301 \u0301 é\u00a0 a\u2003 b\u3000 c\u0085 d\x1c e\x00f",
    "漢字 한국어 \u1112\u1161\u11ab ٣٤ ½ 👩‍👩‍👧 ภาษา \U0010ffff",
    "a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|>\n <|endoftext|> </w>",
    "a" * 3001 + " " + "ab" * 500 + "!" * 257,
]

# Column names used internally by the operators, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = "fingerprint component component_id score label ids spans rule host row turn shard vector words rank".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with up to three partitions that also includes all ``CONFLICTING_COLUMN_NAMES``."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(extract_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_sample_texts(data_dir: str) -> list[tuple[int, str | None]]:
    """Return the sample documents followed by the edge-case texts."""
    return read_sample_rows(data_dir, "documents", "doc_id", "text") + list(
        enumerate(EDGE_CASE_TEXTS, start=10**12)
    )


def write_data_dir(path: Path, **tables: DataFrame) -> str:
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), extract_path(str(path), table_name))
    return str(path)


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(extract_path(data_dir, table_name)).create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node id in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
