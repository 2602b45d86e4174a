"""Helpers for writing small test tables and collecting results as Python values."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from amparo.schemas import SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 4, tzinfo=UTC)


def at(**offset) -> datetime:
    """Return BASE_TIMESTAMP (a Monday at midnight UTC) plus the given offset."""
    return BASE_TIMESTAMP + timedelta(**offset)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, columns: str | StructType, rows) -> DataFrame:
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table_name]), path, row_group_size=30_000
    )


def write_json_lines(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = (dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows)
    path.write_text(
        "".join(json.dumps(record, default=str) + "\n" for record in records)
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or tuples to a Counter for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(_to_tuples(rows) if isinstance(rows, pa.Table) else rows)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(query: str, data_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(query, data_dir))
