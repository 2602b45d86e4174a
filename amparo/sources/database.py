"""Bulk export to a relational database, and parallel import from one, over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from amparo.schemas import TEXT
from amparo.session import is_single_process
from amparo.sources.workspace import stage

URL_SETTING = "spark.amparo.database.url"

# Embedded Derby, which ships with Spark. It runs in-process and opens no port.
EMBEDDED_URL = "jdbc:derby:memory:amparo;create=true"

# Strings map to an unbounded type that not every database can index, so string keys use VARCHAR.
TEXT_KEY_TYPE = "VARCHAR(4000)"

# If an executor is lost just after a task commits, the retried task inserts duplicate rows. The
# whole export is then retried.
MAX_EXPORT_ATTEMPTS = 3

_KEY_LENGTH = "key_length"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``connections`` limits how many tasks connect concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(
        cls, spark: SparkSession, url: str | None = None, **options
    ) -> Database:
        """Create a client for ``url`` or the URL in the session config.

        Falls back to the embedded database when Spark runs in a single process.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url, **options)
        if not is_single_process(spark):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Prevent Derby from writing its log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, EMBEDDED_URL, **options)

    def export(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``, with all columns NOT NULL and the first as primary key.

        Column types depend only on the schema. The primary key is added after the load, which is
        faster than maintaining its index on every insert. Fails if the row counts do not match.
        """
        key_field, source_count = df.schema[0], df.count()
        schema = StructType(
            [StructField(col.name, col.dataType, False) for col in df.schema]
        )
        empty_df = self.spark.createDataFrame(
            to_arrow_schema(schema).empty_table(), schema
        )
        options = dict(self.properties)
        if key_field.dataType == TEXT:
            options["createTableColumnTypes"] = f"{key_field.name} {TEXT_KEY_TYPE}"
        for _ in range(MAX_EXPORT_ATTEMPTS):
            empty_df.write.jdbc(self.url, table, "overwrite", options)
            self.append(table, df)
            if (target_count := self.count(table)) <= source_count:
                break
        if target_count != source_count:
            raise RuntimeError(
                f"{table} holds {target_count} of {source_count} exported rows"
            )

        key_columns = self._key_columns(key_field)
        if _KEY_LENGTH in key_columns:
            length_ddl = f"INT GENERATED ALWAYS AS (LENGTH({key_columns[0]})) NOT NULL"
            self.execute(f"ALTER TABLE {table} ADD COLUMN {_KEY_LENGTH} {length_ddl}")
        self.execute(f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(key_columns)})")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` in parallel, creating ``table`` without a primary key if it is missing."""
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.write.jdbc(self.url, table, "append", options)

    def prepare_changes(
        self, table: str, delete_df: DataFrame, insert_df: DataFrame
    ) -> list[str]:
        """Load keys to delete and rows to insert into staging tables for an exported ``table``.

        Returns the SQL statements that apply the changes and drop the staging tables.
        """
        delete_table = f"{table}_sync_deleted"
        insert_table = f"{table}_sync_inserted"
        self.export(delete_table, delete_df)
        self.export(insert_table, insert_df)
        key_columns = self._key_columns(delete_df.schema[0])
        condition = " AND ".join(
            f"{delete_table}.{key} = {table}.{key}" for key in key_columns
        )
        columns = ", ".join(map(self._quoted, insert_df.columns))
        return [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {delete_table} WHERE {condition})",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {insert_table}",
            f"DROP TABLE {delete_table}",
            f"DROP TABLE {insert_table}",
        ]

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        properties = self.spark._jvm.java.util.Properties()
        properties.update(self.properties)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def numbers(self, query: str) -> list[int]:
        """Return the first row of ``query`` as integers, using 0 for null or missing values."""
        df = self.spark.read.jdbc(
            self.url, f"({query}) asked", properties=dict(self.properties)
        )
        return [int(value or 0) for value in df.first() or [0] * len(df.columns)]

    def count(self, table: str) -> int:
        """Return the row count of ``table``, computed in the database."""
        return self.numbers(f"SELECT COUNT(*) AS n_rows FROM {table}")[0]

    def fetch(
        self, table: str, schema: StructType, bounds: Sequence[int] = ()
    ) -> DataFrame:
        """Stage ``table``, read by ranges of its first column. Fails on a row count mismatch."""
        key = schema[0]
        bounds = (
            self.hex_cuts()
            if key.dataType == TEXT
            else bounds or self.even_cuts(table, key.name)
        )
        df = stage(self.read(table, schema, key.name, bounds))
        if (read_count := df.count()) != (source_count := self.count(table)):
            raise RuntimeError(
                f"{table} returned {read_count} of its {source_count} rows"
            )
        return df

    def read(
        self, table: str, schema: StructType, key: str, bounds: Sequence[int | str]
    ) -> DataFrame:
        """Read ``table`` with ``schema``, one query per range of ``key``, split at ``bounds``."""
        column = self._quoted(key)
        literals = [_to_sql_literal(bound) for bound in bounds]
        ranges = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(literals)
        ]
        if literals:
            ranges += [
                f"{column} < {literals[0]} OR {column} IS NULL",
                f"{column} >= {literals[-1]}",
            ]
        # Some databases allow text in numeric columns, so fetch each column as the requested type.
        options = {
            "fetchsize": "10000",
            "customSchema": schema.toDDL(),
            **self.properties,
        }
        df = self.spark.read.jdbc(
            self.url, table, predicates=ranges or None, properties=options
        )
        return df.to(schema)

    def even_cuts(self, table: str, key: str) -> list[int]:
        """Return partition bounds that split a numeric ``key`` range evenly across connections."""
        column = self._quoted(key)
        range_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        lower, upper = self.numbers(range_query)
        n_partitions = self.connections
        return sorted(
            {
                lower + (upper - lower) * i // n_partitions
                for i in range(1, n_partitions)
            }
        )

    def hex_cuts(self) -> list[str]:
        """Return partition bounds that split uniform hex keys evenly across connections."""
        return [
            f"{0x10000 * i // self.connections:04x}" for i in range(1, self.connections)
        ]

    def _key_columns(self, key_field: StructField) -> list[str]:
        """Return the primary key columns.

        Derby ignores trailing spaces in comparisons, so its string keys also include their length.
        """
        needs_length = key_field.dataType == TEXT and self.url.startswith("jdbc:derby:")
        return [self._quoted(key_field.name), *[_KEY_LENGTH] * needs_length]

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)


def _to_sql_literal(value: int | str) -> str:
    return (
        str(value) if isinstance(value, int) else "'" + value.replace("'", "''") + "'"
    )
