"""Readers for the registry's tables and request logs, using their declared schemas."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from amparo.schemas import SCHEMAS
from amparo.sources.files import SharedPath
from amparo.sources.outputs import Output

# JSON files use the JSON Lines format. A record that does not match the schema fails the read.
FILE_FORMATS = ("parquet", "json")

DataDir = str | PathLike | Sequence[str | PathLike]


def normalize_data_dirs(data_dir: DataDir) -> list[str]:
    folders = [data_dir] if isinstance(data_dir, str | PathLike) else data_dir
    return [str(folder).rstrip("/") for folder in folders]


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read ``<name>.parquet``, ``<name>.json``, or the table a job published under that name.

    Given several folders, reads from the first that contains the table. This lets a job read the
    registry updated by another job together with the original logs.
    """
    for folder in normalize_data_dirs(data_dir):
        for file_format in FILE_FORMATS:
            path = SharedPath(spark, folder) / f"{name}.{file_format}"
            if path.exists():
                return spark.read.load(
                    path.uri, file_format, SCHEMAS[name], mode="FAILFAST"
                )
        version = Output(spark, folder).latest()
        if name in version.tables:
            return version.read(name).to(SCHEMAS[name])
    raise FileNotFoundError(f"no table {name!r} in {data_dir}")


def read_tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema such as ``id bigint, name string``."""
    null_struct = lit(None).cast(f"struct<{schema_ddl}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*")


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, with a leading ``table_name``. Missing columns are null."""
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
