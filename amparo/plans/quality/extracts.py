"""Data quality checks to run on database extracts before they are loaded."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, when

from amparo.functions.findings import null_columns
from amparo.functions.money import parse_amount, parse_brazilian_amount
from amparo.sources.tables import DataDir, read_table, union_tables


def missing_values(lines: DataFrame) -> DataFrame:
    """Return one row per null value in the extract. Empty strings do not count as missing."""
    required_columns = lines.drop("line_no").columns
    return lines.select(
        "line_no", explode(null_columns(required_columns)).alias("column_name")
    )


def repeated_keys(lines: DataFrame) -> DataFrame:
    """Return one row per duplicate id. ``n_versions`` is 1 if its rows are exact duplicates."""
    versions = (
        lines.filter("id IS NOT NULL")
        .groupBy(lines.drop("line_no").columns)
        .agg(
            count("*").alias("n_lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    return (
        versions.groupBy(col("id").cast("string").alias("row_id"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_versions"),
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .filter("n_lines > 1")
    )


def _check_extract_tables(
    spark: SparkSession, data_dir: DataDir, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table_names = ("ong_extracts", "incident_extracts")
    return union_tables(
        {name: check(read_table(spark, data_dir, name)) for name in table_names}
    )


def check_not_null(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every missing required value in the extracts."""
    return _check_extract_tables(spark, data_dir, missing_values)


def check_primary_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate primary keys in the extracts and count the distinct row versions of each."""
    return _check_extract_tables(spark, data_dir, repeated_keys)


def coerce_value(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse free-text amounts as decimals and suggest a correction for those in Brazilian format.

    The verdict is ``missing``, ``plain`` (with an amount), ``local`` (with a suggested amount), or
    ``unreadable``. A value that is valid in both formats, such as 1.500, is treated as ``plain``.
    """
    value = col("value")
    verdict = (
        when(value.isNull(), "missing")
        .when(isnotnull("amount"), "plain")
        .when(isnotnull("suggested_amount"), "local")
        .otherwise("unreadable")
    )
    return (
        read_table(spark, data_dir, "incident_extracts")
        .withColumn("amount", parse_amount(value))
        .withColumn(
            "suggested_amount", when(isnull("amount"), parse_brazilian_amount(value))
        )
        .select("line_no", verdict.alias("verdict"), "amount", "suggested_amount")
    )
