"""Validation of the stored tables against their declared constraints."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from amparo.functions.contacts import classify_email
from amparo.functions.findings import collect_findings
from amparo.operators.lookup import lookup_join
from amparo.schemas import MAX_CHARS
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir, read_table, read_tables, union_tables
from amparo.sources.workspace import stage

# The column type for amounts in a database that enforces the declared schema.
DECLARED_MONEY_TYPE = DecimalType(8, 2)


def _row_id() -> Column:
    return col("id").cast("string").alias("row_id")


def find_orphan_incidents(incidents: DataFrame, ongs: DataFrame) -> DataFrame:
    """Return incidents with no registered owner, along with the incident count per ``ong_id``."""
    owner_counts = incidents.groupBy("ong_id").agg(count("*").alias("n_same_owner"))
    unknown_owners = stage(
        owner_counts.join(ongs.select(col("id").alias("ong_id")), "ong_id", "left_anti")
    )
    return lookup_join(incidents, unknown_owners, "ong_id", spread_by="id")


def find_length_violations(df: DataFrame, max_lengths: dict[str, int]) -> DataFrame:
    """Return one row per string that exceeds its column's maximum length, in code points."""
    violations = collect_findings(
        (
            length(name) > max_length,
            struct(
                lit(name).alias("column_name"),
                length(name).alias("n_chars"),
                lit(max_length).alias("max_chars"),
            ),
        )
        for name, max_length in max_lengths.items()
    )
    return df.select(_row_id(), inline(violations))


def validate_for_migration(
    ongs: DataFrame, incidents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``verdict`` column to both tables: the first constraint violated, or ``loadable``."""

    def exceeds_max_length(table: str) -> Column:
        return reduce(
            or_, [length(name) > limit for name, limit in MAX_CHARS[table].items()]
        )

    # Few owners are invalid, so they can usually be broadcast even when the full table cannot.
    owner_error = when(isnull("refused"), "no_owner").when(
        col("refused"), "owner_refused"
    )
    owners = ongs.select(
        col("id").alias("ong_id"), exceeds_max_length("ongs").alias("refused")
    )
    invalid_owners = stage(
        incidents.select("ong_id")
        .distinct()
        .join(owners, "ong_id", "left")
        .select("ong_id", owner_error.alias("fault"))
        .dropna()
    )
    verdict = (
        when(exceeds_max_length("incidents"), "too_long")
        .when(col("value").try_cast(DECLARED_MONEY_TYPE).isNull(), "value_overflow")
        .otherwise(coalesce("fault", lit("loadable")))
    )
    joined = lookup_join(incidents, invalid_owners, "ong_id", "left", spread_by="id")
    return (
        ongs.withColumn(
            "verdict",
            when(exceeds_max_length("ongs"), "too_long").otherwise("loadable"),
        ),
        joined.select(*incidents.columns, verdict.alias("verdict")),
    )


def check_foreign_key(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the incidents whose owner is not registered, which the feed silently drops."""
    orphans = find_orphan_incidents(*read_tables(spark, data_dir, "incidents", "ongs"))
    return orphans.select("id", "ong_id", "value", "n_same_owner")


def check_lengths(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the stored strings that exceed their declared maximum length."""
    return union_tables(
        {
            table: find_length_violations(
                read_table(spark, data_dir, table), max_lengths
            )
            for table, max_lengths in MAX_CHARS.items()
        }
    )


def check_email(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate every organisation's email address using the registration form's rule."""
    verdict = classify_email(col("email")).alias("verdict")
    return read_table(spark, data_dir, "ongs").select("id", "email", verdict)


def strict_migration(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Split both tables into the rows that a schema-enforcing database would load or reject.

    Publishes the loadable rows as ``ongs`` and ``incidents``. Rejected rows go to ``refused_ongs``
    and ``refused_incidents`` unchanged, with their verdict. Returns every row's verdict.
    """
    ongs, incidents = validate_for_migration(
        *read_tables(spark, data_dir, "ongs", "incidents")
    )
    is_loadable = col("verdict") == "loadable"
    valid_incidents = incidents.filter(is_loadable).withColumn(
        "value", col("value").cast(DECLARED_MONEY_TYPE)
    )
    version = Output(spark, output_dir).publish(
        {
            "ongs": ongs.filter(is_loadable).drop("verdict"),
            "incidents": valid_incidents.drop("verdict"),
            "refused_ongs": ongs.filter(~is_loadable),
            "refused_incidents": incidents.filter(~is_loadable),
        }
    )

    def read_verdicts(table: str) -> DataFrame:
        loaded = version.read(table).select(_row_id(), lit("loadable").alias("verdict"))
        return loaded.unionByName(
            version.read(f"refused_{table}").select(_row_id(), "verdict")
        )

    return union_tables(
        {table: read_verdicts(table) for table in ("ongs", "incidents")}
    )
