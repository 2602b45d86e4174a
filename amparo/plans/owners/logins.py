"""Look up organisations by id, the only credential that a login requires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from amparo.operators.deliveries import deduplicate_requests
from amparo.operators.lookup import lookup_join
from amparo.sources.tables import DataDir, read_tables


def filter_registered(
    df: DataFrame, ongs: DataFrame, id_col: str, *, spread_by: str = "seq"
) -> DataFrame:
    """Return the rows whose ``id_col`` exactly matches an organisation's id."""
    ids = ongs.select(col("id").alias(id_col))
    return lookup_join(df, ids, id_col, "left_semi", spread_by=spread_by)


def with_registered(
    df: DataFrame, ongs: DataFrame, id_col: str, *, spread_by: str = "seq"
) -> DataFrame:
    """Add a non-null ``registered`` flag: whether ``id_col`` exactly matches an organisation id."""
    ids = ongs.select(col("id").alias(id_col), lit(True).alias("registered"))
    return lookup_join(df, ids, id_col, "left", spread_by=spread_by).fillna(
        False, ["registered"]
    )


def resolve_logins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each login attempt to ``ok`` with the organisation's name, or to ``not_found``."""
    logins, ongs = read_tables(spark, data_dir, "logins", "ongs")
    attempts = deduplicate_requests(logins, "login")
    names = ongs.select(col("id").alias("login"), lit("ok").alias("status"), "name")
    return (
        lookup_join(attempts, names, "login", "left", spread_by="seq")
        .fillna("not_found", ["status"])
        .select("seq", "login", "status", "name")
    )
