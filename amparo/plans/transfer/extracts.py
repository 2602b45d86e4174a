"""Extract raw database tables and upsert overlapping extracts into the registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from amparo.functions.findings import null_columns
from amparo.functions.money import parse_amount
from amparo.operators.running import top_n_per_group
from amparo.plans.writes.registry import build_counter_table, get_max_id
from amparo.schemas import INCIDENT_COLUMNS, ONG_COLUMNS, SCHEMAS
from amparo.sources.database import Database
from amparo.sources.outputs import Output
from amparo.sources.sizes import fits_in_broadcast
from amparo.sources.tables import DataDir, empty_table, read_tables, union_tables


def upsert_lines(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest extract row for each ``id`` into ``target``. No rows are deleted.

    The ``action`` column marks each row as ``inserted``, ``updated`` or ``unchanged``. If the ids
    in ``updates`` fit in a broadcast, unmatched target rows are not shuffled.
    """
    if not fits_in_broadcast(updates.select("id")):
        return _merge_latest(target, updates)
    ids = broadcast(updates.select("id").distinct())
    unmatched = target.join(ids, "id", "left_anti").withColumn(
        "action", lit("unchanged")
    )
    return unmatched.unionByName(
        _merge_latest(target.join(ids, "id", "left_semi"), updates)
    )


def _merge_latest(target: DataFrame, updates: DataFrame) -> DataFrame:
    payload = struct(*[name for name in target.columns if name != "id"])
    latest = top_n_per_group(updates, ["id"], [desc("line_no")])
    action = (
        when(isnull("old"), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    return (
        target.select("id", payload.alias("old"))
        .join(latest.select("id", payload.alias("new")), "id", "full")
        .select("id", coalesce("new", "old").alias("row"), action.alias("action"))
        .select("id", "row.*", "action")
    )


def _missing_columns_reason(columns: tuple[str, ...]) -> Column:
    nulls = null_columns(columns)
    return when(size(nulls) > 0, concat(lit("missing "), array_join(nulls, ", ")))


def _split_rejected(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows, adding a ``reason`` column to the latter."""
    rejected = df.withColumn("reason", reason).filter("reason IS NOT NULL")
    return df.filter(reason.isNull()), rejected


def _validate_ongs(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split_rejected(extracts, _missing_columns_reason(ONG_COLUMNS))


def _validate_incidents(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, with ``value`` parsed as a decimal amount, and the rejected rows."""
    amount = parse_amount(col("value"))
    valid, rejected = _split_rejected(
        extracts,
        _missing_columns_reason(INCIDENT_COLUMNS).when(amount.isNull(), "bad value"),
    )
    return valid.withColumn("value", amount), rejected


def _publish_and_count(output: Output, tables: dict[str, DataFrame]) -> DataFrame:
    version = output.publish(tables)
    n_rows = count("*").alias("n_rows")
    return union_tables({name: version.read(name).agg(n_rows) for name in tables})


def create_registry(
    spark: SparkSession, output_dir: str | None = None, *, last_id: int = 0
) -> DataFrame:
    """Create an empty registry for importing extracts or applying requests.

    New incidents get ids above ``last_id``. Publishes ``ongs``, ``incidents`` and
    ``incident_counter``. Raises ``ValueError`` if the output already contains tables.
    """
    output = Output(spark, output_dir)
    if output.latest().tables:
        raise ValueError(f"{output.root.uri} already holds tables")
    tables = {
        name: empty_table(spark, SCHEMAS[name].toDDL())
        for name in ("ongs", "incidents")
    }
    return _publish_and_count(
        output, {**tables, "incident_counter": build_counter_table(spark, last_id)}
    )


def extract_database(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    url: str | None = None,
    prefix: str = "",
    connections: int = 8,
) -> DataFrame:
    """Extract raw copies of the two tables in a running service's database.

    Reads ``<prefix>ongs`` and ``<prefix>incidents``, each over parallel ``connections``, without
    modifying the source. Publishes ``ong_extracts`` and ``incident_extracts`` for the downstream
    validation and import jobs. Returns the row count of each extract.
    """
    database = Database.configured(spark, url, connections=connections)
    sources = {
        "ong_extracts": (prefix + "ongs", database.hex_cuts()),
        "incident_extracts": (
            prefix + "incidents",
            database.even_cuts(prefix + "incidents", "id"),
        ),
    }
    line_no = monotonically_increasing_id().alias("line_no")
    extracts = {
        name: database.read(table, SCHEMAS[name][1:], "id", partition_bounds).select(
            line_no, "*"
        )
        for name, (table, partition_bounds) in sources.items()
    }
    return _publish_and_count(Output(spark, output_dir), extracts)


def import_ongs(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert each organisation from its latest complete extract row.

    Publishes ``ongs``, with each row's ``action``, and a ``quarantine`` table of rejected rows.
    """
    extracts, ongs = read_tables(spark, data_dir, "ong_extracts", "ongs")
    valid, rejected = _validate_ongs(extracts)
    tables = {"ongs": upsert_lines(ongs, valid), "quarantine": rejected}
    return Output(spark, output_dir).publish(tables).read("ongs")


def import_incidents(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Upsert each incident from its latest complete extract row with a parseable amount.

    Publishes ``incidents``, with each row's ``action``, a ``quarantine`` table of rejected rows,
    and an ``incident_counter`` advanced to at least the highest imported id.
    """
    extracts, incidents, counter = read_tables(
        spark, data_dir, "incident_extracts", "incidents", "incident_counter"
    )
    valid, rejected = _validate_incidents(extracts)
    last_id = get_max_id(
        counter.union(incidents.select("id")).union(valid.select("id"))
    )
    tables = {
        "incidents": upsert_lines(incidents, valid),
        "incident_counter": build_counter_table(spark, last_id),
        "quarantine": rejected,
    }
    return Output(spark, output_dir).publish(tables).read("incidents")


def reconcile_extracts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the values that importing the extracts would overwrite, one row per differing column.

    Strings are compared exactly, and amounts after rounding to cents. Nothing is written.
    """
    ongs, ong_extracts, incidents, incident_extracts = read_tables(
        spark, data_dir, "ongs", "ong_extracts", "incidents", "incident_extracts"
    )
    return union_tables(
        {
            "ongs": _diff_columns(ongs, _validate_ongs(ong_extracts)[0]),
            "incidents": _diff_columns(
                incidents, _validate_incidents(incident_extracts)[0]
            ),
        }
    )


def _diff_columns(target: DataFrame, updates: DataFrame) -> DataFrame:
    latest = top_n_per_group(updates, ["id"], [desc("line_no")])
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            "line_no",
            col(f"old.{name}").cast("string").alias("stored_value"),
            col(f"new.{name}").cast("string").alias("extract_value"),
        )
        for name in target.drop("id").columns
    ]
    return (
        target.alias("old")
        .join(latest.alias("new").hint("merge"), "id")
        .select(col("id").cast("string").alias("row_id"), inline(array(*comparisons)))
        .filter("stored_value != extract_value")
    )
