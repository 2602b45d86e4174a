"""A deduplicated archive of the service's request logs, partitioned by day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from amparo.functions.times import utc_day
from amparo.schemas import INTEGER, SCHEMAS, TEXT, build_schema
from amparo.sources.files import unique_name
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir, normalize_data_dirs, empty_table, read_table
from amparo.sources.workspace import WRITE_OPTIONS

LOG_TABLES = ("change_log", "logins", "read_requests")

_KEY_FIELDS = {
    "table_name": TEXT,
    "seq": INTEGER,
    "day": DateType(),
    "n_deliveries": INTEGER,
}
_SCHEMA = build_schema(
    **_KEY_FIELDS
    | {field.name: field.dataType for log in LOG_TABLES for field in SCHEMAS[log]}
)


class Archive:
    """A request archive with one partition per day, at ``requests/load=<token>/day=<date>``.

    The latest output version tracks each day's current partition and the completed loads.
    """

    def __init__(self, output: Output):
        self._output = output
        self._root = output.root / "requests"

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read requests for the given UTC days (default: all), scanning only those partitions."""
        spark = self._output.spark
        loads = self._output.latest().marks.get("days", {})
        selected_days = loads if days is None else loads.keys() & set(map(str, days))
        partition_paths = [
            (self._root / loads[day] / f"day={day}").uri for day in selected_days
        ]
        if not partition_paths:
            return empty_table(spark, _SCHEMA.toDDL())
        reader = spark.read.schema(_SCHEMA).option("basePath", self._root.uri)
        return reader.parquet(*partition_paths).select(_SCHEMA.names)

    def add(self, name: str, log: str, deliveries: DataFrame) -> None:
        """Merge a log's ``deliveries`` into the archive, unless load ``name`` already completed.

        Only the affected day partitions are rewritten, and they are published atomically.
        """
        metadata = {"days": {}, "loads": []} | self._output.latest().marks
        if name in metadata["loads"]:
            return
        incoming = deliveries.withColumns(
            {"table_name": lit(log), "n_deliveries": lit(1)}
        )
        incoming = incoming.withColumn("day", utc_day(col("requested_at")))
        days = [
            row.day for row in incoming.selectExpr("string(day)").distinct().collect()
        ]
        load_dir = unique_name(f"load={len(metadata['loads']) + 1}")
        merged = (
            self.read(days)
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy([column for column in _SCHEMA.names if column != "n_deliveries"])
            .agg(F.sum("n_deliveries").alias("n_deliveries"))
            .hint("rebalance", "day")
        )
        merged.write.options(**WRITE_OPTIONS).partitionBy("day").parquet(
            (self._root / load_dir).uri
        )
        new_metadata = {
            "days": metadata["days"] | dict.fromkeys(days, load_dir),
            "loads": [*metadata["loads"], name],
        }
        self._output.publish({}, new_metadata)


def archive_request_logs(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    name: str | None = None,
) -> DataFrame:
    """Archive the three request logs by day, with a delivery count for each request.

    Each log is a separate load. Loads are identified by ``name`` (default: the data directory), so
    reruns are idempotent. Requests are not validated or modified. Returns the full archive.
    """
    archive = Archive(Output(spark, output_dir))
    name = name or ",".join(normalize_data_dirs(data_dir))
    for log in LOG_TABLES:
        archive.add(f"{name}/{log}", log, read_table(spark, data_dir, log))
    return archive.read()
