"""Field profiling and validation of client submissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from amparo.functions.bodies import extract_body_fields
from amparo.functions.contacts import classify_email
from amparo.functions.findings import collect_findings
from amparo.operators.deliveries import deduplicate_requests
from amparo.plans.owners.logins import with_registered
from amparo.plans.writes.submissions import (
    INVALID_STATUSES,
    read_cases,
    read_registrations,
)
from amparo.schemas import INCIDENT_FIELDS, MAX_CHARS, ONG_FIELDS
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir, read_table, read_tables, union_tables
from amparo.sources.workspace import stage

# A validation rule: (violation condition, rule name, field name).
Rule = tuple[Column, str, str]


def count_field_usage(submissions: DataFrame, used_fields: Sequence[str]) -> DataFrame:
    """Count well-formed requests by top-level field and JSON type. The last duplicate key wins."""
    schema_counts = (
        deduplicate_requests(
            submissions, extract_body_fields(col("body")).alias("members")
        )
        .groupBy("members")
        .agg(F.min("seq").alias("shape"), count("*").alias("count"))
    )
    return (
        schema_counts.select(
            "shape", "count", posexplode("members").alias("place", "member")
        )
        .groupBy("shape", "count", "member.field")
        .agg(max_by("member.json_type", "place").alias("json_type"))
        .groupBy("field", "json_type")
        .agg(F.sum("count").alias("n_requests"))
        .withColumn("used", col("field").isin(*used_fields))
    )


def _collect_violations(rules: Sequence[Rule]) -> Column:
    """Build an array of a request's violations. A malformed request reports only ``malformed``."""

    def build_violation(rule: str, field: str) -> Column:
        severity = "error" if rule in INVALID_STATUSES else "warning"
        return struct(
            lit(rule).alias("rule"),
            lit(field).alias("field"),
            lit(severity).alias("severity"),
        )

    violations = collect_findings(
        (cond, build_violation(rule, field)) for cond, rule, field in rules
    )
    malformed = array(build_violation("malformed", "body"))
    return when(col("malformed"), malformed).otherwise(violations).alias("violations")


def validate_registrations(submissions: DataFrame) -> DataFrame:
    """Deduplicate registrations and add a ``violations`` column."""
    max_lengths = MAX_CHARS["ongs"]
    rules = [
        *[(isnull(name), "missing_field", name) for name in ONG_FIELDS],
        *[(length(name) > max_lengths[name], "too_long", name) for name in ONG_FIELDS],
        (classify_email(col("email")) == "invalid", "bad_email", "email"),
    ]
    return read_registrations(submissions.distinct()).select(
        *submissions.columns, _collect_violations(rules)
    )


def validate_cases(submissions: DataFrame, ongs: DataFrame) -> DataFrame:
    """Deduplicate incident submissions and add a ``violations`` column."""
    max_lengths = MAX_CHARS["incidents"]
    text_fields = ("title", "description")
    rules = [
        *[(isnull(name), "missing_field", name) for name in ("caller", *text_fields)],
        (isnull("value_text"), "missing_field", "value"),
        (isnotnull("value_text") & isnull("value"), "bad_value", "value"),
        *[(length(name) > max_lengths[name], "too_long", name) for name in text_fields],
        (isnotnull("caller") & ~col("registered"), "unknown_owner", "caller"),
    ]
    cases = read_cases(with_registered(submissions.distinct(), ongs, "caller"))
    return cases.select(*submissions.columns, _collect_violations(rules))


def audit_body_fields(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the fields and types clients send, including those that the service silently drops."""
    used_fields = {
        "ong_submissions": ONG_FIELDS,
        "incident_submissions": INCIDENT_FIELDS,
    }
    return union_tables(
        {
            table: count_field_usage(
                read_table(spark, data_dir, table), used_fields[table]
            )
            for table in used_fields
        }
    )


def screen_submissions(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Validate submissions strictly, reporting every constraint violation.

    The service rejects an ``error`` but accepts a ``warning``. Requests with neither are published
    under their source table's name, so the output can be used as the data directory of the jobs
    that load them. All other requests go to ``quarantine``.
    """
    registrations, cases, ongs = read_tables(
        spark, data_dir, "ong_submissions", "incident_submissions", "ongs"
    )
    null_caller = lit(None).cast("string")
    validated_logs = {
        "ong_submissions": validate_registrations(registrations).withColumn(
            "caller", null_caller
        ),
        "incident_submissions": validate_cases(cases, ongs),
    }
    requests = stage(union_tables(validated_logs))
    valid_requests = requests.filter(size("violations") == 0)
    tables = {
        name: valid_requests.filter(col("table_name") == name).select(log.columns)
        for name, log in (
            ("ong_submissions", registrations),
            ("incident_submissions", cases),
        )
    }
    tables["quarantine"] = requests.filter(size("violations") > 0)
    quarantine = Output(spark, output_dir).publish(tables).read("quarantine")
    return quarantine.select("table_name", "seq", inline("violations"))
