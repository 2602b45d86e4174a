"""Parse and validate write request bodies.

Only requests that the service cannot store are rejected. Empty or overlong strings, invalid
addresses and unknown owners are accepted.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, when

from amparo.functions.bodies import parse_body
from amparo.functions.money import parse_amount
from amparo.schemas import INCIDENT_FIELDS, ONG_FIELDS
from amparo.sources.sizes import repartition_small_scan
from amparo.sources.workspace import stage

# Statuses of requests that are invalid regardless of the registry's state.
INVALID_STATUSES = ("malformed", "missing_field", "bad_value", "unknown_op")


def read_registrations(requests: DataFrame) -> DataFrame:
    """Parse the five organisation fields and add the registration ``status``."""
    return _with_parsed_body(requests, ONG_FIELDS).withColumn(
        "status", _registration_status()
    )


def read_cases(requests: DataFrame) -> DataFrame:
    """Parse the three incident fields and add the creation ``status`` for ``caller``.

    ``value`` is the parsed decimal amount, and ``value_text`` is the raw input.
    """
    parsed = _with_amount(_with_parsed_body(requests, INCIDENT_FIELDS))
    return parsed.withColumn("status", _creation_status())


def parse_write_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each request according to its ``op``. Deletes get a null ``status``."""
    op = col("op")
    status = (
        when(op == "register", _registration_status())
        .when(op == "create", _creation_status())
        .when(~op.eqNullSafe("delete"), "unknown_op")
    )
    parsed = _with_amount(_with_parsed_body(requests, (*ONG_FIELDS, *INCIDENT_FIELDS)))
    return parsed.withColumn("status", status)


def stage_requests(
    log: DataFrame, parse: Callable[[DataFrame], DataFrame], *, keep_texts: bool = True
) -> DataFrame:
    """Parse, deduplicate and stage a request log. Only invalid requests keep their raw body.

    If ``keep_texts`` is false, bodies and their text fields are dropped before shuffle and staging.
    """
    raw_body = when(col("status").isin(*INVALID_STATUSES), col("body"))
    requests = (
        parse(repartition_small_scan(log))
        .withColumn("body", raw_body)
        .drop("malformed", "value_text")
    )
    if not keep_texts:
        requests = requests.drop("body", "title", "description", *ONG_FIELDS)
    return stage(requests.distinct())


def get_valid_registrations(requests: DataFrame) -> DataFrame:
    """Return valid registrations with ``seq``, ``requested_at`` and organisation fields (no id)."""
    return _select_request_fields(requests.filter("status = 'registered'"), ONG_FIELDS)


def get_valid_incidents(requests: DataFrame) -> DataFrame:
    """Return valid create requests with ``seq``, ``requested_at`` and incident fields (no id)."""
    incidents = requests.filter("status = 'created'").withColumnRenamed(
        "caller", "ong_id"
    )
    return _select_request_fields(incidents, (*INCIDENT_FIELDS, "ong_id"))


def invalid(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the invalid requests with the given ``columns`` and their ``status``."""
    return requests.filter(col("status").isin(*INVALID_STATUSES)).select(
        *columns, "status"
    )


def _select_request_fields(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    available_fields = [name for name in fields if name in requests.columns]
    return requests.select("seq", "requested_at", *available_fields)


def _with_parsed_body(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    # The explode blocks predicate pushdown, so each body is parsed only once however it is used.
    parsed = requests.withColumn(
        "_body", explode(array(parse_body(col("body"), fields)))
    )
    return parsed.select(
        *requests.columns, "_body.*", isnull("_body").alias("malformed")
    )


def _with_amount(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"value_text": col("value"), "value": parse_amount(col("value"))}
    )


def _rejection_reason(*required_fields: str) -> Column:
    has_missing = reduce(or_, map(isnull, required_fields))
    return when(col("malformed"), "malformed").when(has_missing, "missing_field")


def _registration_status() -> Column:
    return _rejection_reason(*ONG_FIELDS).otherwise("registered")


def _creation_status() -> Column:
    rejection = _rejection_reason("caller", "title", "description", "value_text")
    return rejection.when(isnull("value"), "bad_value").otherwise("created")
