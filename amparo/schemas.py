"""Explicit schemas and constraints for the registry. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Required request fields for registering an organisation or creating an incident.
ONG_FIELDS = ("name", "email", "whatsapp", "city", "uf")
INCIDENT_FIELDS = ("title", "description", "value")

ONG_COLUMNS = ("id", *ONG_FIELDS)
INCIDENT_COLUMNS = ("id", *INCIDENT_FIELDS, "ong_id")

# Public contact columns of an incident's owner, in display order.
OWNER_CONTACT_COLUMNS = ("name", "whatsapp", "email", "city", "uf")

# Values of change_log.op and read_requests.route that the service supports.
WRITE_OPS = ("register", "create", "delete")
READ_ROUTES = ("ongs", "incidents", "profile")

# Declared maximum lengths, in code points. The service does not enforce them.
MAX_CHARS = {
    "ongs": {
        "id": 255,
        "name": 255,
        "email": 255,
        "whatsapp": 255,
        "city": 255,
        "uf": 2,
    },
    "incidents": {"title": 255, "description": 255, "ong_id": 255},
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_request_log_schema(**columns: DataType) -> StructType:
    return build_schema(seq=INTEGER, requested_at=TimestampType(), **columns)


SCHEMAS = {
    "ongs": build_schema(**dict.fromkeys(ONG_COLUMNS, TEXT)),
    "incidents": build_schema(
        id=INTEGER, title=TEXT, description=TEXT, value=MONEY, ong_id=TEXT
    ),
    "incident_counter": build_schema(last_id=INTEGER),
    "ong_submissions": _build_request_log_schema(body=TEXT),
    "incident_submissions": _build_request_log_schema(caller=TEXT, body=TEXT),
    "delete_requests": _build_request_log_schema(caller=TEXT, incident_id=INTEGER),
    "change_log": _build_request_log_schema(
        op=TEXT, caller=TEXT, incident_id=INTEGER, body=TEXT
    ),
    "logins": _build_request_log_schema(device=TEXT, login=TEXT),
    "read_requests": _build_request_log_schema(
        device=TEXT, route=TEXT, caller=TEXT, page=TEXT
    ),
    "ong_extracts": build_schema(line_no=INTEGER, **dict.fromkeys(ONG_COLUMNS, TEXT)),
    "incident_extracts": build_schema(
        line_no=INTEGER,
        id=INTEGER,
        title=TEXT,
        description=TEXT,
        value=TEXT,
        ong_id=TEXT,
    ),
}
