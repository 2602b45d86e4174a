"""Sequential pure-Python reference implementation of the service, used to verify the batch jobs."""

import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import count


def key(
    claimant: int | str, attempt: int = 0, seed: str = "seed", digits: int = 8
) -> str:
    return hashlib.sha256(f"{seed}:{claimant}:{attempt}".encode()).hexdigest()[:digits]


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_body(body: str | None, *fields: str) -> list[str | None] | None:
    try:
        parsed = json.loads(body or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    decoder = json.JSONDecoder()
    field_values = {}
    rest = body.strip()
    while parsed and rest != "}":
        name, end = decoder.raw_decode(rest := rest[1:].lstrip())
        value, end = decoder.raw_decode(rest := rest[end:].lstrip()[1:].lstrip())
        field_values[name] = value if isinstance(value, str | None) else rest[:end]
        rest = rest[end:].lstrip()
    return list(map(field_values.get, fields))


def parse_decimal_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    if abs(Decimal(text)) >= Decimal("9999999999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


class Service:
    def __init__(self, tables: dict[str, list[tuple]], seed: str = "seed"):
        self.seed = seed
        self.ongs = {row[0]: row for row in tables["ongs"]}
        self.incidents = {row[0]: row for row in tables["incidents"]}
        self.last_id = max(
            [0, *self.incidents, *(row[0] for row in tables["incident_counter"])]
        )
        self.outcomes = []

    def apply(self, log: list[tuple]) -> "Service":
        for seq, _, op, caller, incident_id, body in sorted(
            set(log), key=lambda row: row[0]
        ):
            if op == "register":
                response = self._register(seq, body)
            elif op == "create":
                response = self._create(caller, body)
            elif op == "delete":
                response = self._delete(caller, incident_id)
            else:
                response = {"status": "unknown_op"}
            columns = ("status", "ong_id", "incident_id", "orphan")
            self.outcomes.append((seq, op, *map(response.get, columns)))
        return self

    def table(self, name: str) -> list[tuple]:
        rows = {"ongs": self.ongs, "incidents": self.incidents}
        return (
            [(self.last_id,)]
            if name == "incident_counter"
            else list(rows[name].values())
        )

    def feed(self) -> list[int]:
        return sorted(
            incident_id
            for incident_id, row in self.incidents.items()
            if row[-1] in self.ongs
        )

    def rows_found(self, route: str, ong_id: str | None) -> int:
        return {
            "sessions": ong_id in self.ongs,
            "ongs": len(self.ongs),
            "incidents": len(self.incidents),
            "profile": sum(row[-1] == ong_id for row in self.incidents.values()),
        }[route]

    def _register(self, seq, body) -> dict:
        fields = parse_body(body, "name", "email", "whatsapp", "city", "uf")
        if fields is None or None in fields:
            return {"status": "missing_field" if fields else "malformed"}
        candidates = (key(seq, attempt, self.seed) for attempt in count())
        ong_id = next(
            candidate for candidate in candidates if candidate not in self.ongs
        )
        self.ongs[ong_id] = (ong_id, *fields)
        return {"status": "registered", "ong_id": ong_id}

    def _create(self, caller, body) -> dict:
        fields = parse_body(body, "title", "description", "value")
        if fields is None or None in (caller, *fields):
            return {"status": "missing_field" if fields else "malformed"}
        title, description, value = fields
        if parse_decimal_amount(value) is None:
            return {"status": "bad_value"}
        self.last_id += 1
        self.incidents[self.last_id] = (
            self.last_id,
            title,
            description,
            parse_decimal_amount(value),
            caller,
        )
        return {
            "status": "created",
            "incident_id": self.last_id,
            "orphan": caller not in self.ongs,
        }

    def _delete(self, caller, incident_id) -> dict:
        if incident_id not in self.incidents:
            return {"status": "not_found"}
        if self.incidents[incident_id][-1] != caller:
            return {"status": "forbidden"}
        del self.incidents[incident_id]
        return {"status": "deleted", "incident_id": incident_id}
