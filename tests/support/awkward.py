"""Generate a small registry dataset in which nearly every row is an edge case.

All ids, contacts and texts are synthetic, and the malformed request bodies are intentional.
Values are drawn from short lists, so ties, boundary values and duplicates are frequent. The data is
skewed: one owner, device, delete target and title each account for over a third of their table.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support.service import key
from tests.support.tables import at

HOT_KEY = "0a1b2c3d"
FIRST_SEQ = 2**33
LAST_ID = 2**60 + 5

EDGE_CASE_IDS = [
    "00000001",
    "12e45678",
    "",
    "abc",
    "abc ",
    "ABC",
    "abd",
    "aab",
    "null",
    "çã🙏",
]
UNKNOWN_IDS = [
    "0A1B2C3D",
    " 0a1b2c3d",
    "0a1b2c3",
    "0a1b2c3dd",
    "1",
    "ab",
    "abe",
    "ca🙏",
    "f" * 300,
]
NAMES = [
    "Patas",
    " PATAS ",
    "Pátas",
    "Pa\u0301tas",
    "Patos",
    "Gatos",
    "Pata",
    "P",
    "",
    " ",
    "🐾x",
]
NAMES += [
    "Casa d'Água",
    'Rede "Maré"\n',
    "x" * 255,
    "x" * 256,
    "💚" * 255,
    "Raízes",
    "Raizes SA",
]
PLACES = [
    ("São Paulo", "SP"),
    (" sao paulo", "sp "),
    ("Sa\u0303o Paulo", "SP"),
    ("Belém", "PA"),
]
PLACES += [
    ("Belém", "PB"),
    ("", "SP"),
    ("Recife", ""),
    ("", ""),
    ("Recife", "Pernambuco"),
]
EMAILS = [
    "a@b",
    " A@B ",
    "",
    "no-at",
    "a@-x.example",
    "a@x.example\n",
    "é@x.example",
    "a@x..y",
]
PHONES = [
    "+55 11 91234-5678",
    "(11) 91234-5678",
    "5511912345",
    "0000000000",
    "",
    "123",
    "٠١٢",
]
TITLES = [
    "Ração",
    " RAÇÃO\t",
    "rac\u0327a\u0303o",
    "",
    "Filhotes",
    "racaofilhotes",
    "t" * 256,
]
DESCRIPTIONS = [
    "para filhotes",
    "para\r\n filhotes ",
    "ração,FILHOTES_ração",
    "filhotes2",
    "",
]
DESCRIPTIONS += ['"\\ 🙏\u2028\x00', "longo " * 7000 + "ração filhotes"]
VALUES = [
    "120",
    "120",
    "120",
    "0",
    "-5",
    "0.01",
    "2.40",
    "6000",
    "6000.01",
    "999999.99",
    "1000000",
]
VALUES += ["-1000000", "9999999999999999.99", "1234.5"]
VALID_AMOUNTS = [
    "7",
    " 1e3 ",
    ".5",
    "5.",
    "-5",
    "+0.125",
    "1.500",
    "9999999999999999.994",
]
INVALID_AMOUNTS = [
    "12,50",
    "R$ 1.500",
    "-R$\u00a01.234,5",
    "R$  1",
    "1.23,4",
    "NaN",
    "",
    "1e30",
    "\t5",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "{",
    "{'title':'t'}",
    '{"a":1,}',
    '{"a":NaN}',
    "[{}]",
    "{} {}",
]
NON_STRING_VALUES = [None, 12, True, [1], {"a": "b"}]
PAGES = [
    None,
    None,
    "1",
    "2",
    "02",
    "3",
    "7",
    "20",
    "24",
    "30",
    "9" * 18,
    "9" * 19,
    "0",
    " 2",
    "",
]

# Every time-gap threshold used by the jobs, both exactly and exceeded by one microsecond.
GAPS = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 5, 10, 30, 60, 24 * 60)]
GAPS += [gap + timedelta(microseconds=1) for gap in GAPS]
TIMESTAMPS = [
    at(hours=1),
    at(hours=1),
    at(days=6, hours=23, minutes=55),
    at(days=22, microseconds=999),
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.registering = [FIRST_SEQ + 20 * n for n in range(1, 20)]
        # Force two key collisions for the first registration.
        colliding_keys = [key(self.registering[0], attempt) for attempt in (0, 1)]
        self.ong_ids = [
            HOT_KEY,
            *EDGE_CASE_IDS,
            *colliding_keys,
            *(f"{n:08x}" for n in range(0xA0, 0xD0)),
        ]
        self.newcomers = [
            key(self.registering[0], 2),
            *map(key, self.registering[1:10:2]),
        ]
        self.incident_ids = [-5, 0, 2**60, *self.random.sample(range(1, 400), 140)]
        self.owners = {incident_id: self.caller() for incident_id in self.incident_ids}

    def mostly(self, default, alternatives, probability=0.4):
        return (
            default if self.random.random() < probability else self.pick(alternatives)
        )

    def caller(self):
        return self.mostly(
            HOT_KEY, self.pick([self.ong_ids[:24], UNKNOWN_IDS, self.newcomers])
        )

    def or_null(self, value):
        return self.mostly(value, [None], 0.93)

    def device(self):
        return self.mostly("crawler", ["", "Crawler", *"abcdefgh"])

    def ong(self):
        email_index = self.random.randrange(40)
        email = self.mostly(f"ong{email_index}@x.example", EMAILS, 0.7)
        phone = self.mostly(f"21 9000-00{self.random.randrange(10, 80)}", PHONES, 0.7)
        name = self.pick(NAMES) + self.pick(["", "", "s", "ab"])
        return (name, email, phone, *self.pick(PLACES))

    def case(self):
        return self.mostly(TITLES[0], TITLES), self.mostly(
            DESCRIPTIONS[0], DESCRIPTIONS, 0.6
        )

    def body(self, fields: dict, flawless=False):
        if flawless or self.random.random() < 0.7:
            return json.dumps(fields, ensure_ascii=self.pick([True, False]))
        name = self.pick(list(fields))
        others = {field: value for field, value in fields.items() if field != name}
        return self.pick(
            [
                self.pick(MALFORMED_BODIES),
                json.dumps(fields) + self.pick([" x", "}", ",{}", "\n"]),
                json.dumps(
                    {
                        **others,
                        name.title(): "x",
                        "id": 1,
                        "meta": {name: [1]},
                        "": None,
                    }
                ),
                json.dumps(
                    {**fields, name: self.pick(NON_STRING_VALUES)},
                    separators=(",", ":"),
                ),
                json.dumps(fields)[:-1] + f', "{name}": {self.pick(["null", "3"])}}}',
            ]
        )

    def registration(self, seq):
        fields = dict(
            zip(("name", "email", "whatsapp", "city", "uf"), self.ong(), strict=True)
        )
        return (self.body(fields, flawless=seq in self.registering[:10]),)

    def creation(self, _):
        title, description = self.case()
        value = self.pick(self.mostly(VALID_AMOUNTS, [INVALID_AMOUNTS, [12.5, 3]], 0.6))
        body = self.body({"title": title, "description": description, "value": value})
        return self.or_null(self.caller()), body

    def deletion(self, _):
        new_ids = range(LAST_ID - 1, LAST_ID + 60)
        target = self.mostly(
            self.incident_ids[5], self.pick([self.incident_ids, new_ids])
        )
        caller = self.mostly(
            self.owners.get(target, self.caller()), [self.caller()], 0.5
        )
        return self.or_null(caller), self.or_null(target)

    def change(self, seq):
        if seq in self.registering:
            return "register", None, None, *self.registration(seq)
        caller, body = self.creation(seq)
        if self.random.random() < 0.5:
            return "delete", *self.deletion(seq), self.pick([None, body])
        op = self.mostly("create", [None, "update", "Create"], 0.9)
        return op, caller, self.pick([None, 0]), body

    def login(self, _):
        if self.random.random() < 0.25:
            guess = self.mostly(
                f"{self.random.randrange(999)}", self.ong_ids[30:33], 0.92
            )
            return self.pick(["guesser", "Guesser"]), guess
        if self.random.random() < 0.2:
            device_index = self.random.randrange(31, 36)
            return (
                f"shared{device_index}",
                self.ong_ids[device_index + self.pick([0, 1])],
            )
        return self.or_null(self.device()), self.or_null(self.caller())

    def read(self, _):
        route = self.pick(
            ["incidents", "incidents", "profile", "profile", "ongs", "Ongs", None]
        )
        return (
            self.or_null(self.device()),
            route,
            self.or_null(self.caller()),
            self.pick(PAGES),
        )

    def log(self, make_fields, size):
        """Generate a shuffled request log with duplicate deliveries. All logs share a seq range."""
        seqs = {
            *self.registering,
            *self.random.sample(range(FIRST_SEQ, FIRST_SEQ + 500), size),
        }
        rows = [
            (seq, self.pick(TIMESTAMPS) + self.pick(GAPS), *make_fields(seq))
            for seq in sorted(seqs)
        ]
        rows += self.random.sample(rows, size // 10) + [rows[7]] * 30
        self.random.shuffle(rows)
        return rows

    def extracts(self, existing, new_ids, make_fields):
        def make_row():
            if self.random.random() < 0.3:
                return self.pick(existing)
            return (
                self.mostly(
                    existing[0][0], [self.pick(existing)[0], self.pick(new_ids)]
                ),
                *make_fields(),
            )

        return [(3 * n, *map(self.or_null, make_row())) for n in range(150, 0, -1)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _DataGenerator(seed)
    ongs = [(ong_id, *generator.ong()) for ong_id in generator.ong_ids]
    incidents = [
        (incident_id, *generator.case(), Decimal(generator.pick(VALUES)), owner)
        for incident_id, owner in generator.owners.items()
    ]
    # Request counts at and just below the detection thresholds for delete sweeps and crawlers.
    sweep_fields = [
        (f"sweeps{size}", -(2**63) + n) for size in (4, 5) for n in range(size)
    ]
    sweep_requests = [
        (seq, at(seconds=seq), *row) for seq, row in enumerate(sweep_fields)
    ]
    crawl_fields = [
        (at(hours=2 * n), f"crawls{size}") for size in (11, 12) for n in range(size)
    ]
    crawl_requests = [
        (seq, *row, "incidents", None, str(seq)) for seq, row in enumerate(crawl_fields)
    ]
    return {
        "ongs": ongs,
        "incidents": incidents,
        "incident_counter": [(3,), (LAST_ID,)],
        "ong_submissions": generator.log(generator.registration, 80),
        "incident_submissions": generator.log(generator.creation, 300),
        "delete_requests": generator.log(generator.deletion, 150) + sweep_requests,
        "change_log": generator.log(generator.change, 400),
        "logins": generator.log(generator.login, 350),
        "read_requests": generator.log(generator.read, 400) + crawl_requests,
        "ong_extracts": generator.extracts(ongs, UNKNOWN_IDS, generator.ong),
        "incident_extracts": generator.extracts(
            [(*row[:3], str(row[3]), row[4]) for row in incidents],
            [-9, 500, LAST_ID + 1],
            lambda: (
                *generator.case(),
                generator.pick(VALID_AMOUNTS + INVALID_AMOUNTS),
                generator.caller(),
            ),
        ),
    }
