"""Tests for exports with constraints, migration from a database, and sync to a database."""

import json

import pytest
from amparo.schemas import SCHEMAS
from amparo.sources.database import Database
from tests.support.tables import at, to_multiset, create_df

TABLES = ("ongs", "incidents", "incident_counter")


def held(spark, prefix):
    database = Database.configured(spark)
    return {
        name: to_multiset(database.fetch(prefix + name, SCHEMAS[name]))
        for name in TABLES
    }


def test_database_rejects_duplicate_keys_and_nulls_but_accepts_long_text(spark):
    def create_ongs_df(*rows):
        return create_df(
            spark, SCHEMAS["ongs"], [(*row, "", "", "", "") for row in rows]
        )

    database = Database.configured(spark)
    database.export("strict_ongs", create_ongs_df(("a", "x")))
    database.append("strict_ongs", create_ongs_df(("a ", "🙏" * 100_000)))
    for row, expected_error in ((("a", "y"), "duplicate key"), (("b", None), "NULL")):
        with pytest.raises(Exception, match=expected_error):
            database.append("strict_ongs", create_ongs_df(row))
    result_df = database.fetch("strict_ongs", SCHEMAS["ongs"]).select("id", "name")
    assert to_multiset(result_df) == to_multiset([("a", "x"), ("a ", "🙏" * 100_000)])
