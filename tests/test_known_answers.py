"""Small functions and loads with a known answer. The records are made up."""

from __future__ import annotations

import datetime as dt

from starledger.functions.columns import repo_full_name
from starledger.operators.pages import RESPONSE_SCHEMA
from starledger.session import new_run_dir
from starledger.sources.responses import infer_record_schema


def test_a_repository_is_named_by_its_halves(spark):
    rows = spark.createDataFrame([("o", "r"), ("o", None)], "owner string, repo string")
    assert [r[0] for r in rows.select(repo_full_name("owner", "repo")).collect()] == ["o/r", None]


def test_record_types_are_inferred_from_their_text(spark):
    body = '[{"starred_at": "2026-11-03T10:22:41Z", "user": {"login": "ann", "id": 3000000000, "site_admin": false}}]'
    page = (1, "o/r", 1, 1, dt.datetime(2026, 12, 1), 100, None, body)
    found = infer_record_schema(spark.createDataFrame([page, page], RESPONSE_SCHEMA), f"{new_run_dir(spark, 'test_infer')}/records")
    assert found.schema["starred_at"].dataType.typeName() == "timestamp"
    assert found.select("user.*").dtypes == [("id", "bigint"), ("login", "string"), ("site_admin", "boolean")]
    assert [tuple(r) for r in found.select("user.login", "user.id").collect()] == [("ann", 3000000000)]
