"""Each query with reference SQL returns exactly the rows that SQL states (DuckDB)."""

from __future__ import annotations

import pytest

from shelfline.plans import queries
from shelfline.plans.queries_sql import VALIDATE_RULES_SQL
from tests.conftest import assert_same_rows, data_root, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_violations_match_reference_sql(spark, scale):
    root = data_root(scale)
    got = queries.validate_rules(spark, root)
    want = rows_of_duckdb(root, VALIDATE_RULES_SQL, ["kind", "subject", "detail"])
    assert_same_rows(rows_of_spark(got), want, "validate_rules")
