"""Check each query that has reference SQL against DuckDB's result for that SQL."""

import pytest

from assaynet.queries import (
    histories,
    histories_sql,
    networks,
    networks_sql,
    outputs,
    outputs_sql,
    preparation,
    preparation_sql,
    samples,
    samples_sql,
    scores,
    scores_sql,
)
from tests.comparison import assert_matches_sql

MODULES = [
    (preparation, preparation_sql),
    (outputs, outputs_sql),
    (scores, scores_sql),
    (histories, histories_sql),
    (networks, networks_sql),
    (samples, samples_sql),
]
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, any_tables, query, sql):
    assert_matches_sql(query(spark, any_tables), sql, any_tables)
