"""Tests that each query with a SQL definition exactly matches that definition run in DuckDB."""

import pytest

from cohortkit.queries.catalog import all_queries
from cohortkit.queries.definitions import sql_definitions
from tests.support import assert_same_rows, defined, running

SQL_DEFINITION_NAMES = list(sql_definitions())


@pytest.fixture(
    scope="module", params=["sample_delivery", "odd_delivery", "empty_delivery"]
)
def delivery(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, delivery, request):
    selected_queries = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    )
    with running(spark, delivery, dict.fromkeys(selected_queries)) as get_result:
        yield get_result


def test_every_sql_definition_has_registered_query():
    assert set(SQL_DEFINITION_NAMES) <= set(all_queries())


@pytest.mark.parametrize("name", SQL_DEFINITION_NAMES)
def test_query_matches_its_definition(name, delivery, result_of, empty_delivery):
    if name == "bronze_to_gold_job" and delivery == empty_delivery:
        with pytest.raises(ValueError, match="Training needs both values"):
            result_of(name)
    else:
        assert_same_rows(result_of(name), defined(name, delivery))
