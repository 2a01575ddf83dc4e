"""Test every report that can be expressed in SQL against its reference query."""

import pytest

from crowdtab.analytics import (
    answers_sql,
    behaviour_sql,
    consensus_sql,
    marks_sql,
    participation_sql,
    quality_sql,
)
from crowdtab.analytics import queries as reports
from tests.support.compare import assert_same_rows, run_query

SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        answers_sql,
        behaviour_sql,
        consensus_sql,
        marks_sql,
        participation_sql,
        quality_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and hasattr(reports, name.lower())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_sql(spark, data, name):
    expected = data.sql(SQL_STATEMENTS[name])
    result = run_query(getattr(reports, name), spark, data.path)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
