import pytest

from tests.build import NAN, count_rows, create_df
from tripmill.operators import checks
from tripmill.operators.checks import SqlCheck, run_checks, run_sql_checks
from tripmill.plans.tables import CORE_TABLES

ALL_CHECK_TYPES = [
    checks.check_not_null("x"),
    checks.check_unique("x"),
    checks.check_non_negative("x"),
    checks.check_positive("x"),
    checks.check_accepted_values("x", [0, 1, None]),
]


@pytest.mark.parametrize(
    ("column", "observed"),
    [([-1, 0, 1, 1, 1, None, None], [2, 1, 1, 2, 1]), ([], [0, 0, 0, 0, 0])],
)
def test_each_check_type_counts_violations(spark, column, observed):
    results_df = run_checks(
        create_df(spark, "x bigint", [(x,) for x in column]),
        "layer.table",
        ALL_CHECK_TYPES,
    )
    check_types = ["not_null", "unique", "non_negative", "positive", "accepted_values"]
    assert set(count_rows(results_df)) == {
        ("layer.table", "x", check_type, n, 0, n == 0)
        for check_type, n in zip(check_types, observed)
    }


def test_null_and_nan_are_equal_in_a_composite_key(spark):
    df = create_df(
        spark,
        "a bigint, b double",
        [(1, None), (1, NAN), (None, 2.0), (None, 2.0), (None, 2.0), (2, None)],
    )
    assert (
        run_checks(df, "layer.table", [checks.check_unique("a", "b")]).first().observed
        == 2
    )


def test_sql_check_passes_only_on_exact_match(spark):
    queries = {
        "equal": "SELECT 2",
        "fraction": "SELECT 2.4",
        "null": "SELECT int(NULL)",
        "none": "SELECT 2 LIMIT 0",
    }
    results_df = run_sql_checks(
        spark.sql, [SqlCheck(name, sql, expected=2) for name, sql in queries.items()]
    )
    assert set(count_rows(results_df, "check_name", "passed")) == {
        (name, name == "equal") for name in queries
    }


def test_core_tables_declare_expected_check_counts():
    assert [len(spec.checks) for spec in CORE_TABLES] == [3, 0, 6, 8]
