"""Every query with reference SQL returns exactly what the SQL returns.

Run over the sf0.01 tables and over the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from compare import duck_rows, multiset_diff, spark_rows
from marquee.plans.reference_sql import BY_QUERY
from queries_under_test import QUERIES

FOLDERS = ["sf0.01", "odd"]


def test_every_reference_has_a_query():
    assert set(BY_QUERY) <= set(QUERIES)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    df = QUERIES[name](spark, str(root))
    cols, expected = duck_rows(root, BY_QUERY[name])
    assert df.columns == cols
    got = spark_rows(df)
    only_spark, only_sql = multiset_diff(got, expected)
    assert not only_spark and not only_sql, (
        f"{name}: {len(got)} vs {len(expected)} rows; spark only {only_spark}; sql only {only_sql}")
