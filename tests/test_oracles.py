"""Every query that has reference SQL must return exactly what the SQL returns."""

from __future__ import annotations

import pytest

from eventide.plans import reference_sql, reference_sql_names
from tests.helpers import assert_same, duck, sf_dir
from tests.query_index import QUERY_FUNCTIONS

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {d: duck(sf_dir(d)) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, cons, name, dataset):
    fn = QUERY_FUNCTIONS[name]
    df = fn(spark, sf_dir(dataset))
    assert_same(df, cons[dataset], reference_sql(name))
