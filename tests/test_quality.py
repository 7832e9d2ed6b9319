"""Test that each data quality rule fails on the invalid data it targets. All invalid rows are synthetic."""

import pytest
from stallhouse.models.catalog import LAYERS
from stallhouse.quality import suite
from stallhouse.sources.schemas import ALL_SOURCES
from tests.support import make_small_marketplace, to_sorted_tuples


def test_suite_has_74_distinct_checks():
    assert (
        len(
            {
                (check.model, check.check_type, check.column_name)
                for check in suite.SUITE
            }
        )
        == len(suite.SUITE)
        == 74
    )
    assert [len(suite.get_checks_by_layer(layer)) for layer in LAYERS] == [20, 31, 23]
