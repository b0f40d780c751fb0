"""Tests for the row comparison helper that most other tests rely on."""

import math

import pytest

from tests.compare import assert_same_rows


def test_ignores_row_order_and_rounding_error():
    rows = [(1.0, None), (None, 1.0), (math.nan, [0.3])]
    assert_same_rows(rows, [(math.nan, [0.1 + 0.2]), (None, 1.0), (1.0, None)])


@pytest.mark.parametrize(
    ("actual", "expected"),
    [
        ([(1.0, None)], [(None, 1.0)]),
        ([(math.nan,)], [(None,)]),
        ([(0.5,)], [(0.500001,)]),
        ([(1,), (1,), (2,)], [(1,), (2,), (2,)]),
        ([(1,)], [(1,), (1,)]),
        ([([1.0],)], [([1.0, 2.0],)]),
    ],
)
def test_detects_mismatched_rows(actual, expected):
    with pytest.raises(AssertionError):
        assert_same_rows(actual, expected)
