import os

import pytest

from casebook.plans import reports
from casebook.plans.feed import join_cases_ongs


def test_medians_of_large_and_small_groups(spark):
    groups = {"a": [5], "b": [100, 900_000], "c": list(range(-40_000, 40_001, 7)), "d": [3] * 9 + [99_999_999], "e": [-5, -5, 1, 2]}
    rows = [(g, v, 1) for g, values in groups.items() for v in values]
    found = reports.middle_values(spark.createDataFrame(rows, "g string, cents long, n long"), ["g"]).collect()
    middle = lambda v: (v[(len(v) - 1) // 2] + v[len(v) // 2]) / 200
    assert {r.g: r.value_median for r in found} == {g: middle(sorted(v)) for g, v in groups.items()}
