"""Compare interpolation of a long, range-partitioned series against pandas."""

import numpy as np
import pandas as pd
import pytest

from tests.frames import assert_same_rows, collect
from tickfold.operators import series
from tickfold.operators.series import interpolate_along
from tickfold.runtime import create_local_df


@pytest.mark.parametrize("n_ranges", [1, 23])
def test_gaps_spanning_range_partitions_are_interpolated_by_position(
    spark, monkeypatch, n_ranges
):
    monkeypatch.setattr(series, "task_count", lambda _: n_ranges)
    rng = np.random.default_rng(0)
    value_cols = ["dense", "sparse", "two", "one", "no value"]
    values = np.where(
        rng.random((900, 5)) < [0.7, 0.01, 0, 0, 0], rng.normal(size=(900, 5)), None
    )
    values[3, 2], values[890, 2], values[450, 3] = 1.0, -5.0, 2.0
    ids = (rng.integers(1, 10**6, 900).cumsum() - 10**8).tolist()
    schema = ", ".join(["id bigint", *(f"`{name}` double" for name in value_cols)])
    df = create_local_df(
        spark, [(ids[i], *values[i]) for i in rng.permutation(900)], schema
    ).repartition(3)
    expected = (
        pd.DataFrame(values.astype(float), columns=value_cols)
        .interpolate()
        .assign(id=ids)
    )
    assert_same_rows(
        collect(interpolate_along(df, "id", value_cols)),
        expected[df.columns],
        rtol=1e-12,
    )


def test_extreme_ids_and_values_do_not_overflow(spark):
    df = create_local_df(
        spark,
        [(-(2**63), -1.7e308), (2**63 - 2, None), (2**63 - 1, 1.7e308)],
        "id bigint, x double",
    )
    assert sorted(row.x for row in interpolate_along(df, "id", ["x"]).collect()) == [
        -1.7e308,
        0,
        1.7e308,
    ]
