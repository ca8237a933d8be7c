"""Operator unit tests on small inputs with hand-computed expected values."""

import pytest

from tests.frames import collect
from tests.made_up import SESSIONS
from tickfold.operators import scoring
from tickfold.operators.risk import Rebalancing
from tickfold.operators.timeseries import (
    interpolate_linear,
    with_direction,
    with_horizon_features,
    with_rolling_means,
)
from tickfold.runtime import create_local_df


@pytest.fixture
def series(spark):
    def make_series_df(*values, column="close_price"):
        return create_local_df(
            spark,
            zip("A" * len(values), SESSIONS, values),
            f"symbol string, ts date, {column} double",
        )

    return make_series_df


def collect_sorted_by_date(df, column):
    return [value for _, value in sorted(df.select("ts", column).collect())]


def test_flat_day_is_labeled_down_by_default(series):
    bars_df = series(10, 11, 11, 9)
    assert collect_sorted_by_date(with_direction(bars_df), "label") == [1, 0, 0, None]
    assert collect_sorted_by_date(
        with_direction(bars_df, flat_is_up=True, unknown_as_zero=True), "label"
    ) == [1, 1, 0, 0]


def test_rolling_features_are_null_until_window_is_full(series):
    bars_df = series(10, 11, 11, 9)
    assert collect_sorted_by_date(with_rolling_means(bars_df, [2]), "mean_2") == [
        None,
        10.5,
        11,
        10,
    ]
    assert collect_sorted_by_date(with_horizon_features(bars_df, [2]), "trend_2") == [
        None,
        None,
        1,
        0,
    ]


def test_outlier_does_not_reduce_precision_of_later_rolling_means(series):
    assert collect_sorted_by_date(
        with_rolling_means(series(1e18, 0.1, 0.3), [2]), "mean_2"
    )[-1] == pytest.approx(0.2, rel=1e-12)


def test_rolling_means_recover_after_extreme_closes_leave_window(series):
    means_df = with_rolling_means(
        series(1e308, 1e308, 1e40, 1e20, *range(10, 22)), [2, 11]
    )
    assert collect_sorted_by_date(means_df, "mean_2")[:8] == [
        None,
        1e308,
        5e307,
        5e39,
        5e19,
        10.5,
        11.5,
        12.5,
    ]
    assert collect_sorted_by_date(means_df, "mean_11")[-2:] == [15, 16]


def test_interpolation_keeps_leading_nulls_and_forward_fills_trailing_nulls(series):
    filled_df = interpolate_linear(
        series(None, 1, None, None, 4, None), "close_price", "filled"
    )
    assert collect_sorted_by_date(filled_df, "filled") == [None, 1, 2, 3, 4, 4]


def test_binary_scores_for_either_positive_class(spark):
    df = create_local_df(
        spark,
        [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 3,
        "label int, prediction int",
    )
    scores = (
        scoring.compute_binary_scores(df)
        .select("precision_score", "accuracy", "f1", "f2")
        .first()
    )
    assert tuple(scores) == pytest.approx((2 / 3, 5 / 8, 4 / 7, 10 / 19))
    assert scoring.compute_binary_scores(df, positive_label=0).first()[
        "precision_score"
    ] == pytest.approx(3 / 5)
