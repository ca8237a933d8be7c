"""Brute-force reference implementations of the jobs, using algorithms independent of the library's."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd

from tests.frames import run_sql
from tickfold.plans import common_sql

OHLCV_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]


@cache
def bars(data_dir: str, dates: str = "true") -> pd.DataFrame:
    """Return the valid bars ordered by symbol and timestamp, with ``ret``, ``next_close`` and ``label``."""
    return run_sql(
        data_dir,
        f"WITH {common_sql.bars(dates)} SELECT * FROM bars ORDER BY symbol, ts",
    )


def members(data_dir: str) -> dict[int, list[str]]:
    """Return the sorted distinct symbols of each portfolio."""
    members_df = run_sql(
        data_dir, "SELECT DISTINCT portfolio_id, symbol FROM portfolio_members"
    )
    return {
        portfolio_id: sorted(symbols)
        for portfolio_id, symbols in members_df.groupby("portfolio_id")["symbol"]
    }


def get_held_benchmarks(data_dir: str) -> dict[int, str]:
    """Map portfolio id to benchmark symbol for the portfolios that hold their own benchmark."""
    sql = "SELECT portfolio_id, symbol FROM portfolios NATURAL JOIN portfolio_members WHERE symbol = benchmark_symbol"
    return dict(run_sql(data_dir, sql).to_numpy())


def build_return_panels(
    data_dir: str, dates: str, groups: dict | None = None
) -> dict[object, pd.DataFrame]:
    """Pivot each group's returns to one column per symbol, keeping only dates on which every symbol has a return."""
    returns = bars(data_dir, dates).pivot(index="ts", columns="symbol", values="ret")
    return {
        key: returns.reindex(columns=symbols).dropna()
        for key, symbols in (groups or members(data_dir)).items()
    }


def ledoit_wolf(returns: pd.DataFrame) -> np.ndarray:
    """Compute the Ledoit-Wolf covariance, shrunk towards a scaled identity, using the textbook formula."""
    x = (returns - returns.mean()).to_numpy()
    n, p = x.shape
    sample_cov = x.T @ x / n
    target = np.trace(sample_cov) / p * np.eye(p)
    distance = ((sample_cov - target) ** 2).sum()
    estimation_error = ((x[:, :, None] * x[:, None, :] - sample_cov) ** 2).sum() / n**2
    shrinkage = min(estimation_error, distance) / distance if distance else 0
    return (1 - shrinkage) * sample_cov + shrinkage * target


def condition(covariance: np.ndarray) -> float:
    """Return the condition number, or NaN if the matrix is singular."""
    values = np.linalg.svd(covariance, compute_uv=False)
    return values[0] / values[-1] if values[-1] > 1e-10 * values[0] else math.nan


def optimize_weights(
    covariance: np.ndarray,
    means: np.ndarray,
    risk_aversion: float | None,
    lower: float = 0,
    upper: float = 1,
) -> np.ndarray:
    """Find the optimal weights by pairwise coordinate descent, or in closed form if there is no lower bound."""
    p = len(means)
    hessian, reward = (
        (covariance, np.zeros(p))
        if risk_aversion is None
        else (2 * risk_aversion * covariance, means)
    )
    if math.isinf(lower):
        kkt_matrix = np.block([[hessian, np.ones((p, 1))], [np.ones((1, p)), 0]])
        return np.linalg.solve(kkt_matrix, np.append(reward, 1))[:p]
    if risk_aversion == 0:
        reward = np.argsort(np.lexsort((-np.arange(p), means))).astype(float)
    weights = np.full(p, 1 / p)
    tolerance = 1e-13 * (np.trace(hessian) + abs(reward).max())
    for _ in range(200_000):
        grad = hessian @ weights - reward
        buy_grad = np.where(weights < upper, grad, np.inf)
        sell_grad = np.where(weights > lower, grad, -np.inf)
        buy, sell = buy_grad.argmin(), sell_grad.argmax()
        if sell_grad[sell] - buy_grad[buy] <= tolerance:
            return weights
        curvature = max(
            hessian[buy, buy] + hessian[sell, sell] - 2 * hessian[buy, sell], 1e-200
        )
        step = min(
            (grad[sell] - grad[buy]) / curvature,
            upper - weights[buy],
            weights[sell] - lower,
        )
        weights[[buy, sell]] += step, -step
    raise AssertionError("the brute-force optimiser did not settle")


def compute_rolling_weights(
    returns: pd.DataFrame,
    benchmark: str,
    risk_aversion: float | None,
    cap: float = 1,
    frequency: int = 21,
) -> list[tuple[int, pd.Series, np.ndarray]]:
    """Return the row offset, shrunk mean returns and optimal weights for each rebalance."""
    schedule = []
    for offset in range(126, len(returns), frequency):
        window = returns.iloc[offset - 126 : offset]
        means = 0.3 * window.mean() + 0.7 * window[benchmark].mean()
        schedule.append(
            (
                offset,
                means,
                optimize_weights(
                    ledoit_wolf(window), means.to_numpy(), risk_aversion, 0, cap
                ),
            )
        )
    return schedule


def compute_portfolio_returns(
    returns: pd.DataFrame, schedule: list[tuple[int, pd.Series, np.ndarray]]
) -> np.ndarray:
    """Compute daily returns from holding the weights of every rebalance except the last for 21 trading days."""
    daily = returns.to_numpy()
    return np.array(
        [
            daily[offset + day] @ weights
            for offset, _, weights in schedule[:-1]
            for day in range(21)
        ]
    )


def statistics(returns: np.ndarray) -> tuple:
    """Return the day count, annualised return and volatility, Sharpe ratio and maximum drawdown of a series."""
    equity = np.cumprod(1 + returns)
    volatility = pd.Series(returns).std() * math.sqrt(252)
    sharpe = 252 * returns.mean() / volatility if volatility > 0 else math.nan
    drawdown = min(equity / np.maximum.accumulate(equity)) - 1
    return (
        len(returns),
        equity[-1] ** (252 / len(returns)) - 1,
        volatility,
        sharpe,
        drawdown,
    )


def load_labelled_data(
    data_dir: str, table: str, predicate: str = "isfinite(label)"
) -> tuple[pd.DataFrame, pd.Series]:
    """Load a table's features and labels, indexed and ordered by ``row_id``. Non-finite values become NaN."""
    columns = common_sql.finite("COLUMNS(* EXCLUDE row_id)")
    df = run_sql(
        data_dir, f"SELECT row_id, {columns} FROM {table} WHERE {predicate} ORDER BY 1"
    ).set_index("row_id")
    return df.drop(columns="label").astype(float), df["label"]


def standardised(features: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Mean-impute and standardise the features using statistics from ``train_df``."""
    means = train_df.mean().fillna(0)
    scales = train_df.fillna(means).std(ddof=0).where(train_df.nunique() > 1, 1)
    return ((features.fillna(means) - means) / scales).round(13).to_numpy()


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, l1: float, l2: float, logistic: bool = False
) -> np.ndarray:
    """Fit elastic net coefficients by accelerated proximal gradient descent. The unpenalised intercept comes last."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty_mask = np.append(np.ones(x.shape[1]), 0)
    step_size = 1 / (
        np.linalg.norm(design, 2) ** 2 / len(x) / (4 if logistic else 1) + l2
    )
    coef = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(200_000):
        fitted = (
            (1 + np.tanh(design @ lookahead / 2)) / 2
            if logistic
            else design @ lookahead
        )
        next_coef = lookahead - step_size * (
            design.T @ (fitted - y) / len(x) + l2 * penalty_mask * lookahead
        )
        next_coef = np.sign(next_coef) * np.maximum(
            abs(next_coef) - step_size * l1 * penalty_mask, 0
        )
        if abs(next_coef - lookahead).max() < 1e-12:
            return next_coef
        momentum_steps = (
            0
            if (lookahead - next_coef) @ (next_coef - coef) > 0
            else momentum_steps + 1
        )
        coef, lookahead = next_coef, next_coef + momentum_steps / (
            momentum_steps + 3
        ) * (next_coef - coef)
    raise AssertionError("the brute-force fit did not settle")


def r2(label: np.ndarray, prediction: np.ndarray) -> float:
    """Return R-squared, the fraction of label variance explained."""
    return 1 - np.mean((label - prediction) ** 2) / np.var(label)


def auc(label: pd.Series, score: pd.Series) -> float:
    """Return the ROC AUC, the probability that a positive example scores higher than a negative one."""
    positives = label.sum()
    return (score.rank()[label == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(label) - positives)
    )
