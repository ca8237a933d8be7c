"""Annualised statistics of a return series, as aggregate columns. Undefined values are null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfold.functions.columns import deviation, finite_or_null

SESSIONS_PER_YEAR = 252


def annual_return(
    ret_col: str = "ret", periods_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Return the compound annual growth rate (CAGR)."""
    growth = F.product(1 + F.col(ret_col))
    return finite_or_null(
        F.pow(growth, F.try_divide(F.lit(periods_per_year), F.count(ret_col))) - 1
    )


def annual_volatility(
    ret_col: str = "ret", periods_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Return the annualised sample standard deviation."""
    return finite_or_null(deviation(ret_col, sample=True) * math.sqrt(periods_per_year))


def sharpe_ratio(
    ret_col: str = "ret", periods_per_year: int = SESSIONS_PER_YEAR
) -> Column:
    """Return the annualised Sharpe ratio, assuming a risk-free rate of zero."""
    return finite_or_null(
        F.try_divide(F.avg(ret_col), deviation(ret_col, sample=True))
        * math.sqrt(periods_per_year)
    )
