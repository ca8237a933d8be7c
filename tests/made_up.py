"""Small input tables with edge-case rows. All data, including the corrupted downloads, is synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tickfold.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
SESSIONS = list(pd.bdate_range("2023-09-01", "2025-12-31").date)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def append_to_table(data_dir: Path | str, name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet file, creating the table if it does not exist."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_timestamp(hour: int) -> datetime:
    """Return a fetch or issue timestamp ``hour`` hours after 2026-01-01 00:00 UTC."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def bar(symbol: str, ts: date, close: float | None, hour: int = 0) -> tuple:
    """Build a raw bar with the given close and placeholders for the other prices and volume."""
    return symbol, ts, 1.0, 2.0, 0.5, close, 100, 0.0, 0.0, make_timestamp(hour)


def make_bars_from_returns(
    symbol: str, sessions: list[date], returns: np.ndarray, hour: int = 0
) -> list[tuple]:
    """Build raw bars with closing prices compounded from ``returns``."""
    closes = (50 * np.cumprod(1 + returns)).round(2).tolist()
    return [
        (
            symbol,
            ts,
            close - day % 3 / 10,
            close + day % 7 / 10,
            close - day % 5 / 10 - 0.2,
            close,
        )
        + (1000 + day * 7919 % 501, 0.0, 0.0, make_timestamp(hour))
        for day, (ts, close) in enumerate(zip(sessions, closes))
    ]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write every input table with its rows shuffled and split across two files."""
    rng = np.random.default_rng(5)
    tables = {
        "daily_bars": _bars(rng),
        "history_downloads": _DOWNLOADS,
        "instruments": [
            (symbol, exchange, None, "share", None)
            for symbol, exchange in _EXCHANGES.items()
        ],
        "portfolios": [
            (portfolio_id, None, *settings)
            for portfolio_id, (_, settings) in _PORTFOLIOS.items()
            if settings
        ],
        "portfolio_members": _generate_members(),
        "target_weights": _generate_target_weights(rng),
        "outside_forecasts": _generate_forecasts(rng),
        "screenings": _generate_screenings(rng),
        "progressions": _generate_progressions(rng),
        "specimens": _generate_specimens(rng),
        "glyphs": _generate_glyphs(rng),
        "class_names": [
            ("specimens", 0, " Fern "),
            ("specimens", 7, "möss"),
            ("glyphs", 0, "dot"),
            ("other", 1, "x"),
        ],
    }
    for name, rows in tables.items():
        shuffled = sorted(list(rows), key=lambda _: rng.random())
        append_to_table(data_dir, name, shuffled[::2])
        append_to_table(data_dir, name, shuffled[1::2])


def _bars(rng: np.random.Generator) -> Iterator[tuple]:
    market_returns = rng.normal(0.0004, 0.01, len(SESSIONS))
    stock_returns = market_returns + rng.normal(0.0003, 0.012, len(SESSIONS))
    for hour in (0, 1, 1, 2):
        yield from make_bars_from_returns("ZMKT0", SESSIONS, market_returns, hour)
    yield from make_bars_from_returns(
        "AAA", SESSIONS, stock_returns
    ) + make_bars_from_returns("TWIN", SESSIONS, stock_returns)
    # The last two symbols sort differently by code point than by UTF-16 code unit.
    for symbol in ("NEAR", "aaa", "ＺX", "\U0001d518X"):
        yield from make_bars_from_returns(
            symbol, SESSIONS, stock_returns + rng.normal(0, 0.004, len(SESSIONS))
        )
    yield from make_bars_from_returns(
        "BBB", SESSIONS, rng.normal(0.0005, 0.015, len(SESSIONS)), hour=5
    )
    yield from make_bars_from_returns(
        "CCC",
        [ts for ts in SESSIONS if ts.day != 13],
        rng.normal(0, 0.008, len(SESSIONS)),
    )
    yield from make_bars_from_returns(
        "LONG",
        list(pd.bdate_range("1999-11-01", "2025-12-31").date[::2]),
        rng.normal(0, 0.01, 3500),
    )
    yield from make_bars_from_returns("DEAD", SESSIONS[:200], rng.normal(0, 0.02, 200))
    for symbol, count in (("ONE", 1), ("TWO", 2), ("THREE", 3)):
        yield from make_bars_from_returns(
            symbol, SESSIONS[-count:], rng.normal(0, 0.005, count)
        )
    yield from (bar(symbol, ts, 10.1) for symbol in ("FLAT", "CASH") for ts in SESSIONS)

    for index, close in enumerate((None, NAN, INF, -INF, 0.0, -1.0)):
        yield bar("BBB", SESSIONS[-20 * index - 1], close, hour=9)
        yield bar("BBB", SESSIONS[index], close, hour=9)
        yield bar("SPOILED", SESSIONS[-index - 1], 5.0)
        yield bar("SPOILED", SESSIONS[-index - 1], close, hour=9)
    yield bar("BBB", SESSIONS[-30], 999.0, hour=1)
    yield "BBB", SESSIONS[-8], NAN, INF, None, 61.5, None, 0.0, 0.0, make_timestamp(9)
    yield "BBB", SESSIONS[
        -9
    ], 0.0, 60.0, 63.0, 61.5, 2**40, None, NAN, make_timestamp(9)


_DEFAULT_PORTFOLIO_SETTINGS = ("ZMKT0", None, None, None)
_MIXED_SYMBOLS = ("NEAR", "ZMKT0", "AAA", "BBB", "CCC", "NEAR")
# Portfolio ID -> (symbols, settings). Settings are the benchmark, risk aversion and weight bounds, or None if absent.
_PORTFOLIOS = {
    1: (_MIXED_SYMBOLS, ("ZMKT0", 2.0, 0.05, 0.4)),
    2: (("ZMKT0", "TWIN", "AAA", "BBB"), _DEFAULT_PORTFOLIO_SETTINGS),
    3: (("ZMKT0", "FLAT", "BBB"), _DEFAULT_PORTFOLIO_SETTINGS),
    4: (("ZMKT0",), _DEFAULT_PORTFOLIO_SETTINGS),
    5: (("ZMKT0", "AAA", " AAA", "NEAR"), ("ZMKT0", -1.0, None, None)),
    6: (("aaa", "\U0001d518X", "ＺX"), _DEFAULT_PORTFOLIO_SETTINGS),
    7: (("ZMKT0", "TWO"), _DEFAULT_PORTFOLIO_SETTINGS),
    8: (("ZMKT0", "THREE", "AAA"), _DEFAULT_PORTFOLIO_SETTINGS),
    9: (("ZMKT0", "DEAD", "BBB"), _DEFAULT_PORTFOLIO_SETTINGS),
    10: (("FLAT", "CASH"), ("FLAT", 1.0, None, None)),
    11: ((), _DEFAULT_PORTFOLIO_SETTINGS),
    12: (("AAA", "LONG"), None),
    13: (_MIXED_SYMBOLS, (None, 0.0, None, 0.3)),
    14: (_MIXED_SYMBOLS, ("AAA", 1.0, -0.2, 2.0)),
    15: (("ZMKT0", "AAA", "TWIN"), ("ZMKT0", None, 0.4, None)),
    16: (("ZMKT0", "CCC"), ("ZMKT0", 1.0, NAN, INF)),
    17: (("ZMKT0", "CCC"), ("ZMKT0", 1.0, 0.5, 0.5)),
    18: (("NOPE", "SPOILED"), _DEFAULT_PORTFOLIO_SETTINGS),
}
_EXCHANGES = {
    "ZMKT0": "A",
    "AAA": "A",
    "TWIN": "A",
    "BBB": "B",
    "CCC": "B",
    "FLAT": "b",
    "SPOILED": "A",
    "NEAR": None,
}


def _generate_members() -> Iterator[tuple]:
    for portfolio_id, (symbols, _) in _PORTFOLIOS.items():
        yield from (
            (portfolio_id, symbol, position)
            for position, symbol in enumerate(symbols, start=1)
        )
    yield from [(1, "AAA", 3), (6, "ＺX", 2)]


def _generate_target_weights(rng: np.random.Generator) -> Iterator[tuple]:
    weekend = [date(2025, 6, 7), date(2025, 6, 8)]
    for portfolio_id in (1, 2, 5, 7, 8, 10, 12, 99):
        for ts in (
            date(2019, 1, 1),
            date(2025, 3, 3),
            date(2025, 3, 12),
            *weekend,
            SESSIONS[-3],
            date(2026, 2, 2),
        ):
            for symbol in ("ZMKT0", "AAA", "BBB", "FLAT"):
                yield from [
                    (portfolio_id, ts, symbol, round(rng.uniform(-0.3, 0.7), 2))
                ] * rng.integers(3)
        yield from (
            (portfolio_id, date(2025, 8, 1), *holding)
            for holding in (("AAA", NAN), ("ZMKT0", None), ("BBB", INF))
        )
        yield portfolio_id, date(2025, 10, 1), "NOPE", 1.0


def _generate_forecasts(rng: np.random.Generator) -> Iterator[tuple]:
    probs = (0.0, 0.05, 0.35, 0.4, 0.55, 0.6, 0.7, 1.0, 65.0, -0.1, NAN, None)
    prices = (48.0, 55.5, 61.5, -3.0, NAN, INF, None)
    for symbol in ("AAA", "BBB", "bbb", "FLAT", "ONE"):
        for ts in pd.date_range("2025-10-20", "2025-12-31").date:
            for hour in range(rng.integers(3)):
                forecast = (
                    "noisy",
                    symbol,
                    ts,
                    probs[rng.integers(12)],
                    prices[rng.integers(7)],
                    make_timestamp(hour),
                )
                yield from [forecast] * rng.integers(1, 3)
    yield from (
        ("gloomy", "FLAT", ts, 0.1, 10.1, make_timestamp(0)) for ts in SESSIONS[-30:]
    )
    yield "mute", "AAA", SESSIONS[-5], 0.9, 50.0, make_timestamp(0)
    yield "mute", "AAA", SESSIONS[-5], None, None, make_timestamp(1)


# Synthetic download responses, intentionally malformed.
_CSV_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
_EDGE_CASE_CSV_LINES = (
    f"{_CSV_HEADER},Capital Gains",
    "2025-12-31 00:00:00+09:00,1,2,0.5,7.25,10,0.0,0.0,0.0",
    "",
    "2026-01-02 00:00:00-05:00,n/a,NaN,1e3,8,1.5, 1,+1",
    "2026-01-05,1,1,1,9,99999999999999999999,-0.5,.5",
    f"2026-01-05,1,{'9' * 400},1.,9.5,-3,0,0\r",
    "2026-02-30 00:00:00+00:00,1,1,1,1,1,0,0",
    "2026-1-6,1,1,1,1,1,0,0",
    "2026-01-07,1,1,1,0,1,0,0",
    "2026-01-08,1,1,1,٣,1,0,0",
    ",,,,,,,",
    "2026-01-09 00:00:00+00:00,1,1,1",
)
_DOWNLOADS = [
    (1, "AAA", make_timestamp(0), "\r\n".join(_EDGE_CASE_CSV_LINES)),
    (2, "AAA", make_timestamp(0), "2026-01-02,3,3,3,3,3,0,0\n"),
    (
        3,
        "BBB",
        make_timestamp(2),
        f"{_CSV_HEADER}\n2025-12-30,4,4,4,4,4,0,0\n2025-12-31,5,5,5,5,5,0,0\n",
    ),
    (4, "NEW", make_timestamp(7), "2026-01-02,6,6,6,6,6,0,0"),
    (5, "NEW", make_timestamp(6), "2026-01-02,7,7,7,7,7,0,0"),
    (6, "CCC", make_timestamp(1), None),
    (7, "CCC", make_timestamp(1), ""),
    (8, "CCC", make_timestamp(1), "Too many requests"),
]


def _make_labelled_rows(
    rng: np.random.Generator, x: np.ndarray, labels: list
) -> list[tuple]:
    """Build rows with ID gaps, some null or non-finite features, some null labels, and one row duplicated under new IDs."""
    rows = [[*values, label] for values, label in zip(x.tolist(), labels)]
    for row in rows[::3]:
        row[rng.integers(x.shape[1])] = (None, NAN, INF)[rng.integers(3)]
    for row in rows[5::25]:
        row[-1] = None
    return [(7 * index - 100, *row) for index, row in enumerate(rows + [rows[1]] * 3)]


def _generate_screenings(rng: np.random.Generator) -> list[tuple]:
    x = rng.normal(size=(400, 30))
    labels = (2 * x[:, 0] - 2 * x[:, 1] + rng.normal(size=400) > 1).astype(int).tolist()
    x[:, 1], x[:, 28], x[:, 29] = 1e6 + 1e4 * x[:, 1], 0.1, NAN
    return _make_labelled_rows(rng, x, [*labels[:-1], 2])


def _generate_progressions(rng: np.random.Generator) -> list[tuple]:
    x = rng.normal(size=(300, 10))
    labels = (150 + 40 * x[:, 0] - 25 * x[:, 2] + rng.normal(0, 15, 300)).tolist()
    x[:, 1], x[:, 9] = 2.0, NAN
    return _make_labelled_rows(rng, x, [*labels[:-2], NAN, INF])


def _generate_specimens(rng: np.random.Generator) -> list[tuple]:
    labels = np.repeat([7, 0, -1, 3], [90, 130, 40, 1])
    return _make_labelled_rows(
        rng,
        rng.normal(size=(len(labels), 4)) + 5 * (labels[:, None] == [7, 0, -1, 3]),
        labels.tolist(),
    )


def _generate_glyphs(rng: np.random.Generator) -> list[tuple]:
    labels = rng.integers(3, size=240)
    pixels = (
        rng.integers(10, size=(3, 64))[labels] + rng.integers(7, size=(240, 64))
    ) * (np.arange(64) > 2)
    malformed_rows = [
        (None, 0),
        ([], 1),
        ([1] * 63, 2),
        ([1] * 65, 0),
        ([1] * 63 + [None], 1),
        ([1] * 64, None),
    ]
    return [
        (3 * index, *row)
        for index, row in enumerate(
            [*zip(pixels.tolist(), labels.tolist()), *malformed_rows]
        )
    ]
