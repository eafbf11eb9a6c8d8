"""Generate small synthetic market datasets for tests, either clean or with data quality issues."""

import math
import random
from datetime import date, datetime, time, timedelta
from itertools import count

from nextclose.settings import Study
from tests.support import write_tables

TICKERS = [
    "HOT",
    "hot",
    " HOT",
    "A_B.C",
    'Q"T,1',
    "ØRE-Ü",
    "",
    "two\r\nlines",
    "FLAT",
    "VOID",
]
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]


def weekdays(start, end):
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


# Trading sessions around the start and end of the default study period.
SESSIONS = [
    *weekdays(date(2015, 7, 29), date(2015, 8, 6)),
    *weekdays(date(2024, 5, 20), date(2025, 1, 10)),
]


# Consecutive days starting on 1 May 2024, and a sentinel for a day with no record.
DAYS = [date(2024, 5, 1) + timedelta(days=offset) for offset in range(400)]
ABSENT = object()
EVENING = datetime(2025, 7, 1, 18)


def market(data_dir, closes=None, levels=None, figures=None, **tables):
    """Write a data directory from per-ticker closes and per-index levels aligned with ``DAYS``.

    By default, every index contains all tickers and every headline macro series is 1 from 1 May.
    Pass ``figures`` (series, period, value) to override the macro observations, or ``tables`` to
    override entire tables.
    """

    def build_records(series):
        dated_rows = (
            (name, *pair) for name in series or {} for pair in zip(DAYS, series[name])
        )
        return [
            (row_id, *row)
            for row_id, row in enumerate(dated_rows)
            if row[2] is not ABSENT
        ]

    figures = figures or [(name, DAYS[0], 1.0) for name in Study().macro_series]
    default_tables = {
        "stock_bars": [
            (*row[:3], 1, 1, 1, row[3], 1, EVENING) for row in build_records(closes)
        ],
        "index_levels": [(*row, EVENING) for row in build_records(levels)],
        "index_catalog": [(code, None, list(closes or {})) for code in levels or {}],
        "macro_observations": [
            (n, *row, date(2024, 1, 1)) for n, row in enumerate(figures)
        ],
    }
    return write_tables(data_dir, **default_tables | tables)


def generate_dirty_market_data(seed=7):
    """Return rows with data quality issues for all nine tables, keyed by table name."""
    rng = random.Random(seed)
    models, nodes = _generate_ensembles(rng)
    return {
        "stock_bars": _add_ids_and_duplicates(rng, _generate_bars(rng)),
        "price_ticks": _add_ids_and_duplicates(rng, _generate_ticks(rng)),
        "index_catalog": _generate_catalog(),
        "index_levels": _add_ids_and_duplicates(rng, _generate_index_levels(rng)),
        "macro_observations": _add_ids_and_duplicates(rng, _generate_releases(rng)),
        "panel_files": _generate_panel_files(),
        "forecast_log": _add_ids_and_duplicates(rng, _generate_forecasts(rng)),
        "saved_models": models,
        "tree_nodes": nodes,
    }


def _add_ids_and_duplicates(rng, rows):
    """Assign IDs in random order and add duplicates, skewed so one row is a third of the output."""
    rows = list(rows)
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=2**33)]
    with_duplicates = (
        rows_with_ids
        + rng.sample(rows_with_ids, len(rows) // 20)
        + rows_with_ids[:1] * (len(rows) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _maybe_corrupt(rng, value, probability=0.04):
    return rng.choice([*INVALID_VALUES, 0.0]) if rng.random() < probability else value


def _generate_arrival_times(rng, day):
    """Return arrival times for a day's records: usually one, sometimes with ties or late arrivals."""
    base_time = datetime.combine(day, time(18))
    delays = rng.choice([[0]] * 8 + [[0, 0], [0, 1], [0, 45, 200], [170]])
    return [base_time + timedelta(days=delay) for delay in delays]


def _generate_bars(rng):
    for ticker in TICKERS:
        price = rng.uniform(5, 500)
        sessions = (
            SESSIONS
            if ticker == "HOT"
            else SESSIONS[rng.randrange(30) : -rng.randrange(1, 30)]
        )
        for day in sessions + [date(2024, 6, 1)] * (ticker == "hot"):
            price = (
                7.1 if ticker == "FLAT" else round(price * rng.uniform(0.97, 1.03), 2)
            )
            for fetched_at in (
                _generate_arrival_times(rng, day) if rng.random() > 0.1 else []
            ):
                close = (
                    price if ticker == "FLAT" else price + rng.choice([0, 0, 0.01, 2])
                )
                close = None if ticker == "VOID" else _maybe_corrupt(rng, close)
                volume = rng.choice([100, 0, 2**33, -1, None] + [5000] * 20)
                open_high_low = [
                    _maybe_corrupt(rng, price + delta) for delta in (0, 1, -1)
                ]
                yield ticker, day, *open_high_low, close, volume, fetched_at
    yield "ONCE", date(2024, 7, 1), 1.0, 1.0, 1.0, -1.0, 1, datetime(2024, 12, 1)


def _generate_ticks(rng):
    tick_counts = {
        "HOT": 1500,
        "hot": 300,
        "FLAT": 200,
        "VOID": 150,
        "": 11,
        "NO BARS": 5,
        "ONCE": 1,
    }
    for ticker, tick_count in tick_counts.items():
        tick_time = datetime(2024, 12, 2, 9, 30)
        price = 50.1
        for i in range(tick_count):
            if not 600 < i < 1100:
                tick_time += timedelta(
                    seconds=rng.choice([0, 0.000001, 1, 150, 300, 3000])
                )
            if ticker != "FLAT" and not 1200 < i < 1400:
                price = round(price + rng.choice([0, 0, 0.01, -0.01, 0.25]), 2)
            is_missing = (
                ticker == "VOID" or 300 < i < 550 or (ticker == "hot" and i < 140)
            )
            quoted_price = (
                None if is_missing else _maybe_corrupt(rng, price, 0.04 * (i < 1200))
            )
            received_at = tick_time + timedelta(days=rng.choice([0] * 9 + [3]))
            volume = rng.choice([None, 1, 100, 2**32])
            yield ticker, tick_time, (
                price if ticker == "FLAT" else quoted_price
            ), volume, received_at


def _generate_catalog():
    return [
        ("^MAIN", "Main", ["HOT", "hot", "A_B.C", "FLAT"]),
        ("^main", None, ["HOT", None, "HOT", "UNKNOWN", "VOID", "", 'Q"T,1', "HOT "]),
        ('^LONG, "A"', "Long", ["UNKNOWN"] * 18 + ["ØRE-Ü", "two\r\nlines", "HOT"]),
        ("^THREE", "Three labelled sessions", ["HOT"]),
        ("^FEW", "Few sessions", ["HOT", "FLAT"]),
        ("^NO MACRO", "Never meets a macro date", ["HOT"]),
        ("^STILL", "Never moves", ["FLAT"]),
        ("^NO LEVELS", "", ["HOT"]),
        ("^EMPTY", "", []),
        ("^NULL", "", None),
    ]


def _generate_index_levels(rng):
    sessions_by_index = dict.fromkeys(
        ["^MAIN", "^main", '^LONG, "A"', "^STILL", "^UNLISTED"], SESSIONS
    ) | {
        "^THREE": weekdays(date(2024, 7, 1), date(2024, 7, 4)),
        "^FEW": weekdays(date(2024, 7, 25), date(2024, 8, 5)),
        "^NO MACRO": weekdays(date(2024, 8, 5), date(2024, 9, 20)),
        "^EMPTY": SESSIONS[20:25],
    }
    for code, sessions in sessions_by_index.items():
        level = 1000.0
        for day in sessions:
            for fetched_at in (
                _generate_arrival_times(rng, day)
                if len(sessions) < 10 or rng.random() > 0.05
                else []
            ):
                if code != "^STILL":
                    level = round(
                        level * rng.choice([1, rng.uniform(0.98, 1.02), 1.003]), 2
                    )
                is_clean = len(sessions) < 10 or code == "^STILL"
                yield code, day, (
                    level if is_clean else _maybe_corrupt(rng, level)
                ), fetched_at


def _generate_releases(rng):
    periods = [date(2015, month, 1) for month in (7, 8, 9)]
    periods += [date(2024, month, 1) for month in range(1, 13)] + [date(2025, 1, 1)]
    for series in [
        *Study().macro_series,
        "gdp",
        "CPI.big",
        "CPI.flat",
        "CPI.void",
        "CPI.gone",
    ]:
        series_periods = [
            day for day in periods if series.upper() != "GDP" or day.month % 3 == 1
        ]
        series_periods += [date(2024, 9, 14), date(2024, 9, 15), date(2024, 12, 31)] * (
            series == "M2"
        )
        for period in series_periods:
            for delay in rng.choice(
                [[35], [35, 35], [40, 70], [20, 100, 130], [-5, 45], [90]]
            ):
                value = _maybe_corrupt(
                    rng, rng.choice([-1.5, 2.25, 2.25, 3.1, 4.7]), 0.15
                )
                overrides = {
                    "CPI.big": 4e9 + rng.random(),
                    "CPI.flat": 0.1,
                    "CPI.void": None,
                }
                yield series, period, overrides.get(series, value), period + timedelta(
                    days=delay
                )
            if series == "CPI.gone":
                yield series, period, None, date(2025, 9, 1)


def _generate_panel_files():
    long_csv_body = (
        "".join(f"\n{day},{n}.5" for n, day in enumerate(SESSIONS * 4)) + "\nlast,line"
    )
    contents = [
        None,
        "",
        "\ufeff",
        "\n",
        "Date",
        "Date,A_Close\n",
        "date,A_Close\n2024-01-02,1",
        "\ufeff\ufeffDate,A_Close\n2024-01-02,1",
        "\ufeffError 429, try later\r\nDate,A_Close",
        "Date\n2024-01-02\n2024-01-03,\n",
        "Date,A_Close" + long_csv_body,
        "\ufeffDATE,A_B_Close,A_B_Adj Close,A_B_Volume,"
        "_Open,A_B_Close,Ü_Low,x_close,,Z_Open_High\r\n"
        "2024-01-02,1.5,1.4,1200.0,7,9,-3,1,,2\r\n"
        "2024-01-03 00:00:00,NaN,,12,7,9,.5,1,,2\r\n"
        "\r\n"
        "2024-01-04,1e3,#N/A,null,7,9, 4,1,,٣\n"
        "2024-01-04,+1,NaN,007,7,9,5.,1,,2\n"
        "2024-02-30,1,1,1,1,1,1,1,1,1\n"
        "2024-1-5,1,1,1,1,1,1,1,1,1\n"
        "0000-01-05,1,1,1,1,1,1,1,1,1\n"
        "2024-01-05 09:30:00,1,1,1,1,1,1,1,1,1\n"
        "DATE,,,,,,,,,\n"
        "2024-01-08,,,,,,,,,\n"
        " \n"
        "2024-01-09,1,2\n"
        "2024-01-10,1,,1,1,1,1,1,,1\r",
    ]
    contents.append(contents[-1])
    return [
        (n, "drop.csv", content, datetime(2024, 2, 1))
        for n, content in enumerate(contents)
    ]


def _generate_forecasts(rng):
    edge_probabilities = [0.0, 0.5, 1.0, -0.1, 1.5, *INVALID_VALUES]
    index_codes = ["^MAIN", "^main", "^UNLISTED", "^NOWHERE"]
    runs = [
        (index_codes, lambda: rng.choice([rng.random()] * 40 + edge_probabilities)),
        (["^MAIN", "^main"], lambda: rng.randrange(21) / 20),
        (["^MAIN"], lambda: 0.7),
        (["^MAIN"], lambda: None),
        (["^STILL"], lambda: 0.2),
        (["^STILL"], lambda: 0.5),
    ]
    for run_id, (codes, sample_probability) in enumerate(runs):
        for code in codes:
            for day in SESSIONS + [date(2024, 6, 2)]:
                for logged_at in _generate_arrival_times(rng, day):
                    predicted_return = (
                        0.0 if run_id == 4 else _maybe_corrupt(rng, rng.gauss(0, 0.01))
                    )
                    yield run_id, code, day, predicted_return, sample_probability(), logged_at
    yield 99, "^FEW", date(2024, 7, 26), 0.001, 0.9, datetime(2024, 7, 26)


def _generate_ensembles(rng):
    features = [
        "target_mean3",
        "s01_return_lag1",
        "s20_return_lag1",
        "gdp_updated",
        "cpi_std3",
    ]
    features += ["cpi_pct_change", "TARGET_MEAN3", "unknown", ""]
    feature_lists = [
        features[:5] + [None, "target_mean3"],
        features + [f"f{n}" for n in range(15)],
        [],
        None,
    ]
    models, nodes, model_ids = [], [], count(1)

    def build_subtree(model_id, tree_no, node_no):
        if rng.random() < 0.05:
            return
        if node_no < 64 and rng.random() < 0.6:
            split = rng.choice(features), _maybe_corrupt(
                rng, rng.choice([0.0, 0.002, 1.0]), 0.1
            )
            gain = _maybe_corrupt(rng, rng.choice([-1.0, 2.0, 2.0, 5.5]), 0.2)
            nodes.append(
                (model_id, tree_no, node_no, *split, gain, rng.choice([None, 9.0]))
            )
            build_subtree(model_id, tree_no, 2 * node_no)
            build_subtree(model_id, tree_no, 2 * node_no + 1)
        else:
            leaf_value = _maybe_corrupt(rng, rng.gauss(0, 0.1), 0.1)
            nodes.append((model_id, tree_no, node_no, None, None, None, leaf_value))

    for code in ("^MAIN", "^main", "^NOWHERE"):
        for kind in ("return", "direction", "Return"):
            for tree_numbers in (range(0), range(3), range(-2, 300, 17)):
                model_id, base_score = next(model_ids), _maybe_corrupt(
                    rng, rng.gauss(0, 0.1), 0.3
                )
                train_end_date = rng.choice(
                    [date(2024, 11, 1)] * 5 + [date(2030, 1, 1)]
                )
                models.append(
                    (
                        model_id,
                        code,
                        kind,
                        train_end_date,
                        base_score,
                        rng.choice(feature_lists),
                    )
                )
                for tree_no in tree_numbers:
                    build_subtree(model_id, tree_no, 1)
    build_subtree(next(model_ids), 0, 1)
    return models, nodes
