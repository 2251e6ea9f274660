"""Generators for small input tables with dirty data and edge cases. All data is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import count

from lagwood.columns import BASE_FEATURES, EXTENDED_FEATURES
from tests.support import write_table

# Daylight saving time starts on this date in New York, so 02:00 does not exist there.
FIRST_DAY = datetime(2023, 3, 12)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0)
EDGE_CASE_DATES = (
    None,
    "",
    "  ",
    "N/A",
    "2023-02-30",
    "2023-03",
    "2023-3-14",
    "2023-03-14 24:00:00",
    "2023-03-14T00:00:00",
    "0000-01-01",
    "2023-03-14\n",
    "\t2023-03-14",
    "２０２３-03-14",
)


def write_edge_case_tables(folder, seed):
    """Write all input tables to ``folder`` with their rows in random order."""
    rng = random.Random(seed)
    models, nodes = _generate_models(rng)
    tables = {
        "signal_readings": _generate_feed(rng, level=3.0),
        "price_quotes": _generate_feed(rng, level=100.0),
        "upload_files": _generate_uploads(rng),
        "score_requests": _generate_requests(rng),
        "training_runs": [
            (
                run_id,
                10 * run_id,
                list(BASE_FEATURES[: run_id % 4]),
                rng.choice([True, False, None]),
            )
            for run_id in range(2, 14)
        ],
        "holdout_predictions": _generate_predictions(rng),
        "metric_files": _generate_metric_files(rng),
        "stored_models": models,
        "forest_nodes": nodes,
        "events": [
            (rng.randrange(9), _random_time_or_null(rng), _random_number(rng, 5.0))
            for _ in range(150)
        ]
        + [(4, FIRST_DAY + timedelta(days=3), 1.5)] * 70,
        "lineitem": [
            (_random_time_or_null(rng), _random_number(rng, 20.0)) for _ in range(90)
        ],
        "orders": [
            (_random_time_or_null(rng), _random_number(rng, 9000.0)) for _ in range(90)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))


def _random_number(rng, level, edge_case_rate=0.12):
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < edge_case_rate
        else rng.gauss(level, 1.0)
    )


def _random_time_or_null(rng):
    return (
        None
        if rng.random() < 0.05
        else FIRST_DAY + timedelta(hours=rng.randrange(0, 720, 2))
    )


def _random_arrival_time(rng):
    return datetime(2023, 11, 1) + timedelta(days=rng.randrange(45))


def _generate_feed(rng, level):
    """Generate feed rows for typical, short, all-null, constant, sparse and date-skewed series."""

    def format_day(offset):
        timestamp = FIRST_DAY + timedelta(days=offset)
        return rng.choice(
            [f"{timestamp:%F}", f"{timestamp:%F %T}", f" {timestamp:%F}  "]
        )

    def generate_dates(n_days):
        return [
            format_day(k)
            for k in range(n_days)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
        ]

    is_signal = level < 10
    rows = [
        (series_id, text, _random_number(rng, level))
        for series_id in (-1, 0, 1)
        for text in generate_dates(70)
    ]
    rows += [
        (2, f"{FIRST_DAY + timedelta(hours=k)}", _random_number(rng, level))
        for k in range(300)
    ]
    rows += [
        (n, format_day(k), _random_number(rng, level, 0))
        for n in range(3, 10)
        for k in range(n)
    ]
    rows += [(10, text, None if is_signal else level) for text in generate_dates(20)]
    rows += [
        (11, text, 0.25 if is_signal else _random_number(rng, level))
        for text in generate_dates(30)
    ]
    rows += [
        (12, text, _random_number(rng, level, 0) if is_signal else level)
        for text in generate_dates(30)
    ]
    rows += [
        (
            13,
            format_day(k),
            None if is_signal and k % 25 < 18 else _random_number(rng, level, 0),
        )
        for k in range(70)
    ]
    for series_id in (14, 15):
        duplicate_dates = [format_day(8)] * (
            150 if is_signal == (series_id == 14) else 2
        )
        rows += [
            (series_id, text, _random_number(rng, level))
            for text in generate_dates(20) + duplicate_dates
        ]
    rows += [
        (16 if is_signal else 17, text, _random_number(rng, level))
        for text in generate_dates(12)
    ]
    rows += [
        (series_id, text, level) for series_id in (1, 18) for text in EDGE_CASE_DATES
    ]
    rng.shuffle(rows)
    return [
        (row_id, *row, _random_arrival_time(rng))
        for row_id, row in enumerate(rows, start=-5)
    ]


def _generate_uploads(rng):
    date_formats = [
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%-m/%-d/%Y",
        " %F ",
    ]

    def generate_csv(value_column):
        columns = rng.sample(["Date", value_column, "Note", "Final"], 4)
        columns = [
            name
            for name in columns
            if name in ("Date", value_column) or rng.random() < 0.4
        ]
        date_format = rng.choice(date_formats)
        quote = rng.choice(["", '"'])
        lines = [",".join(f"{quote}{name}{quote}" for name in columns)]
        for k in rng.sample(range(30), 28) + [9]:
            cells = {
                "Date": (FIRST_DAY + timedelta(days=k)).strftime(date_format),
                value_column: rng.choice(["{:.3f}", " {:.2e} ", "{:+.0f}"]).format(
                    rng.gauss(5, 2)
                ),
                "Final": rng.choice(["True", "false "]),
            }
            cells = {name: f"{quote}{cell}{quote}" for name, cell in cells.items()}
            cells["Note"] = rng.choice(['"a, ""b"""', "żółć", "7"])
            if rng.random() < 0.15:
                cells[rng.choice(columns)] = rng.choice(["", "NA", '"null"', "#N/A"])
            lines.append(",".join(cells[name] for name in columns))
        return rng.choice(["", "﻿", "\n"]) + rng.choice(["\n", "\r\n", "\n\n"]).join(
            lines
        )

    # Synthetic signal files that are intentionally malformed.
    malformed = [
        None,
        "",
        "﻿",
        "Date,Data",
        "date,data\n2023-03-14,1",
        "Date,Data\n14.03.2023,1",
        'Date,Data\n2023-03-14,"1\n2023-03-15,1,2\n2023-03-16\n \n2023-03-17,1.5x',
        "Date,Data,Date,\n2023-03-14,1,x,\n2023/03/15,inf,,\n2023-02-30,.5,y,",
    ]
    signal_csvs = [generate_csv("Data") for _ in range(8)] + malformed
    files = [
        (upload_id, "signal", text)
        for upload_id, text in enumerate(signal_csvs, start=-2)
    ]
    files += [
        (upload_id, "price", generate_csv("Price"))
        for upload_id in range(-1, len(signal_csvs))
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _generate_requests(rng):
    edge_cases = [
        '"1.5"',
        '" -2e-1 "',
        '"+.5"',
        "null",
        "true",
        "[1]",
        "{}",
        '""',
        '"1,5"',
        "NaN",
        '"NaN"',
        "-Infinity",
        "1e999",
        '"0x10"',
        '"1.5f"',
        "3",
        "1E2",
    ]
    # Synthetic request payloads that are intentionally malformed.
    payloads = [
        None,
        "",
        "null",
        "{}",
        "[{}]",
        "7",
        '{"data_lag1": 1',
        "{'data_lag1': 1}",
        '{"data_lag1": 1} x',
        '{"data_lag1": 1,}',
        "{}{}",
        '{"DATA_LAG1": 1}',
        '{"data_lag1": 1, "data_lag1": null, "data_rolling_mean": "x", '
        '"data_rolling_mean": 2, "inner": {"data_change_prev_day": 1}}',
    ]
    for _ in range(120):
        names = rng.sample(
            ["data_lag1", "data_change_prev_day", "data_rolling_mean", "note"], 4
        )
        values = [
            rng.choice(edge_cases) if rng.random() < 0.15 else rng.gauss(2, 3)
            for _ in names
        ]
        payloads.append(
            "{" + ",\n".join(f'"{n}": {v}' for n, v in zip(names, values)) + "} "
        )
    timestamps = [
        datetime(2023, 11, 15),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 11, 5, 1, 59),
    ]
    rows = [
        (request_id, rng.choice([*timestamps, _random_arrival_time(rng)]), text)
        for request_id, text in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 20) + rows[-1:] * 70


def _generate_predictions(rng):
    def generate_pair():
        return _random_number(rng, 0.0), _random_number(rng, 0.0)

    pairs_by_run = {
        0: [generate_pair() for _ in range(200)],
        1: [generate_pair() for _ in range(30)],
        2: [(1.0, 3.0)],
        3: [(1.0, 3.0), (2.0, 0.5)],
        4: [(0.1, rng.random()) for _ in range(15)],
        5: [(0.1, 0.1)] * 12,
        6: [(float(k), float(k)) for k in range(12)],
        7: [(None, 1.0), (math.inf, math.inf), (1.0, math.nan)],
        8: [(float(rng.randrange(4)), 0.5) for _ in range(40)],
    }
    rows = [
        (run_id, 3 * k + 7, *(_random_number(rng, 2.0) for _ in BASE_FEATURES), *pair)
        for run_id, pairs in pairs_by_run.items()
        for k, pair in enumerate(pairs)
    ]
    return rows + rng.sample(rows, 30) + rows[:1] * 150


def _generate_metric_files(rng):
    values_by_field = {
        "mse": [2.5, 7, 1e-30, "2.5", math.nan, None, True],
        "r2": [-0.25, 0.12345678901234567, -math.inf, [1]],
        "n_samples": [120, 120, 12.0, "12", None],
        "features": [["b", "a"], [], ["a", 1], ["a", None], "a"],
        "target_transform": [True, False, "true", 1],
        "extra": [{"mse": 1}],
    }

    def generate_json():
        fields = {
            name: rng.choice(values)
            for name, values in values_by_field.items()
            if rng.random() < 0.9
        }
        return json.dumps(fields, indent=rng.choice([None, 2]))

    # Synthetic metric files that are intentionally malformed.
    texts = [
        None,
        "",
        '{"mse": 1',
        "[]",
        '{"mse": 1}\n{"mse": 2}',
        '{"mse": 1, "mse": "x"}\r\n',
    ]
    keys = rng.sample(
        [
            (archive_id, feature_set)
            for archive_id in range(25)
            for feature_set in ("base", "extended")
        ],
        40,
    )
    texts += [generate_json() for _ in keys[len(texts) :]]
    return [
        (file_id, *key, text) for file_id, (key, text) in enumerate(zip(keys, texts))
    ]


def _generate_models(rng):
    """Generate three forests in which about 20% of splits have a null feature, threshold or child."""
    models, nodes = [], []

    def add_node(tree_key, features, node_counter, node_no, n_rows, depth):
        split = (None,) * 4
        if depth and rng.random() < 0.8:
            right = next(node_counter)
            left = next(node_counter)
            split = [rng.choice(features), rng.gauss(0, 1), left, right]
            if rng.random() < 0.2:
                split[rng.randrange(4)] = None
            for child in (left, right):
                add_node(
                    tree_key, features, node_counter, child, n_rows // 2, depth - 1
                )
        nodes.append(
            (*tree_key, node_no, *split, rng.gauss(0, 1), n_rows, depth + rng.random())
        )

    for name, target_transform, features in [
        ("base", True, BASE_FEATURES),
        ("base_raw", False, BASE_FEATURES[::-1]),
        ("extended", True, EXTENDED_FEATURES),
    ]:
        models.append(
            (
                name,
                target_transform,
                [(f, rng.random(), 1 + rng.random()) for f in features],
            )
        )
        for tree_no in range(6):
            add_node((name, tree_no), features, count(1), 0, 1024, depth=tree_no)
    return models, nodes
