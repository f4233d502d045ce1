"""Builders for small test datasets. All ids, names and lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buycast.functions.behavior import BROWSE, BUY, CART, FAV
from buycast.sources import schemas

TABLES = {
    table.name: table
    for table in (
        schemas.BEHAVIOR_LOG,
        schemas.PRODUCT_SUBSET,
        schemas.BEHAVIOR_UPDATES,
        schemas.BEHAVIOR_LINES,
        schemas.MODEL_SCORES,
        schemas.SUBMITTED_PAIRS,
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

CRAWLER = 901
ON_BROWSE_LIMIT = 902
ON_BUY_LIMIT = 903
LASTING_CRAWLER = 904

# Raw export lines, most deliberately malformed, each with its expected parse status.
LINES = [
    ("1,2,3,abc,4,2024-12-01 05", "valid"),
    ("1,2,3,abc,4,2024-12-01 05", "valid"),
    (" 007 ,\r2, 4 , ,999999999999999999, 2024-02-29 23 \r", "valid"),
    ("1,2,1,Aé区\t,4,2024-03-10 02", "valid"),
    ("1,2,1,,4,1582-10-10 00", "valid"),
    ("1,2,1,,4,0001-01-01 00", "valid"),
    ("1,2,1,,4,9999-12-31 23", "valid"),
    (None, "blank"),
    ("", "blank"),
    (" \r ", "blank"),
    ("\t", "field_count"),
    ("1\t2\t3\t\t4\t2024-12-01 05", "field_count"),
    ("1,2,3,,4", "field_count"),
    ("1,2,3,,4,2024-12-01 05,", "field_count"),
    ("1,2,3,,4,2024-12-01 05" * 400, "field_count"),
    ("User_ID,item_id,behavior_type,user_geohash,item_category,time", "header"),
    ("uſer_id,2,3,,4,2024-12-01 05", "bad_id"),
    (",,,,,", "bad_id"),
    ("-1,2,3,,4,2024-12-01 05", "bad_id"),
    ("1,2.0,3,,4,2024-12-01 05", "bad_id"),
    ("1,2,3,,1234567890123456789,2024-12-01 05", "bad_id"),
    ("１,2,3,,4,2024-12-01 05", "bad_id"),
    ("1\n,2,3,,4,2024-12-01 05", "bad_id"),
    ("1,2,5,,4,2024-12-01 05", "bad_behavior"),
    ("1,2,01,,4,2024-12-01 05", "bad_behavior"),
    ("1,2,,,4,never", "bad_behavior"),
    ("1,2,3,,4,2024-11-31 05", "bad_time"),
    ("1,2,3,,4,2023-02-29 05", "bad_time"),
    ("1,2,3,,4,2024-12-01 24", "bad_time"),
    ("1,2,3,,4,2024-12-01 5", "bad_time"),
    ("1,2,3,,4,2024-12-01T05", "bad_time"),
    ("1,2,3,,4,2024-12-01 05:30", "bad_time"),
    ("1,2,3,,4,2024-12-01 05\n", "bad_time"),
    ("1,2,3,,4,0000-01-01 05", "bad_time"),
    ("1,2,3,,4,", "bad_time"),
]


def december(day):
    """Return the given day of December 2024; values of 0 or less fall in November."""
    return date(2024, 11, 30) + timedelta(day)


def make_event(user_id, item_id, behavior, day, hour=12, category=1, geohash=None):
    """Build a behavior log row for the given day of December 2024."""
    event_time = datetime(2024, 11, 30) + timedelta(days=day, hours=hour)
    return (user_id, item_id, behavior, geohash, category, event_time)


def make_record(record_id, row):
    """Build an update record from a log row by adding a record id and an arrival time."""
    return (record_id, *row, datetime(2024, 12, 20, 0, 5))


def write_rows(path, table_name, rows):
    """Atomically write rows of the named input table to a single Parquet file."""
    schema = pa.schema(
        [(c, _ARROW_TYPES[dtype]) for c, dtype in TABLES[table_name].columns.items()]
    )
    columns = list(zip(*rows)) or [[] for _ in schema]
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name("_arriving")
    pq.write_table(
        pa.table(dict(zip(schema.names, map(list, columns))), schema), temp_path
    )
    temp_path.rename(path)


def write_shop(data_dir, **tables):
    """Write a data directory with one part file per table. Omitted tables are written empty."""
    for table_name in TABLES:
        add_part(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def add_part(data_dir, table_name, rows):
    """Append a new part file to a table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*.parquet')))}.parquet",
        table_name,
        rows,
    )


def make_edge_case_shop():
    """Build a small, dense dataset that covers every input edge case."""
    rng = random.Random(1)
    users = [*range(-2, 9), 2**63 - 1]
    items = [*range(-7, 16), -(2**63)]

    def make_random_event(days):
        item_id = rng.choice(items)
        return make_event(
            rng.choice(users),
            item_id,
            rng.choices([BROWSE, FAV, CART, BUY, 0, 7], [10, 2, 3, 4, 1, 1])[0],
            rng.choice(days),
            rng.choice([0, 9, 9.5, 20, 23.99]),
            item_id % 3 - rng.choice([0, 0, 0, 1]),
            rng.choice([None] * 8 + ["", "abc"]),
        )

    log = [
        make_random_event([day for day in range(-14, 21) if day != 6])
        for _ in range(2500)
    ]
    log += rng.choices(log, k=1000)
    for user_id, browse_count, buy_count in [
        (CRAWLER, 50_001, 49),
        (ON_BROWSE_LIMIT, 50_000, 0),
        (ON_BUY_LIMIT, 50_001, 50),
        (LASTING_CRAWLER, 50_001, 2),
    ]:
        log += [make_event(user_id, 2, BROWSE, 17)] * (browse_count - 1) + [
            make_event(user_id, 4, BROWSE, 2)
        ]
        log += [make_event(user_id, 2, BUY, 18)] * buy_count

    late_events = [
        make_random_event([3, 6, 17, 18, 19, 19, 19, 19, 20]) for _ in range(400)
    ]
    late_events += [
        log[0],
        make_event(CRAWLER, 2, BUY, 19),
        make_event(ON_BROWSE_LIMIT, 2, BROWSE, 19),
    ]
    updates = [make_record(record_id, row) for record_id, row in enumerate(late_events)]

    subset = [
        (
            item_id,
            rng.choice([None, None, "", "abc", "ABC", "abc "]),
            item_id % 3 + rng.choice([0, 5]),
        )
        for item_id in [*items[1::2], 777]
        for _ in range(rng.randint(1, 4))
    ]
    score_values = [
        None,
        float("nan"),
        0.0,
        1.0,
        0.5,
        0.5,
        *(rng.random() for _ in range(9)),
    ]
    scores = [
        (
            model,
            december(day),
            rng.choice(users),
            rng.choice(items),
            rng.choice(score_values),
        )
        for model in ("a", "A", "a ", "é", "it's")
        for day in (5, 16, 17)
        for _ in range(300)
    ]
    scores += [("lone", december(16), 55, 55, 0.3), ("void", december(9), 1, 1, None)]
    submissions = [
        (
            run,
            december(day),
            rng.choice([*users, None, 555]),
            rng.choice([*items, None]),
        )
        for run, days in [
            ("nightly", (6, 18, 19)),
            ("Nightly", (19,)),
            ("é" * 300, (15, 25)),
        ]
        for day in days
        for _ in range(150)
    ]
    submissions += [
        ("blank", december(19), None, 2),
        ("nightly", december(18), LASTING_CRAWLER, 2),
    ]
    return {
        "behavior_log": log,
        "product_subset": subset,
        "behavior_updates": updates + rng.choices(updates, k=60),
        "behavior_lines": [
            (n, f"{'aA'[n % 2]}.csv", line) for n, (line, _) in enumerate(LINES)
        ],
        "model_scores": scores,
        "submitted_pairs": submissions,
    }


def make_planted_signal_shop():
    """Build a dataset where a user buys an item if and only if they carted it the day before.

    There are few users and items, so only pair-level features are predictive.
    """
    rng = random.Random(2)
    log = []
    for day in range(-5, 19):
        for position, pair in enumerate(rng.sample(range(100 * 200), 200)):
            user_id, item_id = divmod(pair, 200)
            hour = rng.randrange(24)
            log.append(make_event(user_id, item_id, BROWSE, day, hour, item_id % 7))
            if position < 50:
                log.append(make_event(user_id, item_id, CART, day, hour, item_id % 7))
                log.append(
                    make_event(user_id, item_id, BUY, day + 1, hour, item_id % 7)
                )
    cutoff = datetime(2024, 12, 19)
    return {
        "behavior_log": [row for row in log if row[-1] < cutoff],
        "behavior_updates": [
            make_record(n, row) for n, row in enumerate(log) if row[-1] >= cutoff
        ],
        "product_subset": [(item_id, None, item_id % 7) for item_id in range(200)],
    }
