"""Small synthetic source tables with far more data quality issues than real data."""

import csv
import io
import random
from datetime import datetime, timedelta

from churnspan.schemas import MART

START = datetime(2023, 1, 1)
CHANNELS = [
    "Search",
    "Search",
    "Search",
    "search",
    "Email ",
    'Partner, "Gold"',
    "メール",
    "",
    "a.b`c\nd\\",
    None,
]
GENDERS = ["F", "M", "F", "M", "f", None]
STATUSES = [
    "Complete",
    "Complete",
    "Shipped",
    "Cancelled",
    "Returned",
    "cancelled",
    "Returned ",
    None,
]
EVENT_TYPES = ["product", "product", "cart", "cart", "home", "Product", None]

HEADER = ",".join(MART.names)
VALID_LINES = [
    "1,30,F,Search,999,1.5,0,0.5,0,1.0,0,1",
    "1,30,F,Search,999,1.5,0,0.5,0,1.0,0,1",
    '"2","","","","1e2","+.5","5.","-0.0","0","1","7","0"',
    '+3,-1, m ,"Partner, ""Gold""",1,1,1,1,1,1,007,+1',
    '9223372036854775807,,"""",メール\u2028\\,1,1,1,1,1,1,1,1',
    "4,1,F," + '"' + 'long ""text"", ' * 3000 + '",1,1,1,1,1,1,1,1',
]
# Deliberately corrupted lines.
MALFORMED_LINES = [
    HEADER,
    " ",
    "12345",
    "1,30,F,Search,1,1,1,1,1,1,1",
    "1,30,F,Search,1,1,1,1,1,1,1,1,",
    "1,30,F,Search,1,1,1,1,1,1,1,1,0",
    ",30,F,Search,1,1,1,1,1,1,1,1",
    "1,forty,F,Search,1,1,1,1,1,1,1,1",
    "1,30.0,F,Search,1,1,1,1,1,1,1,1",
    "1,٣٠,F,Search,1,1,1,1,1,1,1,1",
    "1,9223372036854775808,F,Search,1,1,1,1,1,1,1,1",
    "9223372036854775808,30,F,Search,1,1,1,1,1,1,1,1",
    '1,30,F,"Search,1,1,1,1,1,1,1,1',
    '1,30,F,"Sea"rch,1,1,1,1,1,1,1,1',
    '1,30,F,Search,1,1,1,1,1,1,1,"1',
    '1,30,F,Search,"41,5",1,1,1,1,1,1,1',
    "1,30,F,Search,NaN,1,1,1,1,1,1,1",
    "1,30,F,Search,Infinity,1,1,1,1,1,1,1",
    "1,30,F,Search,1e999,1,1,1,1,1,1,1",
    "1,30,F,Search,1d,1,1,1,1,1,1,1",
    "1,30,F,Search, 1,1,1,1,1,1,1,1",
    "1,30,F,Search,1,,1,1,1,1,1,1",
    "1,30,F,Search,1,1,1,1,1,1,-1,1",
    "1,30,F,Search,1,1,1,1,1,1,1,2",
]


def make_messy_tables(seed=7):
    rng = random.Random(seed)
    extract = [make_mart_row(rng, user_id) for user_id in range(400)]
    extract[0].update(age=30, tenure_days=2000, is_churned=0)
    items = _items(rng)
    return {
        "shop_users": _users(rng),
        "order_items": items,
        "web_events": _make_events(rng, items),
        "mart_extract": extract,
        "mart_updates": _make_updates(rng),
        "mart_csv_lines": _make_csv_lines(),
        "model_nodes": _make_model_nodes(),
        "map_selections": _make_map_selections(),
    }


def make_training_tables(seed=8):
    """Extend the messy tables with enough customers to evaluate a model. Their behaviour predicts their tenure."""
    rng = random.Random(seed)
    tables = make_messy_tables(seed)
    tables["mart_extract"] += [
        make_mart_row(rng, user_id) for user_id in range(400, 6000)
    ]
    for user_id in range(100, 900):
        tables["shop_users"].append(rng.choice(tables["shop_users"]) | {"id": user_id})
        hour = rng.choice([2, 14])
        first_order_at = START + timedelta(days=rng.randrange(520), hours=hour)
        for days in range(
            0, 1 + int(rng.expovariate(1 / (20 * hour))), rng.choice([25, 45])
        ):
            if first_order_at + timedelta(days=days) < START + timedelta(days=620):
                purchase = {
                    "user_id": user_id,
                    "status": "Complete",
                    "created_at": first_order_at + timedelta(days=days),
                }
                tables["order_items"].append(
                    rng.choice(tables["order_items"])
                    | purchase
                    | {"id": 1000 * user_id + days}
                )
    csv_buffer = io.StringIO()
    customers = [make_mart_row(rng, rng.randrange(900)) for _ in range(1000)]
    csv.writer(csv_buffer).writerows(
        row.values() for row in customers + customers[:1] * 500
    )
    lines = [HEADER, *csv_buffer.getvalue().splitlines(), *MALFORMED_LINES]
    return tables | {"mart_csv_lines": _make_archive_rows({"export.csv": lines})}


def make_mart_row(rng, user_id):
    burnout = rng.choice([1.0, 1.0, round(rng.random(), 3)])
    density = rng.choice(
        [0.0, -0.0, round(rng.uniform(0, 5), 2), round(rng.uniform(0, 5), 2)]
    )
    lifetime = int(rng.expovariate((0.2 + burnout) * (1 + density) / 200)) // 5 * 5
    censoring_time = rng.randrange(0, 500, 5)
    values = [
        user_id,
        rng.choice([None, *range(18, 40)]),
        rng.choice(GENDERS),
        rng.choice(CHANNELS),
        rng.choice(
            [
                999.0,
                999.0,
                0.0,
                180.0,
                -3.0,
                *(round(rng.uniform(0, 220), 2) for _ in range(5)),
            ]
        ),
        density,
        round(rng.expovariate(0.01), 2),
        rng.choice([0.0, 0.5, 1.0]),
        rng.choice([0.0, 0.0, 0.333]),
        burnout,
        min(lifetime, censoring_time),
        int(lifetime <= censoring_time),
    ]
    return dict(zip(MART.names, values))


def _users(rng):
    return [
        {
            "id": user_id,
            "age": rng.choice([None, 0, 25, 40, 122]),
            "gender": rng.choice(GENDERS),
            "traffic_source": rng.choice(CHANNELS),
            "created_at": START,
        }
        for user_id in range(3, 70)
    ]


def _random_arrival_time(rng, created_at):
    delay = rng.choice([1, 5, 30, 60, 60, 7200, 7201, 86400 * 40, -20, -86400])
    return created_at + timedelta(seconds=delay)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 23
    rng.shuffle(rows)
    return rows


def _items(rng):
    boundary_offsets = [
        timedelta(hours=h, seconds=s)
        for h in (0, 24, 25, 72, 168, 720, 2160, 2184)
        for s in (-1, 0, 1)
    ]
    rows = []
    for user_id in [None, *range(60), *[5] * 25]:
        base_time = START + timedelta(days=rng.randrange(420), hours=rng.randrange(24))
        for _ in range(rng.choice([1, 1, 2, 4, 7])):
            created_at = base_time + rng.choice(
                [
                    timedelta(0),
                    rng.choice(boundary_offsets),
                    timedelta(days=rng.randrange(200)),
                ]
            )
            rows.append(
                {
                    "id": len(rows),
                    "order_id": len(rows) // 3,
                    "user_id": user_id,
                    "product_id": 1,
                    "status": rng.choice(STATUSES),
                    "sale_price": rng.choice([None, 0.0, 9.99, 20.0, 35.5]),
                    "created_at": created_at,
                    "received_at": rng.choice(
                        [_random_arrival_time(rng, created_at)] * 5
                        + [START + timedelta(days=640)]
                    ),
                }
            )
    return _with_duplicates(rng, rows)


def _make_events(rng, items):
    rows = []
    for session in range(260):
        item = rng.choice(items)
        user_id = item["user_id"]
        event_time = item["created_at"] + timedelta(
            days=rng.choice([-300, -9, -1, 0, 0, 7, 14, 30, 45]), seconds=-4
        )
        sequence_number = 0
        for _ in range(300 if session == 0 else rng.choice([1, 2, 5, 9, 14])):
            if rng.random() < 0.06:
                user_id = rng.choice([None, 5, rng.randrange(60)])
            sequence_number += rng.choice([1, 1, 1, 1, 0, 2])
            event_time += timedelta(
                seconds=rng.choice(
                    [0, 0.4, 1, 1, 2, 2.7, 5, 5.001, -1.5, 40, 1800, 1800.001]
                )
            )
            rows.append(
                {
                    "id": len(rows),
                    "user_id": user_id,
                    "session_id": f"s{session}",
                    "sequence_number": sequence_number,
                    "event_type": rng.choice(EVENT_TYPES),
                    "uri": rng.choice([None, "/"]),
                    "created_at": None if rng.random() < 0.02 else event_time,
                    "received_at": rng.choice(
                        [_random_arrival_time(rng, event_time)] * 19
                        + [START + timedelta(days=640)]
                    ),
                }
            )
    return _with_duplicates(rng, rows)


def _make_updates(rng):
    rows = [
        {
            "update_id": update_id,
            **make_mart_row(
                rng, rng.choice([7, rng.randrange(380, 420), rng.randrange(420)])
            ),
            "published_at": START + timedelta(days=rng.randrange(70)),
            "received_at": START + timedelta(days=rng.randrange(90)),
        }
        for update_id in range(300)
    ]
    rows[0]["acquisition_channel"] = rows[1]["acquisition_channel"] = "Radio"
    return _with_duplicates(rng, rows)


def _make_csv_lines():
    files = {
        "mixed.csv": [HEADER, "", *MALFORMED_LINES, *VALID_LINES, ""],
        "header only.csv": [HEADER],
        "_odd+name: 100%/é.csv": [VALID_LINES[0], VALID_LINES[2]],
        "007": ["", VALID_LINES[0]],
    }
    return _make_archive_rows(files)


def _make_archive_rows(files):
    lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(reversed(lines))
    ]


def _make_model_nodes():
    trees = [
        {
            1: ("first_day_burnout_ratio", 1.0, False),
            2: -0.25,
            3: ("age", 24.0, True),
            6: 0.375,
            7: 0.25,
        },
        {1: 0.125},
        {
            1: ("acquisition_channel_Search", 0.5, True),
            2: ("gender_f", 0.5, False),
            3: 0.0625,
            4: 0.0,
            5: -0.125,
        },
        {
            1: ("cart_add_velocity_mean", 90.0, False),
            2: ("age", 25.0, False),
            3: -0.0625,
            4: 0.0,
            5: 0.03125,
        },
        {1: ("acquisition_channel_Radio", 0.5, False), 2: 0.0, 3: 2.0},
        *(
            {
                1: ("context_switch_density_mean", step / 4, False),
                2: 0.0,
                3: step / 4096,
            }
            for step in range(1, 20)
        ),
        *(
            {
                1: ("session_interval_volatility_30d", step * 20.0, True),
                2: 0.0,
                3: 2.0**-16,
            }
            for step in range(1, 12)
        ),
    ]
    rows = []
    for tree_no, tree in enumerate(trees):
        for node_no, node in tree.items():
            is_leaf = isinstance(node, float)
            feature, threshold, missing_left = ("", 0.0, False) if is_leaf else node
            rows.append(
                {
                    "node_id": len(rows),
                    "tree_no": tree_no,
                    "node_no": node_no,
                    "is_leaf": is_leaf,
                    "feature": feature,
                    "threshold": threshold,
                    "missing_left": missing_left,
                    "leaf_value": node if is_leaf else 0.0,
                }
            )
    return rows[::-1]


def _make_map_selections():
    selection_bounds = [
        (None, None, None, None),
        (0.0, 0.0, None, None),
        (180.0, 1e300, None, None),
        (-1e300, 42.5, 1.0, 3.0),
        (-1e300, 42.5, 1.0, 3.0),
        (60.0, 30.0, None, None),
        (200.0, None, None, None),
        (None, -1.0, None, None),
        (None, None, 3.0, 1.0),
    ]
    columns = [
        "selection_id",
        "velocity_min",
        "velocity_max",
        "density_min",
        "density_max",
    ]
    return [
        dict(zip(columns, (selection_id, *bounds)))
        for selection_id, bounds in enumerate(selection_bounds)
    ]
