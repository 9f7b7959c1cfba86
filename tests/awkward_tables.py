"""Generate a small dataset covering the edge cases and dirty data allowed in the input tables.

All names, values and malformed CSV lines are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import permutations, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
KEY_TYPES = {"sku_name": TEXT, "month": INT, "year": INT}
FAMILIES = ("deep", "depthwise", "absolute")
TOTALS = ("sellin", "sellout", "onhand_inventory")

HOT_KEY_ITEM = "MIXED"
DENSE_ITEMS = ["lamp", "Lamp", "lamp ", " lamp", 'pan 12", lid', "café", "café"]
SPARSE_ITEMS = [
    "",
    "a_1_2020",
    "two\nlines",
    "back\\slash\r",
    "\U0001f3fa",
    "～",
    "x" * 500,
]
ITEMS = [*DENSE_ITEMS, *SPARSE_ITEMS]
NEW_ITEMS = ["novelty", "LAMP"]
INVALID_KEYS = [
    (None, 5, 2018),
    ("ghost", None, 2018),
    ("ghost", 5, None),
    ("lamp", 0, 2018),
    ("novelty", 13, 2030),
]

# From 2019-10 to 2021-06, excluding 2020-07 (so there is no July at all) and 2020-12.
PERIODS = [
    (year, month)
    for year, month in product((2019, 2020, 2021), range(1, 13))
    if (2019, 10) <= (year, month) <= (2021, 6)
    and (year, month) not in [(2020, 7), (2020, 12)]
]
ZERO_SELLOUT_PERIOD = (2020, 2)
NO_SELLOUT_PERIOD = (2019, 11)

CSV_FILES = {
    ("train", "plain.csv"): [
        "sku_name,month,year,sellin,sellout",
        "lamp,3,2020,1,2",
        "lamp,3,2020,1,2",
        " lamp ,03,2020.0, 120e-1 ,+.5",
        '"pan 12"", lid","3.0",2.02e3,"-4.",""',
        "lamp,3,2020,NA,N/A",
        "lamp,3,2020,inf,-inf",
        "lamp,3,2020,nan,null",
        '"' + 'long ""' * 4000 + '",3,2020,1,2',
        "",
        " ",
        "sku_name,month,year,sellin,sellout",
        "NULL,3,2020,1,2",
        ",3,2020,1,2",
        "lamp,13,2020,1,2",
        "lamp,2.5,2020,1,2",
        "lamp,3,0,1,2",
        "lamp,3,99999999999,1,2",
        "lamp,3,2020,1d,2",
        "lamp,3,2020,1,0x1p3",
        "lamp,3,2020,1",
        "lamp,3,2020,1,2,",
        '"lamp,3,2020,1,2',
        '"la"mp,3,2020,1,2',
        'la"mp,3,2020,1,2',
    ],
    ("train", "reordered.csv"): [
        'sellout,"year",note,month,sellin,sku_name',
        '2,2021,"a,b",4,1,x',
    ],
    ("train", "no_sellout.csv"): ["sku_name,month,year,sellin", "lamp,3,2020,1", ""],
    ("train", "header_only.csv"): ["sku_name,month,year,sellin,sellout"],
    ("train", "headless.csv"): [None, "lamp,3,2020,1,2"],
    ("test", "plain.csv"): [
        "year,month,sku_name",
        "2021,7,lamp",
        "2021,07,lamp",
        "2021,0,lamp",
    ],
    ("test", "extra.csv"): [
        "sku_name,sellin,month,year",
        "lamp,junk,7.0,2021",
        "Lamp,,8,2021",
    ],
    ("notes", "other.csv"): ["sku_name,month,year,sellin,sellout", "lamp,3,2020,1,2"],
}


def write_table(path: Path, column_types: dict, rows: list[tuple]) -> None:
    """Write tuples as a Parquet file with the given column types."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(column_types)), path)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all input tables to the folder."""
    rng = random.Random(seed)
    tables = {
        "sku_history": _make_history(rng),
        "data_dictionary": _make_dictionary(),
        "forecast_requests": _make_requests(rng),
        "sku_codes": _make_item_codes(),
        "sales_feed": _make_feed(rng),
        "export_lines": _make_csv_lines(),
        "base_predictions": _make_base_log(rng),
        "meta_predictions": _make_meta_log(rng),
    }
    for name, (column_types, rows) in tables.items():
        rng.shuffle(rows)
        write_table(folder / f"{name}.parquet", column_types, rows)


def _random_measure(rng: random.Random, edge_case_rate: float = 0.25) -> float | None:
    if rng.random() < edge_case_rate:
        return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -3.0, 5e4])
    return round(rng.lognormvariate(4, 1), 1)


def _make_history(rng: random.Random) -> tuple[dict, list[tuple]]:
    channels = [
        f"{total}_channel_{channel}" for total in TOTALS for channel in range(1, 10)
    ]
    measures = dict.fromkeys([*TOTALS, "leftover_inventory", *channels], DOUBLE)
    keys = INVALID_KEYS + [("once", 10, 2019)]
    for year, month in PERIODS:
        period_items = (
            DENSE_ITEMS
            + rng.sample(SPARSE_ITEMS, 3)
            + rng.sample(ITEMS, 2)
            + [HOT_KEY_ITEM] * 6
        )
        keys += [(item, month, year) for item in period_items]
    rows = []
    for item, month, year in keys:
        row = {
            name: _random_measure(rng, 0.04 if item in DENSE_ITEMS else 0.3)
            for name in measures
        }
        row |= {"sellin_channel_1": 0.1, "sellin_channel_2": None}
        if (year, month) == ZERO_SELLOUT_PERIOD and item != "lamp":
            row["sellout"] = 0.0
        if (year, month) == NO_SELLOUT_PERIOD or item == "Lamp":
            row["sellout"] = None
        rows.append(
            (item, month, year, *row.values(), rng.choice([None, "", "NaN"]), "home")
        )
    return {
        **KEY_TYPES,
        **measures,
        "remark.text": TEXT,
        "cat_group": TEXT,
    }, rows + rows[::20]


def _make_dictionary() -> tuple[dict, list[tuple]]:
    rows = [
        (0, "sku_name"),
        (35, "onhand_inventory"),
        (36, "cat_group"),
        (37, "sellin"),
    ]
    rows += [(38, "no_such_column"), (39, "sellin_channel_9"), (40, "cat_group")]
    return {"row_position": LONG, "column_name": TEXT}, rows


def _make_requests(rng: random.Random) -> tuple[dict, list[tuple]]:
    requested_items = [*ITEMS[1:], *NEW_ITEMS, HOT_KEY_ITEM, "once"]
    rows = [
        (item, rng.randint(7, 12), 2021) for item in requested_items for _ in range(4)
    ]
    return KEY_TYPES, [*rows, ("Lamp", 7, 2021), *INVALID_KEYS]


def _make_item_codes() -> tuple[dict, list[tuple]]:
    coded_items = [
        *DENSE_ITEMS[:-1],
        *SPARSE_ITEMS[:-2],
        HOT_KEY_ITEM,
        "once",
        "retired",
    ]
    return {"sku_coded": LONG, "sku_name": TEXT}, [
        (3 * i, name) for i, name in enumerate(coded_items)
    ]


def _make_feed(rng: random.Random) -> tuple[dict, list[tuple]]:
    months = [(12, 2020), (5, 2021), (7, 2021), (7, 2021), (8, 2021), (8, 2021)]
    items = [*ITEMS, *NEW_ITEMS * 2, *[HOT_KEY_ITEM] * 8]
    keys = [(rng.choice(items), *rng.choice(months)) for _ in range(150)] + INVALID_KEYS
    start = datetime(2021, 9, 1, tzinfo=timezone.utc)
    hour = timedelta(hours=1)
    rows = [
        (
            report_id,
            start + hour * rng.randrange(9000),
            *key,
            _random_measure(rng),
            _random_measure(rng, 0.6),
        )
        for report_id, key in enumerate(keys)
    ]
    column_types = {
        "report_id": LONG,
        "sent_at": pa.timestamp("us", "UTC"),
        **KEY_TYPES,
    }
    return {**column_types, "sellin": DOUBLE, "sellout": DOUBLE}, rows + rows[
        ::4
    ] + rows[:1] * 80


def _make_csv_lines() -> tuple[dict, list[tuple]]:
    lines = [
        (*file_key, line_no, text)
        for file_key, file_lines in CSV_FILES.items()
        for line_no, text in enumerate(file_lines, start=1)
        if text is not None
    ]
    column_types = {
        "line_id": LONG,
        "folder": TEXT,
        "file_name": TEXT,
        "line_no": LONG,
        "raw_text": TEXT,
    }
    return column_types, [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_log_keys() -> list[tuple]:
    """Build keys with origins before, within, in gaps of and ending the history, plus month 13."""
    origins = [
        (8, 2019),
        (5, 2020),
        (7, 2020),
        (11, 2020),
        (12, 2020),
        (1, 2021),
        (4, 2021),
    ]
    origins += [(6, 2021), (13, 2021)]
    return [
        (item, *origin)
        for item in (*ITEMS, HOT_KEY_ITEM, *NEW_ITEMS)
        for origin in origins
    ]


def _make_base_log(rng: random.Random) -> tuple[dict, list[tuple]]:
    models = list(product((*FAMILIES, "Deep"), ("sellin", "sellout", "returns")))
    rows = [
        (*key, *model, *(_random_measure(rng) for _ in range(4)))
        for key in _make_log_keys()
        for model in rng.choices(models, k=14)
    ]
    rows.append(("lamp", 9, 2021, "deep", "returns", 1.0, 1.0, 1.0, 1.0))
    rows.append(("lamp", 5, 2020, "silent", "sellin", None, None, None, math.nan))
    rows.append(("lamp", 5, 2020, "lonely", "sellout", 1.0, 2.0, 3.0, 4.0))
    prediction_types = {f"preds_{step}": DOUBLE for step in range(4)}
    return {**KEY_TYPES, "family": TEXT, "measure": TEXT, **prediction_types}, rows


def _make_meta_log(rng: random.Random) -> tuple[dict, list[tuple]]:
    family_pairs = list(permutations(FAMILIES, 2))
    rows = [
        (*key, *pair, rng.randrange(3), _random_measure(rng))
        for key in _make_log_keys()
        for pair in rng.choices(family_pairs, k=5)
    ]
    rows.append(("lamp", 5, 2020, "silent", "deep", 0, None))
    column_types = {
        "base_family": TEXT,
        "meta_family": TEXT,
        "fold": INT,
        "preds": DOUBLE,
    }
    return {**KEY_TYPES, **column_types}, rows
