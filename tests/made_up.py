"""Builders for small test tables. All card numbers, people and corrupted values are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from swipesift.plans.ingestion import EXPECTED_HEADER
from swipesift.sources import schemas

SKEWED_CARD = 9_000_000_000_000_000_001

# A daylight saving time transition falls in the weeks after this date.
START_TIME = datetime.datetime(2021, 2, 20)

VALID_CSV_LINE = "7,2021-01-01 10:00:00,11,food,1.5,F,Cook,Alton,AL,100,5000,1,2,-3.5,4.25,1990-01-01,0"

_INVALID_TIMESTAMPS = (
    None,
    "",
    "2021-02-30 10:00:00",
    "2021-03-01 24:00:00",
    "2021-03-01 10:00:60",
    "2021-03-01T10:00:00",
    "2021-3-1 10:00:00",
    " 2021-03-01 10:00:00",
    "2021-03-01 10:00:00\n",
    "2021-03-01 10:00:00.5",
    "0000-01-01 00:00:00",
)
_EDGE_CASE_TIMESTAMPS = (
    "2021-03-14 02:30:00",
    "1969-12-31 23:59:59",
    "2020-02-29 03:59:59",
)
_BIRTH_DATES = (
    None,
    "1990-02-30",
    "2000-1-5",
    "2000-01-01",
    "2000-01-02",
    "1952-02-29",
    "2031-06-01",
    "0001-01-01",
    "1980-01-01 00:00:00",
    " 1980-01-01",
    "１９８０-01-01",
)
_EDGE_CASE_AMOUNTS = (None, 0.0, -0.0, 0.05, 0.85, -7.25, 45.5, 100.0, 1e7)
_EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "pop",
    "pop_scaled",
    "Outros",
    "null",
    "#1",
    "Cook",
    "cook ",
    'Says "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines\r",
    "S\u00e3o",
    "Sa\u0303o",
    "\uff5e",
    "\U0001f600",
)
_CASE_NUMBERS = (
    None,
    "",
    "1234567",
    "123456",
    " 123456",
    "12345a7",
    "１２３４５６７",
    "123456½",
    "𝟙" * 7,
)


def transaction(row_id, **fields):
    """Build a default non-fraudulent transaction, overriding the given fields."""
    return {
        "row_id": row_id,
        "trans_date_trans_time": format_timestamp(hours=row_id),
        "cc_num": 1,
        "category": "food",
        "amt": 10.1,
        "gender": "F",
        "job": "Cook",
        "city": "Alton",
        "state": "AL",
        "zip": 100,
        "city_pop": 5000,
        "lat": 10.1,
        "long": 20.1,
        "merch_lat": 10.3,
        "merch_long": 20.3,
        "dob": "1990-05-05",
        "is_fraud": 0,
    } | fields


def feed_row(txn_id, **fields):
    """Build a default live-feed transaction, overriding the given fields."""
    return transaction(txn_id, txn_id=txn_id, received_at=START_TIME, **fields)


def format_timestamp(**offset):
    """Return START_TIME plus the given offset, in the timestamp format of the raw files."""
    return str(START_TIME + datetime.timedelta(**offset))


def make_arrow_table(rows, schema=schemas.TRANSACTIONS):
    """Build an Arrow table from row dictionaries, using one of the declared schemas."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark, rows, schema=schemas.TRANSACTIONS):
    """Build a DataFrame from row dictionaries."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_folder(data_dir: Path, tables) -> str:
    """Write every declared table to the directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_constant_tables():
    """Build degenerate tables with a single class, constant columns and all-null columns."""
    constant_fields = {
        "trans_date_trans_time": format_timestamp(),
        "zip": None,
        "state": None,
        "dob": None,
    }
    score_fields = {"model": "only", "scored_at": START_TIME, "label": 1, "score": 0.5}
    return {
        "txn_train": [transaction(row_id, **constant_fields) for row_id in range(7)],
        "txn_test": [{"row_id": 0}],
        "txn_feed": [{"txn_id": 0, "received_at": START_TIME}] * 3,
        "csv_lines": [{"file_name": "a.csv", "line_no": 1, "line": EXPECTED_HEADER}],
        "fraud_reviews": [{"review_id": 1, "row_id": 1, "reviewed_at": START_TIME}] * 2,
        "score_log": [{"row_id": row_id, **score_fields} for row_id in range(3)],
        "trial_scores": [
            {"row_id": 0, "candidate_id": 1, "fold": 1, "label": 0, "score": 0.5}
        ],
        "trial_params": [{"candidate_id": 1, "model": "only", "params": "{}"}],
    }


def make_edge_case_tables(seed=0):
    """Build tables with nulls, ties, duplicates, unusual text and a third of rows on one card."""
    rng = random.Random(seed)
    train = _make_edge_case_transactions(rng, 400)
    feed = [
        row | {"txn_id": row["row_id"], "received_at": START_TIME}
        for row in _make_edge_case_transactions(rng, 200)
    ]
    trial_scores, trial_params = _make_trials(rng)
    return {
        "txn_train": train,
        "txn_test": _make_edge_case_transactions(rng, 150, city="Newtown"),
        "txn_feed": feed + rng.sample(feed, 40),
        "csv_lines": _make_csv_lines(),
        "fraud_reviews": _make_reviews(rng, [row["row_id"] for row in train]),
        "score_log": _make_score_log(rng),
        "trial_scores": trial_scores,
        "trial_params": trial_params,
    }


def _make_edge_case_transactions(rng, n_rows, city="Alton"):
    def sample_value(default, edge_cases):
        return default if rng.random() < 0.8 else rng.choice(edge_cases)

    def sample_coordinate(limit):
        return sample_value(
            round(rng.uniform(-limit, limit), 3), (None, 0.0, limit, -limit)
        )

    rows = []
    for row_id in rng.sample(range(-50, 3 * n_rows), n_rows):
        timestamp = format_timestamp(
            days=rng.randrange(45), hours=rng.choice((0, 0, 1, 3, 4, 22))
        )
        card = SKEWED_CARD if rng.random() < 1 / 3 else rng.randrange(12)
        fields = {
            "trans_date_trans_time": sample_value(
                timestamp, _INVALID_TIMESTAMPS + _EDGE_CASE_TIMESTAMPS
            ),
            "cc_num": sample_value(card, (None, card, 1000 + row_id)),
            "amt": (
                19.99
                if card == 3
                else sample_value(rng.randrange(30000) / 100, _EDGE_CASE_AMOUNTS)
            ),
            "category": sample_value(
                rng.choice(("food", "fuel", "travel")), _EDGE_CASE_TEXTS[:6]
            ),
            "gender": sample_value(rng.choice("FM"), (None, "f")),
            "job": rng.choice(_EDGE_CASE_TEXTS),
            "city": sample_value(city, _EDGE_CASE_TEXTS[1:]),
            "state": rng.choice(_EDGE_CASE_TEXTS),
            "zip": sample_value(rng.randrange(5), (None,)),
            "city_pop": sample_value(rng.randrange(1000), (None, 10**7)),
            "lat": sample_coordinate(90.0),
            "long": sample_coordinate(180.0),
            "merch_lat": sample_value(float(rng.randrange(12)), (None, 0.0, -0.0)),
            "merch_long": sample_value(float(rng.randrange(12)), (None, 180.0)),
            "dob": sample_value(f"19{rng.randrange(40, 99)}-07-14", _BIRTH_DATES),
            "is_fraud": sample_value(0, (1, 1, None)),
        }
        is_duplicate = rows and rng.random() < 0.08
        rows.append((rng.choice(rows) if is_duplicate else fields) | {"row_id": row_id})
    return rows


def _make_csv_lines():
    def replace_field(index, value):
        fields = VALID_CSV_LINE.split(",")
        return ",".join([*fields[:index], value, *fields[index + 1 :]])

    jobs = (
        '"Cook, ""chief"""',
        '"open',
        'mid"dle',
        '"a"b',
        '""',
        " x ",
        "\\",
        "#",
        "x" * 50_000,
    )
    amounts = (
        "",
        '"1,5"',
        "$5",
        "1e3",
        ".5",
        "5.",
        "+5",
        " 5",
        "NaN",
        "-0",
        "007",
        "9" * 400,
    )
    cards = (str(2**63 - 1), str(2**63), str(-(2**63)), "1.0", "12**34", "１２", '"12"')
    lines = [
        *(VALID_CSV_LINE, VALID_CSV_LINE, "", " ", EXPECTED_HEADER, "," * 16),
        *(
            VALID_CSV_LINE[:30],
            VALID_CSV_LINE + ",",
            VALID_CSV_LINE + "\r",
            f'"{VALID_CSV_LINE}"',
        ),
        ",".join(f'"{field}"' for field in VALID_CSV_LINE.split(",")),
        *(replace_field(6, job) for job in jobs),
        *(replace_field(4, amount) for amount in amounts),
        *(replace_field(2, card) for card in cards),
        *(replace_field(16, label) for label in ("", "yes", "7", str(2**31))),
    ]
    files = {
        "sound.csv": enumerate([EXPECTED_HEADER, *lines], start=1),
        "short header.csv": enumerate(
            [EXPECTED_HEADER.replace(",dob", ""), VALID_CSV_LINE], start=1
        ),
        "no header.csv": enumerate([EXPECTED_HEADER, VALID_CSV_LINE], start=2),
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, numbered_lines in files.items()
        for line_no, line in numbered_lines
    ]


def _make_reviews(rng, row_ids):
    reviews = [
        {
            "review_id": review_id,
            "row_id": rng.choice([*row_ids[:30], *row_ids[:1] * 15, 10**9, 10**9 + 1]),
            "reviewed_at": START_TIME + datetime.timedelta(days=rng.randrange(3)),
            "verdict": rng.choice((0, 1, None)),
            "case_no": rng.choice(_CASE_NUMBERS),
        }
        for review_id in rng.sample(range(500), 100)
    ]
    return reviews + rng.sample(reviews, 20)


def _make_score_log(rng):
    scorers = {
        "random_forest": lambda label: round(rng.betavariate(1 + 2 * label, 2), 1),
        "gradient_boosting": lambda label: rng.betavariate(1 + label, 2),
        "Random_Forest": lambda label: rng.choice((0.0, 0.5, 1.0)),
        "crowded": lambda label: 1 - rng.betavariate(2, 1 + label) * 1e-9,
        "narrow": lambda label: 0.7 + rng.betavariate(1 + label, 2) * 1e-9,
        "broken": lambda label: None,
    }
    labels_by_model = {"no frauds": (0,), "only frauds": (1,)}
    return [
        {
            "row_id": row_id,
            "model": model,
            "scored_at": START_TIME
            + datetime.timedelta(days=rng.choice([*range(30), 50, 51])),
            "label": (
                label := rng.choice(labels_by_model.get(model, (0, 0, 0, 1, None)))
            ),
            "score": scorers.get(model, scorers["random_forest"])(label or 0),
        }
        for model in [*scorers, *labels_by_model]
        for row_id in range(80)
    ]


def _make_trials(rng):
    """Build trials where candidates 2 and 3 tie, 4 and 30 fail, 29 lacks params and 31 lacks scores."""
    scores = []
    for candidate_id in range(31):
        candidate_rng = random.Random(2 if candidate_id == 3 else candidate_id)
        for row_id in range(18):
            score = (
                None
                if candidate_id in (4, 30) and row_id == 0
                else round(candidate_rng.random(), 1)
            )
            row = {
                "row_id": row_id,
                "fold": row_id // 6 + 1,
                "label": int(row_id in (1, 2, 8, 9)),
            }
            scores.append({"candidate_id": candidate_id, "score": score, **row})
    models = dict.fromkeys(range(15), "random_forest") | {30: "failing", 31: "unscored"}
    models |= {
        candidate_id: rng.choice(("weighted_boosting", "another"))
        for candidate_id in range(15, 29)
    }
    params = [
        {
            "candidate_id": candidate_id,
            "model": model,
            "params": f'{{"trees": {candidate_id}}}',
        }
        for candidate_id, model in models.items()
    ]
    return scores, params
