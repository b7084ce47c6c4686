"""Generate a small synthetic dataset of edge-case rows for the tests."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast import schemas

# Includes IDs that differ only in case, padding or Unicode form. Shared by users and businesses.
EDGE_CASE_IDS = [
    "",
    " ",
    "same",
    "Same",
    "same ",
    'quo"te',
    "café",
    "café",
    "～",
    "\U0001f600",
]
USERS = EDGE_CASE_IDS + [f"u{number}" for number in range(30)]
BUSINESSES = EDGE_CASE_IDS + [f"b{number}" for number in range(400)]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_table(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write tuples to a single Parquet file using a DDL schema from ``starcast.schemas``."""
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def user_profile(rng: random.Random, user_id: str) -> dict:
    """Generate a random valid user profile."""
    friend_ids = ", ".join(rng.sample(USERS, rng.randint(1, 25)))
    return {
        "user_id": user_id,
        "member_since": rng.choice(
            ["2014-03-07", "2014-3-7", "2008-12-31", "2021-1-1"]
        ),
        "review_count": rng.choice([0, 3, 40, 2**40]),
        "average_stars": rng.choice([1.5, 3.0, 4.25]),
        "fans": rng.choice([0, 2, 2**33]),
        "friends": rng.choice(
            [None, "", "None", ",", f"{user_id},u1, u1,,x,", friend_ids, friend_ids]
        ),
        "useful": rng.randint(0, 9),
        "funny": 7,
        "cool": rng.randint(0, 1),
    }


def business_profile(rng: random.Random, business_id: str) -> dict:
    """Generate a random valid business profile."""
    categories = ",".join(
        rng.choices(
            ["Food", " Food", "food", " Bars", "", " "], [6, 5, 1, 5, 1, 1], k=4
        )
    )
    return {
        "business_id": business_id,
        "stars": rng.choice([1.0, 2.5, 4.0, 5.0]),
        "review_count": rng.choice([0, 1, 25]),
        "latitude": rng.choice([None, -0.0, 0.0, 40.25]),
        "longitude": rng.choice([None, -80.5, 12.0]),
        "city": rng.choices([None, "", "Ash, Upper", "ash", "Ash "], [8, 8, 8, 1, 1])[
            0
        ],
        "state": rng.choice([None, "", "(none)", "ZZ", "zz", "～", "\U0001f600"]),
        "categories": rng.choice([None, "", *[categories] * 8]),
    }


def _to_json_lines(rng: random.Random, profiles: list[dict]) -> list[tuple]:
    lines = [
        json.dumps(profile, ensure_ascii=rng.random() < 0.5) for profile in profiles
    ]
    sample = profiles[0]
    for key in sample:
        lines.append(
            json.dumps({name: value for name, value in sample.items() if name != key})
        )
        lines += [
            json.dumps({**sample, key: bad_value})
            for bad_value in (None, "7", 7, 7.5, [7], True)
        ]
    return [(line,) for line in [*lines, "", "null", "[]", lines[0][:-9]]]


def write_edge_case_tables(folder: Path) -> None:
    """Write all eight tables.

    The ratings are skewed: one user and one business each account for about a third of the rows.
    """
    rng = random.Random(7)

    def write_numbered_table(
        name: str, schema: str, rows: list[tuple], n_duplicates: int = 0
    ) -> None:
        numbered_rows = [
            (2**33 + 3 * index + rng.randrange(3), *row)
            for index, row in enumerate(rows)
        ]
        numbered_rows += rng.sample(numbered_rows, n_duplicates)
        rng.shuffle(numbered_rows)
        write_table(folder / f"{name}.parquet", schema, numbered_rows)

    def make_ratings(
        count: int, user_ids: list[str], business_ids: list[str]
    ) -> list[tuple]:
        return [
            (
                rng.choice(["u1", *rng.sample(user_ids, 2)]),
                rng.choice(["same", *rng.sample(business_ids, 2)]),
                rng.choice([1.0, 2.0, 3.5, 4.0, 5.0]),
            )
            for _ in range(count)
        ]

    rated_ids = BUSINESSES[:30] + ["unlisted"]
    write_numbered_table(
        "ratings",
        schemas.RATINGS,
        make_ratings(403, USERS[:-4] + ["nobody"], rated_ids),
    )
    new_ratings = make_ratings(
        300, USERS + ["nobody", "newcomer"], rated_ids + ["b99", "opening"]
    )
    write_numbered_table(
        "holdout_ratings",
        schemas.RATINGS,
        new_ratings[:150] + [("u1", "same", None), ("x", "y", None)],
    )

    users = [user_profile(rng, user_id) for user_id in USERS + USERS[:15]]
    invalid_date_users = [
        {**user_profile(rng, f"u{n}"), "member_since": text}
        for n, text in enumerate(["", "2019-2-30", "2019"], 5)
    ]
    write_numbered_table(
        "user_profiles",
        schemas.USER_PROFILES,
        [tuple(p.values()) for p in users + users[-2:] + invalid_date_users],
    )
    businesses = [
        business_profile(rng, business_id)
        for business_id in BUSINESSES + BUSINESSES[:20]
    ]
    write_numbered_table(
        "business_profiles",
        schemas.BUSINESS_PROFILES,
        [tuple(p.values()) for p in businesses + businesses[-2:]],
    )

    header = "user_id,business_id"
    pair_lines = [
        header,
        *(f"{u},{b}" for u, b, _ in new_ratings[:60]),
        header,
        "",
        "cut",
        ",",
        "a,b,c",
        f"{header},stars",
    ]
    write_numbered_table("pair_lines", schemas.LINES, [(line,) for line in pair_lines])
    dirty_lines = [
        f"{header},stars",
        "",
        "u1;b1;4",
        "u1,b1,4,0",
        "u1,b1,",
        "u1,b1, 04 ",
        "u1,b1,5.5",
        "u1,b1,4.",
    ]
    lines = [f"{u},{b},{stars}" for u, b, stars in new_ratings[150:]] + dirty_lines
    timestamped_lines = [
        (line, datetime(2019, 12, 1) + timedelta(hours=rng.randrange(96)))
        for line in lines
    ]
    write_numbered_table(
        "rating_lines", schemas.SENT_LINES, timestamped_lines, n_duplicates=25
    )
    changed_users = [
        user_profile(rng, rng.choice(USERS[:12] + ["nobody", "newcomer"]))
        for _ in range(30)
    ]
    write_numbered_table(
        "user_lines", schemas.LINES, _to_json_lines(rng, changed_users + users[20:30])
    )
    changed_businesses = [
        business_profile(rng, rng.choice(rated_ids[20:] + ["opening"]))
        for _ in range(30)
    ]
    write_numbered_table(
        "business_lines",
        schemas.LINES,
        _to_json_lines(rng, changed_businesses + businesses[40:50]),
    )
