"""Small synthetic test tables with nulls, duplicates, hot keys and edge-case ids."""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from starsift.sources.schemas import TABLE_SCHEMAS
from tests.helpers import create_arrow_table

NAN, INF = float("nan"), float("inf")
# The last two ids sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "1620",
    "30",
    "é",
    "é",
    "it's",
    'x,"y"',
    "～",
    "😀",
]
USERS = EDGE_CASE_IDS + [f"user{number}" for number in range(27)]
BUSINESSES = EDGE_CASE_IDS + [f"place{number}" for number in range(37)]
CITIES = ["Avon", "avon", " Avon", "Bath, East", 'The "Bay"', "", None]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0, 4.0, 5.0, None, NAN, INF]
DATES = [
    "2018-01-01 00:00:00",
    "2018-12-31",
    "2018",
    "2018 x",
    " 2018-01-01",
    "2018-13-45",
    "20180-01-01",
    "2018\n",
    "2017-06-01 10:00:00",
    "06/01/2018",
    "",
    None,
]


def build():
    rng = random.Random(7)

    def random_user():
        return rng.choice(["a", rng.choice(USERS), rng.choice([*USERS, None])])

    def random_business():
        return rng.choice(
            ["30", rng.choice(BUSINESSES), rng.choice([*BUSINESSES, None])]
        )

    def random_stars():
        return rng.choice(STARS)

    reviews = [
        (
            f"r{n}",
            random_user(),
            random_business(),
            random_stars(),
            rng.choice(DATES),
            "",
        )
        for n in range(500)
    ]
    return {
        "reviews": reviews + reviews[:20],
        "businesses": [
            (b, rng.choice([b, None]), rng.choice(CITIES), random_stars())
            for b in BUSINESSES[:-5]
        ],
        "reviewers": [(u, random_stars()) for u in USERS[:-5]],
        "ratings": [
            (random_user(), random_business(), random_stars()) for _ in range(90)
        ],
        "rating_requests": [(random_user(), random_business()) for _ in range(150)],
        "interactions": _generate_community_links(rng)
        + [(random_user(), random_business()) for _ in range(120)],
        "points": _generate_points(rng, width=10),
        "embeddings": [
            (n, vector, label) for n, label, vector in _generate_points(rng, width=64)
        ],
        "user_stream": _generate_arrivals(rng, random_user),
        "json_lines": [(n, *line) for n, line in enumerate(_generate_json_lines(rng))],
        "rating_lines": [
            (n, f"file{n // 14}", line) for n, line in enumerate(RATING_LINES * 2)
        ],
        "point_lines": list(enumerate(POINT_LINES)),
    }


def write_tables(path, tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


def _generate_community_links(rng):
    return [
        (user, business)
        for community in range(3)
        for user in USERS[community * 11 :][:11]
        for business in BUSINESSES[community * 10 :][:10]
        if rng.random() < 0.8
    ]


def _generate_points(rng, width):
    centres = {-1: 90, 0: 0, 1: 6, 2: 40, 10: 1, 11: 60, 12: 61, 13: 200}
    rows = []
    for _ in range(400):
        label = rng.choice(list(centres))
        vector = [rng.gauss(centres[label], 2) for _ in range(width)]
        if label == 2:
            vector[3] = 0.1
        rows.append((rng.choice([label, None]), vector))
    invalid_vectors = [
        [invalid_value] + [1.0] * (width - 1) for invalid_value in (None, NAN, -INF)
    ]
    rows += [
        (label, vector)
        for label in (0, None)
        for vector in [None, [], [1.0], *invalid_vectors]
    ]
    rows += [(3, [7.0] * width), (None, [7.0] * width), *rows[:5]]
    return [
        (number * 7 - 50, label, vector) for number, (label, vector) in enumerate(rows)
    ]


def _generate_arrivals(rng, random_user):
    start = datetime(1969, 12, 31, 23, 58, tzinfo=timezone.utc)
    rows = []
    for number in range(750):
        lateness = rng.choice([0] * 12 + [30, 30.000001, 200])
        ts = start + timedelta(seconds=number // 2 - lateness)
        user_id = rng.choice(
            [random_user(), f"guest{rng.randrange(300)}", "long" * 200]
        )
        rows.append((number * 3, None if number % 50 == 7 else ts, user_id))
    rng.shuffle(rows)
    return rows


def _generate_json_lines(rng):
    star_values = [1, 4.5, "3.5", "2", "n/a", None, True, [4], "NaN", 1e300]
    for number in range(400):
        record = {
            "review_id": f"r{number}",
            "user_id": rng.choice([*EDGE_CASE_IDS, 7, None]),
            "business_id": rng.choice([*EDGE_CASE_IDS, {"business_id": "a"}]),
            "city": rng.choice(CITIES),
            "date": rng.choice(
                [*DATES, "2018-02-30", "2016-02-29", "2018-01-01 24:00:00"]
            ),
            "stars": rng.choice(star_values),
            "average_stars": rng.choice(star_values),
            "nested": {"stars": 1, "user_id": "inner"},
        }
        line = json.dumps(record, ensure_ascii=number % 2 == 0)
        # Deliberately corrupted variants.
        variants = [
            f"  {line}\t",
            line[:-3],
            f"{line} x",
            line * 2,
            f"[{line}]",
            "",
            "null",
        ]
        yield rng.choice(["review", "business", "user"]), rng.choice(
            [line] * 20 + variants
        )


RATING_LINES = [
    "user_id,business_id,stars",
    "u,b,4.0",
    " u , b , 3 ",
    '"u,1","b""2""","5"',
    'u,b,2.5,"extra, field",7',
    "user_id,business_id,stars",
    "",
    ",b,4",
    '"",b,4',
    "u,b",
    "u,b,",
    "u,b,n/a",
    "u,b,NaN",
    "u,b,4d",
    "u,b,1e999",
    'u"x,b,.5',
    "é,😀,-1",
]
_TEN_FEATURES = ",".join(["1.5"] * 10)
POINT_LINES = [
    f"1,2,{_TEN_FEATURES}",
    f" 9223372036854775807 , , {_TEN_FEATURES}",
    f"9223372036854775808,,{_TEN_FEATURES}",
    f"1,2147483648,{_TEN_FEATURES}",
    f"1.0,2,{_TEN_FEATURES}",
    f"1,x,{_TEN_FEATURES}",
    f"-4,-1,{_TEN_FEATURES}e-3",
    f"1,2,{_TEN_FEATURES},3",
    f"1,2,{_TEN_FEATURES},",
    f"1,2,{_TEN_FEATURES[4:]}",
    f"1,2,nan{_TEN_FEATURES[3:]}",
    f"1,2,{_TEN_FEATURES[3:]}",
    f"1,2,{_TEN_FEATURES}f",
    "",
    "7",
]
