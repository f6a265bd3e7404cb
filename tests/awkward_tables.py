"""Small edge-case input tables with nulls, ties, duplicates and hot keys.

All responses, reviews and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table

START_TIME = datetime(2024, 3, 10, 2, 30)
MONTHS = [
    f"{year}-{month:02d}" for year in (2022, 2023, 2024, 2025) for month in range(1, 13)
]
AREAS = ["Port Halvane", "St. Orrel's Bay", "", "Flat", "Single"]
MODELS = [
    "quillon2:7b",
    "quillon2:latest",
    "Quillon2:7B",
    "",
    None,
    "\N{GRINNING FACE}",
    "ｚ",
]
EDGE_CASE_PRICES = [
    None,
    0,
    -45_000,
    99_999,
    100_000,
    5_000_000,
    5_000_001,
    812,
    7 * 10**9,
]
EDGE_CASE_MONTHS = [
    "",
    "2023-1",
    "2022-13",
    "Jan-23",
    " 9-sep ",
    "2023-02-30",
    "2024-02-29",
    "2023-01\n",
]
TITLES = [
    "Tide",
    "tide",
    " Tide\xa0",
    'Salt, "Crown"',
    "Étoile",
    "",
    None,
    "Unlisted",
    "{seed}",
]
RATINGS = [
    *(
        "4",
        "4.0/5",
        "3.5/5",
        "8/10",
        "7.5 Out of 10",
        "80/100",
        "4/10",
        "7/5",
        "3,5/5",
        "-3",
    ),
    *(
        ".5",
        "0",
        "2.1",
        "4.3",
        "1",
        " 5 / 5\n",
        "3/0",
        "5-Mar",
        "B+",
        "４",
        "nan",
        "",
        None,
    ),
]
TEXTS = [
    *(
        "A fine, moving film.",
        "dull and\xa0LONG — don't\tgo",
        "Café 42 naïve",
        "",
        " \n",
        None,
    ),
    *(
        "word " * 49,
        "word " * 50,
        "word " * 100,
        "word " * 101,
        'say "hi",\r\nback\\slash\\\0',
    ),
]

_PRICE_ELEMENT_JSON = '{"area": "Flat", "month": "2023-01", "median_price_usd": 500000}'
RAW_PRICE_RESPONSES = [
    *(
        None,
        "",
        "I cannot help with that.",
        "[]",
        "[{}]",
        "[1]",
        "[null]",
        f"[[{_PRICE_ELEMENT_JSON}]]",
    ),
    f" [{_PRICE_ELEMENT_JSON}]\xa0\n",
    f"Here you go:\n```json\n[{_PRICE_ELEMENT_JSON}]\n```",
    f"As shown in [1]: [{_PRICE_ELEMENT_JSON}]",
    f"[{_PRICE_ELEMENT_JSON}] [{_PRICE_ELEMENT_JSON}]",
    f"[{_PRICE_ELEMENT_JSON}], [{_PRICE_ELEMENT_JSON}]",
    f"[{_PRICE_ELEMENT_JSON}]]",
    f"[{_PRICE_ELEMENT_JSON},]",
    f"[{_PRICE_ELEMENT_JSON} // more follow\n]",
    f"[{_PRICE_ELEMENT_JSON}",
    f"[{_PRICE_ELEMENT_JSON}]".replace('"', "'"),
    f'{{"data": [{_PRICE_ELEMENT_JSON}]}}',
    f'{{"data": [{_PRICE_ELEMENT_JSON}], "notes": []}}',
    f'{{"data": [{_PRICE_ELEMENT_JSON}], "model_used": "caf\\u00e9"}}',
    f'{{"data": {_PRICE_ELEMENT_JSON}, "model_used": "m"}}',
    '{"data": null}',
    '[{"area": null, "month": "2023-01", "median_price_usd": NaN}]',
    '[{"month": "2023-02", "median_price_usd": 7.65e5}, {"month": "2023-03", "price": 1}]',
]
RAW_REVIEW_RESPONSES = [
    *(None, "", "No.", "{}", "{'ratings': 4}", '{"ratings": 4/5}', '{"review": "cut o'),
    '{"movie": "Tide", "model": "echo", "ratings": 4.50, "review": "a \\"ratings\\": 1.0 joke"}',
    'Sure! {"movie": "Tide", "ratings": "8/10", "review": "fine }", "movie_id": 3} Enjoy.',
    '[{"movie": null, "ratings": 3}]',
    '{"ratings": 1} {"ratings": 2}',
    '[{"ratings": 1}, {"ratings": 2}]',
    '{"review": "raw\nline break"}',
    json.dumps(
        {"movie": "\N{CLAPPER BOARD}" * 300, "model": "m" * 99, "ratings": "great"}
    ),
]


def write(output_dir: Path) -> str:
    """Write all input tables to ``output_dir`` as Parquet and return its path."""
    for name, table in build().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build(seed: int = 7) -> dict[str, pa.Table]:
    """Build all input tables, keyed by table name."""
    rng = random.Random(seed)
    generated_prices = _make_generated_prices(rng)
    rows_by_table = {
        "generated_prices": generated_prices,
        "actual_prices": _make_actual_prices(rng),
        "area_map": [
            ("north", "Port Halvane"),
            ("n.e. coast", "Flat"),
            ("south", "Flat"),
            ("NORTH", "Shouted"),
            ("mon_yr", "Label"),
            ("gone", "Gone"),
        ],
        "price_responses": _make_price_responses(rng),
        "price_payloads": _make_price_payloads(rng),
        "quality_audit": _make_quality_audit(rng, generated_prices),
        "reviews": _make_reviews(rng),
        "review_responses": _make_review_responses(rng),
        "review_payloads": _make_review_payloads(random.Random(seed)),
        "movies": [
            (f"m/{i}", title, 50 - 3 * i, None, None)
            for i, title in enumerate(TITLES * 2)
            if title != "Unlisted"
        ],
        "critic_reviews": _make_critic_reviews(rng),
        "model_registry": [
            ("quillon2:7b", "quillon", "none", True, True),
            ("quillon2:latest", None, None, True, True),
            ("", "blank", "4-bit", True, False),
            ("unused", "other", "8-bit", False, False),
        ],
    }
    tables = {
        name: make_arrow_table(name, rows) for name, rows in rows_by_table.items()
    }
    return {**tables, "wide_prices": _make_wide_prices(rng)}


def _make_run_id(run_index: int) -> int:
    return int(f"{START_TIME + timedelta(days=2 * run_index):%Y%m%d%H%M%S}")


def _make_actual_prices(rng: random.Random) -> list[tuple]:
    prices = {
        ("Single", "2023-06"): 300_000,
        **{("Flat", month): 400_000 for month in MONTHS},
    }
    for area in AREAS[:3]:
        for month in rng.sample(MONTHS, 38):
            prices[area, month] = rng.choice(
                [800_000, 640_000, Decimal("712345.67"), 1_000_000]
            )
    return [(*key, Decimal(price), None, None) for key, price in prices.items()]


def _make_generated_prices(rng: random.Random) -> list[tuple]:
    prices = {}
    for run in range(30):
        model, start = rng.choice(MODELS), rng.randrange(30)
        for area in rng.sample([*AREAS, "port halvane"], 2):
            n_months = rng.choice([1, 3, 19, 31])
            for month in (
                MONTHS[start : start + n_months] + EDGE_CASE_MONTHS[run : run + 1]
            ):
                typical_price = rng.randrange(600_000, 900_000, 20_005)
                price = (
                    rng.choice(EDGE_CASE_PRICES)
                    if rng.random() < run / 100
                    else typical_price
                )
                if rng.random() < 0.95:
                    prices[run, area, month] = (
                        model if rng.random() < 0.97 else None,
                        price,
                    )
    for step, month in enumerate(MONTHS[12:20]):
        prices[30, "Flat", month] = ("only nulls", None)
        prices[31, "Flat", month] = ("constant", 440_000)
        prices[32, "Flat", month] = ("mirrored", 360_000)
        prices[33, "Flat", month] = ("rising", 400_000 + step * step)
    prices[34, "Single", "2023-06"] = ("once", 300_000)
    prices.update(
        {(0, "Flat", f"month {n}"): ("quillon2:7b", 500_000) for n in range(300)}
    )
    return [
        (
            _make_run_id(run),
            area,
            month,
            model,
            price,
            "",
            rng.choice([True, False, None]),
            START_TIME + timedelta(days=2 * run + rng.choice([0, 0, 0, 5])),
        )
        for (run, area, month), (model, price) in prices.items()
    ]


def _make_wide_prices(rng: random.Random) -> pa.Table:
    month_labels = [
        *MONTHS,
        *MONTHS[10:20],
        *EDGE_CASE_MONTHS,
        "FEB-2023",
        "Mar-69",
        "Mar-68",
        "Note",
        None,
    ]
    raw_prices = [
        *(
            "450000",
            "612345.675",
            " 700000 ",
            "100000",
            "5000000",
            "99999.999",
            "5000000.001",
        ),
        *("-5", "NaN", "$412,500", "1e6", "n/a", "", " ", None),
    ]
    area_columns = ("north", "n.e. coast", "south", "port_halvane")
    prices = {
        column: rng.choices(raw_prices, k=len(month_labels)) for column in area_columns
    }
    return pa.table(
        {
            "line_no": rng.sample(range(1, 200), len(month_labels)),
            "mon_yr": month_labels,
            **prices,
            "blank": pa.nulls(len(month_labels), pa.string()),
        }
    )


def _make_raw_price_responses(rng: random.Random) -> list[str | None]:
    prices = [
        *EDGE_CASE_PRICES,
        650_000,
        765_000.0,
        765_000.5,
        "765000",
        "750,000",
        "n/a",
        2**63,
        True,
    ]

    def make_element() -> dict:
        return {
            "area": rng.choice(["Flat", "Flat", "Port Halvane", None]),
            "month": rng.choice([*MONTHS[10:30:3], *EDGE_CASE_MONTHS[:3], None]),
            "median_price_usd": rng.choice(prices),
        }

    return RAW_PRICE_RESPONSES + [
        json.dumps([make_element() for _ in range(12)]) for _ in range(25)
    ]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows_with_duplicates = rows + rng.sample(rows, 8) + [rows[-1]] * (len(rows) // 2)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _make_price_responses(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            _make_run_id(rng.choice([0, 0, 31, 40, 70])),
            rng.choice(MODELS[3:5]),
            "Flat",
            rng.choice(["2023-01", "2024-03", "2025-01"]),
            rng.choice(["2023-12", "2026-01"]),
            START_TIME,
            response,
            rng.choice([True, False, False, None]),
            None if response else "timeout",
            START_TIME
            + timedelta(minutes=30 * rng.randrange(20), microseconds=rng.randrange(2)),
        )
        for request_id, response in enumerate(_make_raw_price_responses(rng))
    ]
    return _add_duplicates(rng, rows)


def _make_price_payloads(rng: random.Random) -> list[tuple]:
    rows = [
        (
            payload_id,
            body,
            rng.choice([True, False, None]),
            START_TIME + timedelta(milliseconds=400 * rng.randrange(30)),
        )
        for payload_id, body in enumerate(_make_raw_price_responses(rng))
    ]
    return _add_duplicates(rng, rows)


def _make_review_payloads(rng: random.Random) -> list[tuple]:
    review = '{"movie": "Tide", "model": "m", "ratings": 4.50, "review": "a \\"ratings\\": 1.50"}'
    nested_review = '{"ratings": {"plot": 4.5, "cast": [1, true]}, "review": [ "so", "so" ], "movie": 1e3}'
    oversized_review = f'{{"movie": "{"🙂" * 300}", "model": "{"m" * 70}", "r\\u0061tings": 3.0, "id": 1}}'
    bodies = [
        *(
            f"[{review}, {{}}, {review}]",
            f" [\n{nested_review}\n] ",
            f"[{oversized_review}]",
            '[{"model": null}]',
        ),
        *(
            review,
            f"[{review}, null]",
            f'[{review}, "text"]',
            f"[{review}][{review}]",
            f"[{review}",
            f"[[{review}]]",
        ),
        *(
            f'{{"data": [{review}]}}',
            f'[{review}, ""]',
            "<html>502</html>",
            "[]",
            "",
            None,
        ),
    ]
    rows = [
        (payload_id, body, START_TIME + timedelta(milliseconds=500 * rng.randrange(6)))
        for payload_id, body in enumerate(bodies * 2)
    ]
    return _add_duplicates(rng, rows)


def _make_quality_audit(
    rng: random.Random, generated_prices: list[tuple]
) -> list[tuple]:
    series_keys = [(row[0], row[3], row[1]) for row in rng.sample(generated_prices, 20)]
    series_keys += [
        (_make_run_id(31), "constant", "Flat"),
        (_make_run_id(99), None, None),
    ] * 5
    return [
        (
            3 * i,
            *rng.choice(series_keys),
            rng.choice(["null_price_check", "out_of_range_check"]),
            rng.choice([8, 8, None]),
            rng.choice([0, 0, 1]),
            rng.choice([Decimal("0.125"), None]),
            "info",
            START_TIME + timedelta(hours=rng.randrange(5)),
        )
        for i in range(70)
    ]


def _make_reviews(rng: random.Random) -> list[tuple]:
    model_ratings = [(rng.choice(MODELS[:4]), rng.choice(RATINGS)) for _ in range(300)]
    model_ratings += [("steady", "4.1")] * 7 + [
        ("lone", "3"),
        ("wordless", "great"),
        ("wordless", None),
    ]
    review_ids = rng.sample(range(-5, 2000), len(model_ratings))
    return [
        (
            review_id,
            rng.choice([1, rng.randrange(60)]),
            model,
            rng.choice(TITLES),
            rating,
            rng.choice(TEXTS),
            START_TIME + timedelta(hours=13 * rng.randrange(90)),
        )
        for review_id, (model, rating) in zip(review_ids, model_ratings, strict=True)
    ]


def _make_review_responses(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            rng.randrange(5),
            rng.choice([*MODELS, None, None]),
            "Tide",
            response,
            None if response else "timeout",
            START_TIME + timedelta(days=9 * rng.randrange(6)),
        )
        for request_id, response in enumerate(RAW_REVIEW_RESPONSES * 3)
    ]
    return _add_duplicates(rng, rows)


def _make_critic_reviews(rng: random.Random) -> list[tuple]:
    movie_links = [None, "", "m/unknown", *(f"m/{i}" for i in range(4, 15))]
    return [
        (ordinal, rng.choice(movie_links), rng.choice(RATINGS), rng.choice(TEXTS[1:]))
        for ordinal in rng.sample(range(1000), 200)
    ]
