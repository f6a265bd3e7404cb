"""Tests for raw response parsing and validation against Python's strict JSON parser."""

import random
from collections import Counter

import pytest

from tests import brute_force as plain
from tests.support import make_df, collect_tuples
from veragauge.operators import prompts


def make_corrupted_responses(responses: list[str | None], count: int) -> list[str]:
    """Generate corrupted responses by randomly inserting, deleting or replacing a few characters."""
    rng, results = random.Random(1), set()
    while len(results) < count:
        text = rng.choice([text for text in responses if text and len(text) < 200])
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            noise = rng.choice(["", "", *"[]{}\",:\\ \n0.e-'", "null", "[]", "{}"])
            text = text[:offset] + noise + text[offset + rng.randrange(2) :]
        results.add(text)
    return sorted(results)


def expected_status_and_size(response: str | None, brackets: str) -> tuple[str, int]:
    parsed = plain.parse_strict_json(response, brackets)
    objects = plain.as_object_list(parsed if brackets == "[]" else [parsed])
    if objects is None:
        return "no_response" if response is None else "failed", 0
    stripped = response.strip()
    return "clean" if stripped[0] + stripped[-1] == brackets else "salvaged", len(
        objects
    )


def load_flagged_elements(data_dir: str) -> list[dict]:
    elements = plain.parse_price_elements(
        plain.read_deduplicated(data_dir, "price_responses")
    )
    key_counts = Counter(map(plain.price_key, elements))
    for element in elements:
        price = element["price_usd"]
        month = element["month"]
        last_valid_month = min(element["end_month"], f"{element['requested_at']:%Y-%m}")
        element.update(
            non_numeric=price is None,
            non_positive=price is not None and price <= 0,
            out_of_range=price is not None and not plain.is_plausible(price),
            bad_month=not plain.is_month(month),
            outside_window=plain.is_month(month)
            and not element["start_month"] <= month <= last_valid_month,
            duplicate_month=key_counts[plain.price_key(element)] > 1,
        )
        element["wrong_month"] = element["bad_month"] or element["outside_window"]
    return elements


def test_seeds_depend_on_base_seed_but_not_on_other_movies(spark):
    registry_df = make_df(
        spark, "model_registry", [{"model": "m", "writes_reviews": True}]
    )

    def collect_seeds(titles, base_seed):
        movies_df = make_df(
            spark, "movies", [{"movie_title": title} for title in titles]
        )
        requests_df = prompts.review_requests(
            movies_df, registry_df, base_seed=base_seed
        )
        return sorted(
            collect_tuples(
                requests_df.filter("movie_title = 'A'").select("draw", "seed")
            )
        )

    assert collect_seeds("A", 42) == collect_seeds("BAC", 42) != collect_seeds("A", 43)
