"""Brute-force reference implementations of the library's computations, in plain Python."""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from operator import itemgetter
from statistics import NormalDist

import numpy as np

from tests.support import read_records

NORMAL = NormalDist()


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def read_deduplicated(
    data_dir: str, table_name: str, id_column: str = "request_id"
) -> list[dict]:
    return list(
        {row[id_column]: row for row in read_records(data_dir, table_name)}.values()
    )


def is_plausible(price: int | None) -> bool:
    return price is not None and 100_000 <= price <= 5_000_000


def is_month(text: str) -> bool:
    return re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", text) is not None


def extract_first_number(text: str | None) -> float | None:
    match = re.search(r"[0-9]+(\.[0-9]+)?", text or "")
    return float(match[0]) if match else None


def parse_bigint(value: object) -> int | None:
    if not isinstance(value, str) or not re.fullmatch(
        r"-?[0-9.]+([eE][+-]?[0-9]+)?", value
    ):
        return None
    number = Fraction(value)
    return (
        int(number) if number.denominator == 1 and -(2**63) <= number < 2**63 else None
    )


def parse_strict_json(text: str | None, brackets: str = "") -> object:
    """Parse the JSON in ``text``, keeping numbers as raw strings. Return None if it is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    text = text or ""
    if brackets:
        text = text[text.find(brackets[0]) : text.rfind(brackets[1]) + 1] * (
            brackets[0] in text
        )
    try:
        return json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None


def as_object_list(value: object) -> list[dict] | None:
    return (
        value
        if isinstance(value, list) and all(isinstance(x, dict) for x in value)
        else None
    )


def parse_price_elements(responses: Iterable[dict]) -> list[dict]:
    """Explode raw responses into one row per price element, keeping the request columns."""
    return [
        {**response, **extract_element_fields(element), "element_index": index}
        for response in responses
        for index, element in enumerate(
            as_object_list(parse_strict_json(response["response"], "[]")) or []
        )
    ]


def extract_element_fields(element: dict) -> dict:
    area, month, price = (
        element.get(name) for name in ("area", "month", "median_price_usd")
    )
    return {
        "area": area or "",
        "month": month or "",
        "price_usd": parse_bigint(price),
        "missing_field": None in (area, month, price),
    }


def price_key(row: dict) -> tuple:
    return row["run_id"], row["area"], row["month"]


def get_latest_elements(elements: Iterable[dict]) -> dict[tuple, dict]:
    """Return the latest element for each price key, with the price table columns added."""
    sorted_elements = sorted(
        elements, key=itemgetter("received_at", "request_id", "element_index")
    )
    return {
        price_key(element): {
            **element,
            "source": "flask_primary" if element["source_used"] else "flask_fallback",
            "source_used": bool(element["source_used"]),
            "inserted_at": element["received_at"],
        }
        for element in sorted_elements
    }


def parse_reviews(responses: Iterable[dict]) -> list[dict]:
    """Parse reviews from raw responses, keeping the request columns."""
    reviews = []
    for response in responses:
        parsed = parse_strict_json(response["response"], "{}")
        if parsed is not None:
            model_candidates = (response["model"], parsed.get("model"), "unknown_model")
            title = parsed.get("movie")
            rating = extract_first_number(parsed.get("ratings"))
            numeric_class = "valid" if 1 <= (rating or 0) <= 5 else "out_of_range"
            fields = {
                "model": next(name for name in model_candidates if name is not None)[
                    :64
                ],
                "movie_title": title and title[:256],
                "rating_raw": parsed.get("ratings"),
                "review_text": parsed.get("review"),
                "rating": rating,
                "rating_class": "non_numeric" if rating is None else numeric_class,
            }
            reviews.append({**response, **fields})
    return reviews


def load_price_pairs(data_dir: str) -> list[dict]:
    """Inner join non-null generated prices (``g``) to actual prices (``a``) on area and month."""
    actual_prices = load_actual_prices(data_dir)
    return [
        {**row, "g": row["price_usd"], "a": actual_prices[row["area"], row["month"]]}
        for row in read_records(data_dir, "generated_prices")
        if row["price_usd"] is not None and (row["area"], row["month"]) in actual_prices
    ]


def load_actual_prices(data_dir: str) -> dict[tuple, Fraction]:
    rows = read_records(data_dir, "actual_prices")
    return {
        (row["area"], row["month"]): Fraction(row["actual_price_usd"]) for row in rows
    }


def pct_error(pair: dict) -> float:
    return float(100 * abs(pair["g"] - pair["a"]) / pair["a"])


def compute_monthly_errors(data_dir: str) -> list[dict]:
    monthly_groups = group_by(
        load_price_pairs(data_dir), lambda p: (p["model"], p["area"], p["month"])
    )
    return [
        {**rows[0], "error": float(sum(p["g"] - p["a"] for p in rows) / len(rows))}
        for rows in monthly_groups.values()
    ]


def ks_distance(values: Sequence[float], standardise: bool) -> float | None:
    if standardise and len(set(values)) < 2:
        return None
    distribution = NormalDist.from_samples(values) if standardise else NORMAL
    n = len(values)
    cdf_values = map(distribution.cdf, sorted(values))
    return max(max((i + 1) / n - cdf, cdf - i / n) for i, cdf in enumerate(cdf_values))


def shapiro_wilk(values: Sequence[float]) -> tuple[float | None, float | None]:
    """Return the Shapiro-Wilk W and p-value, using the full weight vector from Royston (1995)."""
    n, x = len(values), np.sort(values)
    if n < 3 or x[0] == x[-1]:
        return None, None
    m = np.array([NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    corrections = [
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0],
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0],
    ][: 2 if n > 5 else 1]
    a = m / np.linalg.norm(m)
    if n > 3:
        n_tail = len(corrections)
        for offset, correction in enumerate(corrections):
            a[-1 - offset] += np.polyval(correction, n**-0.5)
            a[offset] = -a[-1 - offset]
        m_inner = m[n_tail:-n_tail]
        a[n_tail:-n_tail] = (
            m_inner
            / np.linalg.norm(m_inner)
            * math.sqrt(1 - 2 * (a[:n_tail] ** 2).sum())
        )
    w = min(float(np.corrcoef(a, x)[0, 1] ** 2), 1.0)
    if n == 3:
        return w, max(6 / math.pi * (math.asin(w**0.5) - math.asin(0.75**0.5)), 0.0)
    if n < 12:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        log_sd = np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        y = math.log(1 - w)
        mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        log_sd = np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))
    return w, 1 - NORMAL.cdf((y - mean) / math.exp(log_sd))
