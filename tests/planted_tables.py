"""Synthetic training data with a known signal for models to learn, followed by edge-case rows they must handle."""

import random

from tests import odd_tables

_rng = random.Random(1)


def _generate_flight(flight_id: int) -> tuple:
    """Generate a flight whose delay is higher for later departure times, carrier BB and origin X."""
    departure = _rng.randrange(500, 2300)
    carrier = _rng.choice(["AA", "BB", "CC"])
    origin = _rng.choice("XYZ")
    delay = (
        (departure - 1600) // 60
        + 12 * (carrier == "BB")
        + 8 * (origin == "X")
        + _rng.randint(-12, 6)
    )
    date_parts = (
        _rng.choice([2006, 2007, 2008]),
        _rng.randint(1, 12),
        _rng.randint(1, 28),
        _rng.randint(1, 7),
    )
    return (
        flight_id,
        *date_parts,
        departure,
        departure + 100,
        carrier,
        "60",
        origin,
        _rng.choice("XY"),
        300,
        0,
        str(delay),
    )


def _generate_sale(sale_no: int) -> tuple:
    """Generate a sale whose price falls with house age and station distance and rises with nearby store count."""
    house_age = _rng.uniform(0, 40)
    station_distance = _rng.uniform(0, 5000)
    store_count = _rng.randrange(10)
    return (
        sale_no,
        2021.5,
        house_age,
        station_distance,
        store_count,
        None,
        None,
        60 - house_age / 2 - station_distance / 200 + store_count,
    )


def _generate_rating(line_no: int) -> tuple:
    """Generate a rating from a user bias, a movie bias and random noise."""
    user_id = _rng.randrange(60)
    movie_id = _rng.randrange(30)
    return (
        line_no,
        user_id,
        movie_id,
        1 + user_id % 3 + movie_id % 2 + _rng.randrange(2),
        0,
    )


INVALID_SALES = [
    (900, None, None, 1.0, 1, None, None, 1.0),
    (901, None, 1.0, float("nan"), 1, None, None, 1.0),
    (902, None, 1.0, 1.0, 1, None, None, float("inf")),
]

TABLES = {
    "flights": [_generate_flight(flight_id) for flight_id in range(100, 2100)]
    + odd_tables.FLIGHTS,
    "property_prices": [_generate_sale(sale_no) for sale_no in range(600)]
    + INVALID_SALES,
    "ratings": [_generate_rating(line_no) for line_no in range(200, 2200)]
    + odd_tables.RATINGS,
}
