"""Tests for normalizing free-text place names. The places and misspellings are synthetic."""

from collections import Counter

import pytest

from nightyield.operators.places import clean_place_names, get_spelling_corrections
from tests.building import make_raw_listings, values, make_listing_row

QUAY_LOCATION = {
    "neighbourhood_cleansed": "Quay",
    "city": "Zélanwick",
    "state": "Varnesia",
    "zipcode": "0700",
}
RISE_LOCATION = {
    "neighbourhood_cleansed": "Rise",
    "city": "Port Brulan",
    "state": "Varnesia",
    "zipcode": "0701",
}
NORMALIZATION_CASES = [
    (QUAY_LOCATION, "city", "ZÉLANWICK", "Zélanwick"),
    (QUAY_LOCATION, "city", " zelanwick ", "Zélanwick"),
    (QUAY_LOCATION, "city", "Zélanwik", "Zélanwick"),
    (QUAY_LOCATION, "city", "泽兰威克", "Zélanwick"),
    (RISE_LOCATION, "city", "port-brulan", "Port Brulan"),
    (RISE_LOCATION, "city", "zélanwick", "Zélanwick"),
    (RISE_LOCATION, "city", "Little Hamlet", "Little Hamlet"),
    (RISE_LOCATION, "city", " - ", None),
    (QUAY_LOCATION, "state", "vrn", "Varnesia"),
    (QUAY_LOCATION, "state", "NT", "NT"),
    (QUAY_LOCATION, "zipcode", "700.0", "0700"),
    (QUAY_LOCATION, "zipcode", "VRN 0700", "0700"),
    (QUAY_LOCATION, "zipcode", "0701", "0701"),
    (QUAY_LOCATION, "zipcode", "745.0", "0745"),
    (QUAY_LOCATION, "zipcode", "ab1 2cd", "AB1 2CD"),
    (QUAY_LOCATION | {"country": "Elsewhere"}, "state", "vrn", "vrn"),
]


@pytest.fixture(scope="module")
def cleaned(spark) -> dict:
    canonical_rows = [
        make_listing_row("a", 100 + i, None, **place)
        for i, place in enumerate([QUAY_LOCATION, RISE_LOCATION] * 6)
    ]
    variant_rows = [
        make_listing_row("a", i, None, **place | {field: raw_value})
        for i, (place, field, raw_value, _) in enumerate(NORMALIZATION_CASES)
    ]
    # The listing with a non-Latin city name has the canonical spelling in an earlier snapshot.
    canonical_rows.append(make_listing_row("earlier", 3, None, **QUAY_LOCATION))
    rows = clean_place_names(
        make_raw_listings(canonical_rows + variant_rows + variant_rows * 20)
    ).collect()
    assert len(rows) == len(canonical_rows + variant_rows)
    return {row.id: row for row in rows if row.source_file == "a"}


@pytest.mark.parametrize("at", range(len(NORMALIZATION_CASES)))
def test_spelling_variants_are_merged_only_for_same_place(cleaned, at):
    _, field, _, expected = NORMALIZATION_CASES[at]
    assert cleaned[at][field] == expected


def test_distinct_places_are_not_merged_and_corrections_are_reported(spark):
    city_counts_by_neighbourhood = {
        "Centre": {"District 1": 30, "District 3": 1},
        "Coast": {"Ryde": 30, "Rye": 1, "RYDE": 2, "東京": 1, "Москва": 1},
        "Hills": {"Marston": 5, "Marsten": 4},
        **{f"Quay {i}": {"Zélanwick": 6, "泽兰威克": 1} for i in range(5)},
    }
    places = [
        (neighbourhood, city)
        for neighbourhood, city_counts in city_counts_by_neighbourhood.items()
        for city in Counter(city_counts).elements()
    ]
    listings = [
        make_listing_row("a", i, None, neighbourhood_cleansed=neighbourhood, city=city)
        for i, (neighbourhood, city) in enumerate(places)
    ]
    assert values(
        get_spelling_corrections(make_raw_listings(listings)).drop("country")
    ) == [
        ("city", "RYDE", "Ryde", 2),
        ("city", "泽兰威克", "Zélanwick", 5),
    ]
