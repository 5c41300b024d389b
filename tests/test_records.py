"""Test the writer's record validation and rejection reasons."""

import json
from datetime import date

from gevel.plans.records import validate_messages
from gevel.sources.tables import DATA_QUEUE
from tests.compare import collect_rows
from tests.made_up import make_df, queue, record


def validate_payloads(spark, *payloads) -> list[dict]:
    return collect_rows(
        validate_messages(make_df(spark, DATA_QUEUE, queue(*payloads))).orderBy("seq")
    )


def test_reports_first_validation_failure(spark):
    cases = [
        ({}, None, None),
        ({"Bouwjaar": ...}, None, None),
        (
            {"Bouwjaar": "Voor 1906", "Aantal kamers": "3 kamers", "Titel": ""},
            None,
            None,
        ),
        ({"listing_id": ..., "Postcode": None}, "missing_input", "listing_id"),
        ({"Postcode": None, "Aantal kamers": None}, "missing_input", "Postcode"),
        (
            {"Aantal kamers": None, "Postcode": "Onbekend"},
            "transform_error",
            "Aantal kamers",
        ),
        (
            {"Aantal kamers": "3 kamers (99999999999 slaapkamers)"},
            "transform_error",
            "Aantal kamers",
        ),
        ({"Postcode": "5011AB Tilburg", "Titel": None}, "transform_error", "Postcode"),
        (
            {"Laatste vraagprijs": "€ 425.000 - € 450.000"},
            "transform_error",
            "Laatste vraagprijs",
        ),
        ({"Verkoopdatum": "30 februari 2024"}, "transform_error", "Verkoopdatum"),
        ({"Bouwjaar": None, "scraped_at": ""}, "transform_error", "Bouwjaar"),
        ({"scraped_at": "2025-07-20"}, "transform_error", "scraped_at"),
        (
            {"Laatste vraagprijs": ..., "Buurt": None},
            "invalid_output",
            "last_asking_price",
        ),
        ({"Aantal kamers": "studio"}, "invalid_output", "total_rooms"),
        (
            {"Soort appartement": "Flat", "Soort woonhuis": None},
            "invalid_output",
            "listing_type",
        ),
    ]
    validated_rows = validate_payloads(
        spark, *(record(1, **overrides) for overrides, _, _ in cases)
    )
    assert [(row["reason"], row["field"]) for row in validated_rows] == [
        case[1:] for case in cases
    ]


def test_parses_typed_columns_and_keeps_extra_labels_in_misc_data(spark):
    labels = {
        "Soort woonhuis": ...,
        "Soort appartement": "Flat",
        "Verkoopdatum": "1 januari 2024",
        "Looptijd": "1 dag",
    }
    (row,) = validate_payloads(
        spark, record(1, **labels, titel="klein", Tuin=None, city="Elders")
    )
    assert (row["listing_type"], row["city"], row["total_rooms"], row["bedrooms"]) == (
        "Flat",
        "Tilburg",
        4,
        2,
    )
    assert (row["sell_duration_days"], row["building_year"]) == (-31, date(1985, 1, 1))
    assert json.loads(row["misc_data"]) == {"titel": "klein", "Tuin": None}
