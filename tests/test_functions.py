"""Example-based tests for the column functions. All inputs are synthetic, including the deliberately malformed ones."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from gevel.functions import dutch, homes, payloads, text, times, urls
from gevel.plans.charts import choose_bin_width
from tests.made_up import MALFORMED_PAYLOADS

EXAMPLES = {
    text.digits_as_int: {
        "€ 425.000 k.k.": 425000,
        "84 m²": 84,
        "84,5 m²": 845,
        "84 m2": 842,
        "0000000000007": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "€ 425.000 - € 450.000": None,
        "Prijs op aanvraag": None,
        "٣": None,
    },
    text.strip: {"\xa0\n a  b\u2009": "a  b", " ": ""},
    text.squash: {"Dam\xa01 Ë": "dam1ë", " \t": None},
    dutch.room_digits: {
        "5 kamers (3 slaapkamers)": "5",
        "1\xa0kamer": "1",
        "(3 slaapkamers), samen 12 kamers": "12",
        "(3 slaapkamers)": None,
        "4 Kamers": None,
        "4kamers": None,
        "studio": None,
    },
    dutch.bedroom_digits: {
        "5 kamers (3 slaapkamers)": "3",
        "(1  slaapkamer)": "1",
        "3 kamers": None,
        "(2 slaapkamers": None,
    },
    dutch.written_date: {
        "3 oktober 1998": date(1998, 10, 3),
        "03 Mei 2024": date(2024, 5, 3),
        " 1\xa0 MAART 2024\n": date(2024, 3, 1),
        "29 februari 24": date(24, 2, 29),
        "30 februari 2024": None,
        "0 maart 2024": None,
        "1 maart 0": None,
        "1 maart 10000": None,
        "1 mrt 2024": None,
        "maart 2024": None,
        "op 1 maart 2024": None,
    },
    dutch.new_years_day: {
        "1985": date(1985, 1, 1),
        " 1985\xa0": date(1985, 1, 1),
        "1906-1930": None,
        "Voor 1906": None,
        "1985.0": None,
        "12345": None,
        "0": None,
        "": None,
    },
    dutch.postcode: {
        "5011 AB Tilburg": "5011 AB",
        " 1234\xa0 AB Den Haag": "1234 AB",
        "5011AB Tilburg": None,
    },
    dutch.city: {
        "5011 AB Tilburg": "Tilburg",
        "1234 AB Den Haag": "Den",
        "5011AB Tilburg": None,
    },
    times.parse_stamp: {
        "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
        "2024-01-02": None,
        "2024-01-02T03:04:05": None,
        "2024-01-02 03:04:05.6": None,
        "2024-01-02 03:04:05\n": None,
        "2024-02-30 03:04:05": None,
        "2024-01-02 24:00:00": None,
        "0000-01-02 03:04:05": None,
    },
    urls.listing_id_of: {
        "https://h.example/x/12345678/": "12345678",
        "https://h.example/x/12345678": "x",
        "x": None,
    },
    urls.link_of: {
        "https://www.huizen.example/detail/1/": "/detail/1/",
        "http://www.huizen.example/detail/1/": None,
    },
    urls.area_slug: {"Den Haag": "den-haag", " SÚDWEST  Fryslân": "-súdwest--fryslân"},
    payloads.decode_object: {
        ' {"a": null, "A": "\\u20ac"}\n': {"a": None, "A": "€"},
        "{}": {},
        '{"a": "b"}{"c": "d"}': None,
        '{"a": "b"}, {"c": "d"}': None,
        '{"a": "b",}': None,
        '{"a": NaN}': None,
        **dict.fromkeys(MALFORMED_PAYLOADS),
    },
}

LISTING_EXAMPLES = {
    (homes.home_type, "listing_type"): {
        "Eengezinswoning, tussenwoning": "Eengezinswoning",
        "\xa0Appartement (galerijflat, hoog)": "Appartement",
        "Villa": "Villa",
        ", x": "",
    },
    (homes.energy_rank, "energy_label"): {
        "A+++": 2,
        "g": 11,
        "A+++++": None,
        "C ": None,
        "onbekend": None,
    },
    (homes.postcode_area, "postcode"): {
        "5011 AB": "5011",
        "501 AB": None,
        " 5011": None,
    },
}


def assert_examples(spark, column: str, expression, examples: dict):
    input_df = spark.createDataFrame(
        [(value,) for value in (*examples, None)], f"{column} string"
    )
    assert dict(input_df.select(column, expression).collect()) == examples | {
        None: None
    }


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert_examples(spark, "text", function(col("text")), EXAMPLES[function])


@pytest.mark.parametrize("function, column", LISTING_EXAMPLES)
def test_listing_function(spark, function, column):
    assert_examples(spark, column, function(), LISTING_EXAMPLES[function, column])


@pytest.mark.parametrize(
    "lowest, highest, width",
    [(0, 0, 1), (0, 199, 1), (0, 200, 2), (-1, 398, 5), (5, 20_000, 200)],
)
def test_bin_width(lowest, highest, width):
    assert choose_bin_width(lowest, highest) == width
