"""Synthetic pages, messages and listings for tests. All names, addresses and corrupted texts are fictitious."""

import json
import random
from datetime import date, datetime, timedelta
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gevel.site import HOST
from gevel.sources import tables
from gevel.sources.tables import Table

# 30 minutes before Dutch daylight saving time starts, so the tables include timestamps that don't exist in that zone.
START_TIME = datetime(2025, 3, 30, 1, 30)

CAPTCHA_PAGE_TITLE = "Je bent bijna op de pagina die je zoekt"
MALFORMED_PAYLOADS = [
    "",
    "null",
    "17",
    "ping",
    '{"url": "/detail/',
    "{'url': '/detail/a/1/'}",
    '{"url": "x"} y',
    "[{}]",
]
MALFORMED_PAYLOADS += [
    '{"url": "/detail/a/1/"},{"url": "/b"}]',
    '{"url": "/detail/a/1/"},null]',
    '{"url": "x"},{}',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def link(listing_id) -> str:
    return f"/detail/koop/tilburg/huis-proefstraat-{listing_id}/{listing_id}/"


def record(listing_id, /, **changes) -> dict:
    """Build a scraped record that passes the writer's validation. Set a field to ``...`` to omit it."""
    defaults = {
        "listing_id": str(listing_id),
        "url": HOST + link(listing_id),
        "scraped_at": "2025-03-30 02:30:00",
        "Titel": f"Proefstraat {listing_id}",
        "Postcode": "5011 AB Tilburg",
        "Buurt": "Centrum",
        "Aangeboden sinds": "1 februari 2024",
        "Verkoopdatum": "1 maart 2024",
        "Laatste vraagprijs": "€ 425.000 k.k.",
        "Gebruiksoppervlakten": "84 m²",
        "Aantal kamers": "4 kamers (2 slaapkamers)",
        "Soort woonhuis": "Eengezinswoning, tussenwoning",
        "Energielabel": "B",
        "Bouwjaar": "1985",
    }
    return {
        label: value
        for label, value in (defaults | changes).items()
        if value is not ...
    }


def listing(listing_id, /, **changes) -> dict:
    """Build a stored listing row that qualifies as a sale."""
    return {
        "listing_id": str(listing_id),
        "title": f"Proefstraat {listing_id}",
        "last_asking_price": 300_000,
        "surface_area": 100,
        "total_rooms": 4,
        "listing_type": "Villa",
        "sell_date": date(2024, 3, 1),
        "offer_since": date(2024, 2, 1),
        "sell_duration_days": 29,
        "city": "Tilburg",
        "postcode": "5011 AB",
        "neighborhood": "Centrum",
        "energy_label": "C",
        "scraped_at": START_TIME,
        "url": HOST + link(listing_id),
        "misc_data": "{}",
    } | changes


def queue(*payloads: dict | str, first_seq: int = 1) -> list[dict]:
    serialized = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return [
        {"seq": seq, "pushed_at": START_TIME, "payload": text}
        for seq, text in enumerate(serialized, first_seq)
    ]


def make_search_page(
    fetch_id: int, *links: str, title: str = "Verkocht", **changes
) -> dict:
    anchors = "".join(
        f'<div class="card"><a href="{escape(href)}">.</a></div>' for href in links
    )
    html = f'<title>{title}</title><div class="flex flex-col gap-3 mt-4">{anchors}</div><a href="{link(0)}">.</a>'
    page = {
        "worker": "Crawler-a",
        "area": "Den Haag",
        "page_number": 1,
        "url": HOST,
        "status": 200,
        "html": html,
    }
    return page | {"fetch_id": fetch_id, "fetched_at": START_TIME} | changes


def make_detail_page(
    fetch_id: int, fields: dict, *related_links: str, title: str = "Verkocht", **changes
) -> dict:
    """Build a detail page that the scraper parses into the given fields."""
    escaped = {label: escape(value or "") for label, value in fields.items()}
    header = (
        f'<div id="about"><h1><span>{escaped.pop("Titel", "")}</span></h1>'
        f'<span class="text-neutral-40">{escaped.pop("Postcode", "")}</span>'
        f'<a class="ml-2 text-secondary-70">{escaped.pop("Buurt", "")}</a></div>'
    )
    features = "".join(
        f"<div><dl><dt>{label}</dt><dd><span>{value}</span></dd><dt>Status</dt><dd>Verkocht</dd></dl></div>"
        for label, value in escaped.items()
        if label not in ("listing_id", "url", "scraped_at")
    )
    anchors = "".join(f'<a href="{href}">.</a>' for href in related_links)
    html = f'<title>{title}</title>{header}<section id="features">{features}</section><aside>{anchors}</aside>'
    page = {
        "worker": "Scraper-a",
        "url": fields.get("url") or HOST,
        "status": 200,
        "html": html,
    }
    return page | {"fetch_id": fetch_id, "fetched_at": at(60)} | changes


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in table.fields)
    )


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def deliver(directory, table: Table, rows: list[dict]) -> str:
    """Write the rows to a new Parquet part file in the directory and return the directory path."""
    directory.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), directory / "_incoming")
    (directory / "_incoming").rename(
        directory / f"part-{len(list(directory.iterdir()))}.parquet"
    )
    return str(directory)


def write_tables(data_dir, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables with no given rows are written empty."""
    for table in tables.INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table.inside(data_dir),
        )
    return str(data_dir)


def edge_case_rows(seed: int = 1) -> dict[Table, list[dict]]:
    """Generate small tables with nulls, ties, duplicates, malformed text and a hot key holding a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id() -> int:
        return 70 if rng.random() < 1 / 3 else rng.randrange(40, 110)

    def random_timestamp() -> datetime:
        return at(
            choice([0, 5 / 60, 10, 20, 30.005, 60, 60, 360, 370, 1440, 4320])
            + choice([0, 0, 0.05, 10])
        )

    def random_link() -> str:
        return link(random_id()) + choice(["", "", "", "", "?a=1&b=2"])

    def random_record() -> dict:
        changes = {
            "scraped_at": f"{random_timestamp():%Y-%m-%d %H:%M:%S}",
            "Laatste vraagprijs": choice(
                ["€ 300.000", "€ 300.000", "€ 310.000 k.k.", "€ 0"]
            ),
            "Verkoopdatum": choice(
                ["1 maart 2024", "29 Februari 2020", "\n 3\xa0mei 2023 "]
            ),
            "Postcode": choice(
                ["5011 AB Tilburg", "1591\xa0JR Den Haag", "9999 ZZ Elders"]
            ),
            "Tuin": choice([..., None, "", 'Patio ("binnen")']),
        }
        if rng.random() < 0.4:
            changes[choice(list(record(0)))] = choice(
                [..., None, "", "n.v.t.", "99999999999 kamers"]
            )
        return record(random_id(), **changes)

    def random_listing(listing_id: int) -> dict:
        sell_date = date(2023, 1, 1) + timedelta(
            choice([0, 0, 1, 100, 365, 366, 500, 900])
        )
        changes = {
            "title": choice(
                ["Dam 1", "dam  1", "Dam\xa02", f"Dijk {listing_id // 2}", " "]
            ),
            "last_asking_price": choice(
                [0, 1, 250_000, 300_000, 300_000, 410_500, 2_000_000_000]
            ),
            "surface_area": choice([0, 1, 80, 80, 80, 81, 79, 120, 5000]),
            "listing_type": choice(
                ["Villa", "Villa", "\xa0Villa , vrij", "Flat (hoog)", ", x"]
            ),
            "sell_date": sell_date,
            "offer_since": sell_date - timedelta(choice([-3, 0, 29, 400])),
            "sell_duration_days": choice([-3, 0, 29, 400]),
            "city": choice(
                ["Tilburg", "Tilburg", "Tilburg", "Amsterdam", "Den", "tilburg", ""]
            ),
            "postcode": choice(["5011 AB", "5011ab", "501"]),
            "neighborhood": choice(["Centrum", "Centrum", "Centrum", "Öost", ""]),
            "energy_label": choice(["A+++++", "A+", "a+", "C", "C ", "G", ""]),
            "building_year": choice(
                [date(1620, 1, 1), date(1989, 1, 1), date(1990, 1, 1)]
            ),
            "scraped_at": random_timestamp(),
            "url": choice(
                [
                    HOST + link(listing_id),
                    f"{HOST}/detail/{listing_id // 3}/{listing_id}",
                    f"/{listing_id}",
                ]
            ),
            "misc_data": choice(
                ['{"Tuin": null, "Dak": ""}', '{"Tuin": "Patio"}', "{}", "", "ping"]
            ),
        }
        nulls = {
            column: None
            for column in changes
            if column != "scraped_at" and rng.random() < 0.04
        }
        return listing(listing_id, **changes | nulls)

    def perturb_page(page: dict) -> dict:
        html = page["html"]
        html = choice(
            [html] * 6
            + [html[: html.index(">", rng.randrange(len(html))) + 1], "", None]
        )
        return page | {
            "html": html,
            "fetched_at": random_timestamp(),
            "status": choice([200, 200, 200, 403, None]),
        }

    def random_title() -> str:
        return choice(
            [
                "Verkocht",
                "Verkocht",
                "Verkocht",
                "",
                CAPTCHA_PAGE_TITLE,
                "Storing",
                f"Storing: {CAPTCHA_PAGE_TITLE}",
            ]
        )

    def random_messages(make_payload) -> list[dict]:
        payloads = (
            choice(MALFORMED_PAYLOADS) if rng.random() < 0.08 else make_payload()
            for _ in range(150)
        )
        return [
            message | {"pushed_at": random_timestamp()} for message in queue(*payloads)
        ]

    def random_search_page(fetch_id: int) -> dict:
        crawl_fields = {
            "worker": choice(["Crawler-a", "Crawler-b"]),
            "area": choice(["Den  Haag", "IJSSELSTEIN"]),
        }
        links = (random_link() for _ in range(4))
        return make_search_page(
            fetch_id,
            *links,
            title=random_title(),
            page_number=choice([0, 1, 2, 4, 166, 167]),
            **crawl_fields,
        )

    requests = [
        {
            "request_id": request_id,
            "worker": choice(
                [
                    "Scraper-a",
                    "Scraper-a",
                    "Crawler-a",
                    "crawler-b",
                    f"Scraper-{request_id}",
                ]
            ),
            "url": HOST + random_link(),
            "fetched_at": random_timestamp(),
            "status": choice([200, 200, 403, 429, 500, None]),
            "title": choice([random_title(), random_title(), None]),
        }
        for request_id in range(150)
    ]
    faults = [
        ("Writer-a", 0, "disk full"),
        ("Writer-a", 0, None),
        ("writer-b", 0, "x"),
        ("Writer-b", -9999, "x"),
    ]
    return {
        tables.SEARCH_AREAS: [
            {"area_id": n, "area": area}
            for n, area in enumerate(["Den Haag", "DEN HAAG", " É %s"])
        ],
        tables.SEARCH_PAGES: [
            perturb_page(random_search_page(fetch_id)) for fetch_id in range(40)
        ],
        tables.DETAIL_PAGES: [
            perturb_page(
                make_detail_page(
                    fetch_id, random_record(), random_link(), title=random_title()
                )
            )
            for fetch_id in range(150)
        ],
        tables.SEEN_LINKS: [
            {"url": link(listing_id)} for listing_id in range(41, 110, 4)
        ],
        tables.LINK_QUEUE: random_messages(
            lambda: {
                "url": choice([random_link()] * 9 + [None]),
                choice(["sender", "area"]): "a",
            }
        ),
        tables.DATA_QUEUE: random_messages(random_record),
        tables.FETCH_LOG: requests + rng.sample(requests, 20),
        tables.FLEET_LOG: requests,
        tables.WRITE_FAULTS: [
            {
                "fault_id": fault_id,
                "writer": writer,
                "occurred_at": at(minutes),
                "error": error,
            }
            for fault_id, (writer, minutes, error) in enumerate(faults)
        ],
        tables.LISTINGS: [
            random_listing(listing_id) for listing_id in (*range(66), *range(200, 300))
        ],
    }
