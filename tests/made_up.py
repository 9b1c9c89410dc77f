"""Input tables for the tests. All names, prices and malformed values are synthetic."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricewright.pricing.requests import FIELD_RULES
from pricewright.sources.tables import LISTING_HEADERS, LISTING_TEXT_COLUMNS

_LISTING_FIELDS = [
    ("row_id", pa.int64()),
    *((name, pa.string()) for name in LISTING_TEXT_COLUMNS),
    ("seen_at", pa.timestamp("us")),
]
_RULE_FIELDS = [
    ("rule_order", pa.int64()),
    ("category", pa.string()),
    ("keyword", pa.string()),
]
SCHEMAS = {
    "listings": pa.schema(_LISTING_FIELDS),
    "listing_updates": pa.schema([("update_id", pa.int64()), *_LISTING_FIELDS]),
    "price_requests": pa.schema(
        [
            ("request_id", pa.int64()),
            *((name, pa.string()) for name in FIELD_RULES),
            ("submitted_at", pa.timestamp("us")),
        ]
    ),
    "category_rules": pa.schema(_RULE_FIELDS),
    "draft_rules": pa.schema(_RULE_FIELDS),
    "feed_lines": pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_no", pa.int64()),
            ("line_text", pa.string()),
        ]
    ),
}
HEADER = ",".join(LISTING_HEADERS.values())
START = datetime(2024, 1, 1)

_INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "$5",
    "1,299",
    "12d",
    "nan",
    "inf",
    "1e999",
    "0x1F",
    "４９",
    "5 5",
    ".",
]
_EDGE_CASE_AMOUNTS = [
    "0",
    "-0",
    "+0.00",
    "-1",
    "-0.5",
    "-7",
    ".5",
    "5.",
    "\t5e1\n",
    "0050",
    "1e7",
]
_CONDITIONS = [
    None,
    "New",
    " new\u00a0",
    "\u3000USED\t",
    "Brand New",
    "Refurbished",
    " ",
    "ÉTAT",
]
_TAGS = [
    None,
    "",
    " , ,",
    "Laptops",
    "Audio,Headphones",
    "phones,LAPTOPS",
    "Wall Mounts, wall mounts",
    "4K TVs,Électronique",
    "家電",
    "Cables (100% copper)",
    "it's a\\b",
    "${x}",
    "two\nlines,tv",
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_feed(path: Path, lines: list[str], line_ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(line + line_ending for line in lines).encode())
    )


def make_listing(row_id, amount_max, amount_min, **extra_fields) -> dict:
    return {
        "row_id": row_id,
        "amount_max": amount_max,
        "amount_min": amount_min,
        **extra_fields,
    }


def make_request(request_id, *fields, submitted_at=START) -> dict:
    return {
        "request_id": request_id,
        **dict(zip(FIELD_RULES, fields)),
        "submitted_at": submitted_at,
    }


def rules(*pairs: tuple[str, str]) -> list[dict]:
    """Build rules with the given precedence, returned in reverse with gaps in `rule_order`."""
    rule_rows = [
        {"rule_order": i * 2**31 - 5, "category": category, "keyword": keyword}
        for i, (category, keyword) in enumerate(pairs)
    ]
    return rule_rows[::-1]


def _make_random_listing(rng: random.Random, row_id: int | None) -> dict:
    list_price = (
        49.99 if rng.random() < 0.33 else round(rng.lognormvariate(4.5, 1.1), 2)
    )
    amounts = [
        list_price,
        round(list_price * rng.choice([1, 1, 1, 0.9, 0.7, 0.5, 0.02, 1.1]), 2),
    ]
    amounts = [str(amount) for amount in amounts]
    if rng.random() < 0.1:
        amounts[rng.randrange(2)] = rng.choice(_INVALID_AMOUNTS)
    elif rng.random() < 0.15:
        amounts = rng.choices(_EDGE_CASE_AMOUNTS, k=2)
    day = rng.choice([0, 30, 31, 60, 130, 160, 366])
    return make_listing(
        row_id,
        *amounts,
        item_condition=rng.choice(_CONDITIONS),
        availability=rng.choice([None, "In Stock", "\u2003Yes\u0085", "no\u200b"]),
        is_sale=rng.choice([None, "TRUE", "true ", "False"]),
        shipping=rng.choice([None, "", "Free"]),
        merchant=rng.choice([None, "nan", "Shop A", " Shop A", "shop a", ""]),
        brand=rng.choice([None, "Zé", "Ze\u0301", "Zé ", "Qix", "Qix", "Qix"]),
        item_name=rng.choice([None, " ", f"Thing {rng.randrange(40)}", "x " * 3000]),
        categories=rng.choice(_TAGS),
        seen_at=(
            None
            if rng.random() < 0.1
            else START + timedelta(day, hours=rng.choice([0, 23]))
        ),
    )


def _make_random_request(rng: random.Random, request_id: int) -> dict:
    valid_fields = [
        rng.choice(["1", "2", " 3 ", "+4", "99", "9223372036854775807"]),
        rng.choice(["1", "49.99", "99.98", "2e2", "1e12", str(rng.randrange(1, 900))]),
        rng.choice(["0", "-0", "50", "90", ".5", "12.5"]),
        rng.choice(["1", "5.", "4.25"]),
        rng.choice(["0", "-0", "12", "5000000000"]),
    ]
    bad_values = [
        None,
        "",
        "nan",
        "inf",
        "-1",
        "10%",
        "3.0",
        "1e3",
        "90.01",
        "0.99",
        "9223372036854775808",
    ]
    fields = [
        rng.choice(bad_values) if rng.random() < 0.08 else value
        for value in valid_fields
    ]
    timestamp = (
        None if rng.random() < 0.1 else START + timedelta(minutes=rng.randrange(3000))
    )
    return make_request(request_id, *fields, submitted_at=timestamp)


def make_edge_case_feeds() -> dict[str, list[str]]:
    """Return feed lines by file name, covering malformed headers and records."""
    reversed_header = ",".join(
        f'"{name}"' for name in reversed(LISTING_HEADERS.values())
    )
    return {
        "plain.csv.gz": [
            HEADER + ",,",
            "10,9,New,Yes,TRUE,,Shop,Qix,Thing,Laptops,,",
            "10,9,New,Yes,TRUE,,Shop,Qix,Thing,Laptops,,",
            '20,"15",N/A,"nan", NA,#N/A N/A,"",Qix,TV 55" w\\ stand,"a,""b""\nc\\"',
            "",
            " \t",
            "30",
            '"x,y"',
            '""',
            ",",
            "40,30,New,Yes,TRUE,,Shop,Qix,Thing,Laptops,,,",
            '50,40, "not,quoted",TRUE,,Shop,Qix,#1,Laptops',
        ],
        "50% off+more.csv.gz": [
            f"Unnamed: 0,{reversed_header},brand,unnamed",
            "0,Phones,Thing,First,Shop,Free,false,No,Used,4,5,Second,x",
        ],
        "lacking.csv.gz": [
            "brand,name, categories,prices.amountmax",
            "Qix,Thing,Laptops,5",
            "a,b,c,d,e",
        ],
        "quoted crlf.csv.gz": [
            HEADER + ',"a\r\nb"',
            "3,2",
            '" "',
            '"\t"',
            " ",
            "5 ",
            "4,3",
        ],
        "quoted cr.csv.gz": [HEADER + ',"a\rb"', "3,2", '4,"3"', "", '5,4,"New\r"'],
        "marked.csv.gz": ["\ufeff" + HEADER, "3,2"],
        "header only.csv.gz": [HEADER],
        "blank header.csv.gz": [" ", "10,9,New,Yes,TRUE,,Shop,Qix,Thing,Laptops"],
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables with nulls, malformed text, duplicates, ties, large IDs and price skew."""
    rng = random.Random(7)
    listings = [_make_random_listing(rng, 2**33 * (i % 3 - 1) + i) for i in range(420)]
    listings += [{**row, "row_id": 10_000 + i} for i, row in enumerate(listings[:20])]
    listings.append(make_listing(20_000, "80", "60", categories="lone", seen_at=START))
    target_row_ids = [None, 30_001, 30_002, *[listings[5]["row_id"]] * 20]
    target_row_ids += [row["row_id"] for row in listings[:40]]
    updates = [
        {
            "update_id": 2**32 + i,
            **_make_random_listing(rng, rng.choice(target_row_ids)),
        }
        for i in range(150)
    ]
    requests = [_make_random_request(rng, 2**32 + i) for i in range(200)]
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in make_edge_case_feeds().items()
        for line_no, text in enumerate(file_lines)
    ]
    lines.append({"file_name": "no header.csv.gz", "line_no": 4, "line_text": "1,2"})
    rng.shuffle(lines)
    return {
        "listings": listings,
        "listing_updates": updates + rng.choices(updates, k=30),
        "price_requests": requests + rng.choices(requests, k=30),
        "category_rules": rules(
            ("Laptops", "laptop"),
            ("Phones", "phone"),
            ("Headphones", "headphone"),
            ("TV & Display", "tv"),
            ("TV & Display", "4k tv"),
            ("écrans", "家電"),
            ("Owner's", "it's a\\b"),
            ("lone", "lone"),
            ("Never", "zzz"),
        ),
        "draft_rules": rules(
            ("Signs", "(100% c"),
            ("Signs", "${x}"),
            ("Dots", "l.ptop"),
            ("Capitals", "Laptop"),
            ("Headphones", "headphone"),
            ("Again", "headphone"),
            ("Lines", "o\nl"),
            ("Any", ""),
        ),
        "feed_lines": [
            {"line_id": line_id, **line} for line_id, line in enumerate(lines)
        ],
    }
