"""Generate a small marketplace dataset full of data quality issues. All data, including corrupt text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from stallhouse.sources.schemas import SOURCES_BY_NAME, TEXT

EDGE_CASE_TEXTS = [
    " padded ",
    "\u00a0no-break\u00a0",
    " \u00a0 ",
    "tab\t",
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    'say "hi", then go',
    '"',
    "back\\slash\\",
    "#hash",
    "ﬁn",
    "📦 box",
    "\ufeffmark",
    "null",
]
WORDS = [
    "ragor",
    "Vodro",
    "NIXGO",
    "pomé",
    "çuri",
    "l'ami",
    "dal9bri",
    "tur_wex",
    "ríçu",
    "sude",
]
STATES = ["XB", "XB", "XB", "xb", "XD", "XD ", "QF"]
STATUSES = ["delivered"] * 14 + [
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "cancelled",
    "delivered ",
]
# The first falls in a midnight DST gap in the test time zone; the others are outside the calendar's date range.
EDGE_CASE_TIMESTAMPS = [
    datetime(2017, 10, 15, 0, 30),
    datetime(2015, 1, 1),
    datetime(2019, 2, 1, 8, 0, 0, 1),
]


def tables(seed: int, order_count: int = 900) -> dict[str, list[dict]]:
    """Generate the eight source tables and an archive of landed files."""
    rng = random.Random(seed)
    clean_sources = _generate_clean_sources(rng, order_count)
    sources = {
        name: _inject_dirty_data(rng, name, rows)
        for name, rows in clean_sources.items()
    }
    return {**sources, **_generate_archive(rng, sources)}


def _random_amount(rng):
    cents = rng.choice(
        [
            0,
            -500,
            1000,
            1000,
            2500,
            2500,
            9_999_999_999,
            *rng.choices(range(50_000), k=30),
        ]
    )
    return Decimal(cents) / 100


def _random_comment(rng):
    sentence = rng.choice([" ", ", ", "\n"]).join(
        rng.choices(WORDS, k=rng.randint(1, 6))
    )
    return rng.choice([None, sentence, sentence, rng.choice(EDGE_CASE_TEXTS)])


def _generate_clean_sources(rng, order_count):
    categories = ["velturi", "Velturi", "gorsu", "pomé", "unknown", "lost"]
    seller_ids = [f"s{i}" for i in range(45)] + ["S1", "s1 ", "ｓ", "𝓼", "s1-o1"]
    rows_by_source = {name: [] for name in SOURCES_BY_NAME}

    def add_row(name, *values):
        rows_by_source[name].append(
            dict(zip(SOURCES_BY_NAME[name].columns, values, strict=True))
        )

    def random_address():
        return (
            f"{rng.randrange(2000):05d}",
            rng.choice(["lumford", "gorwex", *EDGE_CASE_TEXTS]),
            rng.choice(STATES),
        )

    for local_name, english_name in zip(
        categories[:5] + ["gorsu"], ["lamps", "Lamps", "toys", None, "other", "games"]
    ):
        add_row("category_translation", local_name, english_name)
    for i in range(40):
        add_row(
            "products",
            f"p{i}",
            rng.choice(categories),
            *rng.choices(range(-1, 900), k=7),
        )
    for seller_id in seller_ids[:40] + seller_ids[45:]:
        add_row("sellers", seller_id, *random_address())

    for i in range(order_count):
        order_id = f"o{i}"
        purchased_at = datetime(2017, 9, 1) + timedelta(days=425 * rng.random() ** 0.6)
        purchased_at = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.02
            else rng.choice([purchased_at, purchased_at.replace(microsecond=0)])
        )
        purchase_day = datetime(purchased_at.year, purchased_at.month, purchased_at.day)
        estimated_at = purchase_day + timedelta(days=rng.randint(8, 25))
        approved_at, shipped_at, delivered_at = (
            purchased_at + timedelta(hours=rng.randint(-30, max_hours))
            for max_hours in (90, 200, 500)
        )
        delivered_at = rng.choice(
            [delivered_at] * 10
            + [estimated_at, estimated_at + timedelta(microseconds=1)]
        )
        add_row(
            "orders",
            order_id,
            f"c{i}",
            rng.choice(STATUSES),
            purchased_at,
            approved_at,
            shipped_at,
            delivered_at,
            estimated_at,
        )
        add_row(
            "customers",
            f"c{i}",
            f"u{rng.randrange(order_count // 2)}",
            *random_address(),
        )
        for position in range(1, 1 + (60 if i < 2 else rng.choice([0, 1, 1, 1, 2, 4]))):
            seller_id = (
                "s0"
                if rng.random() < 0.3
                else seller_ids[int(len(seller_ids) * rng.random() ** 1.5)]
            )
            shipping_deadline = rng.choice(
                [
                    shipped_at,
                    purchased_at
                    + timedelta(hours=rng.randint(20, 150), microseconds=250),
                ]
            )
            product_id = f"p{rng.randrange(43)}"
            add_row(
                "order_items",
                order_id,
                position,
                product_id,
                seller_id,
                shipping_deadline,
                _random_amount(rng),
                _random_amount(rng),
            )
        for position in range(1, 1 + rng.choice([0, 1, 1, 1, 3])):
            payment_type = rng.choice(["credit_card", "voucher", "VOUCHER"])
            add_row(
                "payments",
                order_id,
                position,
                payment_type,
                rng.randint(0, 9),
                _random_amount(rng),
            )
        for _ in range(23 if i == 2 else rng.choice([0, 1, 1, 1, 2, 3])):
            created_at = purchase_day + timedelta(days=rng.randint(-2, 50))
            answered_at = rng.choice(
                [
                    created_at,
                    estimated_at,
                    delivered_at + timedelta(days=30),
                    created_at + timedelta(hours=31.7),
                ]
            )
            score = rng.choice([0, 1, 2, 3, 4, 4, 4, 5, 5, 5, 5, 5, 5, 5])
            review_id = f"r{rng.randrange(order_count * 3)}"
            add_row(
                "reviews",
                review_id,
                order_id,
                score,
                _random_comment(rng),
                _random_comment(rng),
                created_at,
                answered_at,
            )
    rows_by_source["reviews"][-1]["review_comment_message"] = (
        'long "text", ' * 2500 + "finale"
    )
    return rows_by_source


def _inject_dirty_data(rng, source_name, rows):
    """Add nulls, empty strings, exact duplicates and duplicates that differ in one column."""
    schema = SOURCES_BY_NAME[source_name].schema
    dirty_rows = []
    for row in map(dict, rows):
        for column in schema:
            if rng.random() < 0.03:
                row[column.name] = (
                    rng.choice([None, None, ""]) if column.dataType == TEXT else None
                )
        dirty_rows.append(row)
        if rng.random() < 0.05:
            dirty_rows.extend([row] * rng.randint(1, 2))
        if rng.random() < 0.05:
            column = rng.choice(schema.names[1:])
            dirty_rows.append({**row, column: rng.choice(rows)[column]})
    rng.shuffle(dirty_rows)
    return dirty_rows


def record_text(rng, row):
    """Format a row as a valid CSV record, randomly varying the quoting and integer format."""
    quote_all = rng.random() < 0.15

    def format_field(value):
        text = (
            ""
            if value is None
            else (
                f"{value}.0"
                if isinstance(value, int) and rng.random() < 0.1
                else str(value)
            )
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or any(c in text for c in ',"\r\n')
            else text
        )

    return ",".join(map(format_field, row.values()))


BAD_RECORDS = {
    "payments": [
        "",
        "o1,1,voucher,1",
        "o1,1,voucher,1,2.00,",
        'o1,1,"voucher,1,2.00',
        'o1,1,vou"cher,1,2.00',
        'o1,1,"voucher" ,1,2.00',
        "o1,1,voucher,1,2.00\no2,1,voucher,1,2.00",
        "o1,1,voucher,1,2.00\r",
        "o1,+1,voucher,1,2.00",
        "o1,1.00,voucher,x,2.00",
        "o1,1,voucher,2147483648,2.00",
        "o1,1,voucher,99999999999999999999999999999999999999999,2.00",
        "o1,١,voucher,1,2.00",
        "o1, 1,voucher,1,2.00",
        'o1,"1\n",voucher,1,2.00',
        "o1,1,voucher,1,123456789.00",
        "o1,1,voucher,1,2.001",
        "o1,1,voucher,1,.5",
        "o1,1,voucher,1,1e3",
    ],
    "orders": [
        "o1,c1,created,2018-02-29 10:00:00,,,,",
        "o1,c1,created,,2018-01-01 24:00:00,,,",
        "o1,c1,created,,,2018-01-01 23:59:60,,",
        "o1,c1,created,,,,05/01/2018 10:00:00,",
        "o1,c1,created,,,,,2018-01-01",
        "o1,c1,created,2018-01-01T10:00:00,,,,",
        "o1,c1,created,2018-01-01 10:00:00.1234567,,,,",
    ],
}


def _generate_archive(rng, sources):
    """Generate redelivered monthly files with corrections, plus files that must be rejected."""
    files, records = [], []
    month_by_order_id = {
        row["order_id"]: str(row["order_purchase_timestamp"])[:7]
        for row in sources["orders"]
    }

    def add_file(file_name, header, texts):
        landed_at = datetime(2018, 11, 2) + timedelta(minutes=rng.randrange(50_000))
        files.append(
            {"file_name": file_name, "header_line": header, "landed_at": landed_at}
        )
        for text in texts:
            records.append(
                {
                    "record_id": 3 * len(records) + 1,
                    "file_name": file_name,
                    "record_text": text,
                }
            )

    def make_redelivery(name, month=None):
        rows = [
            row
            for row in sources[name]
            if month is None or month_by_order_id.get(row["order_id"]) == month
        ]
        sampled_rows = [row for row in rows if rng.random() < 0.9] + rng.sample(
            sources[name], 3
        )
        return [
            record_text(rng, row) for row in _inject_dirty_data(rng, name, sampled_rows)
        ]

    headers = {name: source.header for name, source in SOURCES_BY_NAME.items()}
    for name in ("orders", "order_items", "payments", "reviews"):
        add_file(
            f"{name}_2018-06_v10.csv", headers[name], make_redelivery(name, "2018-06")
        )
        add_file(
            f"{name}_2018-06_v9.csv",
            "\ufeff" + headers[name],
            make_redelivery(name, "2018-06"),
        )
        add_file(
            f"{name}_2018-11 [copy 100%+].csv",
            headers[name],
            make_redelivery(name, "2018-11"),
        )
    for suffix in ("ｓ", "𝓼: a/b\n"):
        add_file(
            f"payments_2018-05{suffix}.csv",
            headers["payments"],
            [f"o1,1,{len(suffix)},1,1.00"],
        )
    add_file("orders_2018-01.csv", headers["orders"], [])
    add_file("order_items_2018-03.csv", headers["order_items"], [])
    add_file("payments_2018-03.csv", headers["payments"], [])
    add_file(
        "payments_2018-04.csv",
        headers["payments"],
        ["o1,-2147483648,,007,-0.5", '"","","","",""', "\ufeffo1,1,x,1,1"],
    )
    long_review = max(
        sources["reviews"], key=lambda row: len(row["review_comment_message"] or "")
    )
    add_file(
        "reviews_2018-09.csv",
        headers["reviews"],
        [*make_redelivery("reviews", "2018-09"), record_text(rng, long_review)],
    )
    add_file(
        "sellers.csv",
        headers["sellers"],
        [*make_redelivery("sellers"), "s99,00001,newport,qf"],
    )

    for name, texts in BAD_RECORDS.items():
        for i, text in enumerate(texts):
            add_file(
                f"{name}_2018-06_w{i}.csv",
                headers[name],
                [*make_redelivery(name, "2018-11"), text],
            )
    add_file("reviews_2018-02.csv", None, [])
    add_file(
        "customers.csv", headers["customers"].upper(), make_redelivery("customers")[:5]
    )
    for file_name in (
        "orders_2018-13.csv",
        "Orders_2018-01.csv",
        "orders.csv",
        "orders_2018-01.csv.tmp",
        "notes.csv",
    ):
        add_file(file_name, headers["orders"], make_redelivery("orders", "2018-11"))
    add_file("sellers_2018-01.csv", headers["sellers"], ["s1,1"])
    records.append(
        {
            "record_id": -4,
            "file_name": "payments_2017-12.csv",
            "record_text": "unlisted,1,voucher,1,1.00",
        }
    )
    rng.shuffle(records)
    return {"landing_files": files, "landing_records": records}
