"""Generate small input tables from short lists of edge-case values, so duplicate keys and ties are common.

All reviews, feed lines and malformed records are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shopvoice.schemas import CATEGORIES, SENTIMENTS

WORDS = [
    *((word, "positive") for word in ("good", "great", "love", "fast", "génial")),
    *((word, "negative") for word in ("bad", "broke", "late", "rude", "плохо")),
    *((word, "negator") for word in ("not", "never")),
]
CATEGORY_KEYWORDS = [
    ("product quality", "broke"),
    ("product quality", "hinge"),
    ("shipping", "late"),
    ("shipping", "parcel"),
    ("customer service", "rude"),
    ("customer service", "refund"),
    ("price", "refund"),
    ("price", "cheap"),
    ("battery", "charge"),
    ("casing", "hinge"),
]
CATALOGUE = ["Lamp", 'Kettle, 2" spout', "Cable $1 \\ pack", "Café Mug"]
TEMPLATES = [
    "I love the {product}.",
    "The {product} broke. Bad {product}!",
    "A {product}, nothing more.",
]

HOT_CUSTOMER = "CUST0001"
CUSTOMERS = [
    *(f"CUST{number:04d}" for number in range(2, 14)),
    "CUST0'7",
    "cust0002",
    " CUST0003",
    "",
    "Ω",
    None,
]
PRODUCTS = [*CATALOGUE, "lamp", "Café Mug", "", None]
AMOUNTS = [
    15.0,
    250.0,
    10.0,
    10.01,
    19.99,
    0.0,
    -0.01,
    -20.5,
    0.29,
    999_999_999.99,
    None,
]
FRAGMENTS = [
    *(word for word, _ in WORDS),
    *(
        "bad",
        "broke",
        "late",
        "BAD",
        "Great",
        "not bad",
        "never,late",
        "not not good",
        "goodness",
        "bad́",
    ),
    *(
        "hinge",
        "parcel",
        "refund",
        "cheap",
        "charge",
        "price",
        "Service",
        "noise",
        "lamp",
        "it",
        "3.50",
        "x²",
    ),
    *("{product}", "$1", '"', "'", "\\", "<b>", "😀", "很差", " "),
]
SEPARATORS = [" ", " ", " ", ". ", "! ", "?\n", ".", ", ", "\t", "\r\n", "  ", "-"]
FIXED_TEXTS = [
    "Bad.",
    "Bad.",
    "Great!",
    "",
    " \t\n",
    None,
    "word " * 30,
    "fine. " * 4000 + "bad",
]

BAD_ORDER_LINES = [
    None,
    "",
    "order_id,customer_id,product,order_date,amount",
    "O1,C1,Lamp,2026-01-01",
    "O1,C1,Lamp,2026-01-01,1,extra",
    "O1;C1;Lamp;2026-01-01;1",
    'O1,C1,"Lamp,2026-01-01,1',
    'O1,C1,La"mp,2026-01-01,1',
    'O1,C1,"Lamp"x,2026-01-01,1',
    *(
        f"O1,C1,Lamp,{day},1"
        for day in (
            "2026-02-30",
            "2026-1-1",
            "2026-01-01T00:00:00",
            "2026-01-01 24:00:00",
        )
    ),
    *(
        f"O1,C1,Lamp,2026-01-01,{amount}"
        for amount in ("NaN", "1e3", '"19,90"', "1.", "1.234", " 1", "1234567890")
    ),
]
BAD_REVIEW_LINES = [
    None,
    "",
    "null",
    "just text",
    '["O1"]',
    '{"order_id": "O1"',
    '{"order_id": "O1"} trailing',
    '{"order_id": "O1"}, {"order_id": "O2"}',
    "{'order_id': 'O1'}",
    '{"order_id": 7}',
    '{"order_id": ["O1"]}',
    '{"review_text": true}',
    '{"review_date": "2026-02-30"}',
    '{"review_date": ""}',
]

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LONG = pa.int64()
_KEY_FIELDS = {"order_id": _TEXT, "customer_id": _TEXT, "product": _TEXT}
_ORDER_FIELDS = {**_KEY_FIELDS, "order_date": _TIME, "amount": pa.float64()}
_REVIEW_FIELDS = {**_KEY_FIELDS, "review_text": _TEXT, "review_date": _TIME}
_CHANGE_FIELDS = {"change_id": _LONG, "changed_at": _TIME, "change_type": _TEXT}
_LINE_FIELDS = {
    "line_id": _LONG,
    "file_name": _TEXT,
    "received_at": _TIME,
    "raw_line": _TEXT,
}
_FIELDS_BY_TABLE = {
    "bronze_orders": _ORDER_FIELDS,
    "bronze_reviews": _REVIEW_FIELDS,
    "order_feed": _LINE_FIELDS,
    "review_feed": _LINE_FIELDS,
    "order_changes": {**_CHANGE_FIELDS, **_ORDER_FIELDS},
    "review_changes": {**_CHANGE_FIELDS, **_REVIEW_FIELDS},
    "review_labels": {
        "label_id": _LONG,
        **dict.fromkeys(["order_id", "review_text", "sentiment", "category"], _TEXT),
    },
    "outreach_log": {"email_id": _LONG, "customer_id": _TEXT, "sent_at": _TIME},
    "documents": {"doc_id": _LONG, "text": _TEXT},
    "orders": {
        "o_orderkey": _LONG,
        "o_custkey": _LONG,
        "o_orderdate": _TIME,
        "o_totalprice": pa.float64(),
    },
    "product_list": {"product_no": _LONG, "product": _TEXT},
    "review_templates": {"template_no": _LONG, "template_text": _TEXT},
    "sentiment_words": {"word": _TEXT, "kind": _TEXT},
    "category_cues": {"category": _TEXT, "cue": _TEXT},
}

Tables = dict[str, list[tuple]]


def make_edge_case_tables(size: int = 400, seed: int = 1) -> Tables:
    """Generate all input tables. Row counts scale with ``size``, except for the lookup tables."""
    generator = EdgeCaseGenerator(seed, size)
    orders = generator.with_repeats([generator.order() for _ in range(size)])
    reviews = generator.with_repeats(
        [generator.review(generator.choice(orders)) for _ in range(size)]
    )
    feed_orders = [generator.order() for _ in range(size // 4)]
    order_lines = [*map(generator.csv_line, feed_orders), *BAD_ORDER_LINES[:size]]
    review_lines = [
        *(generator.json_line(generator.review(order)) for order in feed_orders),
        *BAD_REVIEW_LINES[:size],
    ]
    prices = [0.125, -0.125, 2.675, 1.005, 100.0, float("nan"), float("inf"), None]
    return {
        "bronze_orders": orders,
        "bronze_reviews": reviews,
        "order_feed": generator.feed(order_lines),
        "review_feed": generator.feed(review_lines),
        "order_changes": generator.changes(
            [generator.order() for _ in range(size // 3)]
        ),
        "review_changes": generator.changes(
            [generator.edited(generator.choice(reviews)) for _ in range(size // 3)]
        ),
        "review_labels": [
            (
                label_id,
                review[0],
                review[3],
                generator.choice([*SENTIMENTS, None]),
                generator.choice([*CATEGORIES, None]),
            )
            for label_id, review in enumerate(reviews, start=-5)
        ],
        "documents": [(doc_id, generator.text()) for doc_id in range(size)],
        "orders": [
            (
                key,
                generator.choice([-12345, -7, 0, 3, 42, 123456, None]),
                generator.moment(),
                generator.choice(prices),
            )
            for key in range(size // 10)
        ],
        "outreach_log": generator.with_repeats(
            [
                (email_id, generator.customer(), generator.moment())
                for email_id in range(size // 5)
            ]
        ),
        "product_list": list(enumerate(CATALOGUE)),
        "review_templates": list(enumerate(TEMPLATES)),
        "sentiment_words": WORDS,
        "category_cues": CATEGORY_KEYWORDS,
    }


def write_tables(tables: Tables, output_dir: Path) -> str:
    for name, rows in tables.items():
        schema = pa.schema(_FIELDS_BY_TABLE[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseGenerator(Random):
    def __new__(cls, seed: int, size: int = 0):
        return super().__new__(cls, seed)

    def __init__(self, seed: int, size: int = 0):
        super().__init__(seed)
        self._size = size

    def rarely(self, edge_case, default):
        return edge_case if self.random() < 0.07 else default

    def moment(self) -> datetime | None:
        day = datetime(2026, 2, 20) + timedelta(days=self.randrange(130))
        offset_seconds = self.choice([0, 0, 0, 1, 2.5 * 3600, 86_399])
        return self.rarely(
            self.choice([None, datetime(1970, 1, 1)]),
            day + timedelta(seconds=offset_seconds),
        )

    def text(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(FIXED_TEXTS)
        return "".join(
            self.choice(FRAGMENTS) + self.choice(SEPARATORS)
            for _ in range(self.randint(1, 7))
        ).rstrip(" ")

    def customer(self) -> str | None:
        if self.random() < 0.3:
            return f"CUST{self.randrange(100, 101 + self._size // 5):04d}"
        return HOT_CUSTOMER if self.random() < 0.45 else self.choice(CUSTOMERS)

    def order(self) -> tuple:
        order_id = self.rarely(
            self.choice([None, "", "ORD0"]), f"ORD{self.randrange(self._size)}"
        )
        return (
            order_id,
            self.customer(),
            self.choice(PRODUCTS),
            self.moment(),
            self.choice(AMOUNTS),
        )

    def review(self, order: tuple) -> tuple:
        order_id, customer_id, product, order_date, _ = order
        lag = timedelta(
            days=self.choice([-1, 0, 1, 1, 3, 7, 14, 14, 40]),
            seconds=self.choice([0, 0, 0, -1, 1]),
        )
        return (
            self.rarely(self.choice([None, "ORD-unknown"]), order_id),
            self.rarely(self.choice([*CUSTOMERS, "CUST9999"]), customer_id),
            self.rarely(self.choice(PRODUCTS), product),
            self.text(),
            self.rarely(None, order_date + lag) if order_date else self.moment(),
        )

    def edited(self, review: tuple) -> tuple:
        order_id, customer_id, product, text, review_date = review
        return (
            order_id,
            self.choice([customer_id, self.customer()]),
            product,
            self.choice([text, self.text()]),
            review_date,
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def changes(self, rows: list[tuple]) -> list[tuple]:
        change_log = []
        for change_id, (order_id, *values) in enumerate(rows):
            changed_at = datetime(2026, 8, 1) + timedelta(days=self.randrange(4))
            change_type, values = (
                ("delete", [None] * 4) if self.random() < 0.3 else ("upsert", values)
            )
            change_log.append(
                (change_id, changed_at, change_type, order_id or "ORD0", *values)
            )
        return self.with_repeats(change_log)

    def feed(self, lines: list[str | None]) -> list[tuple]:
        return [
            (
                line_id,
                f"shop{self.randrange(3)}.txt",
                self.moment() or datetime(2026, 5, 1),
                line,
            )
            for line_id, line in enumerate(self.with_repeats(lines))
        ]

    def written(self, timestamp: datetime | None) -> str | None:
        return timestamp and str(timestamp).removesuffix(self.choice(["", " 00:00:00"]))

    def csv_line(self, order: tuple) -> str:
        *keys, order_date, amount = order
        fields = [
            field or ""
            for field in (
                *keys,
                self.written(order_date),
                None if amount is None else f"{amount:.2f}",
            )
        ]
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if self.rarely(True, '"' in field or "," in field)
                else field
            )
            for field in fields
        )

    def json_line(self, review: tuple) -> str:
        fields = [
            *zip(_REVIEW_FIELDS, (*review[:4], self.written(review[4]))),
            ("Order_ID", 5),
            ("extra", {"product": [1]}),
        ]
        return json.dumps(
            dict(self.sample(fields, self.choice([5, 7, 7]))),
            ensure_ascii=self.random() < 0.5,
        )
