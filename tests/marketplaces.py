"""Small marketplaces to test on. All their rows, the corrupted text included, are made up for the tests."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.sources.tables import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    EXPORTED_TABLES,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Table,
)

# Raw rows per table. Omitted tables are empty, and omitted columns are null.
Marketplace = dict[Table, list[dict]]

# Synthetic strings, most resembling timestamps, that the parser must reject.
UNPARSEABLE_TIMESTAMPS = (
    "2018-02-30 10:00:00",
    "2018-03-01 24:00:00",
    "2018-03-01 10:00:60",
    "2018-03-01",
    "2018-3-1 10:00:00",
    "2018-03-01T10:00:00",
    "2018-03-01 10:00:00.5",
    "2018-03-01 10:00:00\n",
    " 2018-03-01 10:00:00",
    "01/03/2018 10:00",
    "0000-00-00 00:00:00",
    "unknown",
    "",
)

# Synthetic review comments that CSV readers and writers tend to corrupt.
EDGE_CASE_STRINGS = (
    'said "fine", then left',
    '"quoted"',
    '"',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "ends in a backslash\\",
    'escaped \\" quote',
    "  padded\t",
    " ",
    "#not a comment",
    "NA",
    "null",
    "café",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\U0001f44d",
    "long " * 3_000,
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(
            struct, [dict(zip(struct.names, row, strict=True)) for row in rows]
        ),
        struct,
    )


def make_raw_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's raw schema."""
    return spark.createDataFrame(
        _to_arrow_table(table.raw_schema, rows), table.raw_schema
    )


def write_raw_file(table: Table, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file with the table's raw schema."""
    pq.write_table(_to_arrow_table(table.raw_schema, rows), path)


def write_marketplace(marketplace: Marketplace, output_dir: Path) -> str:
    """Write one Parquet file per raw table and return the directory path."""
    for table in (*EXPORTED_TABLES, ORDER_UPDATES):
        write_raw_file(
            table, marketplace.get(table, []), output_dir / f"{table.raw_name}.parquet"
        )
    return str(output_dir)


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dictionaries from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_six_order_marketplace() -> Marketplace:
    """Build a dataset of six edge-case orders whose metrics can be computed by hand."""

    def make_order(number: int, status: str, *times: str | None) -> dict:
        timestamps = dict(zip(ORDERS.timestamp_columns, times, strict=True))
        timestamps["order_estimated_delivery_date"] += " 00:00:00"
        return {
            "order_id": f"o{number}",
            "customer_id": f"c{number}",
            "order_status": status,
            **timestamps,
        }

    def ts(day: str, time: str) -> str:
        return f"{day} {time}:00"

    return {
        ORDERS: [
            # Delivered in 7 days and 23 hours, with two payments and two reviews.
            make_order(
                1,
                "delivered",
                ts("2017-01-10", "10:00"),
                ts("2017-01-10", "11:00"),
                ts("2017-01-11", "10:00"),
                ts("2017-01-18", "09:00"),
                "2017-01-25",
            ),
            # Approved exactly 7 days after shipping, and delivered in 60 days and 23 hours.
            make_order(
                2,
                "delivered",
                ts("2017-03-05", "23:00"),
                ts("2017-03-13", "10:00"),
                ts("2017-03-06", "10:00"),
                ts("2017-05-05", "22:00"),
                "2017-04-01",
            ),
            # One second over both the approval and delay thresholds; same unique customer as order 1.
            make_order(
                3,
                "delivered",
                ts("2018-01-12", "08:00"),
                "2018-01-20 08:00:01",
                ts("2018-01-13", "08:00"),
                "2018-03-14 08:00:01",
                "2018-02-01",
            ),
            # Marked as delivered, but the delivery timestamp is null.
            make_order(
                4,
                "delivered",
                ts("2018-01-20", "12:00"),
                ts("2018-01-20", "13:00"),
                ts("2018-01-22", "12:00"),
                None,
                "2018-02-10",
            ),
            # Marked as canceled, but delivered after 70 days.
            make_order(
                5,
                "canceled",
                ts("2018-02-01", "00:00"),
                "junk",
                None,
                ts("2018-04-12", "00:00"),
                "2018-02-20",
            ),
            # Delivered five hours before purchase, with no items, payments or reviews.
            make_order(
                6,
                "delivered",
                ts("2018-02-03", "10:00"),
                ts("2018-02-03", "10:30"),
                ts("2018-02-04", "10:00"),
                ts("2018-02-03", "05:00"),
                "2018-02-15",
            ),
        ],
        CUSTOMERS: records(
            "customer_id customer_unique_id customer_city customer_state",
            ("c1", "u1", "northport", "NO"),
            ("c2", "u2", "southport", "SO"),
            ("c3", "u1", "northport", "NO"),
            ("c4", "u3", "Southport", "SO"),
            ("c5", "u4", "northport", "NO"),
            ("c6", "u5", "northport", "NO"),
        ),
        SELLERS: records("seller_id seller_state", ("s1", "NO"), ("s2", "WE")),
        PRODUCTS: records(
            "product_id product_category_name product_weight_g",
            ("p1", "livros", 500.0),
            ("p2", "sem_traducao", 0.0),
            ("p3", None, None),
        ),
        CATEGORY_TRANSLATION: records(
            "product_category_name product_category_name_english", ("livros", "books")
        ),
        ORDER_ITEMS: records(
            "order_id order_item_id product_id seller_id price freight_value",
            ("o1", 1, "p1", "s1", 90.0, 10.0),
            ("o1", 2, "p1", "s2", 45.0, 5.0),
            ("o2", 1, "p2", "s1", 40.0, 10.0),
            ("o3", 1, "p1", "s1", 180.0, 20.0),
            ("o4", 1, "p3", "s2", 90.0, 10.0),
            ("o5", 1, "p2", "s2", 25.0, 5.0),
            ("o9", 1, "p1", "s1", 999.0, 1.0),
        ),
        ORDER_PAYMENTS: records(
            "order_id payment_sequential payment_type payment_installments payment_value",
            ("o1", 1, "credit_card", 1, 100.0),
            ("o1", 2, "voucher", 1, 50.0),
            ("o2", 1, "credit_card", 2, 50.0),
            ("o3", 1, "credit_card", 2, 200.0),
            ("o4", 1, "bank_slip", 1, 100.0),
            ("o5", 1, "voucher", 0, 0.0),
        ),
        ORDER_REVIEWS: records(
            "review_id order_id review_score review_comment_message",
            ("r1", "o1", 5, 'great, "came"\nearly'),
            ("r2", "o1", 4, None),
            ("r3", "o2", 2, None),
            ("r3", "o3", 2, None),
            ("r4", "o4", 1, None),
        ),
    }


def generate_dirty_marketplace(order_count: int = 240, seed: int = 1) -> Marketplace:
    """Generate random rows with nulls, NaNs, duplicates, orphaned foreign keys, leap days and unparseable text."""
    return _DirtyMarketplaceGenerator(order_count, random.Random(seed)).build()


class _DirtyMarketplaceGenerator:
    _EDGE_DAYS = (
        "2015-12-31",
        "2016-02-28",
        "2016-02-29",
        "2017-02-28",
        "2017-03-01",
        "2017-10-15",
        "2019-01-01",
    )
    _CATEGORIES = {
        "livros": "books",
        "gibis": "books",
        "jogos": "games",
        "vinhos": "wine",
        "outros": None,
    }

    def __init__(self, order_count: int, rng: random.Random) -> None:
        self._order_count, self._chance = order_count, rng

    def build(self) -> Marketplace:
        count = self._order_count
        return {
            ORDERS: [self._order(f"o{i:04d}") for i in range(count)],
            ORDER_ITEMS: self._with_repeats([self._item() for _ in range(2 * count)]),
            ORDER_PAYMENTS: self._with_repeats([self._payment() for _ in range(count)]),
            ORDER_REVIEWS: self._with_repeats([self._review() for _ in range(count)]),
            ORDER_UPDATES: self._with_repeats(
                [self._update(i) for i in range(count // 2)]
            ),
            CUSTOMERS: [
                {
                    "customer_id": f"c{i:04d}",
                    "customer_unique_id": self._key("u", count // 2),
                    **self._at("customer"),
                }
                for i in range(count)
            ],
            SELLERS: [
                {"seller_id": f"s{i:04d}", **self._at("seller")} for i in range(14)
            ],
            PRODUCTS: [self._product(f"p{i:04d}") for i in range(30)],
            CATEGORY_TRANSLATION: records(
                " ".join(CATEGORY_TRANSLATION.raw_schema.names),
                *self._CATEGORIES.items(),
            ),
            GEOLOCATION: [
                {"geolocation_lat": self._amount(), **self._at("geolocation")}
                for _ in range(20)
            ],
        }

    def _order(self, order_id: str | None) -> dict:
        day = datetime(2016, 1, 1) + timedelta(days=self._chance.randrange(1_000))
        day = self._mostly(day, *map(datetime.fromisoformat, self._EDGE_DAYS))
        purchased_at = day + timedelta(seconds=self._chance.randrange(86_400))
        event_times = [
            purchased_at + timedelta(hours=self._chance.randint(-30, max_hours))
            for max_hours in (400, 200, 1_800, 900)
        ]
        return {
            "order_id": order_id,
            "customer_id": self._key("c", self._order_count),
            "order_status": self._mostly(
                "delivered", "canceled", "canceled", "Delivered", "delivered\xa0", None
            ),
            **dict(
                zip(
                    ORDERS.timestamp_columns,
                    map(self._text_of, (purchased_at, *event_times)),
                    strict=True,
                )
            ),
        }

    def _item(self) -> dict:
        return {
            "order_id": self._key("o", self._order_count),
            "order_item_id": self._mostly(self._chance.randint(1, 3), None),
            "product_id": self._key("p", 30),
            "seller_id": self._key("s", 14),
            "shipping_limit_date": self._text_of(datetime(2017, 10, 15, 0, 30)),
            "price": self._amount(),
            "freight_value": self._amount(),
        }

    def _payment(self) -> dict:
        return {
            "order_id": self._key("o", self._order_count),
            "payment_sequential": self._mostly(1, 2, None),
            "payment_type": self._mostly(
                self._chance.choice(["credit_card", "voucher"]),
                " voucher",
                "x" * 21,
                None,
            ),
            "payment_installments": self._mostly(self._chance.randint(1, 6), 0, None),
            "payment_value": self._amount(),
        }

    def _review(self) -> dict:
        return {
            "review_id": self._key("r", 2 * self._order_count),
            "order_id": self._key("o", self._order_count),
            "review_score": self._mostly(self._chance.randint(1, 5), None),
            "review_comment_title": self._mostly(None, "", *EDGE_CASE_STRINGS),
            "review_comment_message": self._chance.choice(
                [None, "", *EDGE_CASE_STRINGS]
            ),
            "review_creation_date": self._text_of(datetime(2018, 2, 17, 23, 30)),
            "review_answer_timestamp": self._text_of(datetime(2018, 2, 18, 9, 0)),
        }

    def _update(self, update_id: int) -> dict:
        order_id = f"o{self._order_count + self._chance.randint(-30, 10):04d}"  # An existing or a new order.
        exported_at = datetime(2018, 11, 4) + timedelta(hours=self._chance.randrange(6))
        return {
            "update_id": update_id,
            "exported_at": exported_at,
            **self._order(self._mostly(order_id, None)),
        }

    def _product(self, product_id: str) -> dict:
        metrics = {
            name: self._mostly(float(self._chance.randint(1, 99)), 0.0, math.nan, None)
            for name in PRODUCTS.raw_schema.names[2:]
        }
        category = self._mostly(
            self._chance.choice(list(self._CATEGORIES)), "Livros", " ", None
        )
        return {"product_id": product_id, "product_category_name": category, **metrics}

    def _at(self, entity: str) -> dict:
        return {
            f"{entity}_zip_code_prefix": self._mostly(
                self._chance.randint(1_000, 99_999), None
            ),
            f"{entity}_city": self._mostly(
                "são nada", "SÃO NADA", "\N{EM SPACE}nada", "two\nlines", None
            ),
            f"{entity}_state": self._mostly(
                self._chance.choice(["NO", "NO", "SO", "WE"]), "no", "NO - rural", None
            ),
        }

    def _key(self, prefix: str, count: int) -> str | None:
        return self._mostly(
            f"{prefix}{self._chance.randrange(count):04d}",
            f"{prefix}-gone",
            f"{prefix}-lost",
            None,
        )

    def _amount(self) -> float | None:
        return self._mostly(
            self._chance.randint(1, 30_000) / 100, 0.0, -12.34, 0.3137, math.nan, None
        )

    def _text_of(self, timestamp: datetime) -> str | None:
        return self._mostly(
            f"{timestamp:%Y-%m-%d %H:%M:%S}", *UNPARSEABLE_TIMESTAMPS, *[None] * 5
        )

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows += self._chance.choices(rows, k=len(rows) // 10)
        self._chance.shuffle(rows)
        return rows

    def _mostly(self, default: object, *edge_cases: object) -> object:
        return (
            default if self._chance.random() < 0.85 else self._chance.choice(edge_cases)
        )


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
