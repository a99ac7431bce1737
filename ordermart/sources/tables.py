"""Marketplace table definitions: raw and clean schemas, string length limits and primary keys."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is audited but not enforced, so strings are never truncated."""

    name: str
    type: DataType
    max_length: int | None = None
    exported_as_text: bool = False


@dataclass(frozen=True)
class Table:
    """A source table definition, including the derived columns added during cleaning."""

    name: str
    fields: tuple[Field, ...] = field(repr=False)
    added_fields: tuple[Field, ...] = field(default=(), repr=False)
    primary_key: str | None = None

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def clean_name(self) -> str:
        return f"{self.name}_clean"

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [
                StructField(f.name, TEXT if f.exported_as_text else f.type)
                for f in self.fields
            ]
        )

    @property
    def clean_schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.type) for f in self.fields + self.added_fields]
        )

    @property
    def timestamp_columns(self) -> list[str]:
        """The columns exported as strings and parsed to timestamps during cleaning."""
        return [f.name for f in self.fields if f.exported_as_text]

    @property
    def flag_columns(self) -> list[str]:
        return [f.name for f in self.added_fields if f.type == BOOLEAN]


def _id(name: str) -> Field:
    return Field(name, TEXT, max_length=50)


def _text_timestamp_field(name: str) -> Field:
    return Field(name, TIMESTAMP, exported_as_text=True)


# Export schemas. Column names match the source system, including the misspelling "lenght".
ORDERS = Table(
    "orders",
    primary_key="order_id",
    fields=(
        _id("order_id"),
        _id("customer_id"),
        Field("order_status", TEXT, max_length=20),
        _text_timestamp_field("order_purchase_timestamp"),
        _text_timestamp_field("order_approved_at"),
        _text_timestamp_field("order_delivered_carrier_date"),
        _text_timestamp_field("order_delivered_customer_date"),
        _text_timestamp_field("order_estimated_delivery_date"),
    ),
    added_fields=(
        Field("delivery_date_missing_flag", BOOLEAN),
        Field("approval_date_suspicious_flag", BOOLEAN),
        Field("delivery_time_days", DOUBLE),
        Field("extreme_delivery_delay_flag", BOOLEAN),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    fields=(
        _id("order_id"),
        Field("order_item_id", BIGINT),
        _id("product_id"),
        _id("seller_id"),
        _text_timestamp_field("shipping_limit_date"),
        Field("price", DOUBLE),
        Field("freight_value", DOUBLE),
    ),
)
ORDER_PAYMENTS = Table(
    "order_payments",
    fields=(
        _id("order_id"),
        Field("payment_sequential", INT),
        Field("payment_type", TEXT, max_length=20),
        Field("payment_installments", INT),
        Field("payment_value", DOUBLE),
    ),
)
ORDER_REVIEWS = Table(
    "order_reviews",
    fields=(
        _id("review_id"),
        _id("order_id"),
        Field("review_score", INT),
        Field("review_comment_title", TEXT, max_length=200),
        Field("review_comment_message", TEXT),
        _text_timestamp_field("review_creation_date"),
        _text_timestamp_field("review_answer_timestamp"),
    ),
    added_fields=(Field("shared_review_id_flag", BOOLEAN),),
)
CUSTOMERS = Table(
    "customers",
    primary_key="customer_id",
    fields=(
        _id("customer_id"),
        _id("customer_unique_id"),
        Field("customer_zip_code_prefix", BIGINT),
        Field("customer_city", TEXT, max_length=100),
        Field("customer_state", TEXT, max_length=5),
    ),
)
SELLERS = Table(
    "sellers",
    primary_key="seller_id",
    fields=(
        _id("seller_id"),
        Field("seller_zip_code_prefix", BIGINT),
        Field("seller_city", TEXT, max_length=100),
        Field("seller_state", TEXT, max_length=5),
    ),
)
PRODUCTS = Table(
    "products",
    primary_key="product_id",
    fields=(
        _id("product_id"),
        Field("product_category_name", TEXT, max_length=100),
        Field("product_name_lenght", DOUBLE),
        Field("product_description_lenght", DOUBLE),
        Field("product_photos_qty", DOUBLE),
        Field("product_weight_g", DOUBLE),
        Field("product_length_cm", DOUBLE),
        Field("product_height_cm", DOUBLE),
        Field("product_width_cm", DOUBLE),
    ),
    added_fields=(
        Field("zero_weight_flag", BOOLEAN),
        Field("missing_category_flag", BOOLEAN),
    ),
)
CATEGORY_TRANSLATION = Table(
    "category_translation",
    primary_key="product_category_name",
    fields=(
        Field("product_category_name", TEXT, max_length=100),
        Field("product_category_name_english", TEXT, max_length=100),
    ),
)
GEOLOCATION = Table(
    "geolocation",
    fields=(
        Field("geolocation_zip_code_prefix", BIGINT),
        Field("geolocation_lat", DOUBLE),
        Field("geolocation_lng", DOUBLE),
        Field("geolocation_city", TEXT),
        Field("geolocation_state", TEXT),
    ),
)
ORDER_UPDATES = Table(
    "order_updates",
    fields=(
        Field("update_id", BIGINT),
        Field("exported_at", TIMESTAMP),
        *ORDERS.fields,
    ),
    added_fields=ORDERS.added_fields,
)

# The tables that are cleaned, loaded and modelled. Geolocation is only used to geocode zip prefixes.
CORE_TABLES = (
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    CATEGORY_TRANSLATION,
)
EXPORTED_TABLES = (*CORE_TABLES, GEOLOCATION)
RAW_TABLES = (*EXPORTED_TABLES, ORDER_UPDATES)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of `df` to match `schema`.

    NaN is converted to null. The exports do not distinguish NaN from a missing value, but Spark does,
    and sorts NaN above every number.
    """

    def build_cast_expr(target_field: StructField) -> str:
        name = "`{}`".format(target_field.name.replace("`", "``"))
        expr = f"CAST({name} AS {target_field.dataType.simpleString()})"
        return (
            f"nanvl({expr}, NULL) AS {name}"
            if target_field.dataType == DOUBLE
            else f"{expr} AS {name}"
        )

    return df.selectExpr(*map(build_cast_expr, schema))
