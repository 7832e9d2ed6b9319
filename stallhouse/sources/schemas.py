"""Definitions of the eight source tables, with columns in file order. Schemas are declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stallhouse.functions.records import parse_or_fail

TEXT = StringType()
COUNT = IntegerType()
AMOUNT = DecimalType(10, 2)
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Source:
    """A marketplace source table, exported monthly or as a full snapshot. Its ``key`` is not enforced."""

    name: str
    key: tuple[str, ...]
    monthly: bool
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def header(self) -> str:
        return ",".join(self.columns)


ORDERS = Source(
    "orders",
    key=("order_id",),
    monthly=True,
    schema=columns(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
)
ORDER_ITEMS = Source(
    "order_items",
    key=("order_id", "order_item_id"),
    monthly=True,
    schema=columns(
        order_id=TEXT,
        order_item_id=COUNT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
)
PAYMENTS = Source(
    "payments",
    key=("order_id", "payment_sequential"),
    monthly=True,
    schema=columns(
        order_id=TEXT,
        payment_sequential=COUNT,
        payment_type=TEXT,
        payment_installments=COUNT,
        payment_value=AMOUNT,
    ),
)
REVIEWS = Source(
    "reviews",
    key=("order_id", "review_id"),
    monthly=True,
    schema=columns(
        review_id=TEXT,
        order_id=TEXT,
        review_score=COUNT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
)
CUSTOMERS = Source(
    "customers",
    key=("customer_id",),
    monthly=False,
    schema=columns(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
)
SELLERS = Source(
    "sellers",
    key=("seller_id",),
    monthly=False,
    schema=columns(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
)
PRODUCTS = Source(
    "products",
    key=("product_id",),
    monthly=False,
    # The "lenght" misspelling matches the source export.
    schema=columns(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=COUNT,
        product_description_lenght=COUNT,
        product_photos_qty=COUNT,
        product_weight_g=COUNT,
        product_length_cm=COUNT,
        product_height_cm=COUNT,
        product_width_cm=COUNT,
    ),
)
CATEGORY_TRANSLATION = Source(
    "category_translation",
    key=("product_category_name",),
    monthly=False,
    schema=columns(product_category_name=TEXT, product_category_name_english=TEXT),
)

MONTHLY_SOURCES = (ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS)
SNAPSHOT_SOURCES = (CUSTOMERS, SELLERS, PRODUCTS, CATEGORY_TRANSLATION)
ALL_SOURCES = MONTHLY_SOURCES + SNAPSHOT_SOURCES
SOURCES_BY_NAME = {source.name: source for source in ALL_SOURCES}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the schema's columns to their declared types, failing on unparseable strings. Other columns pass through."""
    actual_types = {column.name: column.dataType for column in df.schema}
    casts = {
        name: (
            parse_or_fail(name, target_type)
            if actual_types[name] == TEXT
            else col(name).cast(target_type)
        )
        for name, target_type in ((column.name, column.dataType) for column in schema)
        if actual_types[name] != target_type
    }
    return df.withColumns(casts) if casts else df
