"""Helpers for writing test tables and comparing results."""

from __future__ import annotations

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stallhouse.landing.archive import FILES_SCHEMA, RECORDS_SCHEMA
from stallhouse.models.catalog import Models
from stallhouse.sources.schemas import ALL_SOURCES, AMOUNT, SOURCES_BY_NAME, TIME
from stallhouse.sql_specs import prepend_spec_dependencies

SCHEMAS = {
    **{source.name: source.schema for source in ALL_SOURCES},
    "landing_files": FILES_SCHEMA,
    "landing_records": RECORDS_SCHEMA,
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. Missing columns are null; timestamps may be ISO strings and amounts plain numbers."""

    def cast_value(value, data_type):
        if value is not None and data_type == AMOUNT:
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if data_type == TIME and isinstance(value, str)
            else value
        )

    schema = SCHEMAS[table_name]
    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {
            field.name: cast_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        file_name = (
            f"raw_{name}.parquet" if name in SOURCES_BY_NAME else f"{name}.parquet"
        )
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), Path(data_dir) / file_name
        )
    return str(data_dir)


def make_raw_tables(spark, **tables):
    """Return a loader for in-memory raw tables. Omitted tables are empty."""
    return lambda source: spark.createDataFrame(
        make_arrow_table(source.name, tables.get(source.name, [])), source.schema
    )


def make_models(spark, **tables):
    return Models(spark, make_raw_tables(spark, **tables))


def order(
    order_id,
    purchased="2018-01-05 10:00",
    delivered="2018-01-10 14:00",
    promised="2018-01-15",
    **others,
):
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": purchased,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": promised,
        **others,
    }


def make_item(order_id, seller_id="s1", price=100, freight_value=10, **others):
    ids = {
        "order_id": order_id,
        "order_item_id": 1,
        "product_id": "p1",
        "seller_id": seller_id,
    }
    return {**ids, "price": price, "freight_value": freight_value, **others}


def payment(order_id, value=110, **others):
    defaults = {
        "payment_sequential": 1,
        "payment_type": "credit_card",
        "payment_installments": 1,
    }
    return {"order_id": order_id, **defaults, "payment_value": value, **others}


def make_review(review_id, order_id, score=5, created="2018-01-20", **others):
    timestamps = {"review_creation_date": created, "review_answer_timestamp": created}
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        **timestamps,
        **others,
    }


def seller(seller_id, city="lumford", state="xb"):
    return {
        "seller_id": seller_id,
        "seller_zip_code_prefix": "01234",
        "seller_city": city,
        "seller_state": state,
    }


def make_small_marketplace():
    """Return valid source tables in which one customer places two orders with one seller."""
    return {
        "orders": [
            order("o1"),
            order("o2", "2018-01-10 09:00", "2018-01-15 14:00", "2018-01-20"),
        ],
        "order_items": [
            make_item("o1", price=100, freight_value=10),
            make_item("o2", price=150, freight_value=12),
        ],
        "payments": [payment("o1", 110), payment("o2", 162)],
        "reviews": [make_review("r1", "o1", 5), make_review("r2", "o2", 4)],
        "customers": [
            {
                "customer_id": "c1",
                "customer_unique_id": "u1",
                "customer_zip_code_prefix": "00420",
            }
        ],
        "sellers": [seller("s1")],
        "products": [{"product_id": "p1", "product_category_name": "velturi"}],
        "category_translation": [
            {
                "product_category_name": "velturi",
                "product_category_name_english": "lamps",
            }
        ],
    }


def run_sql(data_dir, statement):
    """Run a statement in DuckDB over the Parquet tables in ``data_dir``. It may select from any SQL spec."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(prepend_spec_dependencies(statement)).to_arrow_table()


def fetch_sql_rows(data_dir, statement):
    return to_sorted_tuples(run_sql(data_dir, statement))


def to_sorted_tuples(result, *column_names):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, optionally selecting only the given columns."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(column_names) if column_names else table
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]),
        key=_sort_key(table.schema),
    )


def _sort_key(schema):
    indices_floats_last = sorted(
        range(len(schema)), key=lambda index: pa.types.is_floating(schema[index].type)
    )
    return lambda row: [
        (row[index] is None, 0 if row[index] is None else row[index])
        for index in indices_floats_last
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicate counts. Only floats are compared with a tolerance."""
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    if len(actual) != len(expected):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows, not {len(expected)}: +{list(extra)[:3]} -{list(missing)[:3]}"
        )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first: {mismatches[:2]}"


def assert_plan_scales(df):
    """Assert that the plan has no Cartesian product, nested loop join, row-at-a-time Python UDF or single-partition sort."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition",
        plan,
    )


def assert_matches_spec(df, spec_name, data_dir):
    """Assert that a query's plan scales and that its columns, types and rows match its SQL spec."""
    assert_plan_scales(df)
    actual = df.toArrow()
    expected = run_sql(data_dir, f"SELECT * FROM {spec_name}")
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


@contextmanager
def session_settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_shuffles(df):
    """Return each shuffle exchange and its subtree from a DataFrame's plan, with automatic broadcast joins disabled."""
    with session_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        nodes, shuffles = [
            df.select("*")._jdf.queryExecution().executedPlan().initialPlan()
        ], []
    while nodes:
        node = nodes.pop()
        shuffles += [node.toString()] * (node.nodeName() == "Exchange")
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles
