"""Helpers for building small test tables and comparing results."""

import json
import math
import os
import random
import uuid
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import tables as T
from tillhouse.sources.readers import table_path

INPUT_TABLES = (
    *T.SHOP_TABLES,
    T.EVENT_REQUESTS,
    T.ORDER_REQUESTS,
    T.CART_ACTIONS,
    T.ORDER_DUMP,
    T.STARTER_CATALOG,
)
NOON = "2025-12-20 12:00:00"


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples, using a table definition or DDL string as the schema.

    Timestamps can be given as ISO strings and decimals as plain numbers.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(getattr(schema, "schema", schema))
    )

    def cast_value(value, data_type):
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    records = [
        {f.name: cast_value(v, f.type) for f, v in zip(arrow_schema, row, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), getattr(schema, "schema", schema)
    )


def write_parquet_file(folder, table, rows):
    """Atomically add one Parquet file to a folder."""
    os.makedirs(folder, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(table, rows), f"{folder}/.{filename}")
    os.rename(f"{folder}/.{filename}", f"{folder}/{filename}")
    return str(folder)


def write_shop_tables(folder, rows_by_table):
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            table_path(folder, table),
        )
    return str(folder)


def read_parquet_rows(folder, table):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(folder, table)).to_pylist()
    ]


def run_sql(folder, sql):
    """Run a DuckDB query against the folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{table_path(folder, table)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, comparing doubles and decimals with a tolerance of 1e-9."""

    def normalize_rows(rows):
        normalized = [
            tuple(float(v) if isinstance(v, Decimal) else v for v in row)
            for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: [
                f"{v + 0.0:.5e}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    def values_match(a, b):
        is_numeric = isinstance(a, float) and isinstance(b, (int, float))
        return a == b or (is_numeric and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))

    actual, expected = normalize_rows(
        actual.collect() if hasattr(actual, "collect") else actual
    ), normalize_rows(expected)
    assert len(actual) == len(expected)
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(values_match, a, e))
    ]
    assert not mismatches[:3]


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def make_product(product_id, stock=10, price=100):
    return (product_id, f"Watch {product_id}", "classic", price, stock, None, NOON)


def order(order_id, customer_id, total, created_at=NOON, status="confirmed"):
    return (order_id, customer_id, status, total, created_at)


def make_checkout_request(seq, *items, email="a@shop.example", **fields):
    """Build a checkout request for a fictional customer from (product_id, quantity[, unit_price]) tuples."""
    line_items = [
        dict(zip(("product_id", "quantity", "unit_price"), (*item, 10)))
        for item in items
    ]
    return (
        seq,
        NOON,
        json.dumps(
            {
                "customer_name": "A",
                "customer_email": email,
                "items": line_items,
                **fields,
            }
        ),
    )


def random_cart_actions(count):
    """Generate skewed random cart actions, plus 10% duplicates.

    The kiosk cart is a hot key that gets about half of the actions and is rarely cleared.
    Product 3 is not in the catalog.
    """
    rng, actions = random.Random(5), []
    for seq in rng.sample(range(-count, 10 * count), count):
        cart_id = rng.choice(["kiosk", f"cart {rng.randrange(count // 30)}"])
        reset_weight = 0.1 if cart_id == "kiosk" else 5
        action = rng.choices(
            ["add", "inc", "dec", "Add", "remove", "checkout"],
            [25, 25, 45, 3, reset_weight, reset_weight],
        )
        actions.append((seq, NOON, cart_id, rng.choice([1, 1, 1, 2, 3, None]), *action))
    return actions + rng.sample(actions, count // 10)
