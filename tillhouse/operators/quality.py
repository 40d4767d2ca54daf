"""Data quality checks for the shop schema's unenforced constraints, and control totals for loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import COLLECTIONS, FUNNEL_STAGES, ORDER_STATUSES
from tillhouse.functions.numbers import line_amount, sum_or_zero
from tillhouse.sources import tables as T
from tillhouse.sources.tables import Table

# Constraints declared by the schema: foreign keys, allowed values, and maximum lengths in characters.
FOREIGN_KEYS = {
    T.ORDERS: {"customer_id": T.CUSTOMERS},
    T.ORDER_ITEMS: {"order_id": T.ORDERS, "product_id": T.PRODUCTS},
    T.EVENTS: {"customer_id": T.CUSTOMERS, "product_id": T.PRODUCTS},
}
ALLOWED_VALUES = {
    T.PRODUCTS: {"collection": COLLECTIONS},
    T.ORDERS: {"status": ORDER_STATUSES},
    T.EVENTS: {"event_type": FUNNEL_STAGES},
}
MAX_LENGTHS = {
    T.PRODUCTS: {"name": 100},
    T.CUSTOMERS: {"name": 100, "email": 150, "country": 60, "city": 60},
    T.EVENTS: {"session_id": 64},
}

# The amount column used to reconcile each table with the others.
CONTROL_AMOUNTS = {
    T.ORDERS: "total_chf",
    T.FACT_ORDERS: "total_chf",
    T.FACT_ORDER_ITEMS: "revenue",
    T.MART_RFM: "monetary",
    T.MART_MONTHLY_REVENUE: "revenue",
    T.MART_PRODUCT_PERF: "total_revenue",
}


def source_integrity_audit(sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the non-null values checked and the violations for each declared constraint."""
    results = [
        _audit_foreign_key(table, sources[table], column, sources[parent])
        for table, parents in FOREIGN_KEYS.items()
        for column, parent in parents.items()
    ]
    results += [
        _audit_values(table, sources[table])
        for table in {**ALLOWED_VALUES, **MAX_LENGTHS}
    ]
    return reduce(DataFrame.union, results)


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose total differs from the sum of their lines by a cent or more."""
    line_totals = items.groupBy("order_id").agg(
        F.sum(line_amount(F.col("unit_price"), F.col("quantity"))).alias("lines_chf"),
        F.count("*").alias("n_lines"),
    )
    return (
        orders.select(F.col("id").alias("order_id"), "total_chf")
        .join(line_totals, "order_id", "left")
        .fillna({"lines_chf": 0, "n_lines": 0})
        .filter(~F.col("total_chf").eqNullSafe(F.col("lines_chf")))
        .withColumn("difference_chf", F.col("total_chf") - F.col("lines_chf"))
    )


def control_totals(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count and the sum of its control amount, if it has one."""

    def compute_totals(table: Table) -> DataFrame:
        amount = (
            sum_or_zero(CONTROL_AMOUNTS[table])
            if table in CONTROL_AMOUNTS
            else F.lit(None)
        )
        return table_dfs[table].agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            amount.cast(T.MONEY_SUM).alias("amount_chf"),
        )

    return reduce(DataFrame.union, map(compute_totals, table_dfs))


def _audit_result(
    table: Table, column: str, rule: str, checked: Column, violations: Column
) -> Column:
    return F.struct(
        F.lit(table.name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        checked.alias("checked"),
        violations.alias("violations"),
    )


def _audit_foreign_key(
    table: Table, child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Count orphaned rows, pre-aggregating by foreign key so that each value is joined only once."""
    key_counts = (
        child_df.select(F.col(column).alias("id")).dropna().groupBy("id").count()
    )
    joined = key_counts.join(
        parent_df.select("id", F.lit(True).alias("found")), "id", "left"
    )
    orphan_count = sum_or_zero(F.when(F.col("found").isNull(), F.col("count")))
    result = _audit_result(
        table, column, "reference", sum_or_zero("count"), orphan_count
    )
    return joined.agg(result.alias("finding")).select("finding.*")


def _audit_values(table: Table, df: DataFrame) -> DataFrame:
    """Check all of a table's allowed-value and length constraints in a single scan."""
    rules = [
        (c, "allowed_values", ~F.col(c).isin(*allowed))
        for c, allowed in ALLOWED_VALUES.get(table, {}).items()
    ]
    rules += [
        (c, "max_length", F.length(c) > limit)
        for c, limit in MAX_LENGTHS.get(table, {}).items()
    ]
    results = [
        _audit_result(table, c, rule, F.count(c), F.count_if(is_violation))
        for c, rule, is_violation in rules
    ]
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))
