"""Jobs about customers: order history as known at order time, and customers over any run of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwise.functions import text
from spendwise.operators import cleaning, customers
from spendwise.plans.cleaning import CHECKED_ROWS_SQL, order_lines_key
from spendwise.session import stored_table
from spendwise.sources import tables


def checked_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that pass the checks of cleaning, with their identifiers, parsed time and GMV; repeats included."""
    raw = tables.read_order_lines(spark, base).where(cleaning.passes_row_checks())
    return raw.select(
        "order_item_id", "order_id", "cust_id",
        text.parse_timestamp("order_date").alias("order_ts"), text.parse_decimal("gmv").alias("gmv"),
    )


def customer_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with its customer's earlier orders, their GMV, and the days since the last one."""
    return customers.with_order_history(checked_lines(spark, base).dropDuplicates(["order_item_id"]))


def customers_between_months(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct and returning customers of every run of months.

    Order lines are read once to store a summary of each month.
    """
    build = lambda: customers.monthly_summaries(checked_lines(spark, base))
    return customers.customers_between(stored_table(spark, "monthly_customers", order_lines_key(spark, base), build))


# Reference SQL (DuckDB).
CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT order_item_id, order_id, cust_id, ts, gmv_value FROM ({CHECKED_ROWS_SQL}) c)
SELECT l.order_item_id, l.order_id, l.cust_id, l.ts AS order_ts, l.gmv_value AS gmv,
       CASE WHEN l.cust_id IS NOT NULL THEN count(DISTINCT h.order_id) END AS earlier_orders,
       CASE WHEN l.cust_id IS NOT NULL THEN coalesce(sum(h.gmv_value), 0) END AS earlier_gmv,
       epoch(l.ts - max(h.ts)) / 86400 AS days_since_last_order
FROM l LEFT JOIN l h ON h.cust_id = l.cust_id AND h.order_id <> l.order_id AND h.ts < l.ts
GROUP BY l.order_item_id, l.order_id, l.cust_id, l.ts, l.gmv_value
"""
