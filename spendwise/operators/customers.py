"""What is known of customers: their history at each order, and summaries that count them over any months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DAY = 86_400
# A summary keeps up to 2**SUMMARY_SIZE customers, for an error of about 0.8%.
SUMMARY_SIZE = 14


def seconds(ts: Column) -> Column:
    """Whole seconds of a local timestamp since 1970, without a time zone."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * DAY + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _earlier(*keys: str) -> WindowSpec:
    """Rows with equal ``keys`` and an earlier time; the same time is not earlier."""
    return Window.partitionBy(*keys).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)


def with_order_history(lines: DataFrame) -> DataFrame:
    """Add what was known of each line's customer when it was ordered.

    ``lines`` holds each line once, with ``order_item_id``, ``order_id``,
    ``cust_id``, ``order_ts`` and ``gmv``.  The history of a line is its
    customer's lines of other orders at earlier times: ``earlier_orders``
    counts the orders, ``earlier_gmv`` adds up the lines, and
    ``days_since_last_order`` is the time since the latest of them.  All
    three are null without a customer.

    A customer may hold a large part of all lines.  Histories are therefore
    added up within each day, and days are then joined to the days before
    them, so that no task sees more than one day of a customer.
    """
    kept = lines.columns
    lines = lines.withColumns({
        "_at": seconds(F.col("order_ts")),
        "_day": F.to_date("order_ts"),
        "_exact": F.col("gmv").try_cast("decimal(28,8)"),
        # Lines without a customer have nothing in common.
        "_nobody": F.when(F.col("cust_id").isNull(), F.col("order_item_id")).otherwise(0),
    })

    # Amounts are added as decimals, so that taking some away again leaves no
    # rounding error.  If some are too large for that, floating-point sums count.
    amounts = {"amount": F.sum("_exact"), "large": F.count_if(F.col("_exact").isNull()), "gmv": F.sum("gmv")}

    # The line's own order, which does not count: its earlier lines, if it has any.
    order = ["cust_id", "_nobody", "order_id"]
    own = _earlier(*order)
    lines = lines.withColumns({
        "_own_before": F.max("_at").over(own),
        **{f"_own_{name}": total.over(own) for name, total in amounts.items()},
        "_opens": (F.row_number().over(Window.partitionBy(*order).orderBy("_at", "order_item_id")) == 1).cast("int"),
    })

    # Latest time with its highest order number, and with its lowest.
    sums = amounts | {
        "orders": F.sum("_opens"),
        "most": F.max(F.struct("_at", "order_id")),
        "least": F.max(F.struct("_at", F.bitwise_not("order_id").alias("inverse"))),
    }
    day = ["cust_id", "_nobody", "_day"]
    days = lines.where(F.col("cust_id").isNotNull()).groupBy(*day).agg(*[total.alias(name) for name, total in sums.items()])
    before = Window.partitionBy("cust_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*day, *[
        (F.max(name) if name in ("most", "least") else F.sum(name)).over(before).alias(f"_{name}_before") for name in sums
    ])
    lines = lines.withColumns({f"_{name}": total.over(_earlier(*day)) for name, total in sums.items()}).join(days, day, "left")

    both = lambda name: F.coalesce(F.col(f"_{name}"), F.lit(0)) + F.coalesce(F.col(f"_{name}_before"), F.lit(0))
    most, least = (F.greatest(f"_{name}", f"_{name}_before") for name in ("most", "least"))
    latest = most["_at"]
    several = most["order_id"] != F.bitwise_not(least["inverse"])
    # Since the own order's previous line, another order came only if it is the latest or as late.
    other = F.when(F.col("_own_before").isNull() | (latest > F.col("_own_before")) | several, latest)
    lines = lines.withColumn("_other", other)
    last = F.max("_other").over(Window.partitionBy(*order).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    amount, large, gmv = (both(name) - F.coalesce(F.col(f"_own_{name}"), F.lit(0)) for name in amounts)
    found = {
        "earlier_orders": (both("orders") - F.col("_own_before").isNotNull().cast("int")).cast("bigint"),
        "earlier_gmv": F.when(large == 0, amount.cast("double")).otherwise(gmv),
        "days_since_last_order": (F.col("_at") - last) / DAY,
    }
    return lines.select(*kept, *[F.when(F.col("cust_id").isNotNull(), value).alias(name) for name, value in found.items()])


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """``customers``: a sketch of the distinct customers of each ``month`` of ``lines``, of bounded size."""
    return lines.groupBy(F.trunc("order_ts", "month").alias("month")).agg(
        F.theta_sketch_agg("cust_id", SUMMARY_SIZE).alias("customers")
    )


def customers_between(summaries: DataFrame) -> DataFrame:
    """Distinct and returning customers of every run of months, from :func:`monthly_summaries` alone.

    A run goes ``from_month`` to ``to_month``, both included.  Customers
    return if they ordered in the last month and in an earlier one.
    """
    # One row for each month.
    months = F.broadcast(summaries)
    runs = (
        months.select(F.col("month").alias("from_month"))
        .join(months.select(F.col("month").alias("to_month"), F.col("customers").alias("last")), F.expr("from_month <= to_month"))
        .join(months, F.expr("month BETWEEN from_month AND to_month"))
    )
    before = F.theta_union_agg(F.when(F.col("month") < F.col("to_month"), F.col("customers")), SUMMARY_SIZE)
    found = runs.groupBy("from_month", "to_month").agg(
        F.theta_union_agg("customers", SUMMARY_SIZE).alias("all"), before.alias("before"), F.any_value("last").alias("last")
    )
    return found.select(
        "from_month",
        "to_month",
        F.theta_sketch_estimate("all").alias("customers_approx"),
        F.theta_sketch_estimate(F.theta_intersection("last", "before")).alias("returning_approx"),
    )
