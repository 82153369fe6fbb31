"""Declared schemas and readers for the input tables.

Each reader takes the folder that holds ``<name>.parquet`` and applies a
declared schema.  Spark would fill a column that the files lack with nulls,
so the columns are compared first and a missing one raises an error.  Parquet binds columns by
name, and only the columns a query uses are read.  Order lines may also come
as CSV exports, in a folder ``order_lines.csv``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendwise.sources.exports import read_csv_exports

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("fsn_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("gmv", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("deliverybdays", T.StringType()),
        T.StructField("deliverycdays", T.StringType()),
        T.StructField("order_payment_type", T.StringType()),
        T.StructField("sla", T.IntegerType()),
        T.StructField("cust_id", T.LongType()),
        T.StructField("pincode", T.StringType()),
        T.StructField("product_analytic_super_category", T.StringType()),
        T.StructField("product_analytic_category", T.StringType()),
        T.StructField("product_analytic_sub_category", T.StringType()),
        T.StructField("product_analytic_vertical", T.StringType()),
        T.StructField("product_mrp", T.DoubleType()),
        T.StructField("product_procurement_sla", T.IntegerType()),
    ]
)

# Column order of order lines once the payment column is renamed.
ORDER_LINE_COLUMNS: tuple[str, ...] = tuple(
    "payment_type" if f.name == "order_payment_type" else f.name for f in ORDER_LINES_SCHEMA.fields
)

MONTHLY_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Total_Investment_in_CR", T.DoubleType()),
    ]
)

SPECIAL_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("occasion", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("sla", T.IntegerType()),
        T.StructField("product_mrp", T.DoubleType()),
        T.StructField("product_procurement_sla", T.IntegerType()),
        T.StructField("Special_day_holiday", T.IntegerType()),
        T.StructField("order_payment_type", T.StringType()),
        T.StructField("product_analytic_vertical", T.StringType()),
        T.StructField("product_analytic_sub_category", T.StringType()),
        T.StructField("Marketing_spend_in_CR", T.DoubleType()),
    ]
)

REQUEST_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("gmv", T.DoubleType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


# Names that exports give to a declared column.
ALIASES = {"order_payment_type": "s1_fact.order_payment_type"}


def stored_schema(found: Collection[str], path: str, schema: T.StructType) -> T.StructType:
    """``schema`` under the names that the files at ``path`` use; ``ValueError`` if they lack a column."""
    names = {f.name: f.name if f.name in found else ALIASES.get(f.name, f.name) for f in schema}
    missing = [name for name, stored in names.items() if stored not in found]
    if missing:
        raise ValueError(f"table at {path} lacks columns: {missing}")
    return T.StructType([T.StructField(names[f.name], f.dataType) for f in schema])


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` in the declared schema; ``ValueError`` if it lacks a column."""
    stored = stored_schema(spark.read.parquet(path).columns, path, schema)
    return spark.read.schema(stored).parquet(path).toDF(*schema.names)


def rename_payment_column(df: DataFrame) -> DataFrame:
    """Call the payment column ``payment_type``, whichever export name it has."""
    for source_name in ("order_payment_type", "s1_fact.order_payment_type"):
        if source_name in df.columns:
            return df.withColumnRenamed(source_name, "payment_type")
    return df


def order_lines_path(spark: SparkSession, base: str) -> str:
    """Where the order lines of ``base`` are: ``order_lines.csv`` if there is such a folder, else the Parquet table."""
    exports = f"{base.rstrip('/')}/order_lines.csv"
    try:
        spark.read.text(exports)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return table_path(base, "order_lines")
    return exports


def read_order_lines_csv(
    spark: SparkSession, path: str | list[str], mode: str = "FAILFAST", multi_line: bool = True
) -> DataFrame:
    """Raw order lines from the CSV exports at ``path``, each file bound by its own header."""
    return rename_payment_column(read_csv_exports(spark, path, ORDER_LINES_SCHEMA, ALIASES, mode, multi_line))


def read_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw order lines with the payment column named ``payment_type``."""
    path = order_lines_path(spark, base)
    if path.endswith(".csv"):
        return read_order_lines_csv(spark, path)
    return rename_payment_column(read_declared(spark, path, ORDER_LINES_SCHEMA))


def read_monthly_spend(spark: SparkSession, base: str) -> DataFrame:
    """Marketing spend per calendar month, in crore."""
    return read_declared(spark, table_path(base, "monthly_spend"), MONTHLY_SPEND_SCHEMA)


def read_special_days(spark: SparkSession, base: str) -> DataFrame:
    """Sale events, each a range of whole calendar days."""
    return read_declared(spark, table_path(base, "special_days"), SPECIAL_DAYS_SCHEMA)


def read_score_requests(spark: SparkSession, base: str) -> DataFrame:
    """Scoring requests with the payment column named ``payment_type``."""
    df = read_declared(spark, table_path(base, "score_requests"), SCORE_REQUESTS_SCHEMA)
    return rename_payment_column(df)


def read_request_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order lines that followed from scoring requests."""
    return read_declared(spark, table_path(base, "request_orders"), REQUEST_ORDERS_SCHEMA)
