"""Jobs over scoring requests: features, validation and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise import config
from spendwise.functions import calendar as cal
from spendwise.operators import allocation, calendar, encoding, features, validation
from spendwise.plans import cleaning as cleaning_sql
from spendwise.plans.allocation import ALLOCATE_SPEND_SQL, VERTICAL_FREQUENCY_SQL
from spendwise.plans.cleaning import clean_lines, stored_clean_lines, stored_vertical_frequency
from spendwise.session import new_run_folder
from spendwise.sources import artifacts, tables


def prepare_request_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten model features of every request, with encodings fitted on the order lines."""
    # A broadcast table leaves the requests where they are; some verticals have a large share of them.
    frequency = artifacts.broadcast_if_small(stored_vertical_frequency(spark, base), artifacts.MAX_BROADCAST_VERTICALS)
    return features.request_features(tables.read_score_requests(spark, base), frequency)


def validate_requests(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Every request with the scoring-form rules it breaks.

    Invalid requests, with all their fields and violations, are also
    appended to the quarantine table at ``quarantine`` (by default a new
    folder below the checkpoint root).
    """
    checked = validation.validate_requests(tables.read_score_requests(spark, base))
    quarantine_requests(spark, base, quarantine)
    return checked.select("request_id", "received_at", "violations", "is_valid")


def quarantine_requests(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Append invalid requests, with their violations, to the table at ``output`` and return it."""
    output = output or new_run_folder(spark, "request_quarantine")
    checked = validation.validate_requests(tables.read_score_requests(spark, base))
    checked.where(~F.col("is_valid")).drop("is_valid").write.mode("append").parquet(output)
    return spark.read.parquet(output)


def unseen_request_levels(spark: SparkSession, base: str) -> DataFrame:
    """Request values of vertical, payment type and sub-category the encodings never saw."""
    clean = stored_clean_lines(spark, base)
    seen_verticals = clean.select(
        F.lit("product_analytic_vertical").alias("field"), F.col("product_analytic_vertical").alias("value")
    )
    seen_payment = clean.select(F.lit("payment_type").alias("field"), F.col("payment_type").alias("value"))
    seen_subcategory = clean.select(
        F.lit("product_analytic_sub_category").alias("field"), F.col("product_analytic_sub_category").alias("value")
    )
    seen = seen_verticals.unionByName(seen_payment).unionByName(seen_subcategory).where(
        F.col("value").isNotNull()
    ).distinct()
    requests = tables.read_score_requests(spark, base)
    fields = ["product_analytic_vertical", "payment_type", "product_analytic_sub_category"]
    exploded = requests.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("kv")
    ).select("kv.*")
    counts = exploded.groupBy("field", "value").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(seen, ["field", "value"], "left_anti")


def vertical_frequency_drift(spark: SparkSession, base: str) -> DataFrame:
    """Training frequency against request frequency for every vertical seen in either."""
    train = encoding.vertical_frequency(clean_lines(spark, base)).select(
        "product_analytic_vertical", F.col("frequency").alias("train_frequency")
    )
    requests = tables.read_score_requests(spark, base).where(F.col("product_analytic_vertical").isNotNull())
    counts = requests.groupBy("product_analytic_vertical").agg(F.count(F.lit(1)).alias("n"))
    request = encoding.share_of_total(counts, "n", "request_frequency").drop("n")
    return train.join(request, "product_analytic_vertical", "full_outer").select(
        "product_analytic_vertical",
        F.coalesce(F.col("train_frequency"), F.lit(0.0)).alias("train_frequency"),
        F.coalesce(F.col("request_frequency"), F.lit(0.0)).alias("request_frequency"),
    )


def request_calendar_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each request's month and sale-day flag agree with its order date."""
    requests = tables.read_score_requests(spark, base).where(F.col("order_date").isNotNull())
    flagged = calendar.flag_special_dates(requests, tables.read_special_days(spark, base), "order_date", "_special")
    return flagged.select(
        "request_id",
        "received_at",
        "order_date",
        F.coalesce(F.col("Month") == cal.month_of("order_date"), F.lit(False)).alias("month_matches"),
        F.coalesce(F.col("Special_day_holiday") == F.col("_special"), F.lit(False)).alias("special_matches"),
    )


def request_spend_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Supplied spend of each request against the allocation for its month and sub-category."""
    spend = tables.read_monthly_spend(spark, base)
    alloc = allocation.allocate_spend(clean_lines(spark, base), spend)
    requests = tables.read_score_requests(spark, base).where(
        F.col("order_date").isNotNull() & F.col("product_analytic_sub_category").isin(*config.MODELLED_SUBCATEGORIES)
    )
    dated = requests.select(
        "request_id",
        cal.year_of("order_date").alias("Year"),
        cal.month_of("order_date").alias("Month"),
        "product_analytic_sub_category",
        F.col("Marketing_spend_in_CR").alias("supplied_cr"),
    )
    lookup = F.broadcast(alloc.select(*allocation.GROUP_KEYS, F.col("allocated_spend_cr").alias("allocated_cr")))
    month_total = allocation.spend_lookup(spend).withColumnRenamed("Total_Investment_in_CR", "month_total_cr")
    joined = dated.join(lookup, list(allocation.GROUP_KEYS), "left").join(month_total, ["Year", "Month"], "left")
    return joined.select(
        "request_id", "Year", "Month", "product_analytic_sub_category", "supplied_cr", "allocated_cr",
        "month_total_cr", F.try_divide(F.col("supplied_cr"), F.col("allocated_cr")).alias("ratio"),
    )


# Reference SQL (DuckDB) for the request jobs.
_CLEAN = f"({cleaning_sql.CLEAN_ORDER_LINES_SQL})"

PREPARE_REQUEST_FEATURES_SQL = f"""
SELECT r.request_id, r.received_at, r.Month, r.sla, r.product_mrp, r.product_procurement_sla, r.Special_day_holiday,
       r.Marketing_spend_in_CR / day(last_day(r.order_date)) AS daily_proportional_investment_in_CR,
       CASE WHEN r.order_payment_type = 'Prepaid' THEN 1 ELSE 0 END AS Prepaid,
       f.frequency AS product_analytic_vertical_encoded,
       CASE WHEN r.product_analytic_sub_category = 'GamingAccessory' THEN 1 ELSE 0 END AS GamingAccessory,
       CASE WHEN r.product_analytic_sub_category = 'HomeAudio' THEN 1 ELSE 0 END AS HomeAudio
FROM score_requests r LEFT JOIN ({VERTICAL_FREQUENCY_SQL}) f ON f.product_analytic_vertical = r.product_analytic_vertical
"""

REQUEST_VIOLATIONS_SQL_EXPR = """list_filter([
    CASE WHEN order_date BETWEEN DATE '2015-07-01' AND DATE '2016-06-30' THEN NULL ELSE 'order_date' END,
    CASE WHEN Month BETWEEN 1 AND 12 THEN NULL ELSE 'Month' END,
    CASE WHEN sla >= 1 THEN NULL ELSE 'sla' END,
    CASE WHEN product_mrp >= 0 AND NOT isnan(product_mrp) THEN NULL ELSE 'product_mrp' END,
    CASE WHEN product_procurement_sla >= 0 THEN NULL ELSE 'product_procurement_sla' END,
    CASE WHEN Special_day_holiday IN (0, 1) THEN NULL ELSE 'Special_day_holiday' END,
    CASE WHEN order_payment_type IN ('Prepaid', 'COD') THEN NULL ELSE 'payment_type' END,
    CASE WHEN product_analytic_sub_category IN ('CameraAccessory', 'HomeAudio', 'GamingAccessory') THEN NULL
         ELSE 'product_analytic_sub_category' END,
    CASE WHEN Marketing_spend_in_CR >= 0 AND NOT isnan(Marketing_spend_in_CR) THEN NULL ELSE 'Marketing_spend_in_CR' END
  ], lambda x: x IS NOT NULL)"""

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, received_at, v AS violations, len(v) = 0 AS is_valid
FROM (SELECT request_id, received_at, {REQUEST_VIOLATIONS_SQL_EXPR} AS v FROM score_requests) t
"""

QUARANTINE_REQUESTS_SQL = f"""
SELECT * FROM (
  SELECT request_id, received_at, order_date, Month, sla, product_mrp, product_procurement_sla, Special_day_holiday,
         order_payment_type AS payment_type, product_analytic_vertical, product_analytic_sub_category,
         Marketing_spend_in_CR, {REQUEST_VIOLATIONS_SQL_EXPR} AS violations
  FROM score_requests) t
WHERE len(violations) > 0
"""

UNSEEN_REQUEST_LEVELS_SQL = f"""
WITH c AS {_CLEAN},
seen AS (
  SELECT DISTINCT 'product_analytic_vertical' AS field, product_analytic_vertical AS value FROM c WHERE product_analytic_vertical IS NOT NULL
  UNION SELECT DISTINCT 'payment_type', payment_type FROM c WHERE payment_type IS NOT NULL
  UNION SELECT DISTINCT 'product_analytic_sub_category', product_analytic_sub_category FROM c WHERE product_analytic_sub_category IS NOT NULL),
req AS (
  SELECT 'product_analytic_vertical' AS field, product_analytic_vertical AS value FROM score_requests
  UNION ALL SELECT 'payment_type', order_payment_type FROM score_requests
  UNION ALL SELECT 'product_analytic_sub_category', product_analytic_sub_category FROM score_requests)
SELECT field, value, count(*) AS requests FROM req
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.field = req.field AND s.value = req.value)
GROUP BY 1, 2
"""

VERTICAL_FREQUENCY_DRIFT_SQL = f"""
WITH t AS ({VERTICAL_FREQUENCY_SQL}),
r AS (SELECT product_analytic_vertical, count(*) / sum(count(*)) OVER () AS request_frequency
      FROM score_requests WHERE product_analytic_vertical IS NOT NULL GROUP BY 1)
SELECT coalesce(t.product_analytic_vertical, r.product_analytic_vertical) AS product_analytic_vertical,
       coalesce(t.frequency, 0.0) AS train_frequency, coalesce(r.request_frequency, 0.0) AS request_frequency
FROM t FULL OUTER JOIN r ON t.product_analytic_vertical = r.product_analytic_vertical
"""

REQUEST_CALENDAR_CHECK_SQL = """
SELECT request_id, received_at, order_date,
       coalesce(Month = month(order_date), false) AS month_matches,
       coalesce(Special_day_holiday = CASE WHEN EXISTS (SELECT 1 FROM special_days s
                 WHERE r.order_date BETWEEN s.start_date AND s.end_date) THEN 1 ELSE 0 END, false) AS special_matches
FROM score_requests r WHERE order_date IS NOT NULL
"""

REQUEST_SPEND_CONSISTENCY_SQL = f"""
SELECT r.request_id, CAST(year(r.order_date) AS INT) AS Year, CAST(month(r.order_date) AS INT) AS Month,
       r.product_analytic_sub_category, r.Marketing_spend_in_CR AS supplied_cr, a.allocated_spend_cr AS allocated_cr,
       sp.Total_Investment_in_CR AS month_total_cr, r.Marketing_spend_in_CR / nullif(a.allocated_spend_cr, 0) AS ratio
FROM score_requests r
LEFT JOIN ({ALLOCATE_SPEND_SQL}) a ON a.Year = year(r.order_date) AND a.Month = month(r.order_date)
     AND a.product_analytic_sub_category = r.product_analytic_sub_category
LEFT JOIN monthly_spend sp ON sp.Year = year(r.order_date) AND sp.Month = month(r.order_date)
WHERE r.order_date IS NOT NULL AND r.product_analytic_sub_category IN ('CameraAccessory', 'HomeAudio', 'GamingAccessory')
"""

