"""Jobs that clean, parse, filter and flag raw order lines."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise import config
from spendwise.functions import calendar as cal
from spendwise.functions import text
from spendwise.operators import calendar, cleaning, encoding
from spendwise.session import broadcast_if_small, code_fingerprint, file_fingerprint, stored_table
from spendwise.sources import tables


def clean_lines(spark: SparkSession, base: str, whole_days: bool = False) -> DataFrame:
    """Cleaned order lines of ``base``."""
    return cleaning.clean_order_lines(tables.read_order_lines(spark, base), whole_days=whole_days)


def stored_clean_lines(
    spark: SparkSession, base: str, whole_days: bool = False, period: config.Period = config.TRAINING_YEAR
) -> DataFrame:
    """Cleaned order lines of ``base``, written once to the shared folder and then reused.

    Jobs that read the cleaned lines several times use this: the
    de-duplication shuffle runs once per set of input files and code,
    later reads prune columns, and the lineage is cut, so a lost executor
    does not force the cleaning to run again.
    """
    key = f"{order_lines_key(spark, base)}-{'whole_days' if whole_days else period.key()}"

    def build() -> DataFrame:
        raw = tables.read_order_lines(spark, base)
        return cleaning.clean_order_lines(raw, whole_days=whole_days, after=period.after, until=period.until, row_key=True)

    return stored_table(spark, "clean_order_lines", key, build)


def order_lines_key(spark: SparkSession, base: str) -> str:
    """Changes with the order lines of ``base`` and with this package's code."""
    path = tables.order_lines_path(spark, base)
    place = hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    return f"{place}-{file_fingerprint(spark, [path])}-{code_fingerprint()}"


def stored_vertical_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Vertical frequencies of the cleaned lines of ``base``, fitted once and then reused."""
    return stored_table(
        spark, "vertical_frequency", order_lines_key(spark, base),
        lambda: encoding.vertical_frequency(stored_clean_lines(spark, base)),
    )


def clean_next_year_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned lines of the year after the training period, with their order and customer numbers."""
    return cleaning.clean_order_lines(
        tables.read_order_lines(spark, base),
        after=config.PERIOD_UNTIL,
        until=config.PERIOD_UNTIL.replace(year=config.PERIOD_UNTIL.year + 1),
        identifiers=[c for c in config.IDENTIFIER_COLUMNS if c not in ("order_id", "cust_id")],
    )


def clean_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated lines of the modelled sub-categories in the training period."""
    return clean_lines(spark, base)


def filter_subcategories(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines of the three modelled sub-categories, all columns, repeats kept."""
    return cleaning.filter_subcategories(tables.read_order_lines(spark, base))


def deduplicate_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw lines of the modelled sub-categories once identifiers are dropped."""
    raw = cleaning.filter_subcategories(tables.read_order_lines(spark, base))
    return cleaning.deduplicate(raw)


def blank_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines with empty and all-white-space text cells turned into null."""
    return cleaning.blank_text_to_null(tables.read_order_lines(spark, base))


def parse_gmv(spark: SparkSession, base: str) -> DataFrame:
    """GMV text of every raw line and the number it denotes, or null."""
    raw = tables.read_order_lines(spark, base)
    return raw.select("order_item_id", F.col("gmv").alias("gmv_text"), text.parse_decimal("gmv").alias("gmv_value"))


def parse_order_date(spark: SparkSession, base: str) -> DataFrame:
    """Order-date text of every raw line and the local timestamp it denotes, or null."""
    raw = tables.read_order_lines(spark, base)
    return raw.select("order_item_id", "order_date", text.parse_timestamp("order_date").alias("order_ts"))


def _timed_lines(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_order_lines(spark, base)
    return raw.select("order_item_id", text.parse_timestamp("order_date").alias("order_ts")).where(
        F.col("order_ts").isNotNull()
    )


def filter_period(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines whose order time lies in the training period."""
    return _timed_lines(spark, base).where(cleaning.in_period("order_ts"))


def flag_paydays(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line with a valid order time, flagged when placed on a payday."""
    return _timed_lines(spark, base).withColumn("Pay_Day", cal.is_payday("order_ts"))


def flag_special_days(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line with a valid order time, flagged for sale days two ways."""
    lines = _timed_lines(spark, base)
    return calendar.flag_special_days(lines, tables.read_special_days(spark, base)).select(
        "order_item_id", "order_ts", "Special_day_holiday", "special_whole_day"
    )


def quarantine_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that cleaning rejects, with the first failing check."""
    return cleaning.quarantine_order_lines(tables.read_order_lines(spark, base))


def near_miss_subcategories(spark: SparkSession, base: str) -> DataFrame:
    """Sub-category spellings the exact filter drops that differ from a kept name only in case or padding."""
    raw = tables.read_order_lines(spark, base).where(
        F.col("product_analytic_sub_category").isNotNull() & ~cleaning.in_subcategories()
    )
    counts = raw.groupBy(F.col("product_analytic_sub_category").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    kept = F.create_map(*[x for name in config.MODELLED_SUBCATEGORIES for x in (F.lit(name.lower()), F.lit(name))])
    return counts.select(
        "raw_value", kept[text.normal_form("raw_value")].alias("matches"), "rows"
    ).where(F.col("matches").isNotNull())


def order_line_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines left after each cleaning stage, and lines with notable properties.

    The lines are read once.  Repeats are counted while they are removed, and
    lines of other sub-categories count as repeats of one empty line, so that
    their values are not shuffled.
    """
    modelled = F.coalesce(cleaning.in_subcategories(), F.lit(False))
    distinct_lines = (
        tables.read_order_lines(spark, base)
        .select(modelled.alias("modelled"), *[F.when(modelled, F.col(c)).alias(c) for c in config.DEDUP_COLUMNS])
        .groupBy("modelled", *config.DEDUP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    gmv_ok = text.parse_decimal("gmv").isNotNull()
    ts = text.parse_timestamp("order_date")
    parsed = distinct_lines.select(
        "modelled",
        "copies",
        gmv_ok.alias("gmv_ok"),
        (gmv_ok & ts.isNotNull()).alias("date_ok"),
        (gmv_ok & ts.isNotNull() & cleaning.in_period(ts)).alias("kept"),
        ts.alias("order_ts"),
        text.blank_to_null("product_analytic_vertical").alias("vertical"),
    )
    spend_months = tables.read_monthly_spend(spark, base).select("Year", "Month", F.lit(True).alias("has_spend"))
    spend_months = broadcast_if_small(spend_months.dropDuplicates(["Year", "Month"]))
    with_month = parsed.withColumn("Year", cal.year_of("order_ts")).withColumn("Month", cal.month_of("order_ts"))
    with_spend = with_month.join(spend_months, ["Year", "Month"], "left")
    flagged = calendar.flag_special_days(with_spend, tables.read_special_days(spark, base), whole_day_flag=None)
    kept = F.col("kept")
    stages = {
        "raw": F.coalesce(F.sum("copies"), F.lit(0)),
        "subcategory": F.coalesce(F.sum(F.when(F.col("modelled"), F.col("copies"))), F.lit(0)),
        "distinct": F.count_if("modelled"),
        "gmv_valid": F.count_if("gmv_ok"),
        "date_valid": F.count_if("date_ok"),
        "in_period": F.count_if(kept),
        "payday": F.count_if(kept & (cal.is_payday("order_ts") == 1)),
        "special_day": F.count_if(kept & (F.col("Special_day_holiday") == 1)),
        "null_spend": F.count_if(kept & F.col("has_spend").isNull()),
        "null_vertical": F.count_if(kept & F.col("vertical").isNull()),
    }
    counts = flagged.agg(*[count.alias(stage) for stage, count in stages.items()])
    entries = [
        F.struct(F.lit(n).alias("stage_no"), F.lit(stage).alias("stage"), F.col(stage).cast("bigint").alias("row_count"))
        for n, stage in enumerate(stages, 1)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def dedup_gmv_loss(spark: SparkSession, base: str) -> DataFrame:
    """Per month, lines and GMV before and after de-duplication.

    Repeats are counted while they are removed, so the lines are read once.
    """
    copies = (
        tables.read_order_lines(spark, base)
        .where(cleaning.passes_row_checks())
        .groupBy(*config.DEDUP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    ts = text.parse_timestamp("order_date")
    gmv = text.parse_decimal("gmv")
    return copies.groupBy(cal.year_of(ts).alias("Year"), cal.month_of(ts).alias("Month")).agg(
        F.sum("copies").alias("rows_all"),
        F.sum(gmv * F.col("copies")).alias("gmv_all"),
        F.count(F.lit(1)).alias("rows_clean"),
        F.sum(gmv).alias("gmv_clean"),
    )


# Reference SQL (DuckDB, over views named after the tables) stating what
# the cleaning jobs return.  The white-space class lists the Unicode
# White_Space characters, the set Java's (?U)\s matches.
SQL_WHITE_SPACE = r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

RAW_ORDER_LINES_SQL = """
SELECT fsn_id, order_date, order_id, order_item_id, gmv, units, deliverybdays, deliverycdays,
       order_payment_type AS payment_type, sla, cust_id, pincode, product_analytic_super_category,
       product_analytic_category, product_analytic_sub_category, product_analytic_vertical,
       product_mrp, product_procurement_sla
FROM order_lines
"""

PARSE_GMV_SQL_EXPR = (
    "CASE WHEN regexp_full_match(regexp_replace(gmv, '^WS+|WS+$', '', 'g'), '[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?') "
    "AND isfinite(TRY_CAST(regexp_replace(gmv, '^WS+|WS+$', '', 'g') AS DOUBLE)) "
    "THEN TRY_CAST(regexp_replace(gmv, '^WS+|WS+$', '', 'g') AS DOUBLE) END"
).replace("WS", SQL_WHITE_SPACE)

PARSE_DATE_SQL_EXPR = (
    "CASE WHEN regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?') "
    "AND NOT regexp_full_match(order_date, '.* 24:\\d{2}:\\d{2}') "
    "AND NOT starts_with(order_date, '0000') "
    "THEN TRY_CAST(order_date AS TIMESTAMP) END"
)

SUBCATEGORY_SQL_PREDICATE = "product_analytic_sub_category IN ('CameraAccessory', 'HomeAudio', 'GamingAccessory')"

PERIOD_SQL_PREDICATE = "ts > TIMESTAMP '2015-06-30 00:00:00' AND ts <= TIMESTAMP '2016-06-30 00:00:00'"

WHOLE_DAYS_SQL_PREDICATE = "CAST(ts AS DATE) BETWEEN DATE '2015-07-01' AND DATE '2016-06-30'"


def _blank_to_null_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{SQL_WHITE_SPACE}*') THEN NULL ELSE {c} END AS {c}"


DEDUP_SQL_COLUMNS = (
    "order_date, gmv, units, payment_type, sla, product_analytic_super_category, product_analytic_category, "
    "product_analytic_sub_category, product_analytic_vertical, product_mrp, product_procurement_sla"
)

DEDUPLICATE_ORDER_LINES_SQL = f"""
SELECT DISTINCT {DEDUP_SQL_COLUMNS}
FROM ({RAW_ORDER_LINES_SQL}) raw
WHERE {SUBCATEGORY_SQL_PREDICATE}
"""


def clean_order_lines_sql(period_predicate: str = PERIOD_SQL_PREDICATE) -> str:
    """Reference SQL for cleaned order lines under a period predicate on ``ts``."""
    texts = ["order_date", "gmv", "payment_type", "product_analytic_super_category",
             "product_analytic_category", "product_analytic_sub_category", "product_analytic_vertical"]
    others = ["units", "sla", "product_mrp", "product_procurement_sla"]
    return f"""
SELECT ts AS order_ts, gmv_value AS gmv, units, payment_type, sla, product_analytic_super_category,
       product_analytic_category, product_analytic_sub_category, product_analytic_vertical,
       product_mrp, product_procurement_sla
FROM (
  SELECT *, {PARSE_GMV_SQL_EXPR} AS gmv_value, {PARSE_DATE_SQL_EXPR} AS ts
  FROM (SELECT {', '.join(_blank_to_null_sql(c) for c in texts)}, {', '.join(others)}
        FROM ({DEDUPLICATE_ORDER_LINES_SQL}) d) b
) p
WHERE gmv_value IS NOT NULL AND ts IS NOT NULL AND {period_predicate}
"""


CLEAN_ORDER_LINES_SQL = clean_order_lines_sql()

FILTER_SUBCATEGORIES_SQL = f"SELECT * FROM ({RAW_ORDER_LINES_SQL}) raw WHERE {SUBCATEGORY_SQL_PREDICATE}"

BLANK_TO_NULL_SQL = f"""
SELECT fsn_id, {_blank_to_null_sql('order_date')}, order_id, order_item_id, {_blank_to_null_sql('gmv')}, units,
       {_blank_to_null_sql('deliverybdays')}, {_blank_to_null_sql('deliverycdays')}, {_blank_to_null_sql('payment_type')},
       sla, cust_id, {_blank_to_null_sql('pincode')}, {_blank_to_null_sql('product_analytic_super_category')},
       {_blank_to_null_sql('product_analytic_category')}, {_blank_to_null_sql('product_analytic_sub_category')},
       {_blank_to_null_sql('product_analytic_vertical')}, product_mrp, product_procurement_sla
FROM ({RAW_ORDER_LINES_SQL}) raw
"""

PARSE_GMV_SQL = f"SELECT order_item_id, gmv AS gmv_text, {PARSE_GMV_SQL_EXPR} AS gmv_value FROM order_lines"

PARSE_ORDER_DATE_SQL = f"SELECT order_item_id, order_date, {PARSE_DATE_SQL_EXPR} AS order_ts FROM order_lines"

TIMED_LINES_SQL = f"SELECT order_item_id, {PARSE_DATE_SQL_EXPR} AS ts FROM order_lines"

FILTER_PERIOD_SQL = f"SELECT order_item_id, ts AS order_ts FROM ({TIMED_LINES_SQL}) t WHERE ts IS NOT NULL AND {PERIOD_SQL_PREDICATE}"

FLAG_PAYDAYS_SQL = f"""
SELECT order_item_id, ts AS order_ts, CASE WHEN day(ts) IN (1, 15) THEN 1 ELSE 0 END AS Pay_Day
FROM ({TIMED_LINES_SQL}) t WHERE ts IS NOT NULL
"""

FLAG_SPECIAL_DAYS_SQL = f"""
SELECT order_item_id, ts AS order_ts,
  CASE WHEN EXISTS (SELECT 1 FROM special_days s WHERE CAST(s.start_date AS TIMESTAMP) <= t.ts
                    AND t.ts <= CAST(s.end_date AS TIMESTAMP)) THEN 1 ELSE 0 END AS Special_day_holiday,
  CASE WHEN EXISTS (SELECT 1 FROM special_days s WHERE CAST(t.ts AS DATE) BETWEEN s.start_date AND s.end_date)
       THEN 1 ELSE 0 END AS special_whole_day
FROM ({TIMED_LINES_SQL}) t WHERE ts IS NOT NULL
"""

QUARANTINE_ORDER_LINES_SQL = f"""
SELECT * EXCLUDE (gmv_value, ts) FROM (
  SELECT *, CASE
      WHEN product_analytic_sub_category IS NULL OR NOT ({SUBCATEGORY_SQL_PREDICATE}) THEN 'subcategory'
      WHEN gmv_value IS NULL THEN 'gmv'
      WHEN ts IS NULL THEN 'order_date'
      WHEN NOT ({PERIOD_SQL_PREDICATE}) THEN 'period' END AS reason
  FROM (SELECT *, {PARSE_GMV_SQL_EXPR} AS gmv_value, {PARSE_DATE_SQL_EXPR} AS ts FROM ({RAW_ORDER_LINES_SQL}) r) p
) q WHERE reason IS NOT NULL
"""

NEAR_MISS_SUBCATEGORIES_SQL = f"""
SELECT raw_value, m.name AS matches, rows FROM (
  SELECT product_analytic_sub_category AS raw_value, count(*) AS rows FROM order_lines
  WHERE product_analytic_sub_category IS NOT NULL AND NOT ({SUBCATEGORY_SQL_PREDICATE})
  GROUP BY 1) c
JOIN (VALUES ('CameraAccessory'), ('HomeAudio'), ('GamingAccessory')) m(name)
  ON lower(regexp_replace(c.raw_value, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')) = lower(m.name)
"""

CHECKED_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {PARSE_GMV_SQL_EXPR} AS gmv_value, {PARSE_DATE_SQL_EXPR} AS ts FROM ({RAW_ORDER_LINES_SQL}) r) p
WHERE {SUBCATEGORY_SQL_PREDICATE} AND gmv_value IS NOT NULL AND ts IS NOT NULL AND {PERIOD_SQL_PREDICATE}
"""

DEDUP_GMV_LOSS_SQL = f"""
WITH a AS (SELECT CAST(year(ts) AS INT) AS Year, CAST(month(ts) AS INT) AS Month, count(*) AS rows_all,
                  sum(gmv_value) AS gmv_all FROM ({CHECKED_ROWS_SQL}) c GROUP BY 1, 2),
     b AS (SELECT CAST(year(order_ts) AS INT) AS Year, CAST(month(order_ts) AS INT) AS Month, count(*) AS rows_clean,
                  sum(gmv) AS gmv_clean FROM ({CLEAN_ORDER_LINES_SQL}) c GROUP BY 1, 2)
SELECT a.Year, a.Month, rows_all, gmv_all, coalesce(rows_clean, 0) AS rows_clean, coalesce(gmv_clean, 0.0) AS gmv_clean
FROM a LEFT JOIN b USING (Year, Month)
"""

ORDER_LINE_QUALITY_REPORT_SQL = f"""
WITH d AS (
  SELECT {PARSE_GMV_SQL_EXPR} AS gmv_value, {PARSE_DATE_SQL_EXPR} AS ts,
         CASE WHEN regexp_full_match(product_analytic_vertical, '{SQL_WHITE_SPACE}*') THEN NULL
              ELSE product_analytic_vertical END AS vertical
  FROM ({DEDUPLICATE_ORDER_LINES_SQL}) x),
k AS (SELECT * FROM d WHERE gmv_value IS NOT NULL AND ts IS NOT NULL AND {PERIOD_SQL_PREDICATE})
SELECT * FROM (VALUES
  (1, 'raw', (SELECT count(*) FROM order_lines)),
  (2, 'subcategory', (SELECT count(*) FROM order_lines WHERE {SUBCATEGORY_SQL_PREDICATE})),
  (3, 'distinct', (SELECT count(*) FROM d)),
  (4, 'gmv_valid', (SELECT count(*) FROM d WHERE gmv_value IS NOT NULL)),
  (5, 'date_valid', (SELECT count(*) FROM d WHERE gmv_value IS NOT NULL AND ts IS NOT NULL)),
  (6, 'in_period', (SELECT count(*) FROM k)),
  (7, 'payday', (SELECT count(*) FROM k WHERE day(ts) IN (1, 15))),
  (8, 'special_day', (SELECT count(*) FROM k WHERE EXISTS (SELECT 1 FROM special_days s
        WHERE CAST(s.start_date AS TIMESTAMP) <= k.ts AND k.ts <= CAST(s.end_date AS TIMESTAMP)))),
  (9, 'null_spend', (SELECT count(*) FROM k WHERE NOT EXISTS (SELECT 1 FROM monthly_spend m
        WHERE m.Year = year(k.ts) AND m.Month = month(k.ts)))),
  (10, 'null_vertical', (SELECT count(*) FROM k WHERE vertical IS NULL))
) t(stage_no, stage, row_count)
"""
