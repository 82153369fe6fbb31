"""Jobs that aggregate GMV by month and share the marketing budget."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwise import config
from spendwise.functions import calendar as cal
from spendwise.operators import allocation, calendar, cleaning, encoding, validation
from spendwise.plans import cleaning as cleaning_sql
from spendwise.plans.cleaning import clean_lines, stored_clean_lines
from spendwise.functions import text
from spendwise.sources import tables


def monthly_gmv(spark: SparkSession, base: str) -> DataFrame:
    """Line count and GMV per month and sub-category of cleaned lines."""
    return allocation.monthly_gmv(clean_lines(spark, base))


def allocate_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each month's spend shared among sub-categories by GMV, with the daily amount."""
    return allocation.allocate_spend(clean_lines(spark, base), tables.read_monthly_spend(spark, base))


def allocate_spend_whole_days(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`allocate_spend`, with the period judged by calendar date, July to June."""
    clean = clean_lines(spark, base, whole_days=True)
    return allocation.allocate_spend(clean, tables.read_monthly_spend(spark, base))


def attach_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned line with its sub-category's daily spend for the month."""
    clean = stored_clean_lines(spark, base)
    alloc = allocation.allocate_spend(clean, tables.read_monthly_spend(spark, base))
    return allocation.attach_daily_spend(clean, alloc).select(
        "order_ts", "Year", "Month", "product_analytic_sub_category", "gmv",
        "daily_proportional_investment_in_CR",
    )


def spend_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per spend month, whether the shared spend adds back up to the budget."""
    spend = tables.read_monthly_spend(spark, base)
    alloc = allocation.allocate_spend(clean_lines(spark, base), spend)
    return allocation.spend_reconciliation(spend, alloc)


def monthly_gmv_per_spend(spark: SparkSession, base: str) -> DataFrame:
    """GMV earned per crore of marketing spend, month by month."""
    return allocation.monthly_gmv_per_spend(tables.read_monthly_spend(spark, base), clean_lines(spark, base))


def gmv_by_payment_type(spark: SparkSession, base: str) -> DataFrame:
    """Monthly lines and GMV per sub-category and exact payment-type text."""
    clean = allocation.with_year_month(clean_lines(spark, base))
    return clean.groupBy("Year", "Month", "product_analytic_sub_category", "payment_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gmv").alias("gmv")
    )


def top_verticals_by_gmv(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The ``top`` verticals by GMV in each month and sub-category.

    Lines are aggregated per vertical first; the ranking window then sorts
    only those per-vertical totals within each group.
    """
    clean = allocation.with_year_month(clean_lines(spark, base)).where(
        F.col("product_analytic_vertical").isNotNull()
    )
    per_vertical = clean.groupBy(*allocation.GROUP_KEYS, "product_analytic_vertical").agg(
        allocation.exact_sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("lines")
    )
    order = Window.partitionBy(*allocation.GROUP_KEYS).orderBy(
        F.col("gmv").desc(), F.col("product_analytic_vertical").asc()
    )
    ranked = per_vertical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        *allocation.GROUP_KEYS, F.col("rank").cast("int").alias("rank"),
        "product_analytic_vertical", "gmv", "lines",
    )


def weekly_gmv_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    """Line count and GMV per ISO week and sub-category; weeks start on Monday and may be partial."""
    monday = F.date_sub(F.to_date("order_ts"), F.weekday(F.to_date("order_ts")))
    weekly = clean_lines(spark, base).groupBy(monday.alias("week_start"), "product_analytic_sub_category").agg(
        F.count(F.lit(1)).alias("lines"), allocation.exact_sum("gmv").alias("gmv")
    )
    # The year of a week is that of its Thursday.
    return weekly.select(
        F.year(F.date_add("week_start", 3)).alias("iso_year"), F.weekofyear("week_start").alias("iso_week"),
        "week_start", "product_analytic_sub_category", "lines", "gmv",
    )


def vertical_frequency_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Vertical frequencies fitted on each month alone, beside those of the whole period."""
    lines = allocation.with_year_month(clean_lines(spark, base)).where(F.col("product_analytic_vertical").isNotNull())
    counts = lines.groupBy("Year", "Month", "product_analytic_vertical").agg(F.count(F.lit(1)).alias("lines"))
    months = counts.groupBy("Year", "Month").agg(F.sum("lines").alias("month_lines"))
    year = encoding.share_of_total(
        counts.groupBy("product_analytic_vertical").agg(F.sum("lines").alias("year_lines")), "year_lines", "year_frequency"
    )
    return counts.join(months, ["Year", "Month"]).join(year, "product_analytic_vertical").select(
        "Year", "Month", "product_analytic_vertical", "lines",
        (F.col("lines") / F.col("month_lines")).alias("frequency"), "year_frequency",
    )


def gmv_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate GMV deciles per sub-category (rank error at most 1/accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    clean = clean_lines(spark, base)
    agg = clean.groupBy("product_analytic_sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("gmv", qs, accuracy).alias("values"),
    )
    zipped = agg.select(
        "product_analytic_sub_category", "lines",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("v"))).alias("z"),
    )
    return zipped.select(
        "product_analytic_sub_category", F.col("z.q").alias("q"), "lines", F.col("z.v").alias("gmv_quantile")
    )


def approx_monthly_customers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct customers per month and sub-category.

    Rows pass the row-by-row cleaning checks, repeats included.  The
    HyperLogLog++ sketch merges map-side, so the shuffle carries sketches,
    not customer ids.
    """
    raw = tables.read_order_lines(spark, base).where(cleaning.passes_row_checks())
    ts = text.parse_timestamp("order_date")
    return raw.groupBy(
        cal.year_of(ts).alias("Year"), cal.month_of(ts).alias("Month"), "product_analytic_sub_category"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("cust_id", rsd).alias("customers_approx"),
    )


def daily_gmv_series(spark: SparkSession, base: str) -> DataFrame:
    """Daily lines, units and GMV per sub-category, with sale-day and payday markers."""
    clean = clean_lines(spark, base)
    daily = clean.groupBy(F.to_date("order_ts").alias("order_day"), "product_analytic_sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gmv").alias("gmv"),
    )
    flagged = calendar.flag_special_dates(daily, tables.read_special_days(spark, base), "order_day", "is_special_day")
    return flagged.withColumn("is_payday", cal.is_payday("order_day"))


def _days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def special_day_gmv_uplift(
    spark: SparkSession,
    base: str,
    first_day: dt.date = config.YEAR_FIRST_DAY,
    last_day: dt.date = config.YEAR_LAST_DAY,
) -> DataFrame:
    """Average daily GMV on sale days against other days, per sub-category."""
    special = tables.read_special_days(spark, base)
    clean = clean_lines(spark, base).withColumn("order_day", F.to_date("order_ts"))
    in_year = clean.where(F.col("order_day").between(F.lit(first_day), F.lit(last_day)))
    flagged = calendar.flag_special_dates(in_year, special, "order_day", "is_special")
    sums = flagged.groupBy("product_analytic_sub_category").agg(
        F.coalesce(F.sum(F.when(F.col("is_special") == 1, F.col("gmv"))), F.lit(0.0)).alias("special_gmv"),
        F.coalesce(F.sum(F.when(F.col("is_special") == 0, F.col("gmv"))), F.lit(0.0)).alias("other_gmv"),
    )
    total_days = (last_day - first_day).days + 1
    special_n = calendar.count_days_in(special, first_day, last_day)
    with_n = sums.withColumn("special_days_n", special_n.cast("int")).withColumn(
        "other_days_n", (F.lit(total_days) - special_n).cast("int")
    )
    per_special = F.try_divide(F.col("special_gmv"), F.col("special_days_n"))
    per_other = F.try_divide(F.col("other_gmv"), F.col("other_days_n"))
    return with_n.select(
        "product_analytic_sub_category", "special_days_n", "other_days_n",
        per_special.alias("gmv_per_special_day"), per_other.alias("gmv_per_other_day"),
        F.try_divide(per_special, per_other).alias("uplift"),
    )


def payday_gmv_effect(
    spark: SparkSession,
    base: str,
    first_day: dt.date = config.YEAR_FIRST_DAY,
    last_day: dt.date = config.YEAR_LAST_DAY,
) -> DataFrame:
    """Average daily GMV on paydays against other days, per sub-category."""
    days = _days_between(first_day, last_day)
    paydays_n = sum(1 for d in days if d.day in config.PAYDAYS)
    other_n = len(days) - paydays_n
    clean = clean_lines(spark, base).withColumn("order_day", F.to_date("order_ts"))
    in_year = clean.where(F.col("order_day").between(F.lit(first_day), F.lit(last_day)))
    payday = cal.is_payday("order_day") == 1
    sums = in_year.groupBy("product_analytic_sub_category").agg(
        F.coalesce(F.sum(F.when(payday, F.col("gmv"))), F.lit(0.0)).alias("payday_gmv"),
        F.coalesce(F.sum(F.when(~payday, F.col("gmv"))), F.lit(0.0)).alias("other_gmv"),
    )
    per_payday = F.try_divide(F.col("payday_gmv"), F.lit(float(paydays_n)))
    per_other = F.try_divide(F.col("other_gmv"), F.lit(float(other_n)))
    return sums.select(
        "product_analytic_sub_category",
        per_payday.alias("gmv_per_payday"),
        per_other.alias("gmv_per_other_day"),
        F.try_divide(per_payday, per_other).alias("ratio"),
    )


def expand_special_days(spark: SparkSession, base: str) -> DataFrame:
    """Every day covered by the sale calendar with the occasions covering it."""
    return calendar.expand_special_days(tables.read_special_days(spark, base))


def validate_special_days(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of sale events whose ranges overlap, with the shared days."""
    return calendar.overlapping_ranges(tables.read_special_days(spark, base))


def validate_spend_table(spark: SparkSession, base: str) -> DataFrame:
    """Every monthly spend row with the rules it breaks."""
    return validation.validate_spend_table(tables.read_monthly_spend(spark, base))


def vertical_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Frequency encoding of product verticals over cleaned lines."""
    return encoding.vertical_frequency(clean_lines(spark, base))


def encoding_levels(spark: SparkSession, base: str) -> DataFrame:
    """Indicator levels of payment type and sub-category, baseline dropped."""
    return encoding.encoding_levels(clean_lines(spark, base))


def vertical_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Verticals the frequency encoding keeps apart that differ only in case or padding."""
    lines = clean_lines(spark, base).where(F.col("product_analytic_vertical").isNotNull())
    per_vertical = lines.groupBy("product_analytic_vertical").agg(F.count(F.lit(1)).alias("lines"))
    forms = per_vertical.groupBy(text.normal_form("product_analytic_vertical").alias("normal_form")).agg(
        F.array_sort(F.collect_list("product_analytic_vertical")).alias("variants"),
        F.sum("lines").alias("lines"),
    )
    return forms.where(F.size("variants") >= 2)


# Reference SQL (DuckDB, over views named after the tables) stating what
# the jobs above return.
_CLEAN = f"({cleaning_sql.CLEAN_ORDER_LINES_SQL})"
_CLEAN_WHOLE_DAYS = f"({cleaning_sql.clean_order_lines_sql(cleaning_sql.WHOLE_DAYS_SQL_PREDICATE)})"


def _allocate_spend_sql(clean: str) -> str:
    return f"""
WITH m AS (SELECT CAST(year(order_ts) AS INT) AS Year, CAST(month(order_ts) AS INT) AS Month,
                  product_analytic_sub_category, sum(gmv) AS gmv FROM {clean} c GROUP BY 1, 2, 3),
s AS (SELECT *, sum(gmv) OVER (PARTITION BY Year, Month) AS month_gmv FROM m)
SELECT s.Year, s.Month, product_analytic_sub_category, gmv, month_gmv,
       gmv / nullif(month_gmv, 0) AS gmv_share, sp.Total_Investment_in_CR,
       gmv / nullif(month_gmv, 0) * sp.Total_Investment_in_CR AS allocated_spend_cr,
       CAST(day(last_day(make_date(s.Year, s.Month, 1))) AS INT) AS days_in_month,
       gmv / nullif(month_gmv, 0) * sp.Total_Investment_in_CR / day(last_day(make_date(s.Year, s.Month, 1))) AS daily_spend_cr
FROM s LEFT JOIN monthly_spend sp ON sp.Year = s.Year AND sp.Month = s.Month
"""


ALLOCATE_SPEND_SQL = _allocate_spend_sql(_CLEAN)
ALLOCATE_SPEND_WHOLE_DAYS_SQL = _allocate_spend_sql(_CLEAN_WHOLE_DAYS)

MONTHLY_GMV_SQL = f"""
SELECT CAST(year(order_ts) AS INT) AS Year, CAST(month(order_ts) AS INT) AS Month, product_analytic_sub_category,
       count(*) AS lines, sum(gmv) AS gmv
FROM {_CLEAN} c GROUP BY 1, 2, 3
"""

ATTACH_DAILY_SPEND_SQL = f"""
SELECT order_ts, CAST(year(order_ts) AS INT) AS Year, CAST(month(order_ts) AS INT) AS Month,
       c.product_analytic_sub_category, c.gmv, a.daily_spend_cr AS daily_proportional_investment_in_CR
FROM {_CLEAN} c LEFT JOIN ({ALLOCATE_SPEND_SQL}) a
  ON a.Year = year(order_ts) AND a.Month = month(order_ts) AND a.product_analytic_sub_category = c.product_analytic_sub_category
"""

SPEND_RECONCILIATION_SQL = f"""
SELECT sp.Year, sp.Month, sp.Total_Investment_in_CR AS spend, a.month_gmv, a.allocated_cr,
       coalesce(a.subcategories, 0) AS subcategories
FROM monthly_spend sp LEFT JOIN (
  SELECT Year, Month, sum(gmv) AS month_gmv, sum(allocated_spend_cr) AS allocated_cr, count(*) AS subcategories
  FROM ({ALLOCATE_SPEND_SQL}) x GROUP BY 1, 2) a ON a.Year = sp.Year AND a.Month = sp.Month
"""

MONTHLY_GMV_PER_SPEND_SQL = f"""
SELECT sp.Year, sp.Month, sp.Total_Investment_in_CR AS spend, coalesce(g.month_gmv, 0.0) AS month_gmv,
       coalesce(g.month_gmv, 0.0) / nullif(sp.Total_Investment_in_CR, 0) AS gmv_per_cr
FROM monthly_spend sp LEFT JOIN (
  SELECT year(order_ts) AS Year, month(order_ts) AS Month, sum(gmv) AS month_gmv FROM {_CLEAN} c GROUP BY 1, 2) g
  ON g.Year = sp.Year AND g.Month = sp.Month
"""

GMV_BY_PAYMENT_TYPE_SQL = f"""
SELECT CAST(year(order_ts) AS INT) AS Year, CAST(month(order_ts) AS INT) AS Month, product_analytic_sub_category,
       payment_type, count(*) AS lines, sum(gmv) AS gmv
FROM {_CLEAN} c GROUP BY 1, 2, 3, 4
"""

TOP_VERTICALS_BY_GMV_SQL = f"""
SELECT Year, Month, product_analytic_sub_category, CAST(rank AS INT) AS rank, product_analytic_vertical, gmv, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY Year, Month, product_analytic_sub_category
                               ORDER BY gmv DESC, product_analytic_vertical COLLATE "binary" ASC) AS rank
  FROM (SELECT CAST(year(order_ts) AS INT) AS Year, CAST(month(order_ts) AS INT) AS Month, product_analytic_sub_category,
               product_analytic_vertical, sum(gmv) AS gmv, count(*) AS lines
        FROM {_CLEAN} c WHERE product_analytic_vertical IS NOT NULL GROUP BY 1, 2, 3, 4) v
) r WHERE rank <= 5
"""

DAILY_GMV_SERIES_SQL = f"""
SELECT d.*, CASE WHEN EXISTS (SELECT 1 FROM special_days s WHERE d.order_day BETWEEN s.start_date AND s.end_date)
                 THEN 1 ELSE 0 END AS is_special_day,
       CASE WHEN day(order_day) IN (1, 15) THEN 1 ELSE 0 END AS is_payday
FROM (SELECT CAST(order_ts AS DATE) AS order_day, product_analytic_sub_category, count(*) AS lines,
             CAST(sum(units) AS BIGINT) AS units, sum(gmv) AS gmv FROM {_CLEAN} c GROUP BY 1, 2) d
"""

SPECIAL_DAY_GMV_UPLIFT_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2015-07-01', DATE '2016-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
flags AS (SELECT day, EXISTS (SELECT 1 FROM special_days s WHERE day BETWEEN s.start_date AND s.end_date) AS special FROM days),
n AS (SELECT CAST(count(*) FILTER (WHERE special) AS INT) AS sn, CAST(count(*) FILTER (WHERE NOT special) AS INT) AS onn FROM flags),
g AS (SELECT product_analytic_sub_category,
             coalesce(sum(gmv) FILTER (WHERE f.special), 0.0) AS sg, coalesce(sum(gmv) FILTER (WHERE NOT f.special), 0.0) AS og
      FROM {_CLEAN} c JOIN flags f ON f.day = CAST(c.order_ts AS DATE) GROUP BY 1)
SELECT product_analytic_sub_category, sn AS special_days_n, onn AS other_days_n,
       sg / nullif(sn, 0) AS gmv_per_special_day, og / nullif(onn, 0) AS gmv_per_other_day,
       (sg / nullif(sn, 0)) / nullif(og / nullif(onn, 0), 0) AS uplift
FROM g, n
"""

PAYDAY_GMV_EFFECT_SQL = f"""
WITH g AS (SELECT product_analytic_sub_category,
             coalesce(sum(gmv) FILTER (WHERE day(order_ts) IN (1, 15)), 0.0) AS pg,
             coalesce(sum(gmv) FILTER (WHERE day(order_ts) NOT IN (1, 15)), 0.0) AS og
      FROM {_CLEAN} c WHERE CAST(order_ts AS DATE) BETWEEN DATE '2015-07-01' AND DATE '2016-06-30' GROUP BY 1)
SELECT product_analytic_sub_category, pg / 24.0 AS gmv_per_payday, og / 342.0 AS gmv_per_other_day,
       (pg / 24.0) / nullif(og / 342.0, 0) AS ratio
FROM g
"""

EXPAND_SPECIAL_DAYS_SQL = """
SELECT day, list_sort(list(DISTINCT occasion)) AS occasions FROM (
  SELECT occasion, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM special_days WHERE end_date >= start_date) x
GROUP BY day
"""

VALIDATE_SPECIAL_DAYS_SQL = """
SELECT a.occasion AS occasion_a, b.occasion AS occasion_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
FROM special_days a JOIN special_days b
  ON a.occasion < b.occasion AND a.start_date <= b.end_date AND b.start_date <= a.end_date
WHERE a.end_date >= a.start_date AND b.end_date >= b.start_date
"""

VALIDATE_SPEND_TABLE_SQL = """
SELECT Year, Month, Total_Investment_in_CR,
       list_filter([CASE WHEN Year IS NULL OR Month IS NULL OR Month NOT BETWEEN 1 AND 12 THEN 'year_month' END,
                    CASE WHEN count(*) OVER (PARTITION BY Year, Month) > 1 THEN 'duplicate' END,
                    CASE WHEN Total_Investment_in_CR IS NULL OR Total_Investment_in_CR < 0
                              OR NOT isfinite(Total_Investment_in_CR) THEN 'spend' END], lambda x: x IS NOT NULL) AS problems,
       len(list_filter([CASE WHEN Year IS NULL OR Month IS NULL OR Month NOT BETWEEN 1 AND 12 THEN 'year_month' END,
                    CASE WHEN count(*) OVER (PARTITION BY Year, Month) > 1 THEN 'duplicate' END,
                    CASE WHEN Total_Investment_in_CR IS NULL OR Total_Investment_in_CR < 0
                              OR NOT isfinite(Total_Investment_in_CR) THEN 'spend' END], lambda x: x IS NOT NULL)) = 0 AS is_valid
FROM monthly_spend
"""

VERTICAL_FREQUENCY_SQL = f"""
SELECT product_analytic_vertical, count(*) AS lines,
       count(*) / sum(count(*)) OVER () AS frequency
FROM {_CLEAN} c WHERE product_analytic_vertical IS NOT NULL GROUP BY 1
"""

ENCODING_LEVELS_SQL = f"""
SELECT col AS "column", CAST(rn - 1 AS INT) AS position, level FROM (
  SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY level COLLATE "binary") AS rn FROM (
    SELECT DISTINCT 'payment_type' AS col, payment_type AS level FROM {_CLEAN} c WHERE payment_type IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'product_analytic_sub_category', product_analytic_sub_category FROM {_CLEAN} c
    WHERE product_analytic_sub_category IS NOT NULL) d) r
WHERE rn > 1
"""

VERTICAL_SPELLING_VARIANTS_SQL = f"""
SELECT normal_form, list_sort(list(product_analytic_vertical)) AS variants, sum(lines) AS lines FROM (
  SELECT product_analytic_vertical, count(*) AS lines,
         lower(regexp_replace(product_analytic_vertical, '^{cleaning_sql.SQL_WHITE_SPACE}+|{cleaning_sql.SQL_WHITE_SPACE}+$', '', 'g')) AS normal_form
  FROM {_CLEAN} c WHERE product_analytic_vertical IS NOT NULL GROUP BY 1) v
GROUP BY 1 HAVING count(*) >= 2
"""
