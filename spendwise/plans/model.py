"""Training, evaluation and scoring jobs for the GMV forest.

Training writes its artifacts (forest, encodings, the rows it used with
their held-out flag, and a summary) to a new folder below the checkpoint
root and, once complete, registers it under the input location and the
forest settings.  Evaluation and scoring jobs reuse the latest registered
fit instead of fitting again.  The written training rows also cut the
lineage of the cleaning stages, so the forest's repeated passes read a
plain table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise import config
from spendwise.functions import calendar as cal
from spendwise.operators import allocation, encoding, features, model, validation
from spendwise.operators.cleaning import ROW_KEY
from spendwise.operators.model import ForestParams
from spendwise.plans.cleaning import clean_lines, stored_clean_lines, stored_vertical_frequency
from spendwise.session import (
    checkpoint_root,
    code_fingerprint,
    file_fingerprint,
    latest_registered,
    new_run_folder,
    register,
)
from spendwise.sources import artifacts, tables
from spendwise.sources.artifacts import GmvModel

DEFAULT_PARAMS = ForestParams()
MULTIPLIERS: tuple[float, ...] = (0.0, 0.5, 1.0, 1.5, 2.0)


def fit_encodings(spark: SparkSession, clean: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Fit the vertical frequency table and indicator levels, write them to ``folder`` and read them back."""
    encoding.vertical_frequency(clean).write.mode("errorifexists").parquet(f"{folder}/vertical_frequency")
    encoding.encoding_levels(clean).write.mode("errorifexists").parquet(f"{folder}/levels")
    return spark.read.parquet(f"{folder}/vertical_frequency"), spark.read.parquet(f"{folder}/levels")


def prepare_training_features(
    spark: SparkSession, base: str, encodings: str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Ten features and the GMV label for every cleaned line, nulls kept.

    Vertical frequencies are fitted once for the same order lines and kept
    below the checkpoint root.  If ``encodings`` names a folder, they and
    the indicator levels are also written there, so that scoring can use
    them.  Columns of the cleaned lines named in ``keep`` come first.
    """
    clean = stored_clean_lines(spark, base)
    frequency = fit_encodings(spark, clean, encodings)[0] if encodings else stored_vertical_frequency(spark, base)
    return features.training_features(
        clean,
        tables.read_monthly_spend(spark, base),
        tables.read_special_days(spark, base),
        frequency=artifacts.broadcast_if_small(frequency, artifacts.MAX_BROADCAST_VERTICALS),
        keep=keep,
    )


def feature_null_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per feature and label, and rows training must leave out."""
    feats = prepare_training_features(spark, base)
    columns = [*config.FEATURES, config.LABEL]
    others = [c for c in config.FEATURES if c != encoding.ENCODED_VERTICAL]
    any_missing = F.lit(False)
    for c in others:
        any_missing = any_missing | F.col(c).isNull()
    counts = feats.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
        F.count_if(any_missing).alias("any_except_vertical"),
    )
    names = [*columns, "any_except_vertical"]
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature"), F.col(n).cast("bigint").alias("null_rows"))
        for i, n in enumerate(names)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def split_rows(feats: DataFrame, seed: int = config.SEED) -> DataFrame:
    """Rows the model uses, each with its repeatable held-out flag."""
    return model.with_held_out(features.model_ready(feats), seed=seed)


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Model rows with ``held_out`` set for about a fifth of them."""
    return split_rows(prepare_training_features(spark, base, keep=(ROW_KEY,))).drop(ROW_KEY)


def model_key(
    spark: SparkSession, base: str, params: ForestParams = DEFAULT_PARAMS, period: config.Period = config.TRAINING_YEAR
) -> str:
    """Registry key of the model trained on the current files of ``base`` with ``params``.

    The key changes when an input file or the package's code changes, so a
    registered model is never reused for other data or other code.
    """
    digest = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    lookups = [tables.table_path(base, name) for name in ("monthly_spend", "special_days")]
    files = file_fingerprint(spark, [tables.order_lines_path(spark, base), *lookups])
    return f"{digest}-{files}-{code_fingerprint()}-{params.key()}-{period.key()}"


def registry_path(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/gmv_model/registry"


def fit_gmv_model(
    spark: SparkSession,
    base: str,
    path: str,
    params: ForestParams = DEFAULT_PARAMS,
    period: config.Period = config.TRAINING_YEAR,
) -> GmvModel:
    """Fit encodings and forest on the ``period`` of ``base`` and write every artifact to ``path``."""
    clean = stored_clean_lines(spark, base, period=period)
    frequency, levels = fit_encodings(spark, clean, path)
    feats = features.training_features(
        clean,
        tables.read_monthly_spend(spark, base),
        tables.read_special_days(spark, base),
        frequency=artifacts.broadcast_if_small(frequency, artifacts.MAX_BROADCAST_VERTICALS),
        keep=(ROW_KEY, "order_ts"),
    )
    # Every join of the feature table keeps the row count, so the cleaned
    # lines, already written, give the total without a second feature pass.
    total = clean.agg(F.count(F.lit(1)).alias("lines_total"))
    total.write.mode("errorifexists").parquet(f"{path}/line_count")
    split_rows(feats, params.seed).write.mode("errorifexists").parquet(f"{path}/training_rows")

    rows = artifacts.read_training_rows(spark, path)
    forest = model.fit_forest(rows.where(~F.col("held_out")), params)
    result = GmvModel(forest, frequency, levels, path)
    forest.write().save(f"{path}/forest")

    train = rows.where(~F.col("held_out"))
    train_mean = train.select(F.avg(config.LABEL)).scalar()
    scored = model.predict(forest, rows.where(F.col("held_out")))
    errors = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col(config.LABEL)) ** 2)).alias("rmse_held_out"),
        F.sqrt(F.avg((F.col(config.LABEL) - train_mean) ** 2)).alias("rmse_baseline"),
    )
    counts = rows.agg(
        F.count(F.lit(1)).alias("lines_used"),
        F.count_if(~F.col("held_out")).alias("train_rows"),
        F.count_if("held_out").alias("held_out_rows"),
        F.avg(F.when(~F.col("held_out"), F.col(config.LABEL))).alias("train_mean_gmv"),
        F.min(F.when(~F.col("held_out"), F.col(config.LABEL))).alias("train_min_gmv"),
        F.max(F.when(~F.col("held_out"), F.col(config.LABEL))).alias("train_max_gmv"),
    )
    line_count = spark.read.parquet(f"{path}/line_count")
    summary = counts.select(
        line_count.select("lines_total").scalar().alias("lines_total"),
        "*",
        errors.select("rmse_held_out").scalar().alias("rmse_held_out"),
        errors.select("rmse_baseline").scalar().alias("rmse_baseline"),
    )
    artifacts.write_summary(summary, path)
    return result


def ensure_model(
    spark: SparkSession,
    base: str,
    params: ForestParams = DEFAULT_PARAMS,
    retrain: bool = False,
    period: config.Period = config.TRAINING_YEAR,
) -> GmvModel:
    """The model trained on ``base``: the latest registered fit, or a new one.

    Every fit writes to a new folder and is registered only once all its
    artifacts are written, so an interrupted fit is never picked up.
    """
    key = model_key(spark, base, params, period)
    path = None if retrain else latest_registered(spark, registry_path(spark), key)
    if path is None:
        path = new_run_folder(spark, f"gmv_model/{key}")
        fit_gmv_model(spark, base, path, params, period)
        register(spark, registry_path(spark), key, path)
    return artifacts.load_model(spark, path)


SUMMARY_COLUMNS = ("lines_total", "lines_used", "train_rows", "held_out_rows", "rmse_held_out", "rmse_baseline")


def train_gmv_model(
    spark: SparkSession, base: str, params: ForestParams = DEFAULT_PARAMS, period: config.Period = config.TRAINING_YEAR
) -> DataFrame:
    """Fit (or reuse) the forest and report line counts and held-out error."""
    gmv = ensure_model(spark, base, params, period=period)
    return artifacts.read_summary(spark, gmv.path).select(*SUMMARY_COLUMNS)


def train_and_score_period(
    spark: SparkSession,
    base: str,
    period: config.Period,
    predictions: str | None = None,
    quarantine: str | None = None,
    params: ForestParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Train on the order lines of ``period``, then check that period's requests and score the valid ones.

    Predictions are appended to ``predictions``, and invalid requests with
    their violations to ``quarantine``.  Returns the training report with the
    numbers of all and of valid requests.
    """
    gmv = ensure_model(spark, base, params, period=period)
    checked = validation.validate_requests(tables.read_score_requests(spark, base), period)
    valid = checked.where("is_valid").drop("violations", "is_valid")
    artifacts.write_predictions(score_requests(gmv, valid), predictions or new_run_folder(spark, "predictions"))
    invalid = checked.where(~F.col("is_valid")).drop("is_valid")
    invalid.write.mode("append").parquet(quarantine or new_run_folder(spark, "request_quarantine"))
    counts = checked.agg(F.count(F.lit(1)).alias("requests_total"), F.count_if("is_valid").alias("requests_valid"))
    return artifacts.read_summary(spark, gmv.path).select(*SUMMARY_COLUMNS).crossJoin(F.broadcast(counts))


def _held_out_predictions(spark: SparkSession, gmv: GmvModel) -> DataFrame:
    rows = artifacts.read_training_rows(spark, gmv.path).where(F.col("held_out")).drop("held_out")
    return model.predict(gmv.forest, rows)


def score_held_out_lines(spark: SparkSession, base: str, params: ForestParams = DEFAULT_PARAMS) -> DataFrame:
    """Predicted GMV of every held-out row, with its features and actual GMV."""
    gmv = ensure_model(spark, base, params)
    return _held_out_predictions(spark, gmv).select(*config.FEATURES, config.LABEL, "prediction")


def evaluate_holdout(spark: SparkSession, base: str, params: ForestParams = DEFAULT_PARAMS) -> DataFrame:
    """Held-out error overall and per sub-category, against the training mean."""
    gmv = ensure_model(spark, base, params)
    scored = _held_out_predictions(spark, gmv).withColumn(
        "product_analytic_sub_category", model.subcategory_from_indicators()
    )
    train_mean = artifacts.read_summary(spark, gmv.path).select("train_mean_gmv").scalar()
    err = F.col("prediction") - F.col(config.LABEL)
    grouped = scored.rollup("product_analytic_sub_category").agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.sqrt(F.avg(err**2)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err**2).alias("_sse"),
        (F.var_pop(config.LABEL) * F.count(F.lit(1))).alias("_sst"),
        F.sqrt(F.avg((F.col(config.LABEL) - train_mean) ** 2)).alias("rmse_baseline"),
    )
    return grouped.select(
        F.coalesce(F.col("product_analytic_sub_category"), F.lit("ALL")).alias("product_analytic_sub_category"),
        "held_out_rows",
        "rmse",
        "mae",
        F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
        "rmse_baseline",
    )


def predicted_vs_actual_monthly(spark: SparkSession, base: str, params: ForestParams = DEFAULT_PARAMS) -> DataFrame:
    """Summed predicted and actual GMV of held-out rows per month and sub-category."""
    gmv = ensure_model(spark, base, params)
    scored = _held_out_predictions(spark, gmv)
    return scored.groupBy("Month", model.subcategory_from_indicators().alias("product_analytic_sub_category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(config.LABEL).alias("actual_gmv"),
        F.sum("prediction").alias("predicted_gmv"),
    )


def forest_feature_importance(spark: SparkSession, base: str, params: ForestParams = DEFAULT_PARAMS) -> DataFrame:
    """Each feature's share of the forest's total impurity decrease."""
    gmv = ensure_model(spark, base, params)
    return spark.createDataFrame(
        model.feature_importances(gmv.forest), "position int, feature string, importance double"
    )


def spend_response_curve(
    spark: SparkSession,
    base: str,
    params: ForestParams = DEFAULT_PARAMS,
    multipliers: tuple[float, ...] = MULTIPLIERS,
) -> DataFrame:
    """Mean predicted GMV per sub-category when daily spend is scaled by each multiplier.

    Model rows with equal features are scored once per multiplier and count
    as often as they occur.
    """
    gmv = ensure_model(spark, base, params)
    rows = artifacts.read_training_rows(spark, gmv.path).groupBy(*config.FEATURES).agg(F.count(F.lit(1)).alias("lines"))
    copies = rows.withColumn("multiplier", F.explode(F.array(*[F.lit(float(m)) for m in multipliers]))).withColumn(
        features.SPEND_FEATURE, F.col(features.SPEND_FEATURE) * F.col("multiplier")
    )
    scored = model.predict(gmv.forest, copies)
    return scored.groupBy(model.subcategory_from_indicators().alias("product_analytic_sub_category"), "multiplier").agg(
        F.sum("lines").alias("rows"),
        (F.sum(F.col("prediction") * F.col("lines")) / F.sum("lines")).alias("mean_prediction"),
    )


def score_requests(gmv: GmvModel, requests: DataFrame) -> DataFrame:
    """Predicted GMV for every request, raw and as two-decimal text; no validation."""
    feats = features.request_features(requests, gmv.frequency_lookup())
    scored = model.predict(gmv.forest, feats)
    return scored.select("request_id", "received_at", "prediction", model.prediction_text().alias("prediction_text"))


def score_requests_batch(
    spark: SparkSession,
    base: str,
    output: str | None = None,
    params: ForestParams = DEFAULT_PARAMS,
    period: config.Period = config.TRAINING_YEAR,
) -> DataFrame:
    """Score all requests with the saved model, append them to ``output`` and return that table."""
    gmv = ensure_model(spark, base, params, period=period)
    output = output or new_run_folder(spark, "predictions")
    artifacts.write_predictions(score_requests(gmv, tables.read_score_requests(spark, base)), output)
    return spark.read.parquet(output)


def with_allocated_spend(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """``requests`` with ``daily_spend_cr``, the daily spend allocated to their month and sub-category, or null."""
    spend = allocation.allocate_spend(clean_lines(spark, base), tables.read_monthly_spend(spark, base))
    # One row for each month of the period and sub-category.
    daily = F.broadcast(spend.select(
        F.col("Year").alias("_year"), F.col("Month").alias("_month"),
        F.col("product_analytic_sub_category").alias("_sub_category"), "daily_spend_cr",
    ))
    same_month = (cal.year_of("order_date") == F.col("_year")) & (cal.month_of("order_date") == F.col("_month"))
    return requests.join(
        daily, same_month & (F.col("product_analytic_sub_category") == F.col("_sub_category")), "left"
    ).drop("_year", "_month", "_sub_category")


def score_requests_allocated(
    spark: SparkSession, base: str, output: str | None = None, params: ForestParams = DEFAULT_PARAMS
) -> DataFrame:
    """Score all requests with the daily spend that was allocated to their month and sub-category.

    The model was trained on that spend; the one that a request supplies is
    not used.  Predictions are appended to ``output``, which is returned.
    """
    gmv = ensure_model(spark, base, params)
    output = output or new_run_folder(spark, "allocated_predictions")
    priced = with_allocated_spend(spark, base, tables.read_score_requests(spark, base))
    feats = features.request_features(priced, gmv.frequency_lookup(), daily_spend=F.col("daily_spend_cr"))
    scored = model.predict(gmv.forest, feats).select(
        "request_id", "received_at", features.SPEND_FEATURE, "prediction", model.prediction_text().alias("prediction_text")
    )
    artifacts.write_predictions(scored, output)
    return spark.read.parquet(output)


def save_and_reload_model(
    spark: SparkSession, base: str, folder: str | None = None, params: ForestParams = DEFAULT_PARAMS
) -> DataFrame:
    """Save model and encodings to a new folder, reload them in a new session, score with both.

    Both scorings run over the same rows in one plan, so each request
    carries its prediction before and after the round trip.
    """
    gmv = ensure_model(spark, base, params)
    folder = folder or new_run_folder(spark, "saved_model")
    artifacts.save_model(gmv, folder)
    fresh = spark.newSession()
    reloaded = artifacts.load_model(fresh, folder, reuse=False)
    requests = tables.read_score_requests(spark, base)
    passthrough = ["Month", "sla", "product_mrp", "product_procurement_sla", "Special_day_holiday"]
    keep = [c for c in requests.columns if c not in passthrough]
    before = model.predict(
        gmv.forest,
        features.request_features(requests, gmv.frequency_lookup(), keep=keep),
    ).select(*keep, *passthrough, F.col("prediction").alias("prediction_before"))
    after = model.predict(
        reloaded.forest,
        features.request_features(
            before, reloaded.frequency_lookup(),
            keep=[*keep, "prediction_before"],
        ),
    )
    return after.select("request_id", "prediction_before", F.col("prediction").alias("prediction_after"))


# Reference SQL (DuckDB) for the feature table and its null report.
def _training_features_sql() -> str:
    from spendwise.plans.allocation import ALLOCATE_SPEND_SQL, VERTICAL_FREQUENCY_SQL
    from spendwise.plans.cleaning import CLEAN_ORDER_LINES_SQL

    return f"""
SELECT CAST(month(c.order_ts) AS INT) AS Month, c.sla, c.product_mrp, c.product_procurement_sla,
       CASE WHEN EXISTS (SELECT 1 FROM special_days s WHERE CAST(s.start_date AS TIMESTAMP) <= c.order_ts
                         AND c.order_ts <= CAST(s.end_date AS TIMESTAMP)) THEN 1 ELSE 0 END AS Special_day_holiday,
       a.daily_spend_cr AS daily_proportional_investment_in_CR,
       CASE WHEN c.payment_type = 'Prepaid' THEN 1 ELSE 0 END AS Prepaid,
       f.frequency AS product_analytic_vertical_encoded,
       CASE WHEN c.product_analytic_sub_category = 'GamingAccessory' THEN 1 ELSE 0 END AS GamingAccessory,
       CASE WHEN c.product_analytic_sub_category = 'HomeAudio' THEN 1 ELSE 0 END AS HomeAudio,
       c.gmv
FROM ({CLEAN_ORDER_LINES_SQL}) c
LEFT JOIN ({ALLOCATE_SPEND_SQL}) a ON a.Year = year(c.order_ts) AND a.Month = month(c.order_ts)
     AND a.product_analytic_sub_category = c.product_analytic_sub_category
LEFT JOIN ({VERTICAL_FREQUENCY_SQL}) f ON f.product_analytic_vertical = c.product_analytic_vertical
"""


PREPARE_TRAINING_FEATURES_SQL = _training_features_sql()

FEATURE_NULL_REPORT_SQL = f"""
WITH t AS ({PREPARE_TRAINING_FEATURES_SQL})
SELECT * FROM (VALUES
  (1, 'Month', (SELECT count(*) FROM t WHERE Month IS NULL)),
  (2, 'sla', (SELECT count(*) FROM t WHERE sla IS NULL)),
  (3, 'product_mrp', (SELECT count(*) FROM t WHERE product_mrp IS NULL)),
  (4, 'product_procurement_sla', (SELECT count(*) FROM t WHERE product_procurement_sla IS NULL)),
  (5, 'Special_day_holiday', (SELECT count(*) FROM t WHERE Special_day_holiday IS NULL)),
  (6, 'daily_proportional_investment_in_CR', (SELECT count(*) FROM t WHERE daily_proportional_investment_in_CR IS NULL)),
  (7, 'Prepaid', (SELECT count(*) FROM t WHERE Prepaid IS NULL)),
  (8, 'product_analytic_vertical_encoded', (SELECT count(*) FROM t WHERE product_analytic_vertical_encoded IS NULL)),
  (9, 'GamingAccessory', (SELECT count(*) FROM t WHERE GamingAccessory IS NULL)),
  (10, 'HomeAudio', (SELECT count(*) FROM t WHERE HomeAudio IS NULL)),
  (11, 'gmv', (SELECT count(*) FROM t WHERE gmv IS NULL)),
  (12, 'any_except_vertical', (SELECT count(*) FROM t WHERE Month IS NULL OR sla IS NULL OR product_mrp IS NULL
      OR product_procurement_sla IS NULL OR Special_day_holiday IS NULL OR daily_proportional_investment_in_CR IS NULL
      OR Prepaid IS NULL OR GamingAccessory IS NULL OR HomeAudio IS NULL))
) v(position, feature, null_rows)
"""
