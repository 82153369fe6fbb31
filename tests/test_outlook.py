"""Budget splits, weekly forecasts, and comparisons of models and of spend sources."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from spendwise import config
from spendwise.operators.model import ForestParams
from spendwise.plans import cleaning, model

SMALL = ForestParams(num_trees=20, max_depth=6)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return model.ensure_model(spark, sf001, SMALL)


def test_csv_exports_give_the_same_lines_and_model(spark, sf0001, tables_dir):
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet").withColumnRenamed(
        "order_payment_type", "s1_fact.order_payment_type"
    )
    raw.repartition(3).write.csv(
        f"{tables_dir}/order_lines.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    for name in ("monthly_spend", "special_days"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tables_dir}/{name}.parquet")
    lines, same = (cleaning.clean_order_lines(spark, folder) for folder in (tables_dir, sf0001))
    assert lines.exceptAll(same).count() == 0 and same.exceptAll(lines).count() == 0
    exported, stored = (model.train_gmv_model(spark, folder, SMALL).first() for folder in (tables_dir, sf0001))
    assert exported[:4] == stored[:4] and exported.rmse_baseline == pytest.approx(stored.rmse_baseline)
