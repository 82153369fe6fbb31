"""Business constants shared by every job.

They describe the retailer's modelling choices: which sub-categories are
modelled, which identifier columns are dropped before de-duplication, the
training period and the paydays.  Callers can pass their own values to the
operators; these are the defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The three product sub-categories the GMV model covers, matched exactly.
MODELLED_SUBCATEGORIES: tuple[str, ...] = ("CameraAccessory", "HomeAudio", "GamingAccessory")

# Identifier columns removed before de-duplicating order lines.
IDENTIFIER_COLUMNS: tuple[str, ...] = (
    "fsn_id",
    "order_id",
    "order_item_id",
    "deliverybdays",
    "deliverycdays",
    "cust_id",
    "pincode",
)

# The eleven raw columns that remain after the identifiers are dropped;
# together they are the de-duplication key.
DEDUP_COLUMNS: tuple[str, ...] = (
    "order_date",
    "gmv",
    "units",
    "payment_type",
    "sla",
    "product_analytic_super_category",
    "product_analytic_category",
    "product_analytic_sub_category",
    "product_analytic_vertical",
    "product_mrp",
    "product_procurement_sla",
)

# Training period: order times after the first bound and up to and
# including the second one.
PERIOD_AFTER = dt.datetime(2015, 6, 30, 0, 0, 0)
PERIOD_UNTIL = dt.datetime(2016, 6, 30, 0, 0, 0)

# The stated July-to-June year, judged by calendar date, both ends included.
YEAR_FIRST_DAY = dt.date(2015, 7, 1)
YEAR_LAST_DAY = dt.date(2016, 6, 30)


@dataclass(frozen=True)
class Period:
    """The orders that a job looks at: those after one time and not after another.

    Requests are judged by date, from the day after ``after`` to the day of
    ``until``.
    """

    after: dt.datetime = PERIOD_AFTER
    until: dt.datetime = PERIOD_UNTIL

    @property
    def first_day(self) -> dt.date:
        return self.after.date() + dt.timedelta(days=1)

    @property
    def last_day(self) -> dt.date:
        return self.until.date()

    def key(self) -> str:
        return f"{self.after:%Y%m%dT%H%M%S}-{self.until:%Y%m%dT%H%M%S}"


TRAINING_YEAR = Period()

# Days of the month that count as paydays.
PAYDAYS: tuple[int, ...] = (1, 15)

# Payment types the scoring form accepts.
PAYMENT_TYPES: tuple[str, ...] = ("Prepaid", "COD")

# The ten model features, in model order, and the label.
FEATURES: tuple[str, ...] = (
    "Month",
    "sla",
    "product_mrp",
    "product_procurement_sla",
    "Special_day_holiday",
    "daily_proportional_investment_in_CR",
    "Prepaid",
    "product_analytic_vertical_encoded",
    "GamingAccessory",
    "HomeAudio",
)
LABEL = "gmv"

# Indicator features: (source column, level) pairs.  The first sorted
# level of each column is the baseline and has no indicator.
PAYMENT_INDICATORS: tuple[str, ...] = ("Prepaid",)
SUBCATEGORY_INDICATORS: tuple[str, ...] = ("GamingAccessory", "HomeAudio")

# Seed for the held-out split and the forest.
SEED = 42
HELD_OUT_FRACTION = 0.2

# Part of actual GMV values that a predicted range should hold.
RANGE_SHARE = 0.8
