"""The flagship question: who are the ten customers with the most premium, after cleaning?

It runs the whole warehouse path on a folder of extracts: typed load,
the ten heal steps with quarantine, the customer summary mart over the
healed tables, and the top-ten ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from indemnity.operators.analytics import top_by_premium
from indemnity.operators.marts import policy_summary
from indemnity.plans.healing import EXTRACT_DATE
from indemnity.plans.warehouse import heal_typed_folder


def cleaned_top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most premium after the full clean-up of ``folder``."""
    return cleaned_top_customers(spark, folder)


def cleaned_top_customers(spark: SparkSession, folder: str, as_of: dt.date = EXTRACT_DATE, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total premium over the healed customers and policies."""
    tables = heal_typed_folder(spark, folder, as_of)
    return top_by_premium(policy_summary(tables["customers"], tables["policies"]), n)
