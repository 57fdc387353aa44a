"""Lead-level views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.config import DEFAULT_RULES, Rules
from adtrail.functions.measures import blank_zero, paying_flag


def lead_payment_flags(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each lead with a paying flag, zero-blanked revenue and a purchase flag."""
    return leads.select(
        "lead_id", "visitor_id", "amount",
        paying_flag("amount").cast("int").alias("paying"),
        blank_zero("amount").alias("revenue"),
        (F.col("status_id") == rules.purchase_status).alias("purchase"))
