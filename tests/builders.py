"""Small marketing tables built in the tests.

All rows here are made up for the tests: short visitor ids, a handful of
campaigns and hand-picked times that hit the edge cases (ties, nulls, label
variants, leads before visits, exact repeats).
"""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import SparkSession

from adtrail.sources.tables import (AD_SPEND_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA,
                                    MarketingTables)

WON = "Успешная продажа"


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


# Made-up visits: (visitor_id, visit_date, source, medium, campaign).
SESSIONS = [
    ("a", ts("2023-06-01 10:00:00"), "vk", "cpc", "spring"),
    ("a", ts("2023-06-03 12:00:00"), "yandex", "cpc", "summer"),
    ("a", ts("2023-06-03 12:00:00"), "yandex", "cpc", "summer"),      # exact repeat
    ("a", ts("2023-06-05 08:00:00"), "google", "organic", None),       # later, not paid
    ("b", ts("2023-06-02 09:00:00"), "VK", "CPC", "spring"),           # not paid: case
    ("b", ts("2023-06-02 09:30:00"), "vk", "cpc ", "spring"),          # not paid: space
    ("c", None, "vk", "cpm", "spring"),                                # undated paid visit
    ("c", ts("2023-06-02 23:00:00"), "vk", "cpm", "spring"),
    (None, ts("2023-06-04 10:00:00"), "yandex", "cpc", "summer"),      # unknown visitor
    ("d", ts("2023-06-04 11:00:00"), "vk", "cpc", "alpha"),            # tie at one instant
    ("d", ts("2023-06-04 11:00:00"), "vk", "cpc", "beta"),
    ("e", ts("2023-06-10 23:00:00"), "telegram", "tg", "Летний"),
    ("e", ts("2023-06-11 10:00:00"), None, None, None),                # direct traffic
    ("f", ts("2023-06-10 10:00:00"), "newsletter", "email", "n-0610"),
]

# Made-up leads: (visitor_id, lead_id, created_at, amount, closing_reason, status_id).
LEADS = [
    ("a", "0000000001", ts("2023-06-02 10:00:00"), 50000, WON, 142),   # before latest paid
    ("a", "0000000002", ts("2023-06-04 09:00:00"), 100000, WON, 142),
    ("a", "0000000002", ts("2023-06-04 09:00:00"), 100000, WON, 142),  # exact repeat
    ("c", "0000000003", ts("2023-06-05 10:00:00"), 0, "Дорого", 143),
    ("d", "0000000004", ts("2023-06-04 11:00:00"), 70000, "успешная продажа ", 142),
    ("e", "0000000005", ts("2023-06-12 01:00:00"), 30000, WON, 142),
    ("e", "0000000006", ts("2023-06-12 02:00:00"), None, None, 20),
    (None, "0000000007", ts("2023-06-05 10:00:00"), 10, WON, 142),
    ("g", "0000000008", ts("2023-06-05 10:00:00"), 10, WON, 142),      # never visited
    ("f", "0000000009", None, 5, None, None),                          # no creation time
]

# Made-up spend: (campaign_date, utm_source, utm_medium, utm_campaign, daily_spent).
VK = [
    (date(2023, 6, 3), "yandex", "cpc", "summer", 300),                # booked under vk
    (date(2023, 6, 4), "vk", "cpc", "beta", 100),
    (date(2023, 6, 4), "vk", "cpc", "beta", 100),                      # exact repeat
    (date(2023, 6, 2), "vk", "cpm", "spring", None),
    (date(2023, 6, 9), "vk", "cpc", "spring", -20),                    # refund correction
]
YA = [
    (date(2023, 6, 3), "yandex", "cpc", "summer", 700),
    (date(2023, 6, 4), "yandex", "cpc", "summer", 0),
]


def small_tables(spark: SparkSession) -> MarketingTables:
    return MarketingTables(
        spark.createDataFrame(SESSIONS, SESSIONS_SCHEMA),
        spark.createDataFrame(LEADS, LEADS_SCHEMA),
        spark.createDataFrame(VK, AD_SPEND_SCHEMA),
        spark.createDataFrame(YA, AD_SPEND_SCHEMA))


def write_tables(tables: MarketingTables, folder: str) -> str:
    for name, df in zip(("sessions", "leads", "vk_ads", "ya_ads"), tables):
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
