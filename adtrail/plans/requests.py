"""Campaign reports with mediums, sources and a row limit of the user's choice."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.config import AD_PLATFORM_SOURCES, DEFAULT_RULES, PAID_MEDIUMS, Rules
from adtrail.operators.spend import ad_spend_once
from adtrail.plans.attribution import last_paid_click
from adtrail.plans.campaigns import campaign_performance_cost_once, top_revenue
from adtrail.sources.tables import MarketingTables


@dataclass(frozen=True)
class CampaignRequest:
    """Which visits count as paid, and how many rows to return; None means all sources or all rows."""

    name: str
    mediums: tuple[str, ...] = PAID_MEDIUMS
    sources: tuple[str, ...] | None = None
    limit: int | None = None


STANDARD_REQUESTS = (
    CampaignRequest("top50", limit=50),
    CampaignRequest("messengers", ("tg", "social")),
    CampaignRequest("platform_cpc", ("cpc",), AD_PLATFORM_SOURCES),
)


def requested_campaign_reports(tables: MarketingTables, requests: Iterable[CampaignRequest] = STANDARD_REQUESTS,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Campaign-day performance, spend counted once, for each request, whose name is the first column.

    Mediums and sources are compared exactly and apply before each visitor's latest
    paid visit is chosen. A limit keeps the rows with the highest revenue.
    """
    spend = ad_spend_once(tables.vk_ads, tables.ya_ads)

    def answer(request: CampaignRequest) -> DataFrame:
        mart = last_paid_click(tables.sessions, tables.leads,
                               replace(rules, paid_mediums=tuple(request.mediums)), request.sources)
        report = campaign_performance_cost_once(mart, spend, rules)
        if request.limit is not None:
            report = top_revenue(report, request.limit)
        return report.select(F.lit(request.name).alias("request"), "*")

    return reduce(DataFrame.unionByName, map(answer, requests))
