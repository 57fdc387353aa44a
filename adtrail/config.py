"""Business rules shared by the reports.

The reports disagree on what counts as paid traffic or a purchase, so each
definition is a separate field and every report takes the one it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

# utm_medium values that mark a paid click; compared exactly (case and spaces matter).
PAID_MEDIUMS = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# utm_source values of the two ad platforms whose spend is exported.
AD_PLATFORM_SOURCES = ("vk", "yandex")

# CRM closing reason of a won deal ("successful sale"), compared by code points.
WON_REASON = "Успешная продажа"

# CRM pipeline status of a purchase.
PURCHASE_STATUS = 142

# Medium excluded from the overall conversion figure.
ORGANIC_MEDIUM = "organic"


@dataclass(frozen=True)
class Rules:
    """The constants a report depends on, overridable per call."""

    paid_mediums: tuple[str, ...] = PAID_MEDIUMS
    platform_sources: tuple[str, ...] = AD_PLATFORM_SOURCES
    won_reason: str = WON_REASON
    purchase_status: int = PURCHASE_STATUS
    organic_medium: str = ORGANIC_MEDIUM


DEFAULT_RULES = Rules()
