"""Column expressions used by the reports; all of them run inside the JVM."""

from adtrail.functions.calendar import (day_text, month_label, weekday_label,
                                        week_of_month, whole_days_between)
from adtrail.functions.measures import (blank_zero, exact_ratio, paying_flag,
                                        percent)

__all__ = ["day_text", "month_label", "weekday_label", "week_of_month",
           "whole_days_between", "blank_zero", "exact_ratio", "paying_flag",
           "percent"]
