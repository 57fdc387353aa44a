"""adtrail: marketing attribution reports as Spark DataFrame transformations.

The package turns four raw marketing tables (site visits tagged with UTM labels,
CRM leads and the daily spend exports of two ad networks) into attribution,
campaign, funnel, lifetime and unit-economics reports. Every report is a lazy
DataFrame built from built-in Spark expressions, so Catalyst prunes columns,
pushes filters into the Parquet scan and plans the shuffles.

Layout:

* ``adtrail.sources``   reading typed tables, CSV extracts, versioned outputs
* ``adtrail.functions`` column expressions (calendar labels, exact ratios, flags)
* ``adtrail.operators`` reusable table operations (touchpoints, spend, pairs)
* ``adtrail.plans``     the reports themselves, DataFrames in, DataFrame out
* ``adtrail.streaming`` the same attribution kept current from streams
* ``adtrail.jobs``      one function per report taking (spark, tables_dir)
"""

from adtrail.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
__version__ = "0.1.0"
