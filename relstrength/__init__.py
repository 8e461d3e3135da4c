"""Relative-strength analytics for exchange-listed equities on Apache Spark.

From daily bars, daily basics, adjustment factors and sector membership the
library ranks stocks and sectors by relative strength over several horizons,
measures sector breadth and limit-up streaks, screens for leaders trading near
their highs, tracks how long each stays on the resulting watch list, and
reports daily entries and exits.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
window, join and aggregate functions, so Catalyst plans the whole chain.
Storage lives in :mod:`relstrength.sources.store`, batch jobs in
:mod:`relstrength.plans.jobs` and incremental stream jobs in
:mod:`relstrength.streaming`.
"""

__all__ = ["config"]
