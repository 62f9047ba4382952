"""ridetime: travel-time analytics for bus networks on Spark.

Turns landed stop-event feeds and GPS pings into segment travel times,
tolerance-matched trips, baseline and boosted-tree models, scorecards and
chained journey ETAs. Every operator is a DataFrame-in, DataFrame-out function;
``ridetime.plans`` chains them into materialised, resumable stages.
"""

__version__ = "0.1.0"
