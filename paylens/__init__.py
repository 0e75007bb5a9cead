"""paylens: payment-transaction analytics as Spark DataFrame jobs.

The library reads a payments star schema (one fact table per calendar year of
transaction attempts plus four small lookups) and computes extracts, KPIs,
shares, rankings, time series, promotion metrics, cohort retention and RFM
segmentation with Spark's own operators, so that every job runs unchanged on a
laptop or a large cluster.
"""

from paylens.sources.star import Star, load_star

__all__ = ["Star", "load_star"]
