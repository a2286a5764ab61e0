"""tillroll: customer analytics for a retail invoice-line log, built on Spark.

The library cleans a raw invoice-line log into sales and returns, scores
customers on recency, frequency and monetary value (RFM), assigns behavioural
segments, reports on countries, products and cohort retention, builds a
star-shaped dimensional model with dashboard measures on top, validates the
exports, and keeps the clean table current as delivery batches arrive.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
