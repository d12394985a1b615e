"""Subscription revenue analytics on Apache Spark.

Transforms raw subscription periods into a validated monthly table of annual recurring revenue
(ARR) per account, and provides related reports, audits and streaming jobs.
"""

__version__ = "0.1.0"
