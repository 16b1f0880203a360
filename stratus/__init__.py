"""stratus: a Spark-native engine for loading and analysing daily weather observations.

Requests to load a (city, day) are processed as whole DataFrames: recorded or fetched API
responses are landed raw, parsed, merged into a curated table that repeated loads never
duplicate, checked by five data-quality rules, and logged per request in a run table.
Views, audits and analytics read the stored tables.
"""

__all__ = ["session", "schemas"]
