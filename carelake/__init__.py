"""carelake: hospital health-record and billing analytics on Spark.

The library turns raw, all-text extracts of a health-record and billing system into a typed star
schema, audits it, and computes readmission, revenue-cycle, utilization, demographic and
vital-sign tables. Every operator is a DataFrame transformation built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__version__ = "0.1.0"
