"""applens: a Spark-native analytics engine for mobile-app catalogue listings.

Listings arrive as landed CSV rows, whole CSV snapshot files or CSV mail
attachments. applens turns them into one typed, cleaned listings table and
computes the dashboard's KPIs and reports from it, in batch or with
Structured Streaming. Every operator is a DataFrame -> DataFrame (or
Column -> Column) function, so Catalyst sees whole plans.
"""

__version__ = "0.1.0"
