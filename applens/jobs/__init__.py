"""Jobs: each reads the applens tables from a folder and returns one result DataFrame.

A job function takes (spark, tables_dir), where tables_dir holds
app_listings.parquet, csv_drops.parquet, mail_messages.parquet and
dashboard_requests.parquet. Next to many jobs sits a `*_SQL` constant:
the same result stated in DuckDB SQL over those tables registered as
views, which the test suite runs as an independent check.
"""
