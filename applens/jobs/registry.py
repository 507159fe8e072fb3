"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from applens.jobs import catalogue, intake, mail, snapshots

# Helpers in the job modules that read inputs rather than answer a question.
_READERS = {"raw_listings", "cleaned_rows", "listings", "user_filtered", "raw_requests", "drops", "messages", "arrivals"}
