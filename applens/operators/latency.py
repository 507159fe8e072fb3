"""Response times of the dashboard's requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from applens.functions import formatting as FMT

GROUP = ("front_end", "day")


def latency_by_day(requests: DataFrame, responses: DataFrame, zone: str = FMT.INDIA_ZONE) -> DataFrame:
    """Per front end and local day: requests, sessions, answered requests, and the median and 95th percentile latency.

    Percentiles are exact latencies that occurred. Equal latencies are counted together first; a running count within
    each millisecond, on top of the count of all faster milliseconds, then finds the wanted ones, so no task sorts all
    requests of a busy day.
    """
    once = requests.select("request_id", "requested_at", "front_end", "session_id").distinct()
    answers = responses.select("request_id", "served_at").distinct()
    micros = F.unix_micros("served_at") - F.unix_micros("requested_at")
    calls = once.join(answers, "request_id", "left").select(
        "front_end", FMT.wall_clock(F.col("requested_at"), zone).cast("date").alias("day"), "session_id", micros.alias("micros")
    )
    sessions = calls.groupBy(*GROUP, "session_id").agg(F.count(F.lit(1)).alias("n"), F.count("micros").alias("answered"))
    totals = sessions.groupBy(*GROUP).agg(
        F.sum("n").alias("n_requests"), F.count("session_id").alias("n_sessions"), F.sum("answered").alias("n_answered")
    )
    exact = calls.where(F.col("micros").isNotNull()).groupBy(
        *GROUP, F.floor(F.col("micros") / 1000).alias("milli"), "micros"
    ).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(*GROUP).orderBy("milli")
    millis = exact.groupBy(*GROUP, "milli").agg(F.sum("n").alias("in_milli")).select(
        *GROUP, "milli", (F.sum("in_milli").over(upto) - F.col("in_milli")).alias("faster"),
        F.sum("in_milli").over(Window.partitionBy(*GROUP)).alias("all"),
    )
    within = F.sum("n").over(Window.partitionBy(*GROUP, "milli").orderBy("micros"))
    ranked = exact.join(millis, [*GROUP, "milli"]).withColumn("rank", F.col("faster") + within)
    percentiles = ranked.groupBy(*GROUP).agg(
        *[(F.min(F.when(F.col("rank") * 100 >= F.col("all") * p, F.col("micros"))) / 1000).alias(f"p{p}_ms") for p in (50, 95)]
    )
    return totals.join(percentiles, list(GROUP), "left").select(*GROUP, "n_requests", "n_sessions", "n_answered", "p50_ms", "p95_ms")
