"""Landed copies of lines are found by their keys, so that lines without copies stay where they are."""

import re

from applens.operators import cleaning as CL
from applens.schema import LISTING_KEY, RAW_LISTINGS_SCHEMA
from tests.compare import rows_of_spark


def _lines(spark, n: int = 300):
    """Made-up listings: every tenth line has a copy, one has forty, and some keys are null or differ in one text only."""
    rows = spark.range(n).selectExpr("concat('f', id % 7) AS src_file", "CAST(id AS int) AS src_line", "'App' AS app", "CAST(id % 5 AS string) AS rating")
    more = [rows.where("src_line % 10 = 0"), rows.where("src_line = 3").crossJoin(spark.range(40)).drop("id"),
            rows.where("src_line = 4").selectExpr("src_file", "src_line", "'Other' AS app", "rating")]
    more += [rows.limit(2).selectExpr("src_file", "CAST(NULL AS int) AS src_line", "app", "'1' AS rating")] * 2
    for part in more:
        rows = rows.unionAll(part)
    have = rows.columns
    return rows.select(*[c.name if c.name in have else CL.F.lit(None).cast(c.dataType).alias(c.name) for c in RAW_LISTINGS_SCHEMA])


def test_distinct_lines_equal_a_plain_distinct(spark):
    lines = _lines(spark)
    assert rows_of_spark(CL.distinct_lines(lines)) == rows_of_spark(lines.distinct())


def test_only_lines_that_may_have_copies_are_set_apart(spark):
    lines = _lines(spark)
    once, several = CL.split_by_slots(lines, LISTING_KEY, CL.repeated_slots(LISTING_KEY, lines))
    keys = several.select(*LISTING_KEY).distinct().count()
    assert once.count() + several.count() == lines.count()
    assert 32 <= keys <= 40  # 30 with a copy, the one with forty, the one with another text, null keys, and chance hits


def test_few_other_keys_are_set_apart_with_millions_of_keys(spark):
    slots = CL.key_slots(["id"], spark.range(2_000_000))
    assert CL.split_by_slots(spark.range(2_000_000), ["id"], slots)[0].count() == 0
    assert CL.split_by_slots(spark.range(5_000_000, 5_200_000), ["id"], slots)[1].count() < 2_000


def _aggregated_widths(df) -> list[int]:
    """How many columns each aggregate groups by that takes its rows straight from a scan, without a look-up of copies."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    found = re.findall(r"Aggregate \[([^\]]*)\][^\n]*\n(?:[ :+|-]*Project[^\n]*\n)*[ :+|-]*Relation", plan)
    return [len(keys.split(",")) for keys in found]
