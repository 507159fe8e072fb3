"""Estimates stay within their error allowances against exact answers."""

import math

from pyspark.sql import functions as F

from applens.jobs import catalogue
from tests.conftest import tables


def test_estimates_within_allowance(spark):
    d = tables("sf0.01")
    L = catalogue.listings(spark, d)
    exact = {r.category: r.n for r in L.where("category is not null").groupBy("category").agg(F.countDistinct("app").alias("n")).collect()}
    approx = {r.category: r.approx_apps for r in catalogue.approx_distinct_apps(spark, d).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)

    n_all = L.count()
    counts = {r.app: r.n for r in L.where("app is not null").groupBy("app").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = catalogue.approx_top_apps(spark, d).collect()
    assert len(top) == min(20, len(counts))
    assert all(abs(r.approx_rows - counts[r.app]) <= 0.001 * n_all for r in top)
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r.app for r in top}
    assert all(a in listed for a, c in counts.items() if c > twentieth + 0.002 * n_all)

    q = catalogue.approx_install_quantiles(spark, d).collect()
    by_cat = {}
    for r in L.where("category is not null").select("category", "installs").collect():
        by_cat.setdefault(r.category, []).append(r.installs)
    for r in q:
        vals = sorted(by_cat[r.category])
        n = len(vals)
        assert r.n_rows == n
        for p, got in ((0.5, r.p50_installs), (0.9, r.p90_installs)):
            target = math.ceil(p * n)
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
