"""Each report equals its DuckDB reference SQL over the same tables."""

import os

import pytest

from gustline.plans import alert_reports


def test_clusters_on_the_feed_match_union_find(spark, sf001):
    from gustline.plans.common import alerts as decoded

    from .test_sequence_graph import _components

    pairs = decoded(spark, sf001, ["id", "city"]).where("id is not null and city is not null").select("city", "id").distinct().collect()
    expect = _components([(r["city"], r["id"]) for r in pairs])
    got = {r["city"]: (r["cluster"], r["cluster_size"]) for r in alert_reports.alert_city_clusters(spark, sf001).collect()}
    sizes = {}
    for label in expect.values():
        sizes[label] = sizes.get(label, 0) + 1
    assert got == {c: (label, sizes[label]) for c, label in expect.items()}
