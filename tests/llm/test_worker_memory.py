"""Python workers of the corpus operators hold no more than the running stage needs."""

from __future__ import annotations

import pytest

from macrolake.llm import common, components, near_dedup, simhash


@pytest.mark.parametrize("module, operator", [
    (near_dedup, near_dedup.near_duplicates), (simhash, simhash.near_fingerprints)])
def test_links_are_written_before_they_are_connected(spark, monkeypatch, module, operator):
    plans = []

    def connect(edges):
        plans.append(edges._jdf.queryExecution().optimizedPlan().toString())
        return components.connected_components(edges)

    monkeypatch.setattr(module, "connected_components", connect)
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(3, text), (5, text + " more"), (9, "another text")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in operator(docs).collect()}[3] == 3
    assert plans and not any("InPandas" in p or "InArrow" in p for p in plans)


def test_what_earlier_stages_kept_is_dropped():
    first = common.worker_cache("words", dict)
    assert common.worker_cache("words", dict) is first
    common.drop_worker_cache()
    assert common.worker_cache("words", dict) is not first
