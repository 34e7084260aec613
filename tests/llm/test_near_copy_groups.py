"""Large groups of near copies: links in proportion to their size, and none lost."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from macrolake.llm import components, near_dedup


def family(spark, texts):
    """Made-up texts as documents that all belong to one family."""
    docs = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "id long, text binary")
    return docs, docs.selectExpr("id AS node", "0L AS component")


def test_links_of_a_large_group_grow_with_its_size(spark):
    common = " ".join(f"word{i}" for i in range(60))
    docs, families = family(spark, [f"{common} end{i}" for i in range(600)])
    links = near_dedup.confirmed_links(docs, families, 5, 80).checkpoint()
    assert links.count() < 2 * 600
    assert near_dedup.connected_components(links).filter("component = 0").count() == 600


def test_links_between_small_groups_of_a_large_family_are_all_found(spark):
    # Chains of ten windows over a sequence of words: only neighbours are linked.
    texts = [" ".join(f"c{i // 10}w{k}" for k in range(i % 10 * 5, i % 10 * 5 + 60)) for i in range(450)]
    docs, families = family(spark, texts)
    links = near_dedup.confirmed_links(docs, families, 5, 80).checkpoint()
    found = {r.node: r.component for r in near_dedup.connected_components(links).collect()}
    assert found == {i: i // 10 * 10 for i in range(450)}


def test_edges_are_connected_across_the_batches_of_a_task():
    batches = [pa.RecordBatch.from_arrays([pa.array([a, a + 1]), pa.array([a + 1, a + 2])], ["a", "b"])
               for a in range(0, 20, 2)]
    found = np.concatenate([np.stack([c.to_numpy() for c in b.columns], axis=1)
                            for b in components._stars(iter(batches))])
    assert found.tolist() == [[i, 0] for i in range(1, 21)]
