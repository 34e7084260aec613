"""SimHash near-duplicates against all pairs compared one by one."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from macrolake.llm import simhash
from macrolake.llm.components import least_connected

SCHEMA = "doc_id long, text string, fingerprint string"


def _plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids: list[int], prints: list[int], most: int = 4) -> list[int]:
    least = list(ids)
    while True:
        before = list(least)
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if (x ^ y).bit_count() <= most:
                    least[i] = min(least[i], least[j])
        if least == before:
            return least


def test_fingerprints_and_components_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 40)
    base = " ".join(f"word{i * i % 97}" for i in range(300))
    texts = [None, "", " \n\t", "one", "One two  three", "A b c d", "a B\nc D", base, base.upper(), base + " end",
             "é ñ Ü x y z w v", base.replace("word4", "x", 1), None]
    docs = spark.createDataFrame([(i + 5, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in simhash.near_fingerprints(docs).collect()}
    prints = [_plain_fingerprint(t) for t in texts]
    assert [int(found[i + 5].fingerprint, 16) for i in range(len(texts))] == prints
    assert all(len(r.fingerprint) == 16 for r in found.values())
    assert [found[i + 5].component_id for i in range(len(texts))] == _components(
        list(range(5, 5 + len(texts))), prints)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, "a b", ""), (None, "q r s t u", "")], SCHEMA)
    found = simhash.near_fingerprints(docs).collect()
    assert sorted((r.component_id for r in found), key=str) == [1, 1, 1, None]
    assert simhash.near_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1, 4, 7])
def test_every_link_is_found_across_shards(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "SAMPLE_ONE_IN", 4)
    monkeypatch.setattr(simhash, "BUCKET", 16)
    rng = np.random.default_rng(2)
    points = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    near = points[:600].copy()
    for _ in range(most):
        near ^= np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64)
    dense = points[0] ^ rng.integers(0, 256, 300, dtype=np.uint64)
    points = np.unique(np.concatenate([points, near, dense]))
    classes = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(points)), "fingerprint": points.view(np.int64)}))
    links = simhash.fingerprint_links(classes, most).toPandas().to_numpy()
    assert all((int(points[a]) ^ int(points[b])).bit_count() <= 64 for a, b in links)
    pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= most)
    expected = least_connected(pairs, len(points))
    assert (least_connected(links, len(points)) == expected).all()
