"""Two tokenizers' tokens aligned, against a plain walk over their ends."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from macrolake.llm import alignment
from macrolake.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def files() -> tuple[bytes, bytes]:
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def test_shared_ends_equal_an_intersection():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = (np.unique(rng.integers(1, rng.integers(2, 900), rng.integers(0, 700))) for _ in range(2))
        i, j = alignment.shared_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def _plain(pair: alignment.TokenizerPair, texts: dict[int, str | None]) -> dict[int, tuple]:
    out, links, counts = {}, {}, Counter()
    for key, text in texts.items():
        out[key], links[key] = (0, 0, 0, ""), []
        if not text:
            continue
        a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
        if any(b"".join(side[t] for t in ids) != (" " + text).encode()
               for side, ids in [(pair.a_bytes, a), (pair.b_bytes, b)]):
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            x, y, ends = [a[i]], [b[j]], [len(pair.a_bytes[a[i]]), len(pair.b_bytes[b[j]])]
            i, j = i + 1, j + 1
            while ends[0] != ends[1]:
                if ends[0] < ends[1]:
                    x.append(a[i])
                    ends[0] += len(pair.a_bytes[a[i]])
                    i += 1
                else:
                    y.append(b[j])
                    ends[1] += len(pair.b_bytes[b[j]])
                    j += 1
            groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
            links[key].append((x[-1], y[-1]))
        counts.update(links[key])
        out[key] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {k: (*v, len(links[k]), sum(counts[p] == most[p[1]] for p in links[k]), sum(counts[p] for p in links[k]))
            for k, v in out.items()}


def test_alignment_of_odd_texts(spark, files, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH_CHARS", 60)
    monkeypatch.setattr(alignment, "PRINTED_TOKENS", 7)
    long = "the thing that walks under bright mornings " * 40
    texts = [None, "", " ", "  two  spaces \n\n and lines\t", "a▁b", long, long, "é½日本語　x 中", "</s><|endoftext|> <s>",
             "n'est-ce pas?!... 12,345.67", "x" * 200, "\x00\x1c", "it's theirs'"]
    rows = [(i, t, [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links array<int>")
    alignment.align_documents(docs, *files).write.parquet(f"{tmp_path}/aligned")
    found = alignment.score_links(spark.read.parquet(f"{tmp_path}/aligned"), *files).collect()
    expected = _plain(alignment.TokenizerPair(*files), dict(enumerate(texts)))
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert expected[4][0] == 0 and expected[5][0] > 200
    assert alignment.align_documents(docs.limit(0), *files).count() == 0
