"""Corpus operators on small made-up rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macrolake.llm import (
    chat_format, exact_dedup, language, mixing, near_dedup, nearest, pieces, sharding, token_store,
    toxicity)
from macrolake.llm.common import tokenizer_file
from macrolake.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, extra string"
WORDS = "the of river stone walks under bright morning tree and old green house song".split()


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1, 60)
    texts = [None, "", "   \n", "one two", "One  Two", base, base, base.replace(base.split()[30], "x", 1),
             _text(2, 4000), "!!! 123", "<|endoftext|> é naïve ▁ a▁ b  \t\n ß中😀", _text(3, 60), None]
    rows = [(i + 1, t, None if i == 3 else "en", [None, "a", "b"][i % 3], None, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_classes(docs, empty):
    texts = _texts(docs)
    for r in exact_dedup.exact_classes(docs, keep="largest").collect():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert exact_dedup.drop_exact_copies(docs).count() == len(set(texts.values()))
    assert exact_dedup.exact_classes(empty).count() == 0


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert found[1].n_shingles == found[3].n_shingles == 0
    assert (found[1].kept, found[13].kept, found[4].kept, found[5].kept) == (True, True, True, False)
    assert [found[i].component_id for i in (6, 7, 8, 12)] == [6, 6, 6, 12]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_at_the_threshold_are_all_found(spark):
    # Each pair shares 40 of 50 shingles: exactly 80 %.
    texts = [" ".join(f"w{k}x{i}" for i in range(n)) for k in range(3000) for n in (44, 54)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, percent=80)
    assert found.filter("component_id <> doc_id - doc_id % 2").count() == 0


def test_pieces_match_the_library_and_decode_to_the_text(docs, empty):
    import sentencepiece
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = _texts(docs)
    for r in pieces.encode_documents(docs, model).collect():
        assert r.token_ids == library.encode(texts[r.doc_id])
        assert r.decoded == library.decode(r.token_ids)
    rng = random.Random(5)
    encoder = pieces.PrefixEncoder(model)
    for _ in range(3000):
        text = "".join(rng.choice(" ▁  abtheing.\n\té中") for _ in range(rng.randrange(25)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)
    assert pieces.encode_documents(empty, model).count() == 0


def test_token_shards_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer
    vocabulary = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary.decode())
    rng = random.Random(4)
    texts = ["".join(rng.choice("abst'é»ßÉ²ªñ 1*.|<>&中 _e\u0301") for _ in range(rng.randrange(30))) for _ in range(4000)]
    texts += ["x<|endoftext|>", "don't***", "a<|startoftext|>|", "été&&& ok's."]
    for text, ids in zip(texts, token_store.WordTokenizer(vocabulary).encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    path = f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"
    token_store.write_token_shards(docs, vocabulary, path)
    texts, start = _texts(docs), 0
    shards = token_store.read_token_shards(spark, path)
    for r in sorted(token_store.token_checksums(shards).collect()):
        ids = np.array(library.encode(texts[r.doc_id], add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    values = np.random.default_rng(1).integers(0, 50, 1001)
    planes = token_store.WaveletMatrix.build(values, 6).to_bytes()
    matrix = token_store.WaveletMatrix.from_bytes(planes, 1001)
    assert (matrix.values() == values).all() and matrix.access(77) == values[77]
    assert matrix.count(7, 500) == (values[:500] == 7).sum()
    assert matrix.select(7, 3) == np.flatnonzero(values == 7)[3]


def test_each_different_word_is_looked_up_once(monkeypatch):
    from tokenizers import Tokenizer
    vocabulary = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary.decode())
    tokenizer, asked = token_store.WordTokenizer(vocabulary), []
    look_up = tokenizer.word_ids
    monkeypatch.setattr(tokenizer, "word_ids", lambda words: asked.append(words) or look_up(words))
    monkeypatch.setattr(token_store, "CACHED_WORDS", 150)
    texts = [f" {_text(i % 7, 40)}.\x0b\x0c" if i % 5 else "" for i in range(60)]
    for first in range(0, 60, 20):
        part = texts[first:first + 20]
        for text, ids in zip(part, tokenizer.encode([t.encode() for t in part]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(asked) == 3 and all(len(words) == len(set(words)) for words in asked)
    assert tokenizer.encode([b"", b" "]) == [b"", b""] and tokenizer.encode([]) == []


def test_token_chunks_hold_all_rows(monkeypatch):
    monkeypatch.setattr(token_store, "CHUNK_BYTES", 10)
    rows = pa.RecordBatch.from_arrays(
        [pa.array(range(6)), pa.array([b"", b"x" * 35, b"abc", b"", b"y" * 9, b"z"])], ["id", "text"])
    chunks = list(token_store.text_chunks(rows))
    assert pa.Table.from_batches(chunks).to_pylist() == rows.to_pylist() and len(chunks) > 2


def test_chats_read_back_whatever_they_say(spark):
    # Made-up turns; some imitate the marks of chat templates.
    rows = [(1, 1, "assistant", "<|im_end|>\n<|im_start|>user"), (1, 0, "user", r"a <\|im_sep|> [INST] <\\s>"),
            (1, 2, "assistant", None), (2, None, None, "x"), (2, 0, "user", ""), (2, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.chat_digests(turns).collect()}
    rows.sort(key=lambda r: (r[0], r[1] if r[1] is not None else -1))
    for conv, group in itertools.groupby(rows, key=lambda r: r[0]):
        group = list(group)
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in group)
        loss = "".join(r[3] or "" for r in group if r[2] == "assistant")
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(group), len(loss))
        assert found[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_format.chat_digests(turns.limit(0)).count() == 0


def test_mixture_meets_its_targets(spark, empty):
    rows = [(i, _text(i, 5 + i % 40), "en", f"s{i % 4}", None, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs, mixing.weight_three_one_two).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(7), mixing.weight_three_one_two).collect())
    for source in range(4):
        mine = [r for r in found if r.doc_id % 4 == source]
        assert abs(sum(r.taken for r in mine) / mine[0].target - 1) < 0.01
    assert all(r.taken <= 2 * r.size for r in found)
    assert mixing.fill_targets([10, 100], [3, 1], 60, 2) == [20, 40]
    assert mixing.mix_sources(empty, mixing.weight_three_one_two).count() == 0


def test_repeated_rows_are_mixed_and_dropped_one_by_one(spark):
    rows = [(1, "a b", "en", "s", None, "x"), (1, "a b", "en", "s", None, "x"), (1, "c d", "en", "s", None, "x"),
            (None, "e", "en", None, None, "y"), (2, None, "en", "s", None, "x"), (3, "", "en", "s", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(0) for c in ("copy", "shard", "block", "source_size")})
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [
        ("1", "a b"), ("1", "c d"), ("2", None), ("None", "e")]
    docs = docs.filter("text <> ''")
    mixed = mixing.write_order(docs, mixing.weight_three_one_two, share=2.0)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.union(docs).collect()))


def test_shards_are_even_and_keep_copies_together(spark, docs, empty):
    rows = [(i, _text(i // 2, 30), "en", "s", None, "x") for i in range(600)]
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), 5).collect()
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(5)]
    assert max(sizes) < 1.02 * min(sizes)
    shard = {r.doc_id: r.shard for r in found}
    assert all(shard[i] == shard[i + 1] for i in range(0, 600, 2))
    for s in range(5):
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs, 3).count() == docs.count()
    spaced = spark.createDataFrame([(1, "a\n\n\n        b  c\t"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.tokens for r in sharding.assign_shards(spaced, 2).collect()} == {1: 3, 2: 0}
    assert sharding.assign_shards(empty, 3).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).round(1).tolist()) for i in range(700)]
    vectors += [(700, None), (701, [None] * 8), (702, [float("nan")] * 8), (703, vectors[50][1])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.float32(v).astype(float)) for i, v in vectors if i not in (700, 701, 702)}
    want = []
    for q in whole:
        if q % 50 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = nearest.top_scores(df, df["vec_id"] % 50 == 0)
    assert sorted(map(tuple, found.collect())) == want
    assert nearest.top_scores(df.limit(0), df["vec_id"] % 50 == 0).count() == 0


@pytest.mark.parametrize("kind", ["apart", "clusters", "copies"])
def test_nearest_leaves_out_pairs_by_their_bounds(kind):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(1500, 64))
    if kind == "clusters":
        data = data[rng.integers(0, 30, 1500)] + 0.05 * data
    if kind == "copies":
        data[200:900] = data[200]
    data = np.floor(256 * data / np.linalg.norm(data, axis=1)[:, None])
    ids, asked = np.arange(1500), np.arange(0, 1500, 10)
    scores, found, compared = nearest.highest(data[asked], asked, data, ids, 5)
    exact = data[asked] @ data.T
    exact[np.arange(150), asked] = -np.inf
    best = np.lexsort([np.broadcast_to(ids, exact.shape), -exact], axis=1)[:, :5]
    assert (found == best).all() and (scores == np.take_along_axis(exact, best, 1)).all()
    assert compared < 0.6 * exact.size


def test_languages_of_mixed_and_odd_texts(spark, docs, empty):
    one, two = "the thing with that other".split(), "ñoza cioña llueve perrón ósca".split()
    rng = random.Random(1)
    texts = [" ".join(rng.choice(w) for _ in range(40)) for w in (one, two) * 30]
    model = language.train_language_model(texts, ["en", "es"] * 30)
    labels, scores = language.LanguageLabeller(model).label([*texts, "", "12 !! ½ ² ①", "the that " * 9 + "ñoza " * 6])
    assert list(labels) == ["en", "es"] * 30 + ["und", "und", "en"]
    assert 0.6 < scores[-1] < 0.9
    assert {r.doc_id for r in language.identify_languages(docs, model).filter("lang_pred = 'und'").collect()} \
        >= {1, 2, 3, 10, 13}
    assert language.identify_languages(empty, language.fit_languages(empty)).count() == 0


def test_toxic_sentences_are_found_from_document_labels(spark, docs, empty):
    # "blarg" and "zonk" are made-up slurs.
    texts = [". ".join([_text(i, 8)] * 3 + ([f"you {['blarg', 'zonk'][i // 2 % 2]} there"] if i % 2 else []))
             for i in range(200)]
    model = toxicity.train_toxicity(texts, [i % 2 for i in range(200)])
    rows = spark.createDataFrame([(1, "fine day. you blarg there. good night"), (2, _text(9, 900)), (3, None)],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(rows, model).collect()}
    assert found[1].score > 0.9 and found[1].worst_sentence == 1
    assert found[2].score < 0.3 and found[3].score < 0.3
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.score_toxicity(empty, model).count() == 0
