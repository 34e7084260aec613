"""Toxic documents and the sentences that make them so, learned from document labels.

Labels mark whole documents, but a few sentences make a document toxic.  Each sentence,
or part of a long one, has a probability from its words; a document is toxic unless all
of them are clean (noisy-or).  Training on document labels through this rule finds the sentences.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import HELD_OUT, fold, read, whole_text
from macrolake.llm.word_features import BUCKETS, WIDTH, word_features, word_scores

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Documents sampled for each label to train on, expected number.
SAMPLE_PER_LABEL = 1000
# A feature's log-likelihood ratio between toxic and clean documents, at least.
LEAST_SURPRISE = 20.0
THRESHOLD = 0.3
# Longer sentences are judged in parts, or faint signs would add up over a text without stops.
PASSAGE_WORDS = 15
# The log-odds of a passage without telling words: nothing, even over a long text.
CLEAN_PASSAGE = -12.0
CACHED_WORDS = 600_000

# A sentence ends with a stop and white space, or with a line.
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
_WORD = re.compile(r"[^\W_]+")


def passages(text: str) -> tuple[list[list[str]], list[int]]:
    """Each passage's different lower-case words, and the number of its sentence.

    A passage is a sentence or, of a longer one, `PASSAGE_WORDS` words in a row.  An empty
    text is one empty passage.
    """
    found, numbers = [], []
    for number, sentence in enumerate(_SENTENCE_END.split(text.lower())):
        words = _WORD.findall(sentence)
        for first in range(0, len(words) or 1, PASSAGE_WORDS):
            found.append(list(dict.fromkeys(words[first:first + PASSAGE_WORDS])))
            numbers.append(number)
    return found, numbers


def noisy_or(logits: np.ndarray, starts: np.ndarray, leak: float) -> np.ndarray:
    """The probability that a document is toxic by any of its sentences or by no known cause.

    ``leak`` is the log-odds of the latter.
    """
    return -np.expm1(-np.logaddexp(0, leak) - np.add.reduceat(np.logaddexp(0, logits), starts))


def telling_features(words: list[np.ndarray], features: np.ndarray, sizes: np.ndarray,
                     toxic: np.ndarray) -> np.ndarray:
    """The features that occur in toxic documents more often than chance explains.

    ``words`` holds each document's different words; ``features`` those of all words, of
    which each has ``sizes``.  Most words of a corpus are rare; without this choice the
    rare words of toxic documents would explain them.
    """
    first = np.cumsum(sizes) - sizes
    with_feature = np.zeros((2, BUCKETS))
    for w, label in zip(words, toxic):
        n = sizes[w]
        at = np.repeat(first[w] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        with_feature[int(label), np.unique(features[at])] += 1
    good, bad = with_feature
    share = toxic.mean()
    total = bad + good
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.where(bad > 0, bad * np.log(bad / (total * share)), 0)
                        + np.where(good > 0, good * np.log(good / (total * (1 - share))), 0))
    return np.flatnonzero((surprise > LEAST_SURPRISE) & (bad > total * share))


def train_toxicity(texts: list[str], toxic: list[int], rounds: int = 200) -> dict:
    """Fit the weights of telling features, and the leak, to document labels by the noisy-or."""
    weights = np.zeros((BUCKETS + 1, 1), np.float32)
    leak = -3.0
    if len(set(toxic)) < 2:
        return {"weights": weights, "leak": leak}
    index: dict[str, int] = {}
    words, lengths, counts = [], [], []
    for text in texts:
        found, _ = passages(text)
        counts.append(len(found))
        for s in found:
            parts = [w[k:k + WIDTH] for w in s for k in range(0, len(w), WIDTH)]
            words += [index.setdefault(w, len(index)) for w in parts]
            lengths.append(len(parts))
    word, sentence = np.array(words, np.int64), np.repeat(np.arange(len(lengths)), lengths)
    truth = np.array(toxic, float)
    features, sizes = word_features(list(index))
    ends = np.cumsum([sum(lengths[a:a + n]) for a, n in zip(np.cumsum(counts) - counts, counts)])
    telling = telling_features([np.unique(w) for w in np.split(word, ends[:-1])],
                               features, sizes, truth)

    column = np.full(BUCKETS + 1, -1)
    column[telling] = np.arange(len(telling))
    column = column[features]
    of_word = np.repeat(np.arange(len(index)), sizes)[column >= 0]
    column = column[column >= 0]
    found_weights = np.zeros(len(telling))
    squares, leak_squares = np.full(len(telling), 1e-10), 1e-10
    starts = np.cumsum(counts) - counts
    for _ in range(rounds):
        score = np.bincount(of_word, found_weights[column], len(index))
        logits = CLEAN_PASSAGE + np.bincount(sentence, score[word], len(lengths))
        found = np.clip(noisy_or(logits, starts, leak), 1e-9, 1 - 1e-9)
        push = np.where(truth == 1, (1 - found) / found, -1.0)
        slope = np.repeat(push, counts) / (1 + np.exp(-logits)) / len(texts)
        by_word = np.bincount(word, slope[sentence], len(index))
        step = np.bincount(column, by_word[of_word], len(telling)) - 1e-5 * found_weights
        squares += step ** 2
        found_weights += 0.3 * step / np.sqrt(squares)
        step = push.mean() / (1 + np.exp(-leak))
        leak_squares += step ** 2
        leak += 0.3 * step / np.sqrt(leak_squares)
    weights[telling, 0] = found_weights
    return {"weights": weights, "leak": float(leak)}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict:
    """A model from about ``per_label`` documents of each label.

    The sample, chosen by a hash of the id, is all that reaches the driver.  Rows
    without a label are left out.
    """
    labels = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col), F.col(label_col).alias("toxic"))
    counts = labels.groupBy("toxic").count().collect()
    if not counts:
        return train_toxicity([], [])
    part = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r[1]))])
    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    # About two times per_label ids: small enough to broadcast.
    chosen = labels.filter(chance < part[F.col("toxic")])
    sample = sorted(tuple(r) for r in docs.select(id_col, whole_text(text_col).alias("text")).join(
        F.broadcast(chosen), id_col).select("text", "toxic").collect())
    return train_toxicity([r[0] for r in sample], [r[1] for r in sample])


def score_toxicity(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text"
                   ) -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``worst_sentence`` (from 0) and ``worst_score`` of each row.

    A null text counts as empty, which has one sentence without words.  Rows that repeat
    an id are scored one by one; other columns are ignored; an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, leak = shared.value["weights"], shared.value["leak"]
        known: dict[str, float] = {}
        for rows in batches:
            for first in range(0, len(rows), 1000):
                part = rows.iloc[first:first + 1000]
                split, numbers = zip(*[passages(t) for t in part["text"]])
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = list({w for d in split for s in d for w in s if w not in known})
                if new:
                    known.update(zip(new, word_scores(new, weights)[:, 0].tolist()))
                logits = np.array([CLEAN_PASSAGE + sum([known[w] for w in s]) for d in split for s in d])
                counts = np.array([len(d) for d in split])
                starts = np.cumsum(counts) - counts
                worst = np.array([logits[a:a + n].argmax() for a, n in zip(starts, counts)])
                yield pd.DataFrame({
                    "id": part["id"], "score": noisy_or(logits, starts, leak),
                    "worst_sentence": [n[w] for n, w in zip(numbers, worst)],
                    "worst_score": 1 / (1 + np.exp(-logits[starts + worst]))})

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        score, f"id {kind}, score double, worst_sentence int, worst_score double"
    ).withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out fold."""
    docs = read(spark, root, "documents", ["doc_id", "text"])
    labels = read(spark, root, "labels", ["doc_id", "toxic"])
    found = score_toxicity(docs, fit_toxicity(docs, labels.filter(fold() != HELD_OUT)))
    return found.select("doc_id", (fold() == HELD_OUT).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                        "worst_sentence")
