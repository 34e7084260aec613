"""Language identification, word by word, with a linear-chain conditional random field.

Each word has a score for each language from its affixes, character n-grams and
lexicon entry; learned transitions tie neighbouring words together.  The
forward-backward algorithm gives every word's probability of each language, also where a
text switches between languages, and a document's language is the one with the most
probability over its words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import (
    DOCUMENT_COLUMNS, HELD_OUT, drop_worker_cache, fold, read, release_memory, whole_text)
from macrolake.llm.word_features import BUCKETS, WIDTH, word_features, word_scores

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
# Documents sampled for each language to train on, expected number.
SAMPLE_PER_LANGUAGE = 100
CACHED_WORDS = 150_000
# Documents decoded together.
BATCH_ROWS = 500


def label_probabilities(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
                        ) -> tuple[np.ndarray, np.ndarray]:
    """Each position's label probabilities, and the summed ones of neighbouring pairs.

    ``scores`` holds the positions of all sequences one after the other; ``lengths`` must
    not increase, so the sequences that still run at a step are the first ones.
    """
    weight = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions).astype(np.float32)
    starts = np.cumsum(lengths) - lengths
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    forward = np.empty_like(weight)
    now = None
    for t in range(longest):
        at = starts[:running[t]] + t
        now = weight[at] if t == 0 else (now[:running[t]] @ step) * weight[at]
        now /= now.sum(axis=1, keepdims=True)
        forward[at] = now
    pairs = np.zeros_like(step, dtype=np.float64)
    after = np.ones((len(lengths), scores.shape[1]), np.float32)
    for t in reversed(range(longest)):
        at = starts[:running[t]] + t
        here = after[:running[t]]
        if t:
            ahead = here * weight[at]
            before = forward[at - 1]
            back = ahead @ step.T
            norm = (before * back).sum(axis=1, keepdims=True)
            pairs += step * ((before / norm).T @ ahead)
            after[:running[t]] = back / back.sum(axis=1, keepdims=True)
        forward[at] *= here
    forward /= forward.sum(axis=1, keepdims=True)
    return forward, pairs


def train_language_model(texts: list[str], languages: list[str], rounds: int = 20,
                         seed: int = 0) -> dict:
    """Fit the field to single-language ``texts``, cut into spans that are spliced together.

    The spliced sequences of 128 words switch language every few to forty words.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(languages))
    index: dict[str, int] = {}
    spans = []
    for text, language in zip(texts, languages):
        words = [index.setdefault(w[k:k + WIDTH], len(index)) for w in text.lower().split()
                 for k in range(0, len(w), WIDTH)]
        label, at = labels.index(language), 0
        while at < len(words):
            n = int(rng.integers(4, 41))
            spans.append((words[at:at + n], label))
            at += n
    order = rng.permutation(len(spans))
    word = np.array([w for i in order for w in spans[i][0]])
    label = np.repeat([spans[i][1] for i in order], [len(spans[i][0]) for i in order])
    lengths = np.full(-(-len(word) // 128), 128)
    if len(lengths):
        lengths[-1] = len(word) - 128 * (len(lengths) - 1)

    n_labels = len(labels)
    weights = np.zeros((BUCKETS + 1, n_labels), np.float32)
    transitions = np.eye(n_labels) * 2.0
    if len(word) and n_labels > 1:
        features, sizes = word_features(list(index))
        first = np.cumsum(sizes) - sizes
        truth = np.eye(n_labels, dtype=np.float32)[label]
        inside = np.ones(len(word) - 1, bool)
        inside[127::128] = False
        seen = np.zeros((n_labels, n_labels))
        np.add.at(seen, (label[:-1][inside], label[1:][inside]), 1)
        squares, t_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
        for _ in range(rounds):
            scores = np.add.reduceat(weights[features], first, axis=0)
            found, pairs = label_probabilities(scores[word], lengths, transitions)
            slope = np.empty_like(weights)
            for j in range(n_labels):
                by_word = np.bincount(word, (truth - found)[:, j], len(index))
                slope[:, j] = np.bincount(features, np.repeat(by_word, sizes), BUCKETS + 1)
            slope /= len(word)
            squares += slope ** 2
            weights += 0.1 * slope / np.sqrt(squares)
            slope = (seen - pairs) / len(word)
            t_squares += slope ** 2
            transitions += 0.2 * slope / np.sqrt(t_squares)
    return {"labels": labels, "weights": weights.astype(np.float32), "transitions": transitions}


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict:
    """A model from about ``per_language`` documents of each language in ``labelled``.

    The sample, chosen by a hash of the id, is all that reaches the driver.  Rows
    without a language are left out.
    """
    labelled = labelled.filter(F.col(lang_col).isNotNull())
    counts = labelled.groupBy(lang_col).count().collect()
    if not counts:
        return train_language_model([], [])
    part = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_language / r[1]))])
    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted(tuple(r) for r in labelled.filter(chance < part[F.col(lang_col)]).select(
        lang_col, whole_text(text_col)).collect())
    return train_language_model([r[1] for r in sample], [r[0] for r in sample])


class LanguageLabeller:
    """Labels whole texts with a trained model, remembering the scores of words."""

    def __init__(self, model: dict) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model["labels"])), np.float32)
        self.letters = np.zeros(0, bool)

    def words(self, texts: list[list[str]]) -> np.ndarray:
        """The row in ``scores`` of every word of ``texts``."""
        if len(self.index) > CACHED_WORDS:
            self.forget()
        index, new = self.index, []
        found = []
        for words in texts:
            for w in words:
                at = index.get(w)
                if at is None:
                    at = index[w] = len(index)
                    new.append(w)
                found.append(at)
        if new:
            self.scores = np.concatenate([self.scores, word_scores(new, self.model["weights"])])
            self.letters = np.concatenate(
                [self.letters, [any(map(str.isalpha, w)) for w in new]]).astype(bool)
        return np.array(found, np.int64)

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The language and its share of the probability over the words of each text."""
        labels = np.array([*self.model["labels"], UNDETERMINED], dtype=object)
        best = np.full(len(texts), len(labels) - 1)
        share = np.zeros(len(texts))
        split = [t.lower().split() for t in texts]
        order = sorted((i for i, s in enumerate(split) if s), key=lambda i: -len(split[i]))
        if order and len(labels) > 1:
            lengths = np.array([len(split[i]) for i in order])
            words = self.words([split[i] for i in order])
            found, _ = label_probabilities(self.scores[words], lengths, self.model["transitions"])
            # Words without a letter say nothing about the language.
            found *= self.letters[words][:, None]
            sums = np.add.reduceat(found, np.cumsum(lengths) - lengths, axis=0, dtype=np.float64)
            total = sums.sum(axis=1)
            known = total > 0
            at = np.array(order)[known]
            best[at] = sums[known].argmax(axis=1)
            share[at] = sums[known].max(axis=1) / total[known]
        return labels[best], np.minimum(share, 1.0)


def identify_languages(docs: DataFrame, model: dict, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (its share of the text, 0 to 1) of each row.

    A text that is null or has no letter is undetermined, with a score of 0; a tie goes to
    the first language in order.  Rows that repeat an id are labelled one by one; other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drop_worker_cache()
        labeller = LanguageLabeller(shared.value)
        for rows in batches:
            for first in range(0, len(rows), BATCH_ROWS):
                part = rows.iloc[first:first + BATCH_ROWS]
                languages, scores = labeller.label(part["text"].tolist())
                yield pd.DataFrame({"id": part["id"], "lang_pred": languages, "score": scores})
        del labeller
        release_memory()

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(label, f"id {kind}, lang_pred string, score double").withColumnRenamed(
        "id", id_col)


def predicted_language(spark: SparkSession, model: dict, text_col: str = "text") -> Column:
    """The language that `identify_languages` predicts, as a column beside all others."""
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        drop_worker_cache()
        labeller = LanguageLabeller(shared.value)
        for texts in batches:
            yield pd.Series([language for first in range(0, len(texts), BATCH_ROWS)
                             for language in labeller.label(texts[first:first + BATCH_ROWS].tolist())[0]],
                            dtype=object)
        del labeller
        release_memory()

    return F.pandas_udf(label, "string")(whole_text(text_col))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from those outside the held-out fold."""
    docs = read(spark, root, "documents", DOCUMENT_COLUMNS)
    found = identify_languages(docs, fit_languages(docs.filter(fold() != HELD_OUT)))
    return found.select("doc_id", (fold() == HELD_OUT).alias("held_out"), "lang_pred", "score")
