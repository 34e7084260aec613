"""Hashed character features of words, for the linear models trained here."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of a weight table, besides a last row of zeros for absent features.
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
# Characters of a word looked at together; longer words are cut into such parts.
WIDTH = 24


def feature_rows(words: list[str], width: int = WIDTH) -> np.ndarray:
    """One row of feature ids per word of at most ``width`` characters.

    Features are the word itself (its lexicon entry) and all runs of two to four
    characters of the word between a begin and an end mark, so affixes differ from
    the same letters inside a word.
    """
    chars = np.zeros((len(words), width + 2), np.uint32)
    chars[:, 1:-1] = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    length = (chars != 0).sum(axis=1)
    chars[:, 0] = 2
    chars[np.arange(len(words)), length + 1] = 3
    mix = np.uint32(2654435761)
    whole = np.zeros(len(words), np.uint32)
    for k in range(width + 2):
        whole = (whole ^ chars[:, k]) * mix + np.uint32(k)
    columns = [whole]
    run = chars.copy()
    for n in (2, 3, 4):
        run = (run[:, :-1] * mix) ^ (chars[:, n - 1:] + np.uint32(n))
        columns += list(np.where(chars[:, n - 1:] != 0, run, np.uint32(0)).T)
    ids = np.stack(columns, axis=1)
    ids = np.where(ids != 0, (ids * mix) >> np.uint32(32 - BUCKET_BITS), np.uint32(BUCKETS))
    return ids.astype(np.int32)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The feature ids of all ``words`` one after the other, and how many each word has."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for first in range(0, len(words), 20_000):
        rows = feature_rows(words[first:first + 20_000])
        present = rows != BUCKETS
        ids.append(rows[present])
        sizes.append(present.sum(axis=1))
    return np.concatenate(ids), np.concatenate(sizes)


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The summed feature weights of each word: a row of ``weights.shape[1]`` scores.

    A word longer than `WIDTH` has the mean score of its parts.
    """
    out = np.zeros((len(words), weights.shape[1]), np.float32)
    by_width: dict[int, list[int]] = {8: [], 12: [], WIDTH: [], 0: []}
    for i, w in enumerate(words):
        n = len(w)
        by_width[8 if n <= 8 else 12 if n <= 12 else WIDTH if n <= WIDTH else 0].append(i)
    for i in by_width.pop(0):
        parts = [words[i][k:k + WIDTH] for k in range(0, len(words[i]), WIDTH)]
        out[i] = weights[feature_rows(parts)].sum(axis=1).mean(axis=0)
    for width, rows in by_width.items():
        for first in range(0, len(rows), 20_000):
            part = rows[first:first + 20_000]
            ids = feature_rows([words[i] for i in part], width)
            total = weights[ids[:, 0]]
            for k in range(1, ids.shape[1]):
                total += weights[ids[:, k]]
            out[part] = total
    return out
