"""Alignment of two tokenizers over the same texts.

Tokens of both tokenizers cover a text's bytes, so each has a list of ascending end
offsets.  Offsets where tokens of both end cut the text into the smallest groups that
both tokenizers cover whole.  The two lists are merged to find them.  The merge is cut
into pieces of equal work: on each diagonal of the grid that the lists span, a binary
search finds how much of either list comes before it.  No piece waits for another, so all
take their steps side by side, as one vector operation.  Tokens that reach from one piece
into the next are joined into groups when the pieces' cuts are put in a row.

Two tokens that end together are linked.  The bytes of one are then the end of the
other's, so the pairs of ids that can ever be linked are known from the vocabularies: at
most one for each byte of a token, some 200,000 in all.  Tables of that size are the only
ones sent to all tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import read, tokenizer_file, whole_text, worker_cache
from macrolake.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Steps of a piece of the merge; characters tokenised at once; tokens printed at once.
PIECE_STEPS = 128
BATCH_CHARS = 1 << 20
PRINTED_TOKENS = 1 << 20
# Words of at most so many characters that a worker keeps tokenised (some 250 bytes each).
CACHED_WORDS, CACHED_LENGTH = 300_000, 50


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into the ascending arrays ``a`` and ``b`` of all values that both hold."""
    first = np.arange(0, len(a) + len(b), PIECE_STEPS)
    # How many of ``a`` are among the first so many values of both; equal ones of ``a`` first.
    low, high = np.maximum(first - len(b), 0), np.minimum(first, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(first - 1 - middle, 0, None)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, first - low
    last = np.iinfo(np.int64).max
    a, b = np.concatenate([[-1], a, [last]]), np.concatenate([b, [last]])
    found = []
    for _ in range(PIECE_STEPS):
        left, right = a[i + 1], b[j]
        from_b = right < left
        both = np.flatnonzero(from_b & (a[i] == right))
        found.append(np.stack([i[both] - 1, j[both]]))
        from_a = ~from_b & (left < last)
        i, j = i + from_a, j + from_b
    i, j = np.concatenate(found, axis=1)
    return np.sort(i), np.sort(j)


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B) with their tokens' bytes."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        symbols = byte_symbols()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            if all(c in symbols for c in token):
                self.a_bytes[i] = bytes(symbols[c] for c in token)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else
                        self.b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # A token followed by what parts it from the next, within and at the end of its side.
        self.printed = [f"{i}{end}".encode() for i in range(len(self.a_bytes)) for end in ",|"]
        self.printed += [f"{i}{end}".encode() for i in range(len(self.b_bytes)) for end in ",;"]
        self.pairs = self.linkable()
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        # No token of either reaches over a single space between two other characters.
        joined = any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(self.b.get_piece_size()))
        self.cut = re.compile("(?!)" if joined else r"(?<=[^\s▁]) (?=[^\s▁])")

    def linkable(self) -> np.ndarray:
        """All pairs of ids of which one's bytes end with the other's, as sorted numbers."""
        pairs = set()
        ids: tuple[dict[bytes, list[int]], ...] = ({}, {})
        for known, tokens in zip(ids, (self.a_bytes, self.b_bytes)):
            for i, token in enumerate(tokens):
                known.setdefault(token, []).append(i)
        for token, same in ids[0].items():
            pairs.update((a, b) for k in range(len(token)) for b in ids[1].get(token[k:], ()) for a in same)
        for token, same in ids[1].items():
            pairs.update((a, b) for k in range(len(token)) for a in ids[0].get(token[k:], ()) for b in same)
        return np.sort(np.array([a * len(self.b_bytes) + b for a, b in pairs], np.int64))

    def words(self, text: str) -> Iterator[list[str]]:
        """A text's words, with any white space but single spaces, in lists of bounded size.

        They are tokenised alike apart and together.
        """
        start = 0
        while start < len(text):
            cut = self.cut.search(text, start + BATCH_CHARS)
            end = cut.start() if cut else len(text)
            yield self.cut.split(text[start:end])
            start = end + 1

    def learn(self, words: list[str]) -> None:
        """Tokenise words and keep their ids as 64-bit numbers, or nothing if bytes differ."""
        a = self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        for word, x, y in zip(words, a, self.b.encode(words, num_threads=1)):
            data, x = b" " + word.encode(), x.ids
            right = (b"".join([self.a_bytes[i] for i in x]) == data
                     and b"".join([self.b_bytes[i] for i in y]) == data)
            self.known[word] = (array("q", x).tobytes(), array("q", y).tobytes()) if right else None

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The text's ids, as 64-bit numbers, by A, with a space before it, and by B.

        Both are empty if the text is, or if either's bytes are not those of the text.
        """
        a, b = [], []
        for words in self.words(text):
            new = set(words).difference(self.known)
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            if new:
                self.learn(list(new))
            found = [self.known[w] for w in words]
            for word in new:
                if len(word) > CACHED_LENGTH:
                    del self.known[word]
            if None in found:
                return b"", b""
            a.append(b"".join([x for x, _ in found]))
            b.append(b"".join([y for _, y in found]))
        return b"".join(a), b"".join(b)

    def digest(self, codes: np.ndarray) -> str:
        """The SHA-256 of printed tokens, without the mark after the last."""
        digest = hashlib.sha256()
        for first in range(0, len(codes), PRINTED_TOKENS):
            printed = b"".join([self.printed[c] for c in codes[first:first + PRINTED_TOKENS].tolist()])
            digest.update(printed if first + PRINTED_TOKENS < len(codes) else printed[:-1])
        return digest.hexdigest()

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Counts, the groups' digest and the linked pairs (indexes into ``pairs``) of each text."""
        a_ids, b_ids = zip(*map(self.encode, texts))
        n_a, n_b = np.array([[len(x) // 8 for x in ids] for ids in (a_ids, b_ids)])
        a, b = np.frombuffer(b"".join(a_ids), np.int64), np.frombuffer(b"".join(b_ids), np.int64)
        # One merge for all texts: each starts where the one before it ends.
        i, j = shared_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        links = np.searchsorted(self.pairs, a[i] * len(self.b_bytes) + b[j]).astype(np.int32)
        ends = np.searchsorted(i, np.cumsum(n_a))
        # Print order: a group's tokens of A follow those of B of all groups before it.
        codes = np.empty(len(a) + len(b), np.int64)
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[i] = b_last[j] = 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        codes[np.arange(len(a)) + np.concatenate([[0], j + 1])[a_group]] = 2 * a + a_last
        codes[np.arange(len(b)) + (i + 1)[b_group]] = 2 * (len(self.a_bytes) + b) + b_last
        spans = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        offsets = np.concatenate([[0], ends])
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(offsets)),
            "groups_sha256": pa.array([self.digest(codes[x:y]) if x < y else ""
                                       for x, y in zip(spans, spans[1:])]),
            "links": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(links))}


def align_documents(docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``.

    ``byte_level`` is the content of a byte-level BPE file of the tokenizers library, which
    reads each text with a space before it; ``pieces`` that of a SentencePiece model that
    adds this space itself.  ``links`` holds, for each group, the pair of ids that end it,
    as an index into `TokenizerPair.pairs`.  The digest is over the groups' ids, such as
    ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty or not given back by the bytes of
    both tokenizers' tokens has no tokens and an empty digest.  Repeated ids are aligned
    row by row; other columns are ignored; an empty table gives an empty result.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for rows in batches:
            texts, first, size = [], 0, 0
            for at, text in enumerate(rows.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > BATCH_CHARS or at == rows.num_rows:
                    found = pair.align(texts)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).slice(first, at - first), *found.values()], ["id", *found])
                    texts, first, size = [], at, 0

    return docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col)).mapInArrow(
        align, "id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>"
    ).withColumnRenamed("id", id_col)


def tokenizer_pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    """The pair of these files, made once in each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kept = worker_cache("tokenizer_pair", dict)
    if kept.get("files") != (byte_level, pieces):
        kept.update(files=(byte_level, pieces), pair=TokenizerPair(byte_level, pieces))
    return kept["pair"]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked in all documents: ``link`` and ``n``."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def score_links(aligned: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``aligned`` with its links weighed by how usual they are in all documents.

    ``n_links`` counts a document's links, ``n_best`` those whose pair is the most frequent
    of its id of B (or ties with it), and ``count_sum`` adds up the counts of their pairs.
    """
    pair = TokenizerPair(byte_level, pieces)
    counts = np.zeros(len(pair.pairs), np.int64)
    for link, n in link_counts(aligned).collect():  # bounded by the vocabularies
        counts[link] = n
    b = pair.pairs % len(pair.b_bytes)
    most = np.zeros(len(pair.b_bytes), np.int64)
    np.maximum.at(most, b, counts)
    best = counts == most[b]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            links = rows.column(rows.num_columns - 1)
            offsets, found = links.offsets.to_numpy(), links.values.to_numpy()
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[found])])[offsets]) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(np.diff(offsets).astype(np.int64)), *map(pa.array, sums)],
                [*rows.schema.names[:-1], "n_links", "n_best", "count_sum"])

    kept = aligned.select(*[c for c in aligned.columns if c != "links"], "links")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    return kept.mapInArrow(score, schema + ", n_links bigint, n_best bigint, count_sum bigint")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How two public tokenizers agree on every document's text."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    path = f"{checkpoint_root(spark)}/alignments-{uuid.uuid4().hex}"
    docs = read(spark, root, "documents", ["doc_id", "text"])
    align_documents(docs, *files).write.option("compression", "zstd").parquet(path)
    return score_links(spark.read.parquet(path), *files)
