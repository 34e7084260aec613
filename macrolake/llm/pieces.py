"""SentencePiece encoding and decoding of whole texts.

The encoder reproduces a merge-type (BPE) SentencePiece model without running its
merges over the text.  Every prefix of a text has exactly one last token: the piece
that ends there and is compatible with the last token of the prefix before it.  An
automaton finds all pieces that end at each position, a table keeps each prefix's
last token, and the ids are then recovered from the end backwards.  Two tokens are
compatible if merging their joined text gives these two tokens again.

No piece continues past a space into the next word, nor from a letter to most
punctuation, so such parts are encoded apart and each is encoded once while it stays in
a worker's cache.
"""

from __future__ import annotations

import heapq
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import read, tokenizer_file, whole_text, worker_cache

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"

# Words a worker keeps encoded (some 200 bytes each), and text a worker returns at once.
CACHED_WORDS = 200_000
BATCH_BYTES = 4_000_000


class PrefixEncoder:
    """Encodes text as the SentencePiece model in ``model`` does, by prefix table."""

    def __init__(self, model: bytes) -> None:
        import ahocorasick
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.ids = {p: i for i, p in enumerate(pieces)
                    if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that continue past a space")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_fallback = sp.is_byte(self.bytes[0])
        self.unknown = sp.unk_id()
        seen: dict[float, int] = {}
        for p, s in self.scores.items():
            if len(p) > 1:
                seen[s] = seen.get(s, 0) + 1
        self.tied = {p for p, s in self.scores.items() if len(p) > 1 and seen[s] > 1}
        self.automaton = ahocorasick.Automaton()
        for p in self.ids:
            if len(p) > 1:
                self.automaton.add_word(p, p)
        self.automaton.make_automaton()
        self.cut = re.compile(self.cut_pattern())
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def cut_pattern(self) -> str:
        """Matches between a letter or digit and a mark that no piece joins: "end" and "."."""
        joined = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        after = {b for a, b in joined if a.isalnum()}
        before = {a for a, b in joined if b.isalnum()}
        marks = [c for c in map(chr, range(128)) if not re.match(r"\w", c)]
        ends = "".join(re.escape(c) for c in marks if c not in after)
        starts = "".join(re.escape(c) for c in marks if c not in before)
        return "|".join([rf"(?<=[^\W_])(?=[{ends}])"] * bool(ends)
                        + [rf"(?<=[{starts}])(?=[^\W_])"] * bool(starts)) or r"(?!)"

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging: best score first, then leftmost."""
        parts: list[str | None] = list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        scores = self.scores
        queue = [(-scores[a + b], i, i + 1, a + b)
                 for i, (a, b) in enumerate(zip(text, text[1:])) if a + b in scores]
        heapq.heapify(queue)
        while queue:
            _, i, j, joined = heapq.heappop(queue)
            if parts[i] is None or parts[j] is None or right[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j] = joined, None
            right[i] = k = right[j]
            if k < len(parts):
                left[k] = i
                if (s := scores.get(joined + parts[k])) is not None:
                    heapq.heappush(queue, (-s, i, k, joined + parts[k]))
            h = left[i]
            if h >= 0 and (s := scores.get(parts[h] + joined)) is not None:
                heapq.heappush(queue, (-s, h, i, parts[h] + joined))
        return [p for p in parts if p is not None]

    def compatible(self, a: str, b: str) -> bool:
        """Whether ``b`` can follow ``a``; an empty ``a`` stands for the start."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) > CACHED_WORDS:
                self.pairs.clear()
            known = self.pairs[a, b] = self.merge(a + b) == ([a, b] if a else [b])
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, spaces already marked."""
        pairs, tied = self.pairs, self.tied
        last = ["", *text]
        ties = set()
        for end, piece in self.automaton.iter(text):
            if piece in tied:
                ties.add(piece)
            if len(last[end + 1]) == 1:
                before = last[end + 1 - len(piece)]
                fits = pairs.get((before, piece))
                if fits or fits is None and self.compatible(before, piece):
                    last[end + 1] = piece
        # Pieces of equal score are merged from the left over the whole run, which pairs
        # cannot show.  Only runs of several spaces have such pieces in common models.
        if len(ties) > 1:
            return self.merge(text)
        pieces, at = [], len(text)
        while at:
            piece = last[at]
            pieces.append(piece)
            at -= len(piece)
        pieces.reverse()
        return pieces

    def piece_ids(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        if known is not None:
            return [known]
        return [self.bytes[b] for b in piece.encode()] if self.byte_fallback else [self.unknown]

    def remember(self, store: dict[str, bytes], text: str, marked: str) -> bytes:
        """The ids of ``marked`` as 32-bit integers, kept in ``store`` under ``text``."""
        if len(store) > CACHED_WORDS:
            store.clear()
        ids = store[text] = array(
            "i", [i for p in self.split(marked) for i in self.piece_ids(p)]).tobytes()
        return ids

    def word(self, text: str) -> bytes:
        """The ids, as 32-bit integers, of a space and the ``text`` after it."""
        parts = self.cut.split(text)
        first = self.words.get(parts[0]) or self.remember(self.words, parts[0], SPACE + parts[0])
        return first + b"".join([self.tails.get(p) or self.remember(self.tails, p, p)
                                 for p in parts[1:]])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers, without begin or end ids."""
        if not text:
            return b""
        words = text.split(" ")
        if "" in words or SPACE in text:  # runs of spaces belong to the word after them
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        known = self.words.get
        return b"".join([known(w) or self.word(w) for w in words])


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     decode: bool = True) -> DataFrame:
    """``id_col``, ``token_ids`` and, with ``decode``, ``decoded``: the ids read back as text.

    ``model`` is the content of a SentencePiece BPE model file with identity
    normalisation.  A null or empty text has no ids and decodes to an empty text.
    Rows that repeat an id are encoded one by one; other columns are ignored; an
    empty table gives an empty result.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_cache("piece_encoder", dict)
        if encoder.get("model") != model:
            encoder.update(model=model, encoder=PrefixEncoder(model))
        encoder = encoder["encoder"]

        def batch(keys: list[pa.Array], found: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), dtype=np.int32)
            ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
            columns = [pa.concat_arrays(keys), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))]
            if decode:
                columns.append(pa.array([encoder.library.decode(np.frombuffer(x, np.int32).tolist())
                                         if x else "" for x in found], pa.string()))
            return pa.RecordBatch.from_arrays(columns, ["id", "token_ids", "decoded"][:len(columns)])

        for rows in batches:
            found, size, first = [], 0, 0
            for i, text in enumerate(rows.column(1)):
                text = text.as_py()
                found.append(encoder.encode(text))
                size += len(text)
                if size > BATCH_BYTES:
                    yield batch([rows.column(0)[first:i + 1]], found)
                    found, size, first = [], 0, i + 1
            if found:
                yield batch([rows.column(0)[first:]], found)

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, token_ids array<int>" + ", decoded string" * decode
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    docs = read(spark, root, "documents", ["doc_id", "text"])
    return piece_digests(encode_documents(docs, tokenizer_file("piece_bpe_32k.model")))


def piece_digests(encoded: DataFrame) -> DataFrame:
    """``encoded`` with its ids and texts replaced by counts and SHA-256 digests."""
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
