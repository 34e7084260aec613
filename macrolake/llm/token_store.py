"""Token ids in succinct files that can be searched without unpacking them.

Documents are tokenised in id order and their ids, each document closed by an end
id, are stored as wavelet matrices: one plane of bits for each bit of an id, stably
sorted from plane to plane.  Ranks over the planes give the id at a position, how
often an id occurs before it, and where it occurs next, all on the packed bits.

The files are Parquet with a row for each shard of about a million ids, so Spark
commits, compresses and reads them wherever its tables lie.
"""

from __future__ import annotations

import os
import re
import string
import sys
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolake.llm.common import read, tokenizer_file, whole_text, worker_cache
from macrolake.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ids after which a shard is closed (at the end of a document), and words kept by a worker.
SHARD_IDS = 1 << 20
CACHED_WORDS = 1_000_000
# Text in which each different word is looked up once.
CHUNK_BYTES = 4_000_000


class WaveletMatrix:
    """A sequence of whole numbers below ``2 ** levels``, as packed bit planes."""

    def __init__(self, planes: list[np.ndarray], length: int) -> None:
        self.planes, self.length = planes, length
        # Ones before each byte of a plane, and zeros in the plane.
        self.ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)])
                     for p in planes]
        self.zeros = [length - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> WaveletMatrix:
        planes = []
        for level in reversed(range(levels)):
            bits = ((values >> level) & 1).astype(bool)
            planes.append(np.packbits(bits))
            values = np.concatenate([values[~bits], values[bits]])
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes, length: int) -> WaveletMatrix:
        width = (length + 7) // 8
        return cls([np.frombuffer(data, np.uint8, width, i) for i in range(0, len(data), width or 1)],
                   length)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        byte, bit = divmod(at, 8)
        part = int(self.planes[level][byte]) >> (8 - bit) if bit else 0
        return int(self.ones[level][byte]) + part.bit_count()

    def access(self, at: int) -> int:
        """The value at position ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at // 8]) >> (7 - at % 8) & 1, self._rank(level, at)
            value = value << 1 | bit
            at = self.zeros[level] + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie after the last plane."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end``."""
        a, b = self._range(value, self.length if end is None else end)
        return b - a

    def select(self, value: int, k: int) -> int:
        """The position of the ``k``-th occurrence (from 0) of ``value``."""
        start, end = self._range(value, self.length)
        if not 0 <= k < end - start:
            raise IndexError(k)
        at = start + k
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            target = at - self.zeros[level] if one else at
            low, high = 0, self.length
            while low < high:  # the first position with more than ``target`` such bits up to it
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                if (ones if one else middle + 1 - ones) > target:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, from the last plane back to the first."""
        out = np.zeros(self.length, np.uint32)
        for i, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.length).view(bool)
            zeros = self.zeros[len(self.planes) - 1 - i]
            back = np.empty_like(out)
            back[~bits] = out[:zeros]
            back[bits] = out[zeros:] | np.uint32(1 << i)
            out = back
        return out


class WordTokenizer:
    """The ids of whole texts by a tokenizer that drops white space and never joins words."""

    def __init__(self, vocabulary: bytes) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary.decode())
        self.levels = max(1, (self.library.get_vocab_size() - 1).bit_length())
        self.words: dict[bytes, bytes] = {}
        self.ends = np.zeros(self.library.get_vocab_size(), bool)
        for token, i in self.library.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        # Latin letters in UTF-8; marks are ASCII's, but for the apostrophe, which may
        # belong to a letter, and those that enclose special tokens.
        self.letters = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
        marks = re.escape("".join(c for c in string.punctuation if c not in "'<>")).encode()
        self.mark = re.compile(
            rb"(?:(?<=[a-z])|(?<=\xc3[\x9f-\xb6\xb8-\xbf]))(?=[" + marks + rb"]+$)")

    def encode_parts(self, parts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each part and its ids.

        Parts of letters alone are tokenised many at once, which costs the library less, and
        told apart by the tokens that end a word.
        """
        plain = [p for p in parts if self.letters.fullmatch(p)]
        alone = [p for p in parts if not self.letters.fullmatch(p)]
        runs = [plain[first:first + 1000] for first in range(0, len(plain), 1000)]
        for run, found in zip(runs, self.library.encode_batch_fast(
                [b" ".join(run).decode() for run in runs], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) == len(run):
                data = ids.tobytes()
                yield from zip(run, [data[a:b] for a, b in zip([0, *ends], ends)])
            else:
                alone += run
        found = self.library.encode_batch_fast([p.decode() for p in alone], add_special_tokens=False)
        yield from ((p, np.array(f.ids, "<u4").tobytes()) for p, f in zip(alone, found))

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of these different words.

        Marks after a letter at a word's end part it; each part is tokenised once while it
        is cached.
        """
        known = self.words
        new = [w for w in words if w not in known]
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = words
        parts = {w: self.mark.split(w) for w in new}
        alone = list({p for ps in parts.values() for p in ps if p not in known})
        known.update(self.encode_parts(alone))
        for word, ps in parts.items():
            if len(ps) > 1:
                known[word] = b"".join([known[p] for p in ps])
        return [known[w] for w in words]

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` (UTF-8, no nulls) one after the other, and how many each has.

        ASCII letters are lowered first, as the tokenizer would, except where the text
        may hold its special tokens.  White space parts words; each different word is looked
        up once and its ids are copied to all places where it stands.
        """
        texts = texts.cast(pa.string())
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        words = split.flatten().dictionary_encode()
        found = self.word_ids(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(f) // 4 for f in found], np.int64)
        starts = np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[word])])
        places = np.repeat(starts[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
        last = ends[np.cumsum(split.value_lengths().to_numpy())]
        return np.frombuffer(b"".join(found), "<u4")[places], np.diff(last, prepend=0)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        ids, sizes = self.encode_column(pa.array(texts, pa.binary()))
        ends = (4 * np.cumsum(sizes)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


def text_chunks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``rows`` in slices with about `CHUNK_BYTES` of text, their second column, each."""
    chunk = np.cumsum(pc.binary_length(rows.column(1)).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), rows.num_rows]
    for first, end in zip(cuts, cuts[1:]):
        yield rows.slice(first, end - first)


def write_token_shards(docs: DataFrame, vocabulary: bytes, path: str, end_id: int = 1,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise ``docs`` in the order of their ids and write the shard files to ``path``.

    ``vocabulary`` is the content of a tokenizers JSON file.  A null or empty text has the
    end id alone.  Rows that repeat an id follow each other.  An empty table gives no row.
    """
    schema = ("part int, shard int, doc_ids array<bigint>, doc_tokens array<int>, "
              "n_tokens bigint, levels int, planes binary")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept = worker_cache("word_tokenizer", dict)
        if kept.get("vocabulary") != vocabulary:
            kept.update(vocabulary=vocabulary, tokenizer=WordTokenizer(vocabulary))
        tokenizer: WordTokenizer = kept["tokenizer"]
        end = np.array([end_id], "<u4").tobytes()
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        ids: list[int] = []
        found: list[bytes] = []

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(found), "<u4")
            narrow = values.astype(np.uint16) if tokenizer.levels <= 16 else values
            planes = WaveletMatrix.build(narrow, tokenizer.levels).to_bytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
                 pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(f) // 4 for f in found]], pa.list_(pa.int32())),
                 pa.array([len(values)], pa.int64()), pa.array([tokenizer.levels], pa.int32()),
                 pa.array([planes], pa.binary())],
                ["part", "shard", "doc_ids", "doc_tokens", "n_tokens", "levels", "planes"])

        for batch in batches:
            for rows in text_chunks(batch):
                for i, tokens in zip(rows.column(0).to_pylist(),
                                     tokenizer.encode(rows.column(1).to_pylist())):
                    ids.append(i)
                    found.append(tokens + end)
                    size += len(tokens) // 4 + 1
                    if size >= SHARD_IDS:
                        yield close()
                        ids, found, size, shard = [], [], 0, shard + 1
        if ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.encode(whole_text(text_col), "utf-8").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(shards, schema)
     .write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards written by `write_token_shards`, with ``start``: all ids in shards before."""
    shards = spark.read.parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    # One row per task that wrote: small at any size of the corpus.
    before = totals.select("part", (F.sum("part_tokens").over(Window.orderBy("part"))
                                    - F.col("part_tokens")).alias("before"))
    within = Window.partitionBy("part").orderBy("shard")
    starts = (shards.select("part", "shard", "n_tokens")
              .withColumn("within", F.sum("n_tokens").over(within) - F.col("n_tokens"))
              .join(before, "part")
              .select("part", "shard", (F.col("before") + F.col("within")).alias("start")))
    return shards.join(starts, ["part", "shard"])


def token_checksums(shards: DataFrame) -> DataFrame:
    """Per document in the shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is the CRC-32 of
    the document's ids as little-endian unsigned 32-bit integers, end id included.
    """
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, lengths, n, planes = (batch.column(k)[row] for k in range(5))
                lengths = lengths.values.to_numpy()
                data = memoryview(WaveletMatrix.from_bytes(planes.as_py(), n.as_py())
                                  .values().astype("<u4").tobytes())
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(starts + start.as_py()), pa.array(lengths.astype(np.int64)),
                     pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.select("start", "doc_ids", "doc_tokens", "n_tokens", "planes")
            .mapInArrow(checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to shard files in the shared folder and read them back."""
    path = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4().hex}"
    docs = read(spark, root, "documents", ["doc_id", "text"])
    write_token_shards(docs, tokenizer_file("word_bpe_49k.json"), path)
    return token_checksums(read_token_shards(spark, path))
