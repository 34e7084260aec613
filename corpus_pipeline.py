"""From raw documents to token ids: the corpus operators run one after the other.

Each stage takes the documents that the stage before kept and returns those it keeps,
with the same columns; the last returns their token ids.  `run` writes every stage's
result to the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import read, tokenizer_file
from macrolake.llm.exact_dedup import drop_exact_copies
from macrolake.llm.language import (
    UNDETERMINED, fit_languages, predicted_language, train_language_model)
from macrolake.llm.mixing import weight_three_one_two, write_order
from macrolake.llm.near_dedup import near_duplicates
from macrolake.llm.pieces import encode_documents
from macrolake.session import checkpoint_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Ids from here on are given to documents that have none.
FIRST_GIVEN_ID = 1 << 62


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, or no letter in it.

    If no document has a label to learn from, all languages count as one.  Documents
    without an id get one, as later stages tell documents apart by it.
    """
    model = fit_languages(docs)
    if not model["labels"]:
        model = train_language_model([], ["any"])
    given = F.lit(FIRST_GIVEN_ID) + F.monotonically_increasing_id()
    return (docs.filter(predicted_language(spark, model) != UNDETERMINED)
            .withColumn("doc_id", F.coalesce("doc_id", given)).select(*COLUMNS))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, of the smallest id, of each group of equal texts."""
    return drop_exact_copies(docs).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a shingle similarity of 0.8 or more."""
    kept = near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources' words meet their weights."""
    return write_order(docs, weight_three_one_two).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text they decode to."""
    encoded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_to_weights),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read(spark, sf_dir, "documents", COLUMNS)
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
