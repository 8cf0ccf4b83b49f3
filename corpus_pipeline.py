"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns a table, which is
written and read back as the next stage's documents. All but the last return
the columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import jaccard, language, packing, quality, secrets
from tablewright.session import work_path
from tablewright.sources.sinks import write_and_read
from tablewright.sources.tables import read_table

#: Share of the words that a document's main language must reach.
MAIN_LANGUAGE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts fail them;
    repeated rows are judged alike."""
    return quality.keep_good(docs)


def keep_main_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mostly in one of the corpus's languages, not a mixture. All
    documents if none has a known language to learn from; otherwise texts that
    are null or have no letter go."""
    return language.keep_mostly_one(docs, language.train(docs), MAIN_LANGUAGE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id, once
    if its row is repeated. Documents without an id all stay."""
    groups = jaccard.similar_groups(docs.filter(F.col("doc_id").isNotNull()))
    first = docs.join(groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    # Different texts under one id are different documents.
    once = first.dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return once.unionByName(docs.filter(F.col("doc_id").isNull()))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked. Null texts stay null."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1,024 tokens, with their ids. A
    null or empty text takes one token, and each repeated row its own place."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_main_language),
    ("similar", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    work = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables_dir), f"{work}/{name}")
    return docs
