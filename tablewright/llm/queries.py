"""One report per operator over the tables of a folder: ``documents``,
``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    bpe,
    centroids,
    fill_in_middle,
    jaccard,
    language,
    main_text,
    neighbours,
    packing,
    quality,
    secrets,
    token_counts,
    token_files,
    toxicity,
)
from tablewright.llm.batches import id_and_text, text_parts
from tablewright.session import work_path
from tablewright.sources.tables import read_table


def _id_hash(divisor: int) -> Column:
    """Part of a document for splitting off held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled
    ones; the rest is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_hash(4) == 2
    model = language.train(docs.filter(~held_out))
    return language.detect(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "shares",
    )


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets per kind in every document, with where they are."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, secrets.KINDS))
    described = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS)],
        F.sha2(described(base), 256).alias("base_sha256"),
        described(F.col("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the
    quality rules keep it."""
    judged = quality.judge(read_table(spark, tables_dir, "documents"))
    kept = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return judged.withColumn("kept", kept)


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = _tokenizer("word_bpe_49k.json")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = bpe.transducer(path)
        for doc_ids, texts in text_parts(batches):
            counts, encoded, decoded = [], [], []
            for text in texts:
                ids = words.encode(text)
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                plain = "".join(words.decode(np.frombuffer(ids, "<u4").tolist()))
                decoded.append(hashlib.sha256(plain.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = id_and_text(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json")).select(
        "doc_id",
        "start",
        (F.length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token sequences and describe each as read back."""
    folder = work_path(spark, "sequences", uuid.uuid4().hex)
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_sequences(docs, folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_documents(spark, folder).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    text = main_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return text.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled
    ones; the rest is marked as held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _id_hash(5) == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def similar_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"))


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def fill_in_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and lengths of every document rearranged for filling in its middle,
    with digests of the new text and of the original rebuilt from it."""
    found = fill_in_middle.rearrange(read_table(spark, tables_dir, "documents"))
    original = fill_in_middle.restored(F.col("text"), F.col("form"))
    return found.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original, 256).alias("restored_sha256"),
    )


def token_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 512 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def centroids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the summed distances of its cluster and
    of all, and a digest of the cluster's centroid."""
    assigned, centres = centroids.cluster(read_table(spark, tables_dir, "embeddings"))
    # One row per cluster, however many vectors there are.
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [
        (k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest())
        for k, centre in enumerate(centres)
        if k in inertia
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
