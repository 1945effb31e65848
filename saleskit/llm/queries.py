"""One job per operator over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskit.llm import (
    bpe,
    decontamination,
    document_sketches,
    language_id,
    language_model,
    near_duplicates,
    repeated_lines,
    repeated_passages,
    source_divergence,
    token_files,
    toxicity,
    warc,
    whitening,
)
from saleskit.llm.common import crc32_bucket
from saleskit.sources.sinks import work_folder

#: Vocabulary of the encoding jobs, in the folder that TOKENIZER_DIR names.
WORD_VOCABULARY = "word_bpe_49k.json"
#: Closes each document in the token files.
END_OF_DOCUMENT = 1


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary_file() -> str:
    """Path of the word vocabulary, readable on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.encode(documents, vocabulary_file(), decoded="text"), decoded="text")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = crc32_bucket("doc_id", 5) == 1
    scored = language_model.score_texts(docs, docs.where(~held_out | F.col("doc_id").isNull()))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = crc32_bucket("doc_id", 4) == 2
    labelled = docs.join(_read(spark, folder, "labels").select("doc_id", "toxic"), "doc_id").where(~held_out)
    scored = toxicity.weigh(docs, toxicity.learn_lexicon(labelled))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back, and report place, size and checksum of each."""
    target = work_folder(spark, "token-files")
    files = token_files.write_tokens(_read(spark, folder, "documents"), vocabulary_file(), target, END_OF_DOCUMENT)
    return token_files.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = crc32_bucket("doc_id", 3) == 1
    model = language_id.learn_languages(docs.where(~held_out))
    predicted = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return decontamination.find_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document are."""
    return document_sketches.compare_with_edited(_read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed."""
    kept = repeated_passages.remove_repeats(_read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and report length, digest and record type of each."""
    files = warc.write_archives(_read(spark, folder, "pages"), work_folder(spark, "archives"))
    return warc.read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines that three documents or more share are removed from all but one."""
    kept = repeated_lines.drop_repeated_lines(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ from each other, and the terms that mark each source."""
    return source_divergence.source_divergence(_read(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 components of largest variance, each scaled to variance 1: one row per component."""
    vectors = whitening.whole_vectors(_read(spark, folder, "embeddings"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        names = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {names}")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    components = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return components.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("i")].alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )
