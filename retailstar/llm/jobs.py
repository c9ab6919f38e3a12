"""Ready-made corpus jobs over a folder of tables: each takes (spark, folder).

The operators return texts, spans and token ids; the jobs reduce them to compact
results, one row per document, page, query or match, with digests of what is long.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm import (exact_dedup, language, licences, mixing, near_dedup, packing, passages, personal_data, tokenizer,
                            vector_codes, vector_search, web_archive, word_bpe)
from retailstar.llm.licence_templates import LICENCE_TEMPLATES
from retailstar.llm.staging import staged
from retailstar.operators.joins import lookup_join
from retailstar.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; `held_out` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document, and of terms that reveal it."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
                        _joined(F.concat("spans", "terms")).alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text in the documents, with its coverage and place."""
    return licences.find_licences(_table(spark, folder, "documents"), LICENCE_TEMPLATES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products, in whole 1/1024 units, for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.whole_components("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.where("id % 100 = 0"), k=10)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles are at least 85% the same, through any chain of links."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), near_dedup.Rule(similarity=Fraction(85, 100), bands=21, rows=6))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a passage that the documents repeat, and which of them to remove."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer.default_path())


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer.default_path()
    decoded = word_bpe.decode_documents(word_bpe.encode_documents(_table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives that store repeated payloads once, and list the records read back."""
    path = work_dir(spark, "archives")
    web_archive.write_archives(_table(spark, folder, "pages"), path)
    return web_archive.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A 4-byte code for every vector, its error, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), "label", vector_search.whole_components("embedding").alias("vector"))
    codes, codebooks = vector_codes.compress(vectors)
    codes = staged(codes.withColumn("label", F.coalesce("label", F.lit(""))), "codes")
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(codes, totals, "label", "inner").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes from every document, sources weighing 3, 1, 2 in turn."""
    docs = _table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # a row per source
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (2, 3, 1))), place % 3 + 1).alias("weight"))
    return mixing.mix(docs, weights, share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
