"""The corpus operators applied to the tables in a folder.

Every function takes ``(spark, folder)`` and returns one row per document,
page or search hit, with digests in place of long texts. The folder holds the
Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``. The
tokenizer file is read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    adaptive_rules,
    bpe,
    filter_audit,
    impact_search,
    jaccard_join,
    line_crf,
    packing,
    page_text,
    raking,
    toxicity,
    vector_codes,
    word_tokens,
)
from tally.llm.staging import Stage
from tally.sources.tables import table_path

#: Scores from here on count as label 1.
CUT = 0.3
#: Tokens in a training sequence, and the id that ends a document in it.
SEQUENCE, END = 4096, 1


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A repeatable fold number of a row's key, for held-out rows."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of the text they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    source = docs.select("doc_id", F.col("text").alias("__text"))
    tokens = bpe.encode(source, bpe.load_tokenizer(spark, tokenizer_file()), text="__text", decoded="decoded")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of 90 percent common three-word shingles connect."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"), width=3, percent=90)


def _predicted(scored: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scored.select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for evaluation."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    return _predicted(toxicity.toxicity(docs, labels, out="score"), 4, 2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for evaluation."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return _predicted(line_crf.line_quality(docs, labels, out="score"), 5, 0)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Shape measures of every document and whether the adaptive rules keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    judged = adaptive_rules.adaptive_quality(adaptive_rules.measured(docs).drop("text"))
    m = F.col("measures")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[m[n].alias(n) for n in names], "kept")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mix with tempered source, language and topic shares keeps."""
    docs = read(spark, folder, "documents")
    return raking.mix(docs).select("doc_id", "source", "lang", "topic", "probability", "weight")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by inner product of whole-number components."""
    rows = read(spark, folder, "embeddings").select("vec_id", impact_search.quantised(F.col("embedding"), 1024).alias("vector"))
    return impact_search.top_k(rows, rows.where(F.col("vec_id") % 100 == 0), k=10)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per source, at every step of every order."""
    return filter_audit.audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors alone and summed over equal labels."""
    rows = read(spark, folder, "embeddings").select(
        "vec_id", "label", impact_search.quantised(F.col("embedding"), 1024).alias("vector")
    )
    coded, books = vector_codes.compress(rows)
    coded = Stage(spark, "compressed_vectors").save(coded.select("vec_id", "label", "code", "error"), "coded")
    errors = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    digits = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    return coded.join(errors, F.col("label").eqNullSafe(F.col("__label")), "left").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(digits.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into as few training sequences as possible."""
    tokenizer = bpe.load_tokenizer(spark, tokenizer_file("word_bpe_49k.json"))
    pieces = word_tokens.token_pieces(read(spark, folder, "documents"), tokenizer, SEQUENCE, END)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack_pieces(pieces, SEQUENCE)
