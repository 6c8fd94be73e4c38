"""Prepare a training corpus: filter, deduplicate, mix and tokenize documents.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``,
where ``docs`` is what the step before kept, and returns a DataFrame; all but
the last return the columns of ``documents``. :func:`run` applies them to the
``documents`` table and stores every step's result, so that a lost executor
never costs more than the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import adaptive_rules, bpe, jaccard_join, raking, toxicity
from tally.llm.queries import read, tokenizer_file
from tally.llm.staging import Stage

#: Documents at least this likely to be toxic go.
TOXIC = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the adaptive quality rules reject."""
    judged = adaptive_rules.adaptive_quality(adaptive_rules.measured(docs))
    return judged.where("kept").select(*docs.columns)


def non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents; the classifier learns from the labels of documents that are still there."""
    scored = toxicity.toxicity(docs, read(spark, sf_dir, "labels"), out="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Ids can be missing or repeated, so groups are told apart by a hash of id and text.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.near_duplicates(keyed, key="__key").select("__key", "component_id").distinct()
    ids = keyed.select("__key", "doc_id").distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__key"))
    first = groups.join(ids, "__key").groupBy("component_id").agg(smallest["__key"].alias("__key"))
    kept = keyed.join(first.select("__key"), "__key", "left_semi")
    return kept.select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    return raking.mix(docs).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokens = bpe.encode(docs, bpe.load_tokenizer(spark, tokenizer_file()))
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", non_toxic),
    ("near duplicates", distinct_documents),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's stored result."""
    stage = Stage(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.save(step(spark, docs, sf_dir), f"stage_{number}")
    return docs
