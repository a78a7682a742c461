"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenized corpus.

Every stage takes the Spark session, the previous stage's output and the data directory. All
stages except the last preserve the input schema and row values. See the operators' docstrings
for how nulls, ties and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.llm import bpe, language, mixing, near_duplicates, toxicity
from gaugeway.llm.inputs import read_corpus_table
from gaugeway.plans.reuse import StateCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a neural classifier trained on the labelled data in ``sf_dir``."""
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_tables))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus languages."""
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token budget."""
    return mixing.plan_mixture(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, BPE token ``ids``, token count and decoded-text SHA-256."""
    return bpe.encode_documents(docs, bpe.BpeCodec.load(), with_decoded=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back,
    so losing an executor recomputes at most part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = StateCheckpointer()
    for _, stage in STAGES:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
