"""Predefined corpus queries. Each reads full tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.llm import (
    bpe,
    language,
    likelihood,
    mixing,
    near_duplicates,
    sharding,
    token_files,
    top_k,
    toxicity,
)
from gaugeway.llm.inputs import is_in_fold, read_corpus_table
from gaugeway.storage import new_scratch_location

END_OF_DOCUMENT_ID = 1


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    return sharding.shard_documents(_read_documents(spark, data_dir), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a mixture with the corpus's token count but a more uniform source distribution."""
    mixture = mixing.plan_mixture(_read_documents(spark, data_dir))
    return mixture.schedule.withColumn("exponent", F.lit(mixture.exponent))


def lattice_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    return likelihood.score_documents(
        _read_documents(spark, data_dir), held_out=is_in_fold(2, 7)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of them from training."""
    docs = _read_documents(spark, data_dir)
    held_out = is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, by quantised inner product."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_k.top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of them from training."""
    docs = _read_documents(spark, data_dir)
    held_out = is_in_fold(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    return bpe.encode_documents(docs, bpe.BpeCodec.load(), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files and return each document's location and checksum."""
    output_dir = new_scratch_location(spark, "token-files")
    token_files.write_token_files(
        _read_documents(spark, data_dir), output_dir, END_OF_DOCUMENT_ID
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, with ``keep`` marking the canonical one."""
    clusters = near_duplicates.cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
