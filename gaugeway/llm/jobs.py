"""Batch jobs on a corpus. ``documents`` is a Parquet table with ``doc_id`` and ``text``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.llm import (
    bpe,
    fingerprints,
    language,
    likelihood,
    sharding,
    token_files,
    toxicity,
)
from gaugeway.llm.mixing import MixTarget, plan_mixture
from gaugeway.llm.near_duplicates import cluster_near_duplicates
from gaugeway.llm.order_minhash import OrderMinHash
from gaugeway.llm.top_k import quantize, top_k
from gaugeway.llm.unigrams import PieceVocabulary
from gaugeway.sinks.output import JobOutput


def fingerprint_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    size: int = fingerprints.SKETCH_SIZE,
) -> JobOutput:
    """Write document sketches to ``fingerprints`` and report the estimated distinct shingles."""
    out = JobOutput(spark, output)
    sketch = fingerprints.fingerprint(size=size).alias("fingerprint")
    sketches = out.write(
        "fingerprints", spark.read.parquet(documents).select("doc_id", sketch)
    )
    merged = fingerprints.merge_sketches_by_group(
        sketches.withColumn("all", F.lit(0)), ["all"], size=size
    )
    estimate = F.zeroifnull(F.max(fingerprints.distinct_shingles("fingerprint", size)))
    return out.report(distinct_shingles=round(merged.agg(estimate).first()[0]))


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    shards: int,
    links: str | None = None,
) -> JobOutput:
    """Write each document's assignment to balanced ``shards`` with few cross-shard links.

    ``links`` is a Parquet table of ``src`` and ``dst``. If omitted, identical texts are linked.
    """
    edges = spark.read.parquet(links) if links else None
    out = JobOutput(spark, output)
    assignments = out.write(
        "shards", sharding.shard_documents(spark.read.parquet(documents), shards, edges)
    )
    return out.report(
        shard_bytes=dict(sorted(assignments.groupBy("shard").sum("size").collect()))
    )


def mix_sources(
    spark: SparkSession, documents: str, output: str, target: MixTarget = MixTarget()
) -> JobOutput:
    """Write the weights of the ``sources``, their ``schedule``, and the mixed ``documents``."""
    docs = spark.read.parquet(documents)
    out = JobOutput(spark, output)
    mixture = plan_mixture(docs, target)
    out.write_all(
        sources=mixture.sources,
        schedule=mixture.schedule,
        documents=mixture.apply(docs),
    )
    return out.report(exponent=mixture.exponent)


def score_likelihood(
    spark: SparkSession,
    documents: str,
    output: str,
    pieces: str | None = None,
    iterations: int = 2,
) -> JobOutput:
    """Write each document's log10 probability to ``scores``, using the SentencePiece ``pieces``."""
    docs = spark.read.parquet(documents)
    out = JobOutput(spark, output)
    scores = likelihood.score_documents(
        docs, None, PieceVocabulary.load(pieces), iterations
    )
    out.write(
        "scores",
        scores,
        score_per_token=F.try_divide(F.sum("score"), F.sum("n_tokens")),
    )
    return out.report()


def train_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    training: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> None:
    """Train the toxicity network on ``labels`` (``doc_id``, ``toxic``) and save it to a file."""
    fitted_model = toxicity.fit_toxicity(
        *map(spark.read.parquet, (documents, labels)), training
    )
    fitted_model.save(spark, model)


def score_toxicity(
    spark: SparkSession, documents: str, model: str, output: str
) -> JobOutput:
    """Score each document's toxicity with a saved ``model`` and write the results to ``scores``."""
    docs = spark.read.parquet(documents)
    out = JobOutput(spark, output)
    scores = toxicity.score_toxicity(docs, toxicity.ToxicityModel.load(spark, model))
    out.write(
        "scores",
        scores,
        toxic=F.count_if(F.col("score") >= toxicity.TOXICITY_THRESHOLD),
    )
    return out.report()


def identify_languages(
    spark: SparkSession,
    documents: str,
    examples: str,
    output: str,
    pieces: str | None = None,
    unlearnt_odds: float = language.UNKNOWN_LANGUAGE_ODDS,
) -> JobOutput:
    """Train on ``examples`` labelled with ``lang`` and write predictions to ``languages``.

    A document in a language absent from the examples scores near 0, unless ``unlearnt_odds`` is 0.
    """
    model = language.fit_language_model(
        spark.read.parquet(examples), PieceVocabulary.load(pieces)
    )
    out = JobOutput(spark, output)
    docs = spark.read.parquet(documents)
    predictions = out.write(
        "languages", language.identify_languages(docs, model, unlearnt_odds)
    )
    return out.report(
        documents=dict(sorted(predictions.groupBy("lang_pred").count().collect()))
    )


def find_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    method: OrderMinHash = OrderMinHash(),
) -> JobOutput:
    """Write each document's near-duplicate cluster to ``classes``; report the duplicate count."""
    out = JobOutput(spark, output)
    clusters = cluster_near_duplicates(spark.read.parquet(documents), method)
    out.write(
        "classes", clusters, copies=F.count_if(F.col("doc_id") != F.col("class_id"))
    )
    return out.report()


def search_embeddings(
    spark: SparkSession,
    embeddings: str,
    queries: str,
    output: str,
    k: int = 20,
    scale: int = 64,
) -> JobOutput:
    """Write each query's top ``k`` ``matches``. Both inputs have ``vec_id`` and ``embedding``."""
    vectors, query_vectors = (
        quantize(spark.read.parquet(path), scale) for path in (embeddings, queries)
    )
    out = JobOutput(spark, output)
    out.write("matches", top_k(vectors, query_vectors, k), matches=F.count("*"))
    return out.report()


def encode(
    spark: SparkSession, documents: str, output: str, tokenizer: str | None = None
) -> JobOutput:
    """Write each document's BPE token ids to the Parquet table ``tokens``."""
    out = JobOutput(spark, output)
    encoded = bpe.encode_documents(
        spark.read.parquet(documents), bpe.BpeCodec.load(tokenizer)
    )
    out.write("tokens", encoded, tokens=F.zeroifnull(F.sum(F.size("ids"))))
    return out.report()


def write_token_files(
    spark: SparkSession,
    documents: str,
    output: str,
    end_id: int,
    tokenizer: str | None = None,
    sequence_length: int = token_files.SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents' token ids as Arrow files of fixed-length sequences, with a manifest."""
    docs = spark.read.parquet(documents)
    return token_files.write_token_files(
        docs, output, end_id, tokenizer, sequence_length
    )


JOBS = {
    "fingerprint": fingerprint_documents,
    "shard": shard,
    "mix-sources": mix_sources,
    "score-likelihood": score_likelihood,
    "train-toxicity": train_toxicity,
    "score-toxicity": score_toxicity,
    "identify-languages": identify_languages,
    "find-near-duplicates": find_near_duplicates,
    "search-embeddings": search_embeddings,
    "encode": encode,
    "write-token-files": write_token_files,
}
