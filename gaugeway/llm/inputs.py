"""Access to the corpus tables in a data directory and to public tokenizer vocabulary files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeway.sources.tables import get_table_location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table with all its columns."""
    return spark.read.parquet(get_table_location(data_dir, name))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory.

    Only the driver opens the file; executors receive the loaded contents.
    """
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"give the path of {name}, or set {TOKENIZER_DIR_ENV_VAR}")
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` equals ``fold``.

    A null id gives false.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
