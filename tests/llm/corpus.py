"""Small synthetic corpora for tests. All words, including the toxic ones, are made up."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
SYLLABLES = {
    "north": ["th", "er", "ing", "an", "st", "ou", "wh", "ed"],
    "south": ["qué", "ci", "ón", "ra", "ll", "do", "ña", "bo"],
    "east": ["ко", "ва", "ни", "ст", "ли", "жу", "ра", "ем"],
}
TOXIC_WORDS = ["zorkface", "blimphead", "grubnik"]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id",
    "key",
    "row",
    "score",
    "size",
    "shard",
    "lot",
    "count",
    "label",
    "epoch",
    "block",
    "ids",
    "repeat",
    "last",
    "toxic",
    "held_out",
    "model",
    "part",
    "class_id",
    "digest",
    "a.b",
)


def generate_text(seed: int, num_words: int, lang: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "12345 -- !?",
    "One",
    "İstanbul ΟΔΟΣ café J̌ 霧の港 😀    x\x00y\x1c\x85z",
    "it's we'LL 'd .,.x a.b,c</w> <|endoftext|><|startoftext|> x<|ENDOFTEXT|>  \n\n  end ",
    "a" * 5_001,
    "same " * 300,
    generate_text(1, 60_000),
    *[generate_text(2, 40)] * 3,
]
EDGE_CASE_ROWS = [
    (3 * n - 7, text, "north", "web") for n, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS += [
    (2**62, generate_text(3, 30), None, None),
    (-(2**62), generate_text(4, 30, "south"), "south", ""),
]
EDGE_CASE_ROWS += [
    (None, generate_text(5, 30), "north", "web"),
    (None, None, None, None),
]
EDGE_CASE_ROWS += [(99, generate_text(6, 30), "north", "web")] * 2


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    records = [
        {
            "n_chars": row[1] and len(row[1]) or None,
            **dict(zip(DOCUMENTS_SCHEMA.names, row)),
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    docs = spark.createDataFrame(make_document_table(rows)).coalesce(2)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def write_corpus(
    data_dir: Path, rows: list[tuple], toxic_labels: dict[int, int | None]
) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    labels = {
        "doc_id": pa.array(toxic_labels, "int64"),
        "toxic": pa.array(toxic_labels.values(), "int32"),
    }
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
