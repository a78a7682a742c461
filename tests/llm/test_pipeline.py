"""Test that each pipeline stage operates on the output of the previous stage."""

import hashlib
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from gaugeway.llm.inputs import WORD_BPE_FILE, get_tokenizer_path
from gaugeway.plans.reuse import materialize
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    apply_random_edits,
    generate_text,
    write_corpus,
)

LANGS = ["north", "south"] * 100
CLEAN_ROWS = [
    (n, generate_text(n, 80, lang), lang, "web" if n % 5 else "books")
    for n, lang in enumerate(LANGS)
]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 60)} {TOXIC_WORDS[n % 3]}", "north", "web")
    for n in range(300, 360)
]
NON_ALPHABETIC_ROWS = [
    (400, None, None, None),
    (401, "", "north", "web"),
    (None, "1 2 3", "north", "web"),
]
DUPLICATE_ROWS = [
    (500 + n, apply_random_edits(text, n % 2, n), lang, "web")
    for n, text, lang, _ in CLEAN_ROWS[:20]
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = (
        CLEAN_ROWS + TOXIC_ROWS + NON_ALPHABETIC_ROWS + DUPLICATE_ROWS + CLEAN_ROWS[:1]
    )
    labels = {row[0]: 0 for row in CLEAN_ROWS[::2]} | {
        row[0]: 1 for row in TOXIC_ROWS[::2]
    }
    data_dir = write_corpus(tmp_path, rows, labels)
    docs = documents(spark, rows)
    results = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())

    non_toxic, identified, deduplicated, mixed = (
        Counter(row[:4] for row in stage_rows) for stage_rows in results[:4]
    )
    assert non_toxic == Counter(rows) - Counter(TOXIC_ROWS)
    assert identified == non_toxic - Counter(NON_ALPHABETIC_ROWS)
    assert deduplicated == Counter(CLEAN_ROWS)
    assert (
        mixed.keys() < deduplicated.keys() and abs(mixed.total() - len(CLEAN_ROWS)) <= 1
    )
    assert 60 < sum(count for row, count in mixed.items() if row[3] == "books") < 100
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    expected = sorted(
        (row[0], tokenizer.encode(row[1]).ids) for row in mixed.elements()
    )
    assert sorted((row.doc_id, row.ids) for row in results[4]) == expected
    for row in results[4]:
        assert (
            row.decoded_sha256
            == hashlib.sha256(tokenizer.decode(row.ids).encode()).hexdigest()
        )


def test_empty_corpus_returns_no_rows_with_output_columns(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))
    assert result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    assert result.collect() == []
