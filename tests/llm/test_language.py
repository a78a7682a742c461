"""Test language identification on held-out documents and edge-case rows."""

import zlib
from collections import Counter

import pytest

from gaugeway.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 30
    rows = [
        (n, generate_text(n, 50, lang), lang, "web") for n, lang in enumerate(langs)
    ]
    return language.fit_language_model(
        documents(spark, rows + EDGE_CASE_ROWS), sample_per_language=20
    )


def has_letter(text):
    return any(map(str.isalpha, text or ""))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    expected_langs = {doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir)}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)


def test_prediction_uses_full_text_and_ignores_lang_column(spark, model):
    rows = [
        (n, generate_text(500 + n, 4, lang).upper(), "north", "web")
        for n, lang in enumerate(SYLLABLES)
    ]
    rows.append(
        (
            3,
            generate_text(1, 3000, "north") + " " + generate_text(2, 9000, "south"),
            "north",
            "web",
        )
    )
    predictions = sorted(
        language.identify_languages(documents(spark, rows), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [*SYLLABLES, "south"]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_rejects_unknown_languages_but_keeps_text_with_foreign_quote(spark, model):
    foreign_texts = [
        "Η ομίχλη σκέπασε το λιμάνι και τα πλοία έμειναν δεμένα",
        "霧が港を覆い、船はすべて岸につながれたままだった",
        "Kabut menutupi pelabuhan dan semua kapal tetap ditambatkan",
    ]
    docs = documents(
        spark,
        list(
            enumerate([*foreign_texts, f"{generate_text(9, 200)} {foreign_texts[2]}"])
        ),
    )
    predictions = sorted(
        language.identify_languages(
            docs, model, language.UNKNOWN_LANGUAGE_ODDS
        ).collect()
    )
    assert all(
        row.lang_pred in SYLLABLES and row.score < 0.01 for row in predictions[:3]
    )
    assert [
        row.doc_id for row in language.filter_by_language(docs, model).collect()
    ] == [3]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = documents(spark, EDGE_CASE_ROWS).select("text", model.predict()).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, (lang, score) in rows:
        assert (
            lang in SYLLABLES and score > 0.33
            if has_letter(text)
            else (lang, score) == ("und", 0)
        )


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = documents(
        spark,
        [(n, generate_text(n, 9, lang)) for n, lang in enumerate(SYLLABLES)]
        + [(3, "1")],
    )
    assert language.filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert (
        language.filter_by_language(docs, model, languages=["east"]).collect()
        == docs.collect()[2:3]
    )
    assert language.filter_by_language(documents(spark, []), model).collect() == []


def test_model_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs = documents(spark, [row[:2] for row in EDGE_CASE_ROWS])
    empty_model = language.fit_language_model(docs)
    assert {
        row[1:] for row in language.identify_languages(docs, empty_model).collect()
    } == {("und", 0)}
    retained_texts = Counter(
        row.text for row in language.filter_by_language(docs, empty_model).collect()
    )
    assert retained_texts == Counter(
        row[1] for row in EDGE_CASE_ROWS if has_letter(row[1])
    )
