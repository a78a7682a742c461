"""Test the automaton against reference BPE merges and the codec against the tokenizers library."""

import hashlib
import itertools
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeway.llm import bpe, queries
from gaugeway.llm.automaton import TokenAutomaton
from gaugeway.llm.chunks import build_library_encoder
from gaugeway.llm.inputs import WORD_BPE_FILE, get_tokenizer_path
from gaugeway.llm.texts import sizes_to_offsets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import rows_of

FRAGMENTS = [*" \n\t\r  .,'!$1aAst÷é́̌JΣİß×霧😀", "'ll", "the", "</w>", "<|endoftext|>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8
)


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, "byte_bpe_50k.json"])
def tokenizers(request):
    path = get_tokenizer_path(request.param)
    return (
        bpe.BpeCodec.load(path),
        Tokenizer.from_file(path),
        build_library_encoder(Path(path).read_text()),
    )


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_reference_merges(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=9))
def test_automaton_matches_reference_merges(pairs):
    merges = [
        (left % new_id, right % new_id, new_id)
        for new_id, (left, right) in enumerate(pairs, 2)
    ]
    automaton = TokenAutomaton(2 + len(merges), merges)
    words = [
        word
        for length in range(1, 9)
        for word in itertools.product([0, 1], repeat=length)
    ]
    tokens, offsets = automaton.encode(
        np.concatenate(words), sizes_to_offsets([len(w) for w in words])
    )
    for word, actual in zip(words, np.split(tokens, offsets[1:-1])):
        assert actual.tolist() == apply_reference_merges(word, merges)
        assert automaton.accepts(actual) and automaton.accepts(word) == (
            len(actual) == len(word)
        )


@settings(deadline=None, database=None, max_examples=150)
@given(TEXTS)
def test_encode_and_decode_match_library(tokenizers, texts):
    codec, tokenizer, chunked_encoder = tokenizers
    expected = [encode_with_library(tokenizer, text) for text in texts]
    ids = codec.encoder()(pa.array(texts, pa.string()))
    assert (
        ids.to_pylist()
        == expected
        == chunked_encoder(pa.array(texts, pa.string())).to_pylist()
    )
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_handles_edge_case_rows_and_invalid_token_ids(spark, tokenizers):
    codec, tokenizer, _ = tokenizers
    encoded_df = bpe.encode_documents(documents(spark, EDGE_CASE_ROWS), codec)
    invalid_ids_df = spark.createDataFrame(
        [(1000, None), (1001, [5, None, 10**6, -1, 160])], encoded_df.schema
    )
    decoded_df = encoded_df.union(invalid_ids_df.coalesce(1)).select(
        "doc_id", bpe.decode_ids("ids", codec)
    )
    expected_ids = [
        (doc_id, encode_with_library(tokenizer, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected_ids += [(1000, []), (1001, [5, 160])]
    assert rows_of(decoded_df) == rows_of(
        [(doc_id, tokenizer.decode(ids, False)) for doc_id, ids in expected_ids]
    )
    assert bpe.encode_documents(documents(spark, []), codec).collect() == []


def test_sample_digests_match_library(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    expected = []
    for doc in read_table_rows(sample_dir):
        ids = encode_with_library(tokenizer, doc["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
            )
        )
    assert rows_of(queries.bpe_round_trip(spark, sample_dir)) == rows_of(expected)


@pytest.mark.parametrize(
    "change",
    [
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "e t"},
                "content": "c",
            }
        },
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
            }
        },
    ],
    ids=["looks_across_words", "keeps_line_breaks"],
)
def test_library_encoder_respects_custom_tokenizer_config(change):
    config_json = json.dumps(
        json.loads(Path(get_tokenizer_path(WORD_BPE_FILE)).read_text()) | change
    )
    expected = encode_with_library(
        Tokenizer.from_str(config_json), "one two\nthree four"
    )
    assert build_library_encoder(config_json)(
        pa.array(["one two\nthree four"])
    ).to_pylist() == [expected]


def test_rejects_dropout_and_out_of_order_merges(tmp_path):
    config = json.loads(Path(get_tokenizer_path(WORD_BPE_FILE)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec.load(str(tmp_path / "random.json"))
    with pytest.raises(ValueError, match="from earlier ones"):
        TokenAutomaton(4, [(0, 3, 2), (0, 1, 3)])
