"""Test that token files return the tokenizers library's exact ids, in order and zero-copy."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from gaugeway.llm import queries, token_files
from gaugeway.llm.inputs import WORD_BPE_FILE, get_tokenizer_path
from gaugeway.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import rows_of


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_is_stored_in_doc_id_order(spark, sample_dir, encode):
    expected, offset = [], 0
    for doc in sorted(read_table_rows(sample_dir), key=lambda doc: doc["doc_id"]):
        ids = np.array([*encode(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows_of(queries.token_file_index(spark, sample_dir)) == expected


@pytest.mark.parametrize(("end_id", "id_type"), [(1, np.uint16), (70_000, np.uint32)])
def test_edge_case_rows_round_trip_through_fixed_length_sequences(
    spark, tmp_path, monkeypatch, encode, end_id, id_type
):
    monkeypatch.setattr(token_files, "_BATCH_TOKENS", 4096)
    output_dir = str(tmp_path / "my tokens")
    docs = documents(spark, EDGE_CASE_ROWS)
    manifest = write_token_files(
        docs, output_dir, end_id, sequence_length=512, pad_id=7, parts=3
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert rows_of([(row.doc_id, row.ids) for row in stored_rows]) == rows_of(
        [(doc_id, [*encode(text), end_id]) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )
    expected_order = [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.doc_id for row in stored_rows] == expected_order

    files = [TokenFile(entry.location) for entry in manifest.orderBy("part").collect()]
    allocated_before = pa.total_allocated_bytes()
    sequences = [sequence for file in files for sequence in file]
    assert pa.total_allocated_bytes() <= allocated_before and len(files) == 3
    assert all(
        ids.dtype == id_type and len(ids) == len(mask) == 512 for ids, mask in sequences
    )
    ids, mask = (np.concatenate(column) for column in zip(*sequences))
    assert ids[mask].tolist() == [token for row in stored_rows for token in row.ids]
    assert set(ids[~mask]) == {7} and (files[-1][-1][0] == ids[-512:]).all()


def test_ignores_files_from_failed_attempts_and_rejects_overwrite(spark, tmp_path):
    docs = documents(spark, [(1, "a"), (2, "b")])
    write_token_files(docs, str(tmp_path), 1, sequence_length=2, parts=1)
    (written_path,) = Path(tmp_path).glob("*.arrow")
    (tmp_path / "000000-lost.arrow").write_bytes(written_path.read_bytes()[:100])
    assert [row[:3] for row in rows_of(read_token_files(spark, str(tmp_path)))] == [
        (1, 0, 2),
        (2, 2, 2),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, str(tmp_path), 1)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), 1).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
