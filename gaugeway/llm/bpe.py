"""BPE encoding and decoding of documents using a tokenization automaton.

The merges in a ``tokenizers`` file are compiled once and sent to the executors. The file's own
normaliser and pre-tokenizer split text into words; the automaton converts words to tokens.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeway.llm.automaton import TokenAutomaton
from gaugeway.llm.chunks import Encoder, with_chunk_cache
from gaugeway.llm.inputs import WORD_BPE_FILE, get_tokenizer_path
from gaugeway.llm.lattice import MAX_LATTICE_SYMBOLS
from gaugeway.llm.layout import repartition_for_text_udf
from gaugeway.llm.texts import (
    SLICE_BYTES,
    iter_bounded_ranges,
    sizes_to_offsets,
    iter_text_ranges,
    iter_text_slices,
    sanitize_text,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): b for i, b in enumerate(_NON_PRINTABLE_BYTES)
}

# In pre-tokenized words, each added token is one placeholder character, from this code point up.
_ADDED_TOKEN_OFFSET = 512


@dataclass(frozen=True)
class BpeCodec:
    """A compiled byte-level BPE tokenizer.

    ``symbols`` maps each character to its base token id within a word (row 0) or at the end of
    a word (row 1). ``arc_labels`` maps each token id to its decoded bytes.
    """

    definition: dict
    automaton: TokenAutomaton
    symbols: np.ndarray
    arc_labels: pa.Array

    @classmethod
    def load(cls, path: str | None = None) -> "BpeCodec":
        """Compile a tokenizer file. Raise ValueError for unsupported features that affect ids."""
        definition = json.loads(
            Path(path or get_tokenizer_path(WORD_BPE_FILE)).read_bytes()
        )
        _check_supported(definition)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        vocab = model["vocab"] | {
            token["content"]: token["id"] for token in added_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        symbols = np.zeros((2, _ADDED_TOKEN_OFFSET + len(added_tokens)), np.int32)
        symbols[:, _ADDED_TOKEN_OFFSET:] = [token["id"] for token in added_tokens]
        for char in _CHAR_TO_BYTE:
            symbols[:, ord(char)] = (
                vocab[char],
                vocab[char + (model["end_of_word_suffix"] or "")],
            )
        labels = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = definition["decoder"] and _CHAR_TO_BYTE.keys() >= set(token)
            labels[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        without_model = definition | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        return cls(
            without_model,
            TokenAutomaton(len(labels), merges),
            symbols,
            pa.array(labels),
        )

    def encoder(self) -> Encoder:
        """Return a function that encodes texts as token ids, for use within a single task."""
        pre_tokenize = _PreTokenizer(self.definition)

        def encode_strings(strings: pa.Array) -> pa.ListArray:
            ranges = iter_text_ranges(strings, MAX_LATTICE_SYMBOLS)
            parts = [
                self._encode_words(list(map(pre_tokenize, strings[r].to_pylist())))
                for r in ranges
            ]
            return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

        return with_chunk_cache(encode_strings, self.definition)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row by joining its token labels in order, skipping null and unknown ids."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (tokens < 0) | (tokens >= len(self.arc_labels))
        labels = self.arc_labels.take(pa.array(tokens, mask=is_unknown))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(labels.is_null()), offsets)
        labels_by_row = pa.ListArray.from_arrays(offsets, labels.drop_null())
        joined = pc.binary_join(
            labels_by_row, b"" if self.definition["decoder"] else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words_by_string: list[list[str]]) -> pa.ListArray:
        words = [word for words in words_by_string for word in words]
        if not words:
            return pa.array(words_by_string, pa.list_(pa.int32()))
        offsets = sizes_to_offsets(np.fromiter(map(len, words), int))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.symbols[0, code_points]
        symbols[offsets[1:] - 1] = self.symbols[1, code_points[offsets[1:] - 1]]
        tokens, token_offsets = self.automaton.encode(symbols, offsets)
        word_offsets = sizes_to_offsets(np.fromiter(map(len, words_by_string), int))
        return pa.ListArray.from_arrays(token_offsets[word_offsets], tokens)


def encode_documents(
    docs: DataFrame, codec: BpeCodec, with_decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, and optionally the ``decoded`` text.

    No special tokens are added, and there is no truncation or padding. A special token that
    appears literally in a text is encoded as its own id. Null or empty text yields no ids, and
    duplicate rows are preserved.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.encoder()
        for batch in iter_text_slices(batches, SLICE_BYTES // 2):
            ids = encoder(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    texts = repartition_for_text_udf(
        docs.select(F.col("doc_id").cast("long"), sanitize_text()), "doc_id"
    )
    schema = "doc_id long, ids array<int>"
    return texts.mapInArrow(
        encode, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_ids(ids: str | Column, codec: BpeCodec) -> Column:
    """Decode a column of token ids, keeping special tokens. A null array gives an empty string.

    If the tokenizer file has no decoder, the raw tokens are joined with spaces.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_range in iter_bounded_ranges(
                batch.value_lengths().fill_null(0).to_numpy(), 1 << 20
            ):
                yield codec.decode(batch[row_range])

    return decode(ids)


class _PreTokenizer:
    """Splits on added tokens, then normalises and pre-tokenizes the text between them."""

    def __init__(self, definition: dict):
        tokenizer = Tokenizer.from_str(json.dumps(definition | {"added_tokens": []}))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = [token["content"] for token in definition["added_tokens"]]
        self._added = {
            token: chr(_ADDED_TOKEN_OFFSET + i) for i, token in enumerate(added_tokens)
        }
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._find_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __call__(self, text: str) -> list[str]:
        words = []
        for part in self._find_added.split(text):
            if part in self._added:
                words.append(self._added[part])
            else:
                words += [word for word, _ in self._split(self._normalize(part))]
        return words


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {"type": None}
    is_byte_level = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]["type"] == "ByteLevel"
    )
    if model.get("type") != "BPE" or not is_byte_level:
        raise ValueError("only byte-level BPE tokenizers are supported")
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        raise ValueError(
            f"the decoder {definition['decoder']['type']} is not supported"
        )
    options = [
        (model, name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in definition["added_tokens"]:
        options += [(token, name) for name in ("single_word", "lstrip", "rstrip")]
        options += [(token, "normalized")] if definition["normalizer"] else []
    if unsupported := sorted({name for config, name in options if config.get(name)}):
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
