"""Cached tokenization that encodes each distinct chunk of text (roughly a word) once.

Standard BPE pre-tokenization never merges a word with the space or punctuation that follows it.
Texts can therefore be split at those boundaries first, and the chunks' token ids concatenated.
"""

import json
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeway.llm.texts import (
    StringCache,
    Words,
    strings_to_buffers,
    strings_from_buffers,
    iter_text_ranges,
)

Encoder = Callable[[pa.Array], pa.ListArray]

# Word pattern used by BPE vocabularies that drop whitespace and use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps that give the same result for a chunk in isolation as within the full text.
_SPLITTING_PRE_TOKENIZERS = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)
_CHUNK_SAFE_STEPS = (
    *_SPLITTING_PRE_TOKENIZERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "NFC"},
)

_PLAIN_WORD_PATTERN = r"^[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+$"

# All ASCII punctuation ends a word, but special tokens such as <|end_of_text|> must not be split.
_BOUNDARY_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "<|/_>"
)

# UTF-8 lead byte of the two-byte characters U+00C0 to U+00FF. All but U+00D7 and U+00F7 are letters.
_LATIN_LEAD_BYTE = 0xC3
_IS_LATIN_CONTINUATION_BYTE = np.array(
    [byte > 127 and chr(byte + 64).isalpha() for byte in range(256)]
)
_IS_VISIBLE_BYTE = np.array(
    [ord(" ") < byte < 127 or byte == _LATIN_LEAD_BYTE for byte in range(256)]
)
_IS_ASCII_LETTER = np.array([byte < 127 and chr(byte).isalpha() for byte in range(256)])
_IS_CHUNK_START_BYTE = np.array(
    [chr(byte) in f" \n{_BOUNDARY_PUNCTUATION}" for byte in range(256)]
)


def with_chunk_cache(encode: Encoder, definition: dict) -> Encoder:
    """Wrap ``encode`` with a cache so that each distinct chunk is encoded about once.

    ``definition`` is the parsed tokenizer file. If any of its steps or added tokens could span
    a chunk boundary, ``encode`` is returned unchanged and receives whole texts.
    """
    if not _supports_chunking(definition):
        return encode
    cache = StringCache(encode)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        chunks = _split_into_chunks(texts)
        distinct_chunks, indices = chunks.distinct()
        ids = cache(distinct_chunks).take(indices)
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.bounds), ids.values)

    return encode_texts


def build_library_encoder(tokenizer_json: str) -> Encoder:
    """Build a ``tokenizers``-backed encoder without special tokens, truncation or padding.

    ``tokenizer_json`` is the content of a tokenizer file. The library is much faster on long
    strings, so if the vocabulary has an end-of-word suffix, chunks consisting of one plain word
    are concatenated and encoded together.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    definition = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_individually(strings: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in strings.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    suffix = definition["model"].get("end_of_word_suffix")
    vocabulary = tokenizer.get_vocab()
    if not suffix or not _supports_chunking(definition):
        return with_chunk_cache(encode_individually, definition)
    word_end_ids = np.array(
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    )

    def encode_concatenated(words: pa.Array) -> pa.ListArray:
        joined = strings_to_buffers(words)[0].tobytes().decode()
        ids = np.int32(
            tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
        )
        offsets = np.flatnonzero(
            np.append(True, np.isin(ids, word_end_ids, kind="table"))
        )
        if len(offsets) != len(words) + 1:
            return encode_individually(words)
        return pa.ListArray.from_arrays(offsets, ids)

    def encode(chunks: pa.Array) -> pa.ListArray:
        is_plain_word = np.asarray(
            pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN)
        )
        words = chunks.filter(is_plain_word)
        parts = [
            encode_concatenated(words[row_range])
            for row_range in iter_text_ranges(words, 1 << 13)
        ]
        ids = pa.concat_arrays(
            [encode_individually(chunks.filter(~is_plain_word)), *parts]
        )
        return ids.take(np.argsort(np.argsort(is_plain_word, kind="stable")))

    return with_chunk_cache(encode, definition)


def _split_into_chunks(texts: pa.Array) -> Words:
    data, offsets = strings_to_buffers(texts)
    candidates = np.flatnonzero(_IS_CHUNK_START_BYTE[data[2:-1]]) + 2
    previous = data[candidates - 1]
    current = data[candidates]
    after_letter = _IS_ASCII_LETTER[previous] | (
        (data[candidates - 2] == _LATIN_LEAD_BYTE)
        & _IS_LATIN_CONTINUATION_BYTE[previous]
    )
    # A whitespace run can be split at its start, and before a final space that precedes a word.
    at_whitespace_boundary = (current <= ord(" ")) & _IS_VISIBLE_BYTE[previous]
    at_whitespace_boundary |= (current == ord(" ")) & _IS_VISIBLE_BYTE[
        data[candidates + 1]
    ]
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[candidates] = after_letter | at_whitespace_boundary
    is_chunk_start[offsets] = True
    chunk_offsets = np.flatnonzero(is_chunk_start)
    return Words(
        strings_from_buffers(data, chunk_offsets),
        np.searchsorted(chunk_offsets, offsets),
    )


def _supports_chunking(definition: dict) -> bool:
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(stage):
            steps += step.get(sequence_key, [step])
    added_tokens_safe = all(
        token["content"].startswith("<")
        and not _IS_CHUNK_START_BYTE[list(token["content"].encode())].any()
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    steps_safe = all(_matches_any_step(step, _CHUNK_SAFE_STEPS) for step in steps)
    return (
        added_tokens_safe
        and steps_safe
        and any(_matches_any_step(step, _SPLITTING_PRE_TOKENIZERS) for step in steps)
    )


def _matches_any_step(step: dict, templates: tuple[dict, ...]) -> bool:
    return any(template.items() <= step.items() for template in templates)
