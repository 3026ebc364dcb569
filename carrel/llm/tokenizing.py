"""Document tokenization, with token ids split into pieces that fit a training sequence."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carrel.llm.corpus import as_bytes, split_into_blocks, texts

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Texts are split and their ids gathered in blocks of this size to limit per-task memory.
BLOCK_BYTES = 1 << 20

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Latin-1 words with optional trailing punctuation, which Unicode normalisation does not change.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[!#$%&*,.:;?]*$"
_LOWER_CASE_WORD = "^[a-zß-öø-ÿ]+$"

# Byte-level vocabularies remap bytes that are not visible Latin-1 characters to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_CODE_POINTS = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

# Config of a tokenizer that lower-cases text, drops whitespace and splits letters from punctuation.
# Only such a tokenizer is guaranteed to give a word the same ids regardless of context.
_WORD_BY_WORD_CONFIG = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# An added token matching this pattern can neither span two words nor occur inside a plain word.
_SPECIAL_TOKEN_PATTERN = r"[<\[][!-~]*"

Encoder = Callable[[Iterable[pa.Array]], Iterator[pa.ListArray]]


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `max_tokens` ids.

    The output columns are `doc_id`, `piece` (0-based), `start` (token offset in the document),
    `length` and `ids` (packed little-endian uint32). `tokenizer_file` is the local path of a
    `tokenizers` JSON file, and defaults to the word BPE in the `TOKENIZER_DIR` directory.

    Null or empty text yields one piece containing only `end_id`. See `carrel.llm.corpus` for the
    handling of null or duplicate ids, long texts, extra columns and empty tables.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config_json = path.read_text(encoding="utf-8")
    broadcast_config = docs.sparkSession.sparkContext.broadcast(config_json)
    word_by_word = encodes_word_by_word(json.loads(config_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _build_encoder(
            Tokenizer.from_str(broadcast_config.value), word_by_word
        )
        return _tokenize_batches(encode, max_tokens, end_id, batches)

    return texts(docs).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def encodes_word_by_word(config: dict) -> bool:
    """Check whether a tokenizer config guarantees that per-word and whole-text encoding match."""
    return (
        all(
            config.get(key) == expected
            for key, expected in _WORD_BY_WORD_CONFIG.items()
        )
        and all(
            re.fullmatch(_SPECIAL_TOKEN_PATTERN, token["content"])
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


def _tokenize_batches(
    encode: Encoder, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = list(split_into_blocks([batch], BLOCK_BYTES))
        for ids, block in zip(encode(block["text"] for block in blocks), blocks):
            yield _split_into_pieces(block["doc_id"], ids, max_tokens, end_id)
        pa.default_memory_pool().release_unused()


def _build_encoder(tokenizer: Tokenizer, word_by_word: bool) -> Encoder:
    """Build an encoder that deduplicates words if possible, since most words in a batch repeat."""
    if not word_by_word:
        return partial(map, partial(_encode_strings, tokenizer))
    word_encoder = partial(map, partial(_encode_words, tokenizer))
    return partial(
        _encode_by_unique_words,
        lambda words: _encode_by_unique_words(
            word_encoder, map(_normalise_words, words)
        ),
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words, skipping normalisation and pre-tokenization for plain lower-case ones."""
    is_plain = pc.match_substring_regex(words, _LOWER_CASE_WORD)
    tokenize_word = tokenizer.model.tokenize
    plain_words = as_bytes(words.filter(is_plain))
    byte_level_words = (
        word.decode("latin-1").translate(_BYTE_CODE_POINTS) for word in plain_words
    )
    plain_ids = _to_list_array(
        [token.id for token in tokenize_word(word)] for word in byte_level_words
    )
    other_ids = _encode_strings(tokenizer, words.filter(pc.invert(is_plain)))
    concat_order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([plain_ids, other_ids]).take(np.argsort(concat_order))


def _encode_strings(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in strings.to_pylist()
    )
    return _to_list_array(encoding.ids for encoding in encodings)


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    offsets, ids = array("i", [0]), array("I")
    for id_list in id_lists:
        ids.extend(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _encode_by_unique_words(
    encode: Encoder, blocks: Iterable[pa.Array]
) -> Iterator[pa.ListArray]:
    """Yield token ids for each block's strings, encoding each distinct word once across blocks."""
    block_offsets, dict_arrays = [], []
    for words in map(pc.ascii_split_whitespace, blocks):
        block_offsets.append(words.offsets)
        dict_arrays.append(words.flatten().dictionary_encode())
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    # Otherwise Arrow's memory pool retains the freed hash tables while the tokenizer allocates.
    pa.default_memory_pool().release_unused()
    vocabulary = split_into_blocks(
        [pa.record_batch({"text": dict_arrays[0].dictionary})], BLOCK_BYTES
    )
    ids_by_word = pa.concat_arrays(list(encode(block["text"] for block in vocabulary)))
    for offsets, words in zip(block_offsets, dict_arrays):
        ids = ids_by_word.take(words.indices)
        yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lower-case plain words and split off trailing punctuation to improve deduplication."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words), "[[:punct:]]+$", r" \0"
    )
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalised, words)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    byte_offsets = np.r_[0, np.cumsum(piece_lengths) * flat_ids.itemsize].astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
        }
    )
