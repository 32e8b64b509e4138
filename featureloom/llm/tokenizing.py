"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from featureloom.llm.arrays import from_binary, counts_to_offsets, to_binary

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Lead bytes of UTF-8 characters that are not whitespace under any definition.
_NON_WHITESPACE_LEAD_BYTES = [
    *range(0x21, 0x7F),
    *range(0xC3, 0xE1),
    *range(0xE4, 0xEF),
    *range(0xF0, 0xF5),
]
_CHUNKS_PER_CALL = 256
_CHUNK_CACHE_BYTES = 8 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``path`` or the default file in ``TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    path = path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    A plain byte-level BPE never merges across the boundary just before the last whitespace
    character preceding a word. Texts are split there and each distinct chunk is encoded once, which
    is several times faster and yields the same ids. Other tokenizers encode one text at a time.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")

        config = json.loads(tokenizer_json)
        self._can_cut = _is_plain_byte_level(config)
        self._known_chunks = self._known_ids = pa.array([], pa.binary())
        self._opens_chunk = np.zeros(256, bool)
        self._opens_chunk[_NON_WHITESPACE_LEAD_BYTES] = True
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token in config["added_tokens"]:
            self._opens_chunk[token["content"].encode()[0]] = False
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Null text yields no tokens."""
        if not self._can_cut:
            return self._encode_each(texts.fill_null(""))
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.append(self._is_safe_cut(data[:-1], data[1:]), [False, False])
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary(data, boundaries).dictionary_encode()
        encoded = self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        ids, offsets = from_binary(encoded, self.dtype)
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _is_safe_cut(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return ((first == ord(" ")) | (first == ord("\n"))) & self._opens_chunk[second]

    def _recall_or_encode(self, chunks: pa.Array) -> pa.Array:
        """Return ids for distinct chunks, caching the earliest seen as they tend to be common."""
        indices = (
            pc.index_in(chunks, self._known_chunks).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = indices < 0
        uncached = chunks.filter(is_cache_miss)
        indices[is_cache_miss] = len(self._known_chunks) + np.arange(len(uncached))
        ids = pa.concat_arrays([self._known_ids, self._encode_chunks(uncached)])
        if self._known_chunks.nbytes + uncached.nbytes <= _CHUNK_CACHE_BYTES:
            self._known_chunks, self._known_ids = (
                pa.concat_arrays([self._known_chunks, uncached]),
                ids,
            )
        return ids.take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids as bytes, batching chunks that start at a safe boundary."""
        data, offsets = from_binary(chunks, np.uint8)
        starts = offsets[:-1]
        continues_batch = self._is_safe_cut(
            data[starts], data.take(starts + 1, mode="clip")
        )
        continues_batch &= (np.diff(offsets) > 1) & (
            np.arange(len(starts)) % _CHUNKS_PER_CALL > 0
        )
        batches = to_binary(data, np.append(starts[~continues_batch], len(data)))
        ids, _ = self._encode_each(batches.view(pa.string()))
        return to_binary(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, self.dtype)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, self.dtype), *ids]), counts_to_offsets(
            list(map(len, ids))
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and "merges" in model
        and not any(
            map(model.get, ("dropout", "unk_token", "continuing_subword_prefix"))
        )
        and not model.get("end_of_word_suffix")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
