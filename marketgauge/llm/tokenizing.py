"""Tokenize batches of texts, encoding each distinct word only once.

A byte-level BPE tokenizer never merges across the last whitespace before a word, or between a
letter and a following punctuation mark. Texts can therefore be split at these boundaries and the
token ids of the fragments concatenated. Other tokenizer types encode each text without splitting.
"""

import json
import os
import string
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketgauge.llm.arrays import lengths_to_offsets
from marketgauge.llm.words import text_bytes

MAX_CACHE_BYTES = 24 * 2**20
MAX_CACHE_CHUNKS = 256
MAX_CACHED_LENGTH = 32
# Concatenate up to this many uncached fragments per call, which halves the time per fragment.
FRAGMENTS_PER_CALL = 256

WHITE_SPACE, MARKS = b" \t\n\r", b".,;:!?"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Encodes valid UTF-8 texts with a tokenizer loaded from a JSON definition."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core, so extra threads would only waste CPU and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_byte_level_bpe(config)
        empty = pa.array([], pa.large_binary())
        self._cache = pa.table({"fragment": empty, "ids": empty})

        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._bytes_per_token = np.zeros(max(id_to_token) + 1, np.int64)
        self._bytes_per_token[list(id_to_token)] = list(map(len, id_to_token.values()))
        ambiguous_bytes = UNICODE_SPACE_LEAD_BYTES + bytes(
            token[0] for token in added_tokens.values()
        )
        word_start_bytes = [
            byte for byte in range(0x21, 0x100) if byte not in ambiguous_bytes
        ]
        punctuation = [
            byte for byte in MARKS if byte not in b"".join(added_tokens.values())
        ]
        # Byte-pair lookup tables: whether a split is safe before the pair, and between its bytes.
        self._opens_word, self._ends_word = np.zeros((2, 256, 256), bool)
        self._opens_word[np.ix_(list(WHITE_SPACE), word_start_bytes)] = True
        self._ends_word[np.ix_(list(string.ascii_letters.encode()), punctuation)] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their per-text offsets.

        No special tokens are added. Null texts are treated as empty.
        """
        if not self._by_word:
            return self._encode_whole(texts.fill_null("").to_pylist())
        data, offsets = text_bytes(texts)
        pairs = _byte_pairs(data)
        is_boundary = self._opens_word.ravel()[pairs]
        # The pair at a text's last byte spans two texts, so it cannot start a word.
        is_boundary[offsets - 1] = False
        is_boundary[1:] |= self._ends_word.ravel()[pairs[:-1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = binary_array(data, boundaries).dictionary_encode()
        _, offsets_buffer, ids_buffer = (
            self._look_up(fragments.dictionary).take(fragments.indices).buffers()
        )
        id_offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(boundaries, offsets)
            ]
            // 4
        )
        return np.frombuffer(ids_buffer, "<u4", id_offsets[-1]), id_offsets

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text at a time, because tokenizer output uses about 100 bytes per token."""
        ids, offsets = array("I"), [0]
        for text in texts:
            ids.extend(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments as bytes, encoding any cache misses."""
        if self._cache.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            self._cache = self._cache.slice(0, self._cache.num_rows // 2)
        indices = pc.index_in(self._cache["fragment"], fragments)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(fragments)), hits)
        new_fragments = fragments.take(misses)
        new_ids = self._encode_fragments(new_fragments)
        ids = pa.concat_arrays(
            [*self._cache["ids"].filter(indices.is_valid()).chunks, new_ids]
        )

        is_cacheable = pc.less_equal(pc.binary_length(new_fragments), MAX_CACHED_LENGTH)
        new_entries = pa.table({"fragment": new_fragments, "ids": new_ids}).filter(
            is_cacheable
        )
        self._cache = pa.concat_tables([self._cache, new_entries])
        if self._cache["ids"].num_chunks > MAX_CACHE_CHUNKS:
            self._cache = self._cache.combine_chunks()
        return ids.take(np.argsort(np.append(hits, misses)))

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode word-initial fragments in concatenated runs, then split the ids by byte offset."""
        data, offsets = text_bytes(fragments)
        is_run_start = ~self._opens_word.take(_byte_pairs(data)[offsets[:-1]]) | (
            np.diff(offsets) < 2
        )
        is_run_start[::FRAGMENTS_PER_CALL] = True
        runs = pairwise([*offsets[:-1][is_run_start].tolist(), len(data)])
        ids, _ = self._encode_whole([data[start:end].decode() for start, end in runs])
        return binary_array(
            ids,
            4 * lengths_to_offsets(self._bytes_per_token[ids]).searchsorted(offsets),
        )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array of ``data`` split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_pairs(data: bytes) -> np.ndarray:
    """Return the zero-padded byte pair at each offset through ``len(data)``, packed as a uint16."""
    padded = np.frombuffer(data + bytes(2), np.uint8).astype(np.uint16)
    return padded[:-1] << 8 | padded[1:]


def _is_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is a plain byte-level BPE whose tokens map directly to bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
