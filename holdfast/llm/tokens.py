"""Tokenization with a pretrained tokenizer and a per-worker word cache."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.errors import MissingInputError
from holdfast.llm.arrays import from_binary, counts_to_offsets, text_chunks, to_binary
from holdfast.llm.stages import release_memory, use_small_batches
from holdfast.llm.words import is_space, range_hashes

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

_PIECES_PER_CALL = 1_024
# Per-worker token cache: log2 of the slot count, and the size at which the cache is cleared.
_SLOT_BITS = 23
_MEMORY_BYTES = 64 << 20


class EncodedDocuments(NamedTuple):
    """Document ids, their concatenated tokens, and per-document token offsets."""

    doc_ids: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Wrapper around a `tokenizers` tokenizer that appends `end_id` to every document.

    The definition is read on the driver and broadcast, so executors do not need the file. Special
    tokens that appear in the text map to their special ids unless `specials_as_text` is set.
    """

    def __init__(self, path: str, end_id: int, specials_as_text: bool = False):
        if not Path(path).is_file():
            raise MissingInputError(f"the tokenizer is missing: {path}")
        if not 0 <= end_id < 1 << 32:
            raise ValueError("the end id must fit an unsigned 32-bit integer")
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.specials_as_text = specials_as_text

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedDocuments]]:
        """Return a function that tokenizes (`doc_id`, `text`) rows in chunks of a few megabytes."""
        use_small_batches(spark)
        # Workers reuse broadcast values across tasks, so a cache stored in this dict persists too.
        broadcast_state = spark.sparkContext.broadcast({"definition": self.definition})
        by_word = _splits_at_spaces(json.loads(self.definition))
        end_id = self.end_id
        specials_as_text = self.specials_as_text

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedDocuments]:
            state = broadcast_state.value
            release_memory()
            for chunk in text_chunks(batches):
                if "memory" not in state:
                    state["memory"] = _TokenCache(
                        state["definition"], by_word, specials_as_text
                    )
                tokens, offsets = state["memory"].encode(chunk["text"])
                tokens = np.insert(tokens, offsets[1:], end_id)
                yield EncodedDocuments(
                    chunk["doc_id"], tokens, offsets + np.arange(len(offsets))
                )

        return encode


class _TokenCache:
    """Token cache keyed by text piece: words where splitting is safe, otherwise whole texts.

    Pieces are looked up by hash, then compared byte for byte to detect collisions.
    """

    def __init__(self, definition: str, by_word: bool, specials_as_text: bool):
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._by_word = by_word
        # Byte-level tokens use one character per byte, whereas added tokens are stored verbatim.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all texts and the per-text offsets."""
        data, bounds = from_binary(texts, np.uint8)
        is_split = self._safe_cuts(data)
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        tokens, offsets = from_binary(self._recall(data, splits), TOKEN)
        return tokens, offsets[np.searchsorted(splits, bounds)]

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        return _word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)

    def _recall(self, data: np.ndarray, splits: np.ndarray) -> pa.Array:
        """Return the tokens of each piece between `splits` as bytes, tokenizing cache misses."""
        if self._pieces.values.nbytes + self._tokens.values.nbytes > _MEMORY_BYTES:
            self._forget()
        pieces = to_binary(data, splits)
        slots = (
            range_hashes(data, splits[:-1], np.diff(splits)) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.values.take(entries), pieces))
        if len(misses):
            new_pieces = pieces.take(misses).dictionary_encode()
            self._tokens.extend(self._tokenize(new_pieces.dictionary))
            entries[misses] = new_pieces.indices.to_numpy() + len(self._pieces.values)
            self._pieces.extend(new_pieces.dictionary)
            self._slots[slots[misses]] = entries[misses]
        return self._tokens.values.take(entries)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces, concatenating them at safe split points to reduce per-call overhead."""
        data, bounds = from_binary(pieces, np.uint8)
        is_call_boundary = ~self._safe_cuts(data)[bounds]
        is_call_boundary[::_PIECES_PER_CALL] = True
        parts = []
        for text in (
            to_binary(data, bounds[is_call_boundary]).cast(pa.string()).to_pylist()
        ):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            parts.append(np.array(encoding.ids, TOKEN))
        tokens = np.concatenate(parts)
        if self._by_word:
            return to_binary(
                tokens,
                np.searchsorted(counts_to_offsets(self._token_bytes[tokens]), bounds),
            )
        return to_binary(tokens, counts_to_offsets([len(part) for part in parts]))

    def _forget(self) -> None:
        # Every slot initially points to the empty sentinel entry, which matches no real piece.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._pieces, self._tokens = _ByteStringPool(), _ByteStringPool()


class _ByteStringPool:
    """Append-only pool of byte strings. Entry 0 is empty, and unused capacity costs no memory."""

    def __init__(self):
        self._data = np.empty(_MEMORY_BYTES, np.uint8)
        self._bounds = np.zeros(2, np.int32)
        self._count = 1

    @property
    def values(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers)

    def extend(self, new_values: pa.Array) -> None:
        data, bounds = from_binary(new_values, np.uint8)
        used_bytes = int(self._bounds[self._count])
        self._data = _write_or_grow(self._data, used_bytes, data)
        self._bounds = _write_or_grow(self._bounds, self._count, used_bytes + bounds)
        self._count += len(new_values)


def _write_or_grow(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at `start` and return the buffer, reallocating it if they do not fit."""
    end = start + len(values)
    if end > len(buffer):
        old_buffer = buffer
        buffer = np.empty(2 * end, buffer.dtype)
        buffer[:start] = old_buffer[:start]
    buffer[start:end] = values
    return buffer


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether tokenization is byte-level and independent of the whitespace after a word."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where ASCII whitespace follows a known non-whitespace character."""
    positions = np.flatnonzero(is_space(data[3:])) + 3
    # Multi-byte UTF-8 whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    third_last = data[positions - 3]
    is_ambiguous = (data[positions - 2] == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[positions[(data[positions - 1] > 0x20) & ~is_ambiguous]] = True
    return is_end
