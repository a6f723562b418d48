"""Tokenize texts in segments, split at boundaries that no token can span.

Token ids are stored as little-endian uint32 bytes, the format that trainers memory-map from disk.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    batch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
)

TOKEN_ID = np.dtype("<u4")

# Bytes of text per tokenizer call, and the size limit of each worker's cache of encoded segments.
BATCH_BYTES = 128 << 10
MEMO_BYTES = 32 << 20

_MEMO = pa.schema({"segment": pa.binary(), "ids": pa.binary()})

# Tokenizer pipeline steps under which a token never extends past the end of a word.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `.json` or `.model` tokenizer file, shipped to executors with the job."""

    content: bytes
    suffix: str

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read a file by absolute path, or by name from `directory` (default: TOKENIZER_DIR)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model"
            )
        return cls(path.read_bytes(), path.suffix)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a Unicode whitespace character."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    for character in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[tuple(character.encode()[-2:])] = True
    return table


_ENDS_WHITE_SPACE = _build_whitespace_suffix_table()


def split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends and return the segments and each text's offsets into them.

    A split occurs before a space or newline that follows non-whitespace, and before a period or
    comma that follows an ASCII letter. A run of whitespace stays intact and attached to the next
    word, because tokens can span both.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_idx = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    is_boundary[whitespace_idx] = ~_ENDS_WHITE_SPACE[
        data[whitespace_idx - 2], data[whitespace_idx - 1]
    ]
    punctuation_idx = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_idx] = np.strings.isalpha(
        data[punctuation_idx - 1].view("S1")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def has_safe_boundaries(config: dict) -> bool:
    """Return whether encoding segment by segment is known to match encoding the whole text."""

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        step = config.get(name)
        return step.get(sequence_key, [step]) if step else []

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    byte_level = [step for step in pre_tokenizers if step != _WORD_SPLIT]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in byte_level
        )
        and (
            _WORD_SPLIT in pre_tokenizers
            or any(step.get("use_regex", True) for step in byte_level)
        )
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


class SegmentEncoder:
    """Encodes text columns, passing only distinct, uncached segments to `encode_batch`.

    Segments are about one word long, so most are cache hits. Cache misses are encoded in batches
    of similar byte size. Without safe boundaries, each text is a single segment.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], pa.LargeBinaryArray],
        safe_boundaries: bool,
        batch_bytes: int = BATCH_BYTES,
    ) -> None:
        self._encode_batch = encode_batch
        self._safe_boundaries = safe_boundaries
        self._batch_bytes = batch_bytes
        self._memo: list[pa.RecordBatch] = []

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without materializing its full id sequence."""
        ids, segment_indices, offsets = self._encode_segments(texts)
        tokens_per_segment = pc.binary_length(ids).to_numpy() // TOKEN_ID.itemsize
        return np.diff(
            lengths_to_offsets(tokens_per_segment[segment_indices.to_numpy()])[offsets]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        ids, segment_indices, offsets = self._encode_segments(texts)
        data, segment_offsets = flatten_bytes(ids.take(segment_indices))
        return data.view(TOKEN_ID), segment_offsets[offsets] // TOKEN_ID.itemsize

    def _encode_segments(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the token ids per distinct segment, the dictionary indices and text offsets."""
        if self._safe_boundaries:
            segments, offsets = split_at_safe_boundaries(texts)
        else:
            segments = texts.cast(pa.large_binary())
            offsets = np.arange(len(texts) + 1)
        encoded = segments.dictionary_encode()
        return (
            self._recall(encoded.dictionary.cast(pa.binary())),
            encoded.indices,
            offsets,
        )

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding and caching any misses.

        The cache is only scanned, so it needs no hash table.
        """
        # Evict the newest entries first: the earliest segments tend to be the most frequent.
        while sum(cached_batch.nbytes for cached_batch in self._memo) > MEMO_BYTES:
            self._memo.pop()
        cache = pa.Table.from_batches(self._memo, _MEMO)
        positions = pc.index_in(cache["segment"], segments)
        ids = cache["ids"].filter(positions.is_valid()).chunks
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)

        for batch in batch_by_bytes(segments.take(misses), self._batch_bytes):
            ids.append(
                self._encode_batch(batch.cast(pa.string()).to_pylist()).cast(
                    pa.binary()
                )
            )
            if len(batch):
                self._memo.append(pa.record_batch([batch, ids[-1]], _MEMO))
        order = np.empty(len(segments), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(segments))
        return pa.concat_arrays(ids).take(order)


@lru_cache(maxsize=1)
def library_encoder(file: TokenizerFile) -> SegmentEncoder:
    """Return this worker's cached encoder, backed by the file's native tokenizer library.

    Special tokens, truncation and padding are disabled.
    """

    def pack_ids(id_lists: list[list[int]]) -> pa.LargeBinaryArray:
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return to_binary_array(
            np.fromiter(chain(*id_lists), TOKEN_ID), lengths_to_offsets(lengths)
        )

    if file.suffix == ".model":
        model = SentencePieceProcessor(model_proto=file.content)
        return SegmentEncoder(
            lambda texts: pack_ids(model.encode(texts, num_threads=1)), False
        )

    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> pa.LargeBinaryArray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pack_ids([encoding.ids for encoding in encodings])

    return SegmentEncoder(encode_batch, has_safe_boundaries(json.loads(file.content)))
