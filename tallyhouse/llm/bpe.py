"""Byte-level BPE that applies merges to batches of words using a pair occurrence index."""

from __future__ import annotations

import heapq
import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.llm.segments import (
    TOKEN_ID,
    SegmentEncoder,
    TokenizerFile,
    has_safe_boundaries,
)

# Bytes of distinct words per pair index. The index itself uses about 30 times as much memory.
INDEX_BYTES = 1 << 20

# Sentinel that separates words and replaces symbols that were merged into their left neighbor.
_GAP = -1


def encode_texts(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add `ids`, the text's token ids packed as little-endian uint32 values, without a shuffle.

    The ids match those of the tokenizers library without added special tokens; a special token
    string within a text is encoded as that token. Null or empty text produces no ids. Each row is
    encoded independently and without truncation, regardless of its document id.
    """
    prepare_session(docs.sparkSession)
    _validate_byte_level_bpe(tokenizer)

    @arrow_udf("binary")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return to_binary_array(*_get_encoder(tokenizer).ids(texts)).cast(pa.binary())

    return docs.withColumn("ids", bpe_encode(valid_utf8_text()))


def decode_ids(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add `decoded`, the text decoded from the `ids` column, including special tokens.

    Null ids decode to an empty string. As in the tokenizers library, out-of-vocabulary ids are
    skipped and truncated UTF-8 sequences become U+FFFD.
    """
    prepare_session(df.sparkSession)
    _validate_byte_level_bpe(tokenizer)

    @arrow_udf("binary")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        token_bytes = _build_token_bytes(tokenizer)
        data, offsets = flatten_bytes(ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        clipped_ids = np.minimum(data.view(TOKEN_ID), len(token_bytes) - 1)
        text, token_offsets = flatten_bytes(token_bytes.take(clipped_ids))
        return to_binary_array(text, token_offsets[offsets // TOKEN_ID.itemsize]).cast(
            pa.binary()
        )

    decoded = bpe_decode(coalesce("ids", lit(b""))).cast("string")
    return df.withColumn("decoded", make_valid_utf8(decoded))


class MergeTable:
    """BPE merge rules in rank order, stored as (left, right, merged) token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        self._merges = merges
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }

    def apply(self, symbols: array) -> None:
        """Apply the merges in place to any number of words, each with `_GAP` on both sides.

        The index maps each merge rank to the positions where its pair occurs. The lowest pending
        rank is applied at all of its positions from left to right, and each merge indexes the two
        new pairs it creates. Stale entries for the pairs it breaks are discarded lazily.
        """
        prev_pos = array("i", range(-1, len(symbols) - 1))
        next_pos = array("i", range(1, len(symbols) + 1))
        positions_by_rank: dict[int, array] = {}
        rank_heap: list[int] = []

        def index_pair(position: int) -> None:
            rank = self._ranks.get((symbols[position], symbols[next_pos[position]]))
            if rank in positions_by_rank:
                positions_by_rank[rank].append(position)
            elif rank is not None:
                positions_by_rank[rank] = array("i", [position])
                heapq.heappush(rank_heap, rank)

        for position in range(len(symbols) - 1):
            index_pair(position)
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._merges[rank]
            for position in sorted(positions_by_rank.pop(rank)):
                right_pos = next_pos[position]
                if symbols[position] == left and symbols[right_pos] == right:
                    symbols[position], symbols[right_pos] = merged, _GAP
                    next_pos[position] = next_pos[right_pos]
                    prev_pos[next_pos[right_pos]] = position
                    index_pair(prev_pos[position])
                    index_pair(position)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: TokenizerFile) -> SegmentEncoder:
    """Return this worker's cached encoder, which uses the library only for pre-tokenization."""
    config = json.loads(tokenizer.content)
    vocab = config["model"]["vocab"]
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = MergeTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_regex = re.compile(f"({special_pattern or '(?!)'})")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode_batch(segments: list[str]) -> pa.LargeBinaryArray:
        symbols, ends = array("i", [_GAP]), [0]
        for segment in segments:
            for part in special_regex.split(segment):
                if part in special_tokens:
                    symbols.extend((special_tokens[part], _GAP))
                    continue
                for word, _ in pre_tokenize(part):
                    symbols.extend([*map(vocab.__getitem__, word), _GAP])
            ends.append(len(symbols))
        merges.apply(symbols)
        ids = np.asarray(symbols)
        return to_binary_array(
            ids[ids != _GAP].astype(TOKEN_ID), lengths_to_offsets(ids != _GAP)[ends]
        )

    return SegmentEncoder(encode_batch, has_safe_boundaries(config), INDEX_BYTES)


@lru_cache(maxsize=1)
def _build_token_bytes(tokenizer: TokenizerFile) -> pa.Array:
    """Build a lookup of bytes by token id, with a trailing empty entry for out-of-range ids."""
    # Byte-level vocabularies store printable Latin-1 bytes as is and remap the rest from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), 0x100)
    )
    config = json.loads(tokenizer.content)
    vocab = config["model"]["vocab"]
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    bytes_by_id = added_tokens | {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in vocab.items()
        if token_id not in added_tokens
    }
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _validate_byte_level_bpe(tokenizer: TokenizerFile) -> None:
    config = json.loads(tokenizer.content) if tokenizer.suffix == ".json" else {}
    model = config.get("model", {})
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("the tokenizer is not a plain byte-level BPE")
