"""Text statistics that describe writing style, independent of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    batch_by_bytes,
    flatten_bytes,
    is_whitespace,
    offsets_to_row_indices,
    runs,
    splitmix64,
    split_fields,
)

# Byte classes whose fraction of each text is measured. Non-ASCII bytes count as letters.
BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_feeds": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
}

STATISTICS = (
    *BYTE_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "vocabulary_growth",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
)

_BATCH_BYTES = 1 << 20
_CODE_BITS = 40


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, over its full length. Empty texts yield zeros."""
    return np.vstack(
        [
            _compute_batch_statistics(*flatten_bytes(batch))
            for batch in batch_by_bytes(texts, _BATCH_BYTES)
        ]
    )


def _compute_batch_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_texts = len(offsets) - 1
    words, word_offsets = split_fields(data, offsets, is_whitespace(data))
    word_counts = np.diff(word_offsets)
    text_idx = offsets_to_row_indices(word_offsets)
    codes = words.indices.to_numpy()
    word_lengths = pc.binary_length(words.dictionary).to_numpy()[codes]
    repeated_words, max_word_frequency = _count_repeats(text_idx, codes, num_texts)

    word_hashes = splitmix64(codes.astype(np.uint64) + 1)
    trigrams = (word_hashes[:-2] + 3 * word_hashes[1:-1] + 9 * word_hashes[2:]) >> (
        64 - _CODE_BITS
    )
    in_same_text = text_idx[:-2] == text_idx[2:]
    repeated_trigrams, _ = _count_repeats(
        text_idx[2:][in_same_text], trigrams[in_same_text], num_texts
    )

    lines, line_offsets = split_fields(data, offsets, data == ord("\n"))
    repeated_lines, _ = _count_repeats(
        offsets_to_row_indices(line_offsets), lines.indices.to_numpy(), num_texts
    )

    inv_word_counts = 1 / np.maximum(word_counts, 1)
    return np.column_stack(
        [
            _count_byte_classes(data, offsets)
            / np.maximum(np.diff(offsets), 1)[:, None],
            np.log1p(word_counts),
            np.log1p(np.bincount(text_idx, word_lengths, num_texts) * inv_word_counts),
            np.bincount(text_idx, word_lengths <= 3, num_texts) * inv_word_counts,
            np.log1p(word_counts - repeated_words)
            / np.log1p(np.maximum(word_counts, 1)),
            max_word_frequency * inv_word_counts,
            repeated_trigrams * inv_word_counts,
            repeated_lines / np.maximum(np.diff(line_offsets), 1),
        ]
    )


def _count_byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's bytes per class, with a final column for unclassified bytes."""
    num_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_idx = np.repeat(np.arange(len(offsets) - 1) * num_classes, np.diff(offsets))
    bin_idx += byte_to_class[data]
    return np.bincount(bin_idx, minlength=(len(offsets) - 1) * num_classes).reshape(
        -1, num_classes
    )


def _count_repeats(
    text_idx: np.ndarray, codes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate items and the count of the most frequent item."""
    keys = np.sort((text_idx << _CODE_BITS) | codes.astype(np.int64))
    starts, occurrences = runs(keys)
    run_text_idx = keys[starts] >> _CODE_BITS
    max_frequency = np.zeros(num_texts, np.int64)
    np.maximum.at(max_frequency, run_text_idx, occurrences)
    return np.bincount(run_text_idx, occurrences - 1, num_texts), max_frequency
