"""Character n-gram extraction from texts normalised to lowercase letters with single spaces between words."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAMS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class NgramBlock:
    """A dictionary-encoded block of consecutive n-grams.

    ``uses`` holds each occurrence's index into the distinct ``grams``. The occurrences for the text with index
    ``texts[i]`` begin at offset ``starts[i]`` in ``uses``.
    """

    grams: np.ndarray
    uses: np.ndarray
    texts: np.ndarray
    starts: np.ndarray


def iter_ngram_blocks(texts: list[str], order: int) -> Iterator[NgramBlock]:
    """Yield blocks of bounded size, with one n-gram for each letter and each end of word in the texts.

    Texts are padded with spaces so that n-grams never span two texts. Texts without letters produce no n-grams.
    """
    padding = " " * order
    valid_text_idx = np.flatnonzero([any(map(str.isalpha, text)) for text in texts])
    valid_texts = [texts[index] for index in valid_text_idx]
    symbols = _case_folding_table()[
        np.frombuffer(
            padding.join(["", *valid_texts, ""]).encode("utf-32-le"), np.uint32
        )
    ]
    text_starts = np.cumsum([0, *(len(text) + order for text in valid_texts)])
    is_letter = symbols != _SPACE
    is_target = is_letter[order - 1 :] | is_letter[order - 2 : -1]

    # Collapse each run of non-letters to a single space, but preserve the padding between texts.
    keep_mask = np.append(np.ones(order - 1, bool), is_target)
    keep_mask[text_starts[:, None] + np.arange(order)] = True
    windows = sliding_window_view(symbols[keep_mask], order)
    target_positions = np.flatnonzero(is_target[keep_mask[order - 1 :]])
    text_offsets = np.searchsorted(np.flatnonzero(is_target), text_starts + 1)

    for block_start in range(0, len(target_positions), _GRAMS_AT_ONCE):
        positions = target_positions[block_start : block_start + _GRAMS_AT_ONCE]
        hashes = hash_ngrams(windows[positions[0] : positions[-1] + 1])[
            positions - positions[0]
        ]
        encoded = pa.array(hashes).dictionary_encode()
        ngram_idx = encoded.indices.to_numpy()
        distinct_positions = np.empty(len(encoded.dictionary), np.int64)
        distinct_positions[ngram_idx] = positions
        local_offsets = np.clip(text_offsets - block_start, 0, len(positions))
        text_idx = np.flatnonzero(np.diff(local_offsets))
        yield NgramBlock(
            windows[distinct_positions],
            ngram_idx,
            valid_text_idx[text_idx],
            local_offsets[text_idx],
        )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points. N-grams of different lengths hash differently."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes ^= column
    return hashes


def to_strings(ngrams: np.ndarray) -> pa.Array:
    """Convert rows of code points to strings."""
    return pa.array(
        np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel(), pa.string()
    )


def to_code_points(ngrams: pa.Array, length: int) -> np.ndarray:
    """Convert equal-length strings to rows of code points."""
    joined = "".join(ngrams.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(
        len(ngrams), length
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and combining marks and maps all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
