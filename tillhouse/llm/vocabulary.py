"""A byte-level BPE vocabulary that encodes and decodes Arrow arrays with the ``tokenizers`` library."""

import base64
import json
import math
import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.batches import make_list_array, get_bytes_and_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The tokenizers library maps printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
UNICODE_TO_BYTE = {character: byte for byte, character in BYTE_TO_UNICODE.items()}

_ID_BYTES = 4
_MEMO_WORDS, _LONGEST_MEMO_WORD = 250_000, 32


class Vocabulary:
    """BPE tokens and merges with the standard byte-level pre-tokenizer. Special tokens are encoded as plain text."""

    def __init__(self, definition: str):
        self._definition = definition
        self._memo: dict[str, bytes] = {}

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> "Vocabulary":
        """Load a ``.json`` tokenizer or ``.tiktoken`` rank file from a directory (default: ``$TOKENIZER_DIR``)."""
        path = Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        if path.suffix == ".tiktoken":
            lines = map(bytes.split, path.read_bytes().splitlines())
            return cls.from_ranks(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            )
        definition = path.read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        has_added_words = not all(token["special"] for token in config["added_tokens"])
        if (
            not is_plain
            or has_added_words
            or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        ):
            raise ValueError(f"{name} is not a plain byte-level tokenizer")
        return cls(definition)

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary that always merges the adjacent pair whose concatenation has the lowest rank."""
        splits = (_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
        merges = [
            (_token_to_unicode(parts[0]), _token_to_unicode(parts[1]))
            for parts in splits
            if len(parts) == 2
        ]
        token_to_id = {_token_to_unicode(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Words are deduplicated so that each is tokenized only once."""
        data, text_bounds = get_bytes_and_offsets(texts)
        word_bounds = _word_bounds(data, text_bounds)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        encoded_words = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_starts = get_bytes_and_offsets(encoded_words.take(words.indices))
        return make_list_array(
            ids.view(np.int32),
            word_starts[np.searchsorted(word_bounds, text_bounds)] // _ID_BYTES,
        )

    def offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Where each token of ``encode`` starts and ends, in characters. Part of a character spans all of it."""
        data, _ = get_bytes_and_offsets(texts)
        char_offsets = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=char_offsets[1:])
        token_bounds = np.zeros(len(ids.values) + 1, np.int64)
        np.cumsum(
            pc.binary_length(self._token_bytes).to_numpy()[ids.values.to_numpy()],
            out=token_bounds[1:],
        )
        row_offsets = ids.offsets.to_numpy()
        text_starts = np.repeat(
            char_offsets[token_bounds[row_offsets[:-1]]], np.diff(row_offsets)
        )
        starts = char_offsets[token_bounds[:-1] + 1] - 1 - text_starts
        return make_list_array(starts, row_offsets), make_list_array(
            char_offsets[token_bounds[1:]] - text_starts, row_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list decodes to empty bytes, and a null or unknown id to U+FFFD."""
        unknown_id = len(self._token_bytes) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, token_bounds = get_bytes_and_offsets(
            self._token_bytes.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        text_bounds = token_bounds[
            np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        ]
        buffers = [None, pa.py_buffer(text_bounds.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    def __reduce__(self):
        return Vocabulary, (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to raw bytes. The last entry is the replacement for unknown ids."""
        token_to_id = json.loads(self._definition)["model"]["vocab"]
        table = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            table[token_id] = token.translate(UNICODE_TO_BYTE).encode("latin-1")
        return pa.array(table, pa.large_binary())

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Return each word's token ids as packed integers, caching the results for short words."""
        packed = list(map(self._memo.get, words))
        for index in [index for index, ids in enumerate(packed) if ids is None]:
            word = words[index]
            packed[index] = array("i", self._encode_word(word)).tobytes()
            if len(word) <= _LONGEST_MEMO_WORD:
                self._memo[word] = packed[index]
        if len(self._memo) > _MEMO_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(self._memo) - _MEMO_WORDS * 3 // 4):
                self._memo.popitem()
        return pa.array(packed, pa.large_binary())

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Letters with an optional leading space form one pre-token, so skip pre-tokenizing them."""
        if word.removeprefix(" ").isalpha():
            return [
                token.id
                for token in self._tokenizer.model.tokenize(
                    _token_to_unicode(word.encode())
                )
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _token_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_UNICODE)


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair whose BPE merge produces the token, or a different number of parts if no merge does.

    Merges within a token are independent of the surrounding text, so no other pair can produce it.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(parts[pos] + parts[pos + 1], math.inf), pos)
            for pos in range(len(parts) - 1)
        )
        if rank == math.inf:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets where UTF-8 text can be split without changing the pre-tokenizer's regex matches.

    No match crosses from a letter to a non-letter, or from a visible character to whitespace. Only boundaries
    detectable from one or two bytes are returned; the pre-tokenizer handles the remaining splits.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_visible_char = data - np.uint8(0x21) < 0x5E
    ends_visible_char[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & is_space[1:] | is_letter[
        :-1
    ] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
