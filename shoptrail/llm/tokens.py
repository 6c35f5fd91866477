"""Batch encoding of texts to token IDs using a pretrained tokenizer file."""

import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from shoptrail.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary,
)
from shoptrail.llm.words import SPACE

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer regex, and the bytes that tokenizer files store without remapping.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Lookup table that is true only for bytes that cannot start a UTF-8 whitespace character.
BEGINS_WORD = np.array(
    [byte > SPACE and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
# Lowest lead byte for U+0800 and above. Libraries disagree on the Unicode categories of the newest characters.
THREE_BYTE_LEAD = 0xE0
MAX_PLAIN_WORD_LENGTH = 100


class Tokenizer:
    """A faster equivalent of encoding with the ``tokenizers`` library and ``add_special_tokens=False``.

    Byte-level BPE never merges across the space before a word, so each distinct word in a batch is
    encoded once, using ``tiktoken`` with the same merges for plain words. Other tokenizer types fall back
    to encoding whole texts. The file is read on the driver, from ``$TOKENIZER_DIR`` by default.
    """

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        config = json.loads(self.definition)
        self.added = [token["content"] for token in config["added_tokens"]]
        self.size = max(
            [
                len(config["model"]["vocab"]),
                *(token["id"] + 1 for token in config["added_tokens"]),
            ]
        )
        self.ranks = _extract_merge_ranks(config)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token IDs and per-text offsets."""
        if not self.ranks:
            return _flatten_rows(self._encode_whole(texts.to_pylist()))
        data, text_offsets = from_binary(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        ids, starts, counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        counts = counts.take(word_indices)
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.take(concat_ranges(starts.take(word_indices), counts)), offsets

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token IDs with per-word starts and counts. Space-prefixed plain words are encoded in one call."""
        data, offsets = from_binary(words)
        sizes = np.diff(offsets)
        is_plain = (sizes <= MAX_PLAIN_WORD_LENGTH) & (
            row_sums(data >= THREE_BYTE_LEAD, offsets) == 0
        )
        for token in self.added:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        has_prefix_space = (
            (data[offsets[:-1]] == SPACE)
            & (sizes > 1)
            & BEGINS_WORD[data.take(offsets[:-1] + 1, mode="clip")]
        )
        batch_idx, single_idx, fallback_idx = (
            np.flatnonzero(mask)
            for mask in (
                is_plain & has_prefix_space,
                is_plain & ~has_prefix_space,
                ~is_plain,
            )
        )

        batch_tokens = self._merger.encode_to_numpy(
            from_binary(words.take(batch_idx))[0].tobytes().decode()
        )
        batch_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[batch_tokens]),
            lengths_to_offsets(sizes[batch_idx]),
        )
        single_words, fallback_words = (
            words.take(idx).cast(pa.string()).to_pylist()
            for idx in (single_idx, fallback_idx)
        )
        encoded = [
            *map(self._merger.encode_ordinary, single_words),
            *self._encode_whole(fallback_words),
        ]
        other_tokens, other_offsets = _flatten_rows(encoded)

        bounds = np.concatenate([batch_offsets, len(batch_tokens) + other_offsets[1:]])
        positions = np.empty(len(words), np.int64)
        positions[np.concatenate([batch_idx, single_idx, fallback_idx])] = np.arange(
            len(words)
        )
        return (
            np.concatenate([batch_tokens, other_tokens]),
            bounds[positions],
            np.diff(bounds)[positions],
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            self._library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.size, np.int64)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless this is a plain byte-level BPE with IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return None
    unsupported = [
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    ]
    if any(unsupported):
        return None
    unprintable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(unprintable, start=256))
    alphabet = list(map(chr, [*PRINTABLE_BYTES, *byte_decoder]))
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= set(alphabet) or any(
        vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in alphabet + merged_tokens
    }


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that precede a word in the same text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[spaces] = BEGINS_WORD.take(data[1:].take(spaces))
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten_rows(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(rows), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, rows), np.int64)
    )
