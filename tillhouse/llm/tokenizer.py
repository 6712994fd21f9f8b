"""Encode text with a byte-level BPE file from the ``tokenizers`` library, and derive word hashes from token ids."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    from_binary,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_binary,
)
from tillhouse.llm.text import LETTERS_AND_DIGITS, TextBuffer, byte_class

# Bytes that never start a whitespace character.
_NON_WHITESPACE_BYTES = np.frombuffer(byte_class(r"[^\x00-\x20\xC2\xE1\xE2\xE3]"), bool)
_PIECES_PER_CALL = 256
# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's rank-based merging gives the same ids much faster, but its pre-tokenizer fails on million-character runs.
_MAX_RANK_MERGE_LENGTH = 100_000
# A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_BYTE_BY_CODE_POINT = {
    256 + rank: byte
    for rank, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class TokenMetadata:
    """Per-token lookup tables used to find words in a sequence of token ids."""

    def __init__(self, vocabulary: dict[bytes, int]):
        tokens = [b" "] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            tokens[token_id] = token
        self.id_type = np.dtype("<u2" if len(tokens) <= 1 << 16 else "<u4")
        self.sizes = np.array([len(token) for token in tokens], np.int32)
        self._opens_with_letter = np.array(
            [LETTERS_AND_DIGITS[token[0]] for token in tokens], bool
        )
        self._ends_with_letter = np.array(
            [LETTERS_AND_DIGITS[token[-1]] for token in tokens], bool
        )
        normalized = TextBuffer(
            pa.array([token.strip().lower().decode("latin-1") for token in tokens])
        )
        self._hashes = normalized.hashes(
            normalized.spans(normalized.offsets[:-1], normalized.offsets[1:])
        )

    def words(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of each alphanumeric run and the per-document hash offsets. Documents must be non-empty."""
        ids = ids.astype(np.intp)
        in_word = self._ends_with_letter[ids]
        continues_word = self._opens_with_letter[ids] & np.roll(in_word, 1)
        continues_word[offsets[:-1]] = False
        starts = np.flatnonzero(~continues_word)
        # Weight each token hash by the previous one to make the word hash order-sensitive.
        hashes = self._hashes[ids]
        sums = np.add.reduceat(
            hashes * ((np.roll(hashes, 1) >> 31) * continues_word | 1), starts
        )
        is_word = in_word[starts]
        return mix64(sums[is_word]), np.searchsorted(starts[is_word], offsets)


class BpeTokenizer:
    """Produces the same ids as the ``tokenizers`` library several times faster by encoding each distinct word once.

    The file is read at construction and its contents are serialized with this object. Special tokens in the input
    are encoded as ordinary text.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        if (
            config["normalizer"]
            or not pre_tokenizer.get("use_regex")
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves its text as it is"
            )
        self._ranks = {
            token.translate(_BYTE_BY_CODE_POINT).encode("latin-1"): rank
            for token, rank in model["vocab"].items()
        }
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(merge_ids) or not all(
            token["special"] for token in config["added_tokens"]
        ):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        self.spelling = TokenMetadata(self._ranks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the full texts and their per-text offsets.

        Texts are split before each space that precedes a word, since no token crosses that boundary.
        """
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = _NON_WHITESPACE_BYTES[data[spaces + 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary(data, boundaries).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary.cast(pa.string()))
        indices = pieces.indices.to_numpy()
        counts = counts[indices]
        return (
            ids[concat_ranges(starts[indices], counts)],
            counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids with each piece's start index and token count.

        Adjacent pieces that BPE cannot merge are concatenated and encoded in one call.
        """
        data, byte_offsets = from_binary(pieces, np.uint8)
        starts, ends = byte_offsets[:-1], byte_offsets[1:]
        can_concat = (data[starts] == ord(" ")) & _NON_WHITESPACE_BYTES[
            data[np.minimum(starts + 1, ends - 1)]
        ]
        can_concat[::_PIECES_PER_CALL] = False
        strings = (
            to_binary(data, np.append(starts[~can_concat], len(data)))
            .cast(pa.string())
            .to_pylist()
        )
        ids = np.concatenate(
            [np.zeros(0, self.spelling.id_type), *map(self._encode_string, strings)]
        )
        token_offsets = np.searchsorted(
            counts_to_offsets(self.spelling.sizes[ids]), byte_offsets
        )
        return ids, token_offsets[:-1], np.diff(token_offsets)

    def _encode_string(self, string: str) -> np.ndarray:
        if len(string) <= _MAX_RANK_MERGE_LENGTH:
            return self._by_rank.encode_to_numpy(string, disallowed_special=()).astype(
                self.spelling.id_type
            )
        return np.array(
            self._by_merges.encode(string, add_special_tokens=False).ids,
            self.spelling.id_type,
        )

    @cached_property
    def _by_rank(self) -> Encoding:
        return Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _by_merges(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer
