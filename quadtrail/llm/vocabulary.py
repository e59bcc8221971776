"""Byte-level BPE vocabulary loaded from a `tokenizers` JSON file, with support for concatenating token sequences."""

import json
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

TOKEN_DTYPE = np.dtype("<u4")

# Byte-level pre-tokenizer regex. Whitespace is matched in atomic groups so long runs cannot overflow the regex engine.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,4096}(?!\S))+|\s+"""

# Maximum number of surrounding bytes that can affect a pre-token boundary, excluding special tokens.
_PRETOKENIZE_CONTEXT = 16

# Bytes that the tokenizer file maps to their own code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """Encoder and decoder matching the `tokenizers` library, without special token insertion, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_tokenizer(config)
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        codepoint_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self.special
        }
        self.margin = (
            _PRETOKENIZE_CONTEXT
            + max((len(token.encode()) for token in self.special), default=0)
            + 1
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs. Special tokens that appear in the text map to their own IDs."""
        return self._merger.encode_to_numpy(text, allowed_special="all").astype(
            TOKEN_DTYPE, copy=False
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        token_bytes = self._spellings.take(ids[ids < len(self._spellings)])
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(token_bytes)], token_bytes), pa.scalar(b"")
        )
        return joined[0].as_py().decode(errors="replace")

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Combine the token IDs of consecutive chunks into those of the full text by recursively joining halves."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self.join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token IDs of two concatenated texts, given the token IDs of each.

        Re-encodes a window around the boundary, doubling it until its first and last `margin` IDs
        are unchanged. The result is exact: pre-token boundaries depend on fewer bytes than the margin
        covers, and within a pre-token, a sequence is the BPE encoding if every adjacent pair is.
        """
        radius = 2 * self.margin
        while True:
            start = self._character_start(left, max(len(left) - radius, 0), step=-1)
            end = self._character_start(right, min(radius, len(right)), step=1)
            window = np.concatenate([left[start:], right[:end]])
            reencoded = self.encode(self.decode(window))
            left_matches = start == 0 or np.array_equal(
                window[: self.margin], reencoded[: self.margin]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-self.margin :], reencoded[-self.margin :]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], reencoded, right[end:]])
            radius *= 2

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest index in the direction of `step` that does not split a multi-byte character."""
        while (
            0 < index < len(ids)
            and self._spellings[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return index

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bytes",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        id_to_bytes = {rank: token for token, rank in self.ranks.items()}
        id_to_bytes |= {rank: token.encode() for token, rank in self.special.items()}
        return pa.array(
            [id_to_bytes.get(rank, b"") for rank in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )


def _validate_byte_level_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "tokenizers that alter the text or the merges are not supported"
        )
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
