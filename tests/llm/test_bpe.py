"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quadtrail.llm import queries
from quadtrail.llm.vocabulary import TOKEN_DTYPE, Vocabulary
from tests.llm.corpus import generate_words

FRAGMENTS = (
    *"'slre \n\t!1aé漢😀 ́<|",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "a" * 150,
    " " * 150,
    "🧬" * 40,
)


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_tokenizer_definition("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_definition("byte_bpe_50k.json"))


def encode_reference_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_DTYPE
    ).tobytes()


def test_concatenated_chunks_match_full_encoding_for_any_split(vocabulary, library):
    rng = random.Random(0)
    for _ in range(300):
        text = "".join(
            rng.choices(rng.sample(FRAGMENTS, rng.randint(1, 8)), k=rng.randrange(300))
        )
        split_points = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=rng.randrange(9))),
            len(text),
        ]
        chunks = [
            vocabulary.encode(text[start:end])
            for start, end in zip(split_points, split_points[1:])
        ]
        assert vocabulary.concatenate(chunks).tobytes() == encode_reference_bytes(
            library, text
        ), (text, split_points)


def test_join_reencodes_only_a_small_window_of_prose(vocabulary, monkeypatch):
    left, right = (
        vocabulary.encode(" ".join(generate_words(seed, 5000))) for seed in (0, 1)
    )
    original_encode = Vocabulary.encode
    encoded_texts = []
    monkeypatch.setattr(
        Vocabulary,
        "encode",
        lambda self, text: encoded_texts.append(text) or original_encode(self, text),
    )
    vocabulary.join(left, right)
    assert 0 < sum(map(len, encoded_texts)) < 1000


def test_encodes_very_long_whitespace_run(vocabulary):
    token_ids = vocabulary.encode(" " * 1_200_000 + "x")
    assert len(token_ids) == 1_200_000 and vocabulary.decode(token_ids[-1:]) == " x"


def test_decode_matches_reference_for_random_token_ids(vocabulary, library):
    rng = np.random.default_rng(0)
    for upper_bound in [256] * 300 + [50_400] * 50:
        token_ids = np.append(rng.integers(0, upper_bound, 30), 50_256).astype(
            TOKEN_DTYPE
        )
        assert vocabulary.decode(token_ids) == library.decode(
            token_ids.tolist(), skip_special_tokens=False
        )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(read_tokenizer_definition("word_bpe_49k.json"))
