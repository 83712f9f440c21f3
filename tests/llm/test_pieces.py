"""Texts cut into pieces: each distinct one encoded once, and the ids those of the whole text."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltide.llm import byte_pairs, token_files
from voltide.llm.pieces import PieceEncoder
from voltide.llm.staging import tokenizer_file


def lengths(seen):
    """An encoder that notes what it is given and turns each piece into one id, its length."""

    def encode(pieces, apart):
        seen.extend(pieces)
        return [np.uint32(len(p)).tobytes() for p in pieces]

    return encode


def test_a_word_is_encoded_once_whatever_follows_it():
    seen = []
    encoder = PieceEncoder(lengths(seen), {})
    texts = ["so alpha, alpha. alpha! alpha\nalpha", "", "no alpha; alpha"]
    assert [np.frombuffer(x, "<u4").sum() for x in encoder.encode(texts)] == [len(t) for t in texts]
    assert seen.count(" alpha") == 1 and not [p for p in seen if p.startswith(" alpha") and p != " alpha"]


def test_a_full_memory_keeps_the_last_texts_and_special_strings():
    seen = []
    encoder = PieceEncoder(lengths(seen), {"<end>": 7}, keep=3)
    for text in ("a b c d", "a b c e", "a b c e<end>"):
        found = encoder.encode([text])
    assert np.frombuffer(found[0], "<u4").tolist() == [1, 2, 2, 2, 7]
    assert sorted(seen) == [" b", " c", " d", " e", "a"]


@pytest.mark.parametrize("load", [token_files.load, lambda spec: byte_pairs.load(spec)[1]], ids=["library", "byte pairs"])
def test_ids_are_those_of_whole_texts(load):
    # Texts made up for the test: words, signs and every kind of white space in any order.
    blanks = [c for c in map(chr, range(0x3001)) if c.isspace()]
    some = ["a", "the", "It", "'s", "'", "don't", "é", "漢字", "ế", "ი", "Привет", "12", "½", ",", "...", "“", "—", "<|endoftext|>", "|>", "😀", "\x00", "́", *" " * 12, "  ", "\n", "\n\n", *blanks]
    spec, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(5)
    texts = ["".join(rng.choices(some, k=rng.choice((0, 1, 2, 5, 40)))) for _ in range(5_000)]
    expected = [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in load(spec).encode(texts)] == expected
