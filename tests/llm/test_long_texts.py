"""Very long words and texts: the same results as for short ones, in bounded time and memory."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltide.llm import byte_pairs, quality, token_files
from voltide.llm.staging import tokenizer_file


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "abcdefghijklmnopqrstuvwxyz", "éüß"])
def test_long_words_equal_the_library(letters):
    spec, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(3)
    pairs, _ = byte_pairs.load(spec)
    words = ["".join(rng.choices(letters, k=n)) for n in (30, 39, 40, 41, 60, 3_000)]
    expected = [e.ids for e in Tokenizer.from_str(spec).encode_batch(words, add_special_tokens=False)]
    assert pairs.encode_pieces(words) == expected
    assert [pairs.merge(w.encode()) for w in words] == expected
    assert pairs.piece_ids(words) == [np.array(ids, "<u4").tobytes() for ids in expected]


def test_a_merge_of_a_million_letters_ends():
    pairs, _ = byte_pairs.load(tokenizer_file("byte_bpe_50k.json"))
    word = b"etaoinshr" * 111_112
    assert b"".join(pairs.bytes_of[t] for t in pairs.merge(word)) == word


def test_text_in_stretches_has_the_features_of_the_whole():
    rng = random.Random(4)
    text = "".join(rng.choices("ab c.,\n", k=150_000)) + "abcabcabcabc" * 9_000
    data = np.frombuffer(text.encode(), np.uint8)
    network = quality.ByteNetwork()
    assert np.allclose(network.pooled(data)[0], network._features(data), atol=1e-5)


def test_pieces_are_given_to_the_library_together(monkeypatch):
    spec = tokenizer_file("byte_bpe_50k.json")
    texts = ["One  two\n three, Ünï 漢字 \t x<y  ", " a b", "", " \n c 'll d's 12 345 ", " ".join(f"w{i}é" for i in range(500))]
    expected = [Tokenizer.from_str(spec).encode(t, add_special_tokens=False).ids for t in texts]
    calls, whole = [], Tokenizer.encode_batch_fast

    class Counting:
        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, some, **options):
            calls.append(len(some))
            return whole(self.inner, some, **options)

    monkeypatch.setattr(token_files, "_LOADED", {})
    monkeypatch.setattr(token_files, "Tokenizer", type("Made", (), {"from_str": staticmethod(lambda s: Counting(Tokenizer.from_str(s)))}))
    assert [np.frombuffer(x, "<u4").tolist() for x in token_files.load(spec).encode(texts)] == expected
    assert sum(calls) < 60


def test_squeezed_ids():
    ids = np.arange(5_000, dtype="<u4").tobytes()
    assert all(token_files.unsqueeze(token_files.squeeze(x)) == x for x in (ids, b""))
    assert len(token_files.squeeze(ids)) < len(ids) * 0.8
