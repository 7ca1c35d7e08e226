"""Packing: token ids, whole pieces, gapless sequences, little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dialtone.llm import packing
from dialtone.llm.tokenizing import TextEncoder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", [
    "", " ", "one", " lead and trail ", "two  spaces\n\nand lines \n x", "it's 12,345 o'clock!!", "a b  c\x1cd \x85",
    "naïve 中文 Ελλ 🙂🙂 ²½", "<|endoftext|> inside <|endoftext|>", "x" * 5000, "tab\tand\rmore \t ", "  "])
def test_ids_equal_those_of_the_tokenizers_library(tokenizer_file, text):
    expected = Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(TextEncoder(tokenizer_file)(text), "<u4").tolist() == expected


def test_ids_of_random_character_mixes(tokenizer_file):
    rng, library, encode = random.Random(1), Tokenizer.from_file(tokenizer_file), TextEncoder(tokenizer_file)
    for _ in range(400):
        text = "".join(rng.choice(" \n\tab'sé1.,  中") for _ in range(rng.randrange(40)))
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("histogram", [{}, {5: 3}, {1: 10_000}, {2048: 4, 2047: 3, 1: 5}, {i: i % 7 for i in range(1, 2049)}])
def test_patterns_place_every_length_once_within_the_room(histogram):
    patterns = packing.pack_lengths(histogram)
    placed = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= packing.ROOM
        for length in pattern:
            placed[length] += count
    assert placed == Counter({k: v for k, v in histogram.items() if v})


def test_packed_documents_give_back_all_ids(make_docs, tokenizer_file):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["alpha", "beta", "x1", "!?"]) for _ in range(rng.randrange(0, 400))) for i in range(60)}
    docs = make_docs(*texts.items(), (100, None), (101, "long " * 900), (7, texts[7]))
    rows = packing.pack_documents(docs, tokenizer_file, room=256).collect()
    library = Tokenizer.from_file(tokenizer_file)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for key, text in [*texts.items(), (100, ""), (101, "long " * 900)]:
        whole = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
        found = b"".join(ids for _, ids in sorted(pieces[key]))
        if key == 7:  # the repeated row is packed twice
            assert len(found) == 2 * len(whole)
        else:
            assert zlib.crc32(found) == zlib.crc32(whole)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r["length"] for r in rows) > 0.9 * 256 * len(sequences)


def test_empty_table(make_docs, tokenizer_file):
    assert packing.pack_documents(make_docs((1, "a")).limit(0), tokenizer_file).count() == 0
