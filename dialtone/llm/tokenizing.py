"""Token ids of texts by a tokenizer file, quickly enough for a whole corpus.

In byte-level BPE a token never reaches over a single space that stands
between two other characters, so the ids of a space and the word after it
don't depend on the rest of the text.  They are computed once per distinct
word and process and then looked up.  Other tokenizers, and texts that hold a
special token, go through the ``tokenizers`` library as they are.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TWO_SPACES = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
WORDS_KEPT = 500_000


def _printed_bytes() -> dict[str, int]:
    """The character that byte-level BPE files print for each byte: itself if visible, else the next from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as byte strings if it is plain byte-level BPE whose ids follow the merges, else None."""
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if (model.get("type") != "BPE" or spec.get("normalizer") or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space") or not before.get("use_regex", True)):
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    special, printed = {t["content"] for t in spec.get("added_tokens", [])}, _printed_bytes()
    return {bytes(printed[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class WordIds(dict):
    """Ids of a space and a word, as little-endian 32-bit integers, by word."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        ids = self[word] = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        return ids


class TextEncoder:
    """Calling it with a text gives its ids as little-endian 32-bit integers, without special tokens added."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(tokenizer_file)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        ranks = _byte_ranks(spec)
        self.words = None if ranks is None else WordIds(tiktoken.Encoding(
            "bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))

    def __call__(self, text: str) -> bytes:
        if self.words is None or any(s in text for s in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = LONE_SPACE.split(text) if TWO_SPACES.search(text) else text.split(" ")
        head = array("I", self.words.encoding.encode_ordinary(first)).tobytes()
        return head + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per file and process, so that a worker keeps its words from task to task."""
    return TextEncoder(tokenizer_file)
