"""Find credentials in texts by fixed rules and by formats learned from what the rules find.

The rules find assignments to names like ``password``, access keys and long
hexadecimal strings.  Their matches are labelled examples: one automaton per
kind learns its format (``automata``), another one learns ordinary words.  Every
other token as long as an assigned value is a candidate.  It counts as a credential of the
kind whose format makes it likeliest, if that is as likely as for the examples
and clearly likelier than as an ordinary word.

Positions are code points, ends exclusive.  Defined results: null and empty
texts have no spans; equal texts get equal spans; without examples of a kind
its rule works alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.automata import Automaton
from dialtone.llm.texts import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12
#: Tokens of the characters that assigned values have; shorter ones than a credential also show what is ordinary.
TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
#: Marks the kind of a span that a learned format found.
LEARNED = "_like"
MASK = "[credential]"
#: Examples per kind and ordinary words that the automata learn from; a fifth of the examples sets the threshold.
EXAMPLES = 400
WORDS = 4000
SEED = 11
MARGIN = 0.5
SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[int, int, str]


def rule_spans(text: str) -> list[tuple[Span, str]]:
    """Spans (start, end, kind) that the rules find, with the credential itself, in no order."""
    lower = text.lower()
    found = []
    if any(w in lower for w in ASSIGN_WORDS):
        found = [((m.start(), m.end(), "assign"), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [((m.start(), m.end(), "access"), m[0]) for m in ACCESS.finditer(text)]
    return found + [((m.start(), m.end(), "hex"), m[0]) for m in HEX.finditer(text)]


def free_tokens(text: str, spans: list[Span]) -> Iterator[tuple[int, str]]:
    """Start and characters of the tokens that share no character with any of the spans.

    Full stops at a token's end are taken for the sentence's.
    """
    spans, at = sorted(spans), 0
    for m in TOKEN.finditer(text):
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        if at == len(spans) or m.end() <= spans[at][0]:
            yield m.start(), m[0].rstrip(".")


class Formats:
    """Automata of the credentials' formats and of ordinary words, with the least likelihood per kind."""

    def __init__(self, examples: dict[str, list[str]], words: list[str]):
        self.ordinary = Automaton(words) if words else None
        self.kinds: list[tuple[str, Automaton, float]] = []
        for kind in KINDS:
            values = examples.get(kind, [])
            if len(values) > 10:
                known = Automaton(values[len(values) // 5:])
                scores = sorted(known.likelihood(v) for v in values[:len(values) // 5])
                self.kinds.append((kind, known, scores[len(scores) // 10]))

    def kind_of(self, token: str) -> str | None:
        """The kind whose format fits the token best, or None if it looks like none of them."""
        usual = self.ordinary.likelihood(token) if self.ordinary else float("-inf")
        fits = [(s, kind) for kind, known, least in self.kinds
                if (s := known.likelihood(token)) >= max(least, usual + MARGIN)]
        return max(fits)[1] if fits else None

    def spans(self, text: str) -> list[Span]:
        """All spans by start, then kind: those of the rules, and further tokens that fit a learned format."""
        found = [span for span, _ in rule_spans(text)]
        for start, token in free_tokens(text, found):
            kind = self.kind_of(token) if len(token) >= SHORTEST_VALUE else None
            if kind:
                found.append((start, start + len(token), kind + LEARNED))
        order = {k: i for i, k in enumerate([*KINDS, *(k + LEARNED for k in KINDS)])}
        return sorted(found, key=lambda s: (s[0], order[s[2]]))


def mask_spans(text: str, spans: list[Span], mask: str = MASK) -> str:
    """The text with each run of overlapping spans replaced by one mask."""
    out, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]


class _Picks:
    """For each bucket of a kind's values, the one with the smallest hash: a sample that equal values don't weigh in."""

    def __init__(self, sizes: dict[str, int]):
        self.sizes, self.least = sizes, {}

    def add(self, kind: str, values: set[str]) -> None:
        for value in values:
            number = xxhash.xxh64_intdigest(value.encode("utf-8", "replace"), SEED)
            key, rank = (kind, number % self.sizes[kind]), (number >> 1, value)
            if key not in self.least or rank < self.least[key]:
                self.least[key] = rank


def learn_formats(docs: DataFrame, examples: int = EXAMPLES, words: int = WORDS) -> Formats:
    """Formats from hash-picked samples of the distinct credentials that the rules find, and of the distinct words.

    All texts take part.  The hash decides which values stay, so a sample's
    values begin and end as variedly as those of the whole table.
    """
    sizes = dict.fromkeys(KINDS, examples) | {ORDINARY: words}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picks = _Picks(sizes)
        for part in slices(batches):
            found: dict[str, set[str]] = {kind: set() for kind in sizes}
            for text in filter(None, part.column(0).to_pylist()):
                ruled = rule_spans(text)
                for (_, _, kind), value in ruled:
                    found[kind].add(value)
                found[ORDINARY].update(word for _, word in free_tokens(text, [span for span, _ in ruled]))
            for kind, values in found.items():
                picks.add(kind, values)
        rows = [(kind, bucket, *rank) for (kind, bucket), rank in picks.least.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
            (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["kind", "bucket", "rank", "value"])

    picked = (docs.select(F.col("text").cast("string"))
                  .mapInArrow(run, "kind string, bucket long, rank long, value string")
                  .groupBy("kind", "bucket").agg(F.min(F.struct("rank", "value")).alias("first"))
                  .select("kind", "bucket", "first.value").orderBy("kind", "bucket").collect())
    by_kind = {kind: [r["value"] for r in picked if r["kind"] == kind] for kind in sizes}
    return Formats(by_kind, sorted(by_kind[ORDINARY]))


def find_credentials(docs: DataFrame, formats: Formats) -> DataFrame:
    """``doc_id, spans`` of every document, the spans by start, then kind."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in slices(batches):
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in shared.value.spans(text)] if text else []
                     for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, spans {SPANS}")


def mask_credentials(docs: DataFrame, formats: Formats) -> DataFrame:
    """The documents with every credential in ``text`` replaced by a mask; other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: mask_spans(t, shared.value.spans(t)), na_action="ignore")

    return docs.withColumn("text", masked("text"))
