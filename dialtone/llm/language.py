"""Language identification word by word with a linear-chain conditional random field.

Each word gets a score per language from its affixes, its character n-grams
and a lexicon of common words.  Learned transitions tie neighbours together,
and forward-backward turns both into each word's probabilities, so that the
passages of code-switched text keep their own languages.  A document takes the
language with the largest mean probability.

The field is fitted on a bounded sample of labelled documents whose passages
are strung together across languages, which shows it transitions.

Defined results: null texts and texts without a letter are ``und`` with score
0; rows without a language are never learned from; equal texts get equal
results; a table without any labelled text gives ``und`` throughout.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.sampling import labelled_sample
from dialtone.llm.texts import slices

UNKNOWN = "und"
#: The training sample: documents per language, and the longest text in it.
DOCS_PER_LANGUAGE = 100
LONGEST = 20_000
LEXICON = 300
PASSAGE = 25
ROUNDS = 20
BLOCK = 64
RESCALE = 8
WORDS_KEPT = 700_000
NO_LETTERS = re.compile(r"[\W\d_]+")


def word_features(word: str, lexicon: set[str]) -> list[str]:
    """Affixes of up to three letters, character bigrams and trigrams, and the word itself if it is a common one."""
    if not word:
        return []
    marked = f"^{word}$"
    grams = {marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)}
    affixes = [f"<{word[:n]}" for n in (1, 2, 3)] + [f">{word[-n:]}" for n in (1, 2, 3)]
    return [*grams, *affixes, *([f"={word}"] if word in lexicon else [])]


def letters(word: bytes) -> str:
    return NO_LETTERS.sub("", word.decode("utf-8", "replace")).lower()


class Chain:
    """Forward-backward over texts that are joined to one sequence; ``starts`` marks each text's first word.

    The sequence is cut into blocks that are worked on side by side.  A block's
    transfer matrix carries the messages across it, so the result is the same
    as that of one pass from end to end.
    """

    def __init__(self, emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray):
        self.count, k = emissions.shape
        self.blocks = -(-self.count // BLOCK)
        emit = np.ones((self.blocks * BLOCK, k), np.float32)
        emit[:self.count] = np.exp(emissions - emissions.max(1, keepdims=True))
        first = np.ones(self.blocks * BLOCK, bool)  # so that what fills the last block tells its words nothing
        first[:self.count] = starts
        self.starts = starts
        # By position in the block, then by block: a step reads and writes one piece of memory.
        self.emit = np.ascontiguousarray(emit.reshape(self.blocks, BLOCK, k).swapaxes(0, 1))
        self.first = [np.flatnonzero(f) for f in first.reshape(self.blocks, BLOCK).T]
        self.step = np.exp(transitions - transitions.max()).astype(np.float32)

    def _forward(self, message: np.ndarray, t: int) -> np.ndarray:
        """Messages (blocks, rows, languages) after word ``t`` of each block; a new text forgets what came before."""
        moved = (message.reshape(-1, message.shape[2]) @ self.step).reshape(message.shape)
        if len(first := self.first[t]):
            moved[first] = message[first].sum(-1, keepdims=True)
        moved *= self.emit[t][:, None]
        return moved if t % RESCALE else moved / moved.max((1, 2), keepdims=True)

    def _backward(self, message: np.ndarray, t: int) -> np.ndarray:
        weighted = message * self.emit[t]
        moved = weighted @ self.step.T
        if len(first := self.first[t]):
            moved[first] = weighted[first].sum(-1, keepdims=True)
        return moved if t % RESCALE else moved / moved.max(-1, keepdims=True)

    def _in_order(self, values: np.ndarray) -> np.ndarray:
        return values.swapaxes(0, 1).reshape(-1, values.shape[2])[:self.count]

    def run(self) -> np.ndarray:
        """Each word's probabilities."""
        k = self.emit.shape[2]
        across = np.tile(np.eye(k, dtype=np.float32), (self.blocks, 1, 1))
        for t in range(BLOCK):
            across = self._forward(across, t)
        into, back = np.ones((self.blocks, 1, k), np.float32), np.ones((self.blocks, k), np.float32)
        for b in range(1, self.blocks):
            message = into[b - 1, 0] @ across[b - 1]
            into[b, 0] = message / message.max()
        for b in range(self.blocks - 1, 0, -1):
            message = across[b] @ back[b]
            back[b - 1] = message / message.max()
        self.before, self.behind = np.empty_like(self.emit), np.empty_like(self.emit)
        ahead = np.empty_like(self.emit)
        for t in range(BLOCK):
            self.before[t] = into[:, 0]
            into = self._forward(into, t)
            ahead[t] = into[:, 0]
        for t in range(BLOCK - 1, -1, -1):
            self.behind[t] = back
            back = self._backward(back, t)
        ahead *= self.behind
        chances = self._in_order(ahead)
        return chances / (chances @ np.ones((k, 1), np.float32))

    def moves(self) -> np.ndarray:
        """After ``run``: the expected number of transitions between each two languages."""
        before, after = self._in_order(self.before)[~self.starts], self._in_order(self.behind * self.emit)[~self.starts]
        total = ((before @ self.step) * after).sum(1, keepdims=True)
        return self.step * ((before / total).T @ after)


class LanguageField:
    """The fitted field: weights per feature and language, and transitions between languages."""

    def __init__(self, languages: list[str], lexicon: set[str], features: dict[str, int]):
        self.languages, self.lexicon, self.features = languages, lexicon, features
        self.weights = np.zeros((len(features) + 1, len(languages)), np.float32)
        self.transitions = np.eye(len(languages), dtype=np.float32)

    def indices(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of all words in a row, and where each word's begin; the last feature is an empty one."""
        empty = len(self.features)
        known = self.features
        rows = [[empty, *(known[f] for f in word_features(w, self.lexicon) if f in known)] for w in words]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum()), np.cumsum(sizes) - sizes

    def scores(self, words: list[str]) -> np.ndarray:
        flat, begins = self.indices(words)
        return np.add.reduceat(self.weights[flat], begins, axis=0)


def fit_field(texts: list[tuple[str, str]], rounds: int = ROUNDS, seed: int = 1) -> LanguageField:
    """Fit a field on ``(language, text)`` pairs by gradient steps on the likelihood of the words' languages."""
    languages = sorted({lang for lang, _ in texts})
    words = [(lang, [letters(w) for w in text.encode("utf-8", "replace").split()]) for lang, text in sorted(texts)]
    counts = {lang: Counter() for lang in languages}
    for lang, found in words:
        counts[lang].update(found)
    lexicon = {w for c in counts.values() for w, _ in c.most_common(LEXICON)} - {""}
    types = sorted(set(chain.from_iterable(counts.values())))
    seen = Counter(f for w in types for f in word_features(w, lexicon))
    field = LanguageField(languages, lexicon, {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n > 1))})

    number = {w: i for i, w in enumerate(types)}
    passages = [(languages.index(lang), [number[w] for w in found[i:i + PASSAGE]])
                for lang, found in words for i in range(0, len(found), PASSAGE)]
    rng = np.random.default_rng(seed)
    # Half of the passages follow their own text, the others any text.
    order = np.where(rng.random(len(passages)) < 0.5, np.arange(len(passages)), rng.permutation(len(passages)))
    ids = np.fromiter(chain.from_iterable(passages[i][1] for i in order), np.int64)
    truth = np.repeat([passages[i][0] for i in order], [len(passages[i][1]) for i in order])
    starts = np.arange(len(ids)) % (8 * PASSAGE) == 0
    k = len(languages)
    goal = np.eye(k, dtype=np.float32)[truth]
    moves = np.zeros((k, k))
    np.add.at(moves, (truth[:-1][~starts[1:]], truth[1:][~starts[1:]]), 1)

    flat, begins = field.indices(types)
    owner = np.repeat(np.arange(len(types)), np.diff(np.append(begins, len(flat))))
    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (field.weights, field.transitions)]
    for step in range(1, rounds + 1):
        emissions = np.add.reduceat(field.weights[flat], begins, axis=0)
        sequence = Chain(emissions[ids], starts, field.transitions)
        chances = sequence.run()
        miss = np.stack([np.bincount(ids, (goal - chances)[:, j], len(types)) for j in range(k)], 1)
        slope = np.stack([np.bincount(flat, miss[owner, j], len(field.weights)) for j in range(k)], 1)
        for (values, mean, square), gradient in zip(state, (slope - 0.1 * field.weights, moves - sequence.moves()), strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            values += 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return field


class WordScores(dict):
    """Row of each word's scores by its bytes; rows are added for new words."""

    def __init__(self, field: LanguageField):
        super().__init__()
        self.field, self.rows = field, np.zeros((0, len(field.languages)), np.float32)

    def of(self, words: list[bytes]) -> np.ndarray:
        at = list(map(self.get, words))
        if None in at:
            new = list(dict.fromkeys(w for w, row in zip(words, at, strict=True) if row is None))
            if len(self) + len(new) > WORDS_KEPT:
                self.clear()
                self.rows, new = self.rows[:0], list(dict.fromkeys(words))
            self.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.rows = np.concatenate([self.rows, self.field.scores([letters(w) for w in new])])
            at = list(map(self.get, words))
        return self.rows[np.array(at)]


def label_words(texts: list[list[bytes]], scores: WordScores) -> Iterator[np.ndarray]:
    """Per text the probabilities of each word's language; no text may be without words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    starts = np.zeros(sizes.sum(), bool)
    starts[begins] = True
    chances = Chain(scores.of(list(chain.from_iterable(texts))), starts, scores.field.transitions).run()
    return (chances[a:a + n] for a, n in zip(begins, sizes, strict=True))


def learn_languages(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> LanguageField | None:
    """A field for the values of ``lang``, from about ``per_language`` documents of each; None if there are none.

    Of a text longer than LONGEST it reads a passage of that length, from a place that depends on its id.
    """
    size = F.length("text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(size - LONGEST, F.lit(0)) + 1).cast("int") + 1
    usable = docs.select("doc_id", "lang", F.substr("text", start, F.lit(LONGEST)).alias("text")).where(size > 0)
    found = labelled_sample(usable, "lang", "doc_id", per_language).select("lang", "text").collect()
    return fit_field([(r["lang"], r["text"]) for r in found if r["text"].split()]) if found else None


def identify_languages(docs: DataFrame, field: LanguageField | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document; the score is the language's mean probability over all words."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value) if shared.value else None
        for part in slices(batches, 256):
            texts = part.column(1).to_pylist()
            known = [i for i, t in enumerate(texts) if scores is not None and t and any(map(str.isalpha, t))]
            names, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                words = [texts[i].encode("utf-8", "replace").split() for i in known]
                for i, chances in zip(known, label_words(words, scores), strict=True):
                    mean = chances.mean(0, dtype=np.float64)
                    names[i], shares[i] = scores.field.languages[int(mean.argmax())], min(1.0, mean.max())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(shares)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
