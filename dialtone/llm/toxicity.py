"""Toxicity scores from a support vector machine over a subsequence string kernel.

The kernel counts common subsequences of three letters and discounts gaps, so
an insult still matches with a letter inserted or left out.  Landmark words are
those that tell toxic texts from clean ones in the labelled sample.  A text's
similarity to a landmark is that of its most similar word; the Nystroem map
turns these similarities into coordinates for a linear machine, and a logistic
curve turns its margin into a score.

Words are compared without case, digits and signs, and letters that stand
alone in a row count as one word.  Each distinct word is compared once per
process, and only words that resemble a landmark are kept.

Defined results: null and empty texts get the score of a text without any
similar word; equal texts get equal scores; without labels of both kinds all
scores are 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.sampling import labelled_sample
from dialtone.llm.texts import slices

#: The training sample: texts per label, and the longest text in it.
TEXTS_PER_LABEL = 3000
LONGEST = 20_000
#: A landmark occurs in so many toxic texts at least, and in LIFT times the share of clean texts.
LANDMARKS = 96
FEWEST_TEXTS = 3
LIFT = 5
GAP = 0.6
SPAN = 5
LONGEST_WORD = 24
PIECES_AT_ONCE = 1024
#: Words count as similar to a landmark from here on; similarities are raised to the power SHARPNESS.
SIMILAR = 0.5
SHARPNESS = 2
#: Weight of a text's best match beside its coordinates.
BEST = 10.0
WORDS_KEPT = 500_000
NO_LETTERS = re.compile(r"[\W\d_]+")
TOXIC_FROM = 0.3


def words_of(text: str | None) -> set[str]:
    """Distinct words in lower-case letters; four or more lone letters in a row are joined to a word."""
    words = (text or "").split()
    found, run = set(words), []
    for i in (np.flatnonzero(np.fromiter(map(len, words), np.int64, len(words)) == 1).tolist() if words else []):
        if run and run[-1] != i - 1:
            found.add(_joined(words, run))
            run = []
        run.append(i)
    found.add(_joined(words, run))
    return found


def _joined(words: list[str], run: list[int]) -> str:
    return "".join(words[i] for i in run) if len(run) > 3 else ""


def letters(word: str) -> str:
    return NO_LETTERS.sub("", word).lower()


class SubsequenceKernel:
    """Explicit features of the string kernel: every three letters in order that span at most ``SPAN`` letters.

    A subsequence weighs ``GAP`` to the power of the letters that it spans.
    Letters outside the alphabet match nothing.
    """

    def __init__(self, alphabet: set[str]):
        self.alphabet = np.array(sorted(map(ord, alphabet)), np.int64)
        self.size = len(alphabet) + 1

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word number, subsequence and weight of everything that the words hold, repeats added up."""
        width = max(map(len, words), default=0) + SPAN
        points = np.zeros((len(words), width), np.int64)
        flat = np.array(list(map(ord, "".join(words))), np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        at = np.minimum(np.searchsorted(self.alphabet, flat), len(self.alphabet) - 1)
        points[np.arange(width) < sizes[:, None]] = np.where(self.alphabet[at] == flat, at + 1, 0)
        found = []
        for last in range(2, SPAN):
            for middle in range(1, last):
                a, b, c = (points[:, d:width - SPAN + 1 + d] for d in (0, middle, last))
                word, place = np.nonzero((a > 0) & (b > 0) & (c > 0))
                code = (a[word, place] * self.size + b[word, place]) * self.size + c[word, place]
                found.append((word * self.size ** 3 + code, np.full(len(word), GAP ** (last + 1))))
        keys, weights = map(np.concatenate, zip(*found, strict=True))
        keys, number = np.unique(keys, return_inverse=True)
        return keys // self.size ** 3, keys % self.size ** 3, np.bincount(number, weights, len(keys))


class Similarity:
    """Similarity of words to the landmarks: the kernel scaled to 1 for equal words and sharpened."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.kernel = SubsequenceKernel(set("".join(landmarks)))
        self.foreign = re.compile(f"[^{''.join(sorted(set(''.join(landmarks))))}]")
        word, code, weight = self.kernel.features(landmarks)
        self.codes, column = np.unique(code, return_inverse=True)
        self.table = np.zeros((len(self.codes), len(landmarks)))
        self.table[column, word] = weight
        self.table /= np.sqrt((self.table ** 2).sum(0))

    def __call__(self, words: list[str]) -> np.ndarray:
        """A row per word, of zeros if it can't be similar to any landmark.

        A long word is as similar as the most similar of its overlapping pieces.
        """
        out = np.zeros((len(words), len(self.landmarks)))
        half = LONGEST_WORD // 2
        pieces = [(w[s:s + LONGEST_WORD], i) for i, w in enumerate(words) for s in range(0, max(1, len(w) - half), half)]
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            texts, owner = zip(*pieces[start:start + PIECES_AT_ONCE], strict=True)
            word, code, weight = self.kernel.features(list(texts))
            # Letters that no landmark has can't match, but they make a word longer and so less similar.
            foreign = np.array([len(self.foreign.findall(t)) for t in texts])
            norm = np.sqrt(np.bincount(word, weight ** 2, len(texts)) + foreign * GAP ** 6)
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            hit = np.flatnonzero(self.codes[at] == code)
            # What a word has in common with all landmarks together bounds its similarity to each.
            most = np.sqrt(np.bincount(word[hit], weight[hit] ** 2, len(texts)))
            hit = hit[(most >= SIMILAR * norm)[word[hit]]]
            if len(hit):
                begins = np.flatnonzero(np.diff(word[hit], prepend=-1))
                shared = np.add.reduceat(self.table[at[hit]] * weight[hit, None], begins, axis=0)
                rows = word[hit][begins]
                np.maximum.at(out, np.array(owner)[rows], (shared / norm[rows, None]) ** SHARPNESS)
        return out


class SimilarWords(dict):
    """Number of each word's row in ``rows``; 0, a row of zeros, for words that resemble no landmark."""

    def __init__(self, similarity: Similarity):
        super().__init__()
        self.similarity, self.rows = similarity, [np.zeros(len(similarity.landmarks))]

    def add(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            del self.rows[1:]
            new = list(words)
        plain = [letters(w) for w in new]
        distinct = sorted(set(plain))
        number = {}
        for word, row in zip(distinct, self.similarity(distinct), strict=True):
            number[word] = 0
            if row.max(initial=0) >= SIMILAR ** SHARPNESS:
                number[word] = len(self.rows)
                self.rows.append(row)
        self.update(zip(new, map(number.__getitem__, plain), strict=True))

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text its largest similarity to each landmark."""
        found = [words_of(t) for t in texts]
        self.add(set().union(*found))
        return np.array([np.max([self.rows[i] for i in {0, *map(self.__getitem__, words)}], 0) for words in found])


class ToxicityModel:
    """Landmarks, coordinates of the similarities to them, the machine's weights and the logistic curve."""

    def __init__(self, landmarks: list[str]):
        self.similarity = Similarity(landmarks)
        values, vectors = np.linalg.eigh(self.similarity(landmarks))
        self.map = vectors / np.sqrt(np.maximum(values, 1e-2))

    def coordinates(self, features: np.ndarray) -> np.ndarray:
        """The Nystroem map of the similarities, and the largest of them, as one insult is enough."""
        return np.hstack([features @ self.map, BEST * features.max(1, keepdims=True)])

    def fit(self, features: np.ndarray, toxic: np.ndarray, disguised: np.ndarray) -> None:
        """Fit on texts with labels; ``disguised`` are features of further toxic texts, which only the machine sees."""
        x = self.coordinates(features)
        self.weights, self.bias = fit_machine(np.vstack([x, self.coordinates(disguised)]),
                                              np.concatenate([np.where(toxic, 1.0, -1.0), np.ones(len(disguised))]))
        self.slope, self.shift = fit_curve(x @ self.weights + self.bias, toxic)

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = self.coordinates(features) @ self.weights + self.bias
        return 1 / (1 + np.exp(-(self.slope * margin + self.shift)))


def choose_landmarks(texts: list[set[str]], toxic: np.ndarray, most: int = LANDMARKS) -> list[str]:
    """The words whose share of toxic texts exceeds their share of clean ones most clearly."""
    counts = Counter(), Counter()
    for words, label in zip(texts, toxic, strict=True):
        counts[int(label)].update({letters(w) for w in words})
    clean, bad = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    gain = {w: n * np.log((n + 0.5) / bad / ((counts[0][w] + 0.5) / clean)) for w, n in counts[1].items()
            if n >= FEWEST_TEXTS and 2 < len(w) <= LONGEST_WORD and n / bad > LIFT * counts[0][w] / clean}
    return sorted(gain, key=lambda w: (-gain[w], w))[:most]


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, solved by Newton steps; ``y`` is -1 or 1."""
    x1, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([penalty] * x.shape[1] + [1e-3])
    for _ in range(rounds):
        inside = y * (x1 @ w) < 1
        found = np.linalg.solve(ridge + x1[inside].T @ x1[inside], x1[inside].T @ y[inside])
        if np.allclose(found, w, atol=1e-8):
            break
        w = found
    return w[:-1], float(w[-1])


def fit_curve(margin: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that maps margins to the share of toxic texts."""
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel | None:
    """Fit on labelled texts; None unless both labels and some telling word occur.

    Landmarks come from one half of the texts and the machine from the other,
    because words picked for these labels would look better than they are.
    """
    half = np.arange(len(texts)) % 2 == 0
    landmarks = choose_landmarks([words_of(t) for t, h in zip(texts, half, strict=True) if h], toxic[half])
    rest = [t for t, h in zip(texts, half, strict=True) if not h]
    if not landmarks or len(set(toxic[~half].tolist())) < 2:
        return None
    model = ToxicityModel(landmarks)
    words = SimilarWords(model.similarity)
    disguised = [w[:i] + "x" + w[i:] for w in landmarks for i in range(2, len(w) - 1)]
    model.fit(words.features(rest), toxic[~half], words.features(disguised))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel | None:
    """A model from about ``per_label`` documents of each value of ``labels.toxic``.

    An insult may stand anywhere, so texts are read whole.  Where a label's texts are longer than LONGEST on
    average, there are fewer of them.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    usable = docs.select("doc_id", "text").where(F.length("text") > 0)
    sized = marked.join(usable.select("doc_id", F.length("text").alias("size")), "doc_id")
    picked = labelled_sample(sized, "toxic", "doc_id", per_label, size="size", mean_size=LONGEST).select("doc_id", "toxic")
    picked = F.broadcast(picked.distinct())  # bounded by per_label
    rows = sorted((r["doc_id"], r["text"], r["toxic"]) for r in usable.join(picked, "doc_id").collect())
    toxic = np.array([r[2] == 1 for r in rows], bool)
    model = fit_toxicity([r[1] for r in rows], toxic) if rows else None
    if model:  # the sample has more toxic texts than the table; move the curve back to the table's share
        counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
        model.shift += float(np.log(counts[1] / counts[0] * (~toxic).sum() / toxic.sum()))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = SimilarWords(shared.value.similarity) if shared.value else None
        for part in slices(batches, 256):
            scores = np.zeros(part.num_rows)
            if words is not None:
                scores = shared.value.scores(words.features(part.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
