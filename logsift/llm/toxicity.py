"""Toxicity scores from a convolutional text classifier that is trained here, in numpy.

Words have no vocabulary: two hashes pick two vectors, and their pair stands for the word, so
that a collision in one of them is no collision of words.  Filters of several widths slide over
the word vectors, each keeps its highest response in the text (max pooling), and a logistic layer
turns the responses into a score.  Whole texts are scored, in chunks, as a maximum can be taken
piece by piece.

The model learns from at most ``SAMPLE`` labelled texts of each class that are no longer than
``SAMPLE_BYTES``.  Thresholds come from the scores of all labelled texts, one for each language.

Defined cases: a NULL text is empty, and an empty text has a score too.  Without labelled texts
every score is about 0.5.  A word longer than a chunk is read in parts.  Texts of a language without labelled toxic texts use the default threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from logsift.llm.text_functions import per_text

#: Labelled texts per class to learn from, and the longest of them in bytes.
SAMPLE = 4096
SAMPLE_BYTES = 1 << 16

BUCKETS = 1 << 15
SIZE = 8  # of each of a word's two vectors
WIDTHS = (1, 2, 3)
FILTERS = 8  # per width
STEPS, BATCH, RATE, DECAY = 1000, 32, 0.1, 1e-4
THRESHOLD = 0.7

#: Bytes of a text that are scored together.
CHUNK = 1 << 18

_LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
PAD = np.full((max(WIDTHS) - 1, 2), BUCKETS, np.int32)


def word_buckets(data: np.ndarray) -> np.ndarray:
    """Two buckets for each word in the UTF-8 bytes of a text; words are letters and digits."""
    letter = _LETTERS[data]
    first = letter & ~np.concatenate([[False], letter[:-1]])
    letters, first = data[letter].astype(np.uint64), np.flatnonzero(first[letter])
    if not len(first):
        return np.empty((0, 2), np.int32)
    place = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
    h = np.add.reduceat(letters * _POWERS[place & 63], first)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    return np.stack([h >> np.uint64(49), (h >> np.uint64(20)) % np.uint64(BUCKETS)], axis=1).astype(np.int32)


def chunks(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the words of a text, chunk by chunk, each after the last words of the one before."""
    data, low, carried = np.frombuffer((text or "").lower().encode(), np.uint8), 0, PAD[:0]
    while low < len(data):
        high = min(low + CHUNK, len(data))
        if high < len(data) and len(gaps := np.flatnonzero(~_LETTERS[data[low:high]])):
            high = low + int(gaps[-1]) + 1
        words = np.concatenate([carried, word_buckets(data[low:high])])
        yield words
        carried, low = words[-len(PAD):], high
    yield np.concatenate([carried, PAD])


class Classifier:
    """Two tables of word vectors, one filter bank per width, and a logistic layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.05, (2, BUCKETS + 1, SIZE)).astype(np.float32)
        self.vectors[:, BUCKETS] = 0
        self.filters = [rng.normal(0, 0.3, (width, 2 * SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.shifts = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.weights = rng.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.steps = {id(p): np.full_like(p, 1e-6) for p in self._parameters()}

    def _parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.shifts, self.weights, self.bias]

    def _move(self, parameter: np.ndarray, gradient: np.ndarray, at: tuple = ()) -> None:
        """One step against the gradient, shorter where steps were long before."""
        seen = self.steps[id(parameter)]
        gradient = gradient + DECAY * parameter[at]
        seen[at] += gradient ** 2
        parameter[at] -= RATE * gradient / np.sqrt(seen[at])

    def learn(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        """One step on a batch of texts, given as padded word buckets."""
        starts = np.cumsum([0, *(len(text) for text in texts)])
        buckets = np.concatenate([*texts, PAD])
        words = np.concatenate([self.vectors[0][buckets[:, 0]], self.vectors[1][buckets[:, 1]]], axis=1)
        peaks = np.zeros((len(texts), len(WIDTHS), FILTERS), np.int64)
        highest = np.zeros(peaks.shape, np.float32)
        for w, width in enumerate(WIDTHS):
            response = sum(words[j:len(words) - width + 1 + j] @ self.filters[w][j] for j in range(width))
            for k in range(len(texts)):
                part = response[starts[k]:starts[k + 1] - len(PAD)]
                peaks[k, w] = starts[k] + part.argmax(axis=0)
            highest[:, w] = np.take_along_axis(response, peaks[:, w], axis=0) + self.shifts[w]
        pooled = np.maximum(highest, 0)
        off = (1 / (1 + np.exp(-(pooled * self.weights).sum((1, 2)) - self.bias)) - toxic).astype(np.float32) / len(texts)
        back = off[:, None, None] * self.weights * (highest > 0)
        changes = []
        for w, width in enumerate(WIDTHS):
            gradient = np.empty_like(self.filters[w])
            for j in range(width):
                at = peaks[:, w] + j
                gradient[j] = np.einsum("kf,kfd->df", back[:, w], words[at])
                changes.append((buckets[at].reshape(-1, 2), (back[:, w, :, None] * self.filters[w][j].T).reshape(-1, 2 * SIZE)))
            self._move(self.filters[w], gradient)
        self._move(self.weights, (off[:, None, None] * pooled).sum(0))
        self._move(self.shifts, back.sum(0))
        self._move(self.bias, off.sum(keepdims=True))
        for table in (0, 1):
            rows, where = np.unique(np.concatenate([b[:, table] for b, _ in changes]), return_inverse=True)
            gradient = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(gradient, where, np.concatenate([g[:, table * SIZE:(table + 1) * SIZE] for _, g in changes]))
            real = rows < BUCKETS
            self._move(self.vectors, gradient[real], (table, rows[real]))

    def scorer(self) -> Callable[[str | None], float]:
        """A function from text to score; every filter's response to every bucket is worked out once."""
        responses = [[[self.vectors[t] @ bank[j][t * SIZE:(t + 1) * SIZE] for t in (0, 1)] for j in range(len(bank))] for bank in self.filters]

        def score(text: str | None) -> float:
            highest = np.full((len(WIDTHS), FILTERS), -np.inf, np.float32)
            for words in chunks(text):
                for w, width in enumerate(WIDTHS):
                    n = len(words) - width + 1
                    if n > 0:
                        found = sum(np.take(responses[w][j][t], words[j:j + n, t], axis=0) for j in range(width) for t in (0, 1))
                        highest[w] = np.maximum(highest[w], found.max(axis=0))
            pooled = np.maximum(highest + self.shifts, 0)
            return float(1 / (1 + np.exp(-np.float64((pooled * self.weights).sum() + self.bias[0]))))

        return score


def train(texts: list[str], toxic: list[int], seed: int = 7) -> Classifier:
    """A classifier fitted to labelled texts, half of each batch toxic, however rare they are."""
    model, rng = Classifier(seed), np.random.default_rng(seed)
    words = [np.concatenate([word_buckets(np.frombuffer(text.lower().encode(), np.uint8)), PAD, PAD[:1]]) for text in texts]
    labels = np.array(toxic, np.float32)
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    classes = [k for k in classes if len(k)]
    for _ in range(STEPS if classes else 0):
        batch = np.concatenate([rng.choice(k, BATCH // len(classes)) for k in classes])
        model.learn([words[k] for k in batch], labels[batch])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, toxic: str) -> tuple[list[str], list[int]]:
    """Up to ``SAMPLE`` texts of each class, picked by a hash of their id."""
    picked = [labels.where(F.col(toxic) == k).select(doc_id, toxic).orderBy(F.xxhash64(doc_id), doc_id).limit(SAMPLE) for k in (0, 1)]
    few = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice SAMPLE ids
    rows = docs.select(doc_id, text).where(F.octet_length(F.coalesce(text, F.lit(""))) <= SAMPLE_BYTES).join(few, doc_id) \
        .select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.col(toxic).alias("toxic")).collect()
    rows.sort(key=lambda r: (r["id"], r["text"], r["toxic"]))
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def toxicity(text: Column, model: Classifier) -> Column:
    """Score of each text, from 0 to 1."""
    parts = {name: getattr(model, name) for name in ("vectors", "filters", "shifts", "weights", "bias")}

    def build() -> Callable[[str | None], float]:
        loaded = Classifier.__new__(Classifier)
        loaded.__dict__.update(parts)
        return loaded.scorer()

    return per_text(build, DoubleType())(text)


def language_thresholds(scored: DataFrame, lang: str, score: str, toxic: str) -> DataFrame:
    """For each language, the score from which on texts are called toxic with the best F1.

    Scores are counted in hundredths, so a language is a hundred rows at most, however many
    texts it has.
    """
    counts = scored.groupBy(F.col(lang).alias("language"), (F.floor(F.col(score) * 100) / 100).alias("threshold")).agg(
        F.sum(F.col(toxic)).alias("toxic"), F.count("*").alias("n"))
    above = Window.partitionBy("language").orderBy(F.desc("threshold"))
    total = Window.partitionBy("language")
    hits = F.sum("toxic").over(above)
    rated = counts.select("language", "threshold", (2 * hits / (F.sum("n").over(above) + F.sum("toxic").over(total))).alias("f1"))
    return rated.where("f1 > 0").groupBy("language").agg(F.max_by("threshold", F.struct("f1", "threshold")).alias("threshold"))
