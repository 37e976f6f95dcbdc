"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field sees what a line and its two neighbours
look like and how often good and bad lines follow each other. A document's
quality is the share of its characters in good lines, by the lines' marginal
probabilities, turned into the probability that a reader marks it as good.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import exp, log, log1p
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.llm.text import append_columns, utf8_values

SAMPLE_DOCUMENTS = 4_000
ACCEPTED_SCORE = 0.3

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:?'\"-()"
_SYMBOLS = bytes(b for b in range(33, 127) if bytes([b]) not in _UPPER + _LOWER + _DIGITS + _STOPS)
_N_FEATURES = 9


@dataclass(frozen=True)
class QualityModel:
    """Weights of the field and of the step from good share to probability."""

    center: np.ndarray  # of a line's features
    scale: np.ndarray
    weights: np.ndarray  # of the features of a line, the one before and the one after, and a constant
    follow: np.ndarray  # [line, next line] with 0 for bad and 1 for good
    slope: float
    offset: float
    prior: float  # share of good documents, the score of a text without lines


def line_features(line: bytes) -> tuple[float, ...]:
    """What a line looks like, whatever its language."""
    n = len(line)
    words = line.split()
    return (
        log1p(n),
        (n - len(line.translate(None, _UPPER))) / n,
        (n - len(line.translate(None, _LOWER))) / n,
        (n - len(line.translate(None, _DIGITS))) / n,
        (n - len(line.translate(None, _STOPS))) / n,
        (n - len(line.translate(None, _SYMBOLS))) / n,
        len(words) / n,
        sum(map(eq, words, words[1:])) / (len(words) or 1),
        1 - len(set(words)) / (len(words) or 1),
    )


def document_lines(text: bytes | None) -> list[bytes]:
    """The lines of a text that hold more than white space."""
    return [line for line in (text or b"").split(b"\n") if line and not line.isspace()]


def with_neighbours(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after in its document (zeros beyond it), and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[starts] = 0
    after[np.append(starts[1:], len(features)) - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1), features.dtype)])


def marginals(odds: list[float], follow: np.ndarray) -> tuple[list[float], list[float], list[float]]:
    """Log odds that each line of one document is good, by the forward-backward algorithm.

    ``odds`` are the lines' own log odds. Also returns the forward messages with,
    and the backward messages without, each line's own odds.
    """
    (bb, bg), (gb, gg) = np.exp(follow).tolist()

    def passed(x: float, to_good: tuple[float, float], to_bad: tuple[float, float]) -> float:
        if x > 0:
            y = exp(-x)
            return log((y * to_good[0] + to_good[1]) / (y * to_bad[0] + to_bad[1]))
        y = exp(x)
        return log((to_good[0] + y * to_good[1]) / (to_bad[0] + y * to_bad[1]))

    forward, backward = [odds[0]], [0.0]
    for own in odds[1:]:
        forward.append(own + passed(forward[-1], (bg, gg), (bb, gb)))
    for own in odds[:0:-1]:
        backward.append(passed(own + backward[-1], (gb, gg), (bb, bg)))
    backward.reverse()
    return [x + y for x, y in zip(forward, backward, strict=True)], forward, backward


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def good_share(odds: list[float], lengths: list[int]) -> float:
    """Share of a document's characters in good lines, given the log odds of each line."""
    return float(np.dot(_sigmoid(np.array(odds)), lengths) / sum(lengths))


def fit(features: list[np.ndarray], lengths: list[list[int]], good: list[int], rounds: int = 60) -> QualityModel:
    """Fit the field to documents given as line features and line lengths, each marked good (1) or bad (0).

    All lines start with their document's mark. Half way, lines of bad documents
    that look good on their own are marked good, as a bad document may hold them.
    """
    prior = (sum(good) + 1) / (len(good) + 2)
    kept = [i for i, own in enumerate(features) if len(own)]
    if not kept:
        n = 3 * _N_FEATURES + 1
        return QualityModel(np.zeros(_N_FEATURES), np.ones(_N_FEATURES), np.zeros(n), np.zeros((2, 2)), 0.0, log(prior / (1 - prior)), prior)
    sizes = np.array([len(features[i]) for i in kept])
    starts = np.cumsum(sizes) - sizes
    stacked = np.vstack([features[i] for i in kept]).astype(float)
    center, scale = stacked.mean(0), stacked.std(0) + 1e-3
    x = with_neighbours((stacked - center) / scale, starts)
    marks = np.array([good[i] for i in kept])
    y = np.repeat(marks, sizes).astype(float)
    inner = np.setdiff1d(np.arange(1, len(x)), starts)  # lines with a line before them
    weights, follow = np.zeros(x.shape[1]), np.zeros((2, 2))
    steps = [np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)]
    for number in range(1, rounds + 1):
        if number == rounds // 2:
            y = np.where((np.repeat(marks, sizes) == 0) & (x @ weights > 0), 1.0, y)
        own = x @ weights
        odds, forward, backward = (np.concatenate(part) for part in zip(*(map(np.array, marginals(own[s : s + n].tolist(), follow)) for s, n in zip(starts, sizes, strict=True)), strict=True))
        change = x.T @ (y - _sigmoid(odds)) / len(x) - 1e-4 * weights
        before, after = forward[inner - 1], own[inner] + backward[inner]
        pairs = np.stack([follow[a, b] + a * before + b * after for a in (0, 1) for b in (0, 1)])
        pairs = np.exp(pairs - pairs.max(0, initial=-np.inf))
        pairs /= pairs.sum(0)
        seen = np.stack([(y[inner - 1] == a) & (y[inner] == b) for a in (0, 1) for b in (0, 1)])
        moved = (seen - pairs).sum(1) / len(x) - 1e-2 * follow.ravel()
        gradient = np.concatenate([change, moved])
        steps = [0.9 * steps[0] + 0.1 * gradient, 0.99 * steps[1] + 0.01 * gradient**2]
        move = 0.2 * (steps[0] / (1 - 0.9**number)) / (np.sqrt(steps[1] / (1 - 0.99**number)) + 1e-8)
        weights, follow = weights + move[:-4], follow + move[-4:].reshape(2, 2)
    own = x @ weights
    shares = np.array([good_share(marginals(own[s : s + n].tolist(), follow)[0], lengths[i]) for i, s, n in zip(kept, starts, sizes, strict=True)])
    slope, offset = _calibrate(shares, marks)
    return QualityModel(center, scale, weights, follow, slope, offset, prior)


def _calibrate(shares: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve from good share to the probability of a good mark, by Newton's method."""
    x = np.stack([shares - 0.5, np.ones(len(shares))], 1)
    found = np.zeros(2)
    for _ in range(steps):
        p = _sigmoid(x @ found)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        found = found + np.linalg.solve(curve, x.T @ (good - p) - 1e-2 * found)
    return float(found[0]), float(found[1] - 0.5 * found[0])


def score(text: bytes | None, model: QualityModel) -> float:
    """Probability that a text is marked good."""
    lines = document_lines(text)
    if not lines:
        return model.prior
    features = (np.array([line_features(line) for line in lines]) - model.center) / model.scale
    own = with_neighbours(features, np.array([0])) @ model.weights
    share = good_share(marginals(own.tolist(), model.follow)[0], [len(line) for line in lines])
    return float(_sigmoid(model.slope * share + model.offset))


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit the model to ``documents`` (``doc_id``, ``text``) marked in ``labels`` (``doc_id``, ``quality``).

    At most ``sample_documents`` marked documents are used, chosen by a hash of
    their id. Their line features are computed by the tasks. Documents without a
    mark and marks without a document are ignored; without any, every score is 0.5.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fields = [
        T.StructField("features", T.ArrayType(T.FloatType())),
        T.StructField("lengths", T.ArrayType(T.LongType())),
    ]
    rows = append_columns(texts, ["text"], fields, _feature_columns).select("doc_id", "quality", "features", "lengths")
    rows = sorted(rows.collect(), key=lambda row: (row.doc_id, row.quality, row.lengths))
    features = [np.array(row.features, dtype=np.float32).reshape(-1, _N_FEATURES) for row in rows]
    return fit(features, [row.lengths for row in rows], [row.quality for row in rows])


def _feature_columns():
    def batch(texts):
        lines = [document_lines(value) for value in utf8_values(texts)]
        features = [[x for line in own for x in line_features(line)] for own in lines]
        return [features, [[len(line) for line in own] for own in lines]]

    return batch


def with_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1, higher for better texts, computed from the whole text alone.

    A missing, empty or blank text gets the share of good documents that the model has seen.
    """
    return append_columns(documents, [text], [T.StructField("score", T.DoubleType())], partial(_scorer, model))


def _scorer(model: QualityModel):
    return lambda texts: [[score(value, model) for value in utf8_values(texts)]]


def keep_good(documents: DataFrame, model: QualityModel, least_score: float = ACCEPTED_SCORE) -> DataFrame:
    """The documents with a score of ``least_score`` or more, with their own columns."""
    whole = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"), "text")
    return with_quality(whole, model).where(F.col("score") >= least_score).select("document.*")
