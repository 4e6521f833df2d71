"""Subword-bag text classifier: averaged n-gram embeddings under a linear softmax.

Every word is a bag of its character n-grams, each with an embedding found by hashing, so
unseen forms and misspellings share vectors with the words they resemble.  A text's
vector is the mean over its n-grams.  Embeddings and softmax are trained jointly in numpy.
For scoring they fold into one number per n-gram, as both steps are linear.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BUCKETS = 1 << 18
LENGTHS = (3, 4, 5)
DIMENSIONS = 4
PADDING = 100  # n-grams without meaning added to every text, so that short ones are judged with care
_TABLED = 0x3000


def _borders(letters_only: bool) -> np.ndarray:
    """Which characters end a word; those beyond the table never do."""
    return np.array([c.isspace() or letters_only and not (c.isalnum() or 0x300 <= k < 0x370)
                     for k, c in enumerate(map(chr, range(_TABLED)))] + [False])


_BORDERS = {kind: _borders(kind) for kind in (True, False)}


def text_runs(texts: Sequence[str | None], most: int = 60_000) -> Iterator[list[str]]:
    """Cut texts into runs of whole texts with about ``most`` characters; nulls become empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def subwords(texts: list[str], letters_only: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at every character, and whether an n-gram starts there.

    Texts are read as one string with a border between them.  N-grams lie within a
    word and may include the border on either side.  ``letters_only`` ignores case and
    lets every other sign end a word; else only white space does.
    """
    joined = "\n" + "\n".join(texts) + "\n"
    if letters_only:
        lower = joined.lower()  # a few letters become two
        joined = lower if len(lower) == len(joined) else "".join([c.lower()[0] for c in joined])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    border = _BORDERS[letters_only][np.minimum(codes, _TABLED)]
    codes = np.where(border, np.uint32(1), codes)
    at = np.arange(len(codes), dtype=np.int32)
    next_border = np.minimum.accumulate(np.where(border, at, len(codes))[::-1])[::-1]
    hashes = codes.copy()
    for n in range(2, max(LENGTHS) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + codes[n - 1 :] * np.uint32(0x9E3779B1)
        if n in LENGTHS and len(hashes):
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            whole = next_border[1 : len(hashes) + 1] >= at[: len(hashes)] + n - 1
            yield mixed >> np.uint32(32 - 18), whole


def _text_starts(texts: list[str]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])


class Bags(NamedTuple):
    """N-grams of several texts: text t has ``ids[first[t]:first[t + 1]]``, each with its share."""

    ids: np.ndarray
    shares: np.ndarray
    first: np.ndarray


def bags(texts: Sequence[str | None], letters_only: bool) -> Bags:
    """The distinct n-grams of each text and how much of the text each one makes up."""
    ids, shares, sizes = [], [], []
    for text in texts:
        found = [b[whole] for b, whole in subwords([text or ""], letters_only)]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *found]), return_counts=True)
        ids.append(values.astype(np.int32))
        shares.append((counts / (counts.sum() + PADDING)).astype(np.float32))
        sizes.append(len(values))
    return Bags(np.concatenate(ids), np.concatenate(shares), np.concatenate([[0], np.cumsum(sizes)]))


def packed_bags(texts: Sequence[str | None], letters_only: bool) -> dict[str, list[bytes]]:
    """The bag of each text as two binary columns, so that tasks can make bags and send them."""
    data = bags(texts, letters_only)
    cut = list(zip(data.first[:-1].tolist(), data.first[1:].tolist()))
    return {"grams": [data.ids[a:b].tobytes() for a, b in cut], "shares": [data.shares[a:b].tobytes() for a, b in cut]}


def bags_in(rows: pa.Table) -> Bags:
    """The bags in the columns that :func:`packed_bags` made, without a Python object for each."""
    sizes = np.concatenate([c.to_numpy(zero_copy_only=False) for c in pc.binary_length(rows["grams"]).chunks])

    def joined(column: str, kind: type) -> np.ndarray:
        out, at = np.empty(int(sizes.sum()) // 4, kind), 0
        for chunk in rows[column].chunks:
            start, end = np.frombuffer(chunk.buffers()[1], np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
            part = np.frombuffer(chunk.buffers()[2], np.uint8)[start:end].view(kind)
            out[at : at + len(part)] = part
            at += len(part)
        return out

    return Bags(joined("grams", np.int32), joined("shares", np.float32), np.concatenate([[0], np.cumsum(sizes.astype(np.int64) // 4)]))


def known_only(data: Bags, least_texts: int = 4) -> tuple[Bags, np.ndarray]:
    """Number the n-grams that occur in enough texts anew, and leave out the others.

    Those in few texts say nothing about others.  Returns the old numbers too.
    """
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data.ids), 1_000_000):
        counts += np.bincount(data.ids[at : at + 1_000_000], minlength=BUCKETS)
    known = np.flatnonzero(counts >= least_texts)
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    ids = place[data.ids]
    dropped = np.flatnonzero(ids < 0)
    first = data.first - np.searchsorted(dropped, data.first)
    return Bags(np.delete(ids, dropped), np.delete(data.shares, dropped), first), known


def train(data: Bags, known: int, labels: np.ndarray, texts: np.ndarray, steps: int = 300, batch: int = 64,
          seed: int = 5) -> np.ndarray:
    """Fit embeddings and softmax together; returns each n-gram's contribution to the log odds.

    ``data`` holds n-grams numbered below ``known``, and ``texts`` names those to learn from.
    Both classes weigh the same.  Steps follow Adagrad, so that rare n-grams learn as fast
    as frequent ones.  The last entry is the constant term.
    """
    random = np.random.default_rng(seed)
    ids, shares, first = data
    vectors = random.normal(0, 0.1, (known, DIMENSIONS))
    softmax, constant = random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    past_vectors, past_softmax = np.full((known, 1), 1e-7), np.full((DIMENSIONS, 2), 1e-4)
    counts = np.maximum(1, np.bincount(labels[texts], minlength=2))
    weight = len(texts) / (2 * counts[labels])
    for _ in range(steps):
        chosen = random.permutation(texts)[:batch]
        at = np.concatenate([np.arange(first[t], first[t + 1]) for t in chosen])
        owner = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
        grams, share = ids[at], shares[at]
        hidden = np.stack([np.bincount(owner, vectors[grams, d] * share, len(chosen))
                           for d in range(DIMENSIONS)], 1)
        scores = hidden @ softmax + constant
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(chosen)), labels[chosen]] -= 1
        error *= weight[chosen, None] / len(chosen)
        back = error @ softmax.T
        change = np.stack([np.bincount(grams, back[owner, d] * share, known)
                           for d in range(DIMENSIONS)], 1)
        past_vectors += (change**2).mean(axis=1, keepdims=True)
        vectors -= 0.5 * change / np.sqrt(past_vectors)
        step = hidden.T @ error
        past_softmax += step**2
        softmax -= 0.1 * step / np.sqrt(past_softmax)
        constant -= 0.5 * error.sum(axis=0)
    return np.append(vectors @ (softmax[:, 1] - softmax[:, 0]), constant[1] - constant[0]).astype(np.float32)


def bag_scores(weights: np.ndarray, data: Bags) -> np.ndarray:
    """The log odds of each text of ``data``."""
    return np.array([weights[data.ids[a:b]] @ data.shares[a:b] for a, b in zip(data.first[:-1], data.first[1:])]
                    ) + weights[-1]


def text_scores(weights: np.ndarray, texts: Sequence[str | None], letters_only: bool) -> np.ndarray:
    """The log odds of each whole text; a text without n-grams gets the constant term."""
    made = [np.zeros(0)]
    for run in text_runs(texts):
        ends = _text_starts(run)
        sums, counts = np.zeros(ends[-1] + 1), np.zeros(ends[-1] + 1, np.int64)
        for buckets, whole in subwords(run, letters_only):
            # The n-grams that start at a character lie in its text, so all lengths share one running sum.
            sums[1 : len(buckets) + 1] += weights[buckets] * whole
            counts[1 : len(buckets) + 1] += whole
        total, count = np.diff(np.cumsum(sums)[ends]), np.diff(np.cumsum(counts)[ends])
        made.append(total / (count + PADDING) + weights[-1])
    return np.concatenate(made)


class SubwordModel(NamedTuple):
    """Trained weights with the calibration of their log odds."""

    weights: np.ndarray
    slope: float
    offset: float
    letters_only: bool

    def log_odds(self, texts: Sequence[str | None]) -> np.ndarray:
        """Calibrated log odds of label 1 for each whole text."""
        return self.slope * text_scores(self.weights, texts, self.letters_only) + self.offset


def moved_towards_zero(weights: np.ndarray, cut: float) -> np.ndarray:
    """Lower the size of every n-gram's weight by ``cut`` times the largest, to zero at most."""
    size = np.abs(weights[:-1])
    return np.append(np.sign(weights[:-1]) * np.maximum(0, size - cut * size.max(initial=0)), weights[-1])


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Mean surprise at the labels."""
    p = np.clip(chance(log_odds), 1e-6, 1 - 1e-6)
    return float(-np.mean(np.log(np.where(labels == 1, p, 1 - p)))) if len(labels) else 0.0


def fit_in_folds(data: Bags, labels: np.ndarray, letters_only: bool, folds: int = 5,
                 certain: np.ndarray | None = None) -> SubwordModel:
    """Train on all texts, calibrated on scores that each text got from a model that had not seen it.

    With few labelled texts no part can be spared for calibration, and scores of texts
    learned from look far too sure.  Weights near zero are mostly chance; how far all are moved
    towards zero is chosen by the same scores.  Only texts marked as ``certain`` calibrate.
    """
    certain = np.ones(len(labels), bool) if certain is None else certain
    fold = np.random.default_rng(1).permutation(len(labels)) % folds
    cuts = (0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5)
    unseen = np.zeros((len(cuts), len(labels)))
    data, known = known_only(data)
    for f in range(folds):
        weights = train(data, len(known), labels, np.flatnonzero(fold != f))
        for k, cut in enumerate(cuts):
            unseen[k, fold == f] = bag_scores(moved_towards_zero(weights, cut), data)[fold == f]
    unseen, true = unseen[:, certain], labels[certain]
    lines = [calibrate(scores, true) for scores in unseen]
    best = int(np.argmin([log_loss(a * scores + b, true) for scores, (a, b) in zip(unseen, lines)]))
    trained = moved_towards_zero(train(data, len(known), labels, np.arange(len(labels))), cuts[best])
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[known], weights[-1] = trained[:-1], trained[-1]
    return SubwordModel(weights, *lines[best], letters_only)


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn log odds into calibrated ones, by penalised logistic regression."""
    spread = max(1e-6, float(np.std(scores))) if len(scores) else 1.0
    x = np.stack([scores / spread, np.ones(len(scores))], 1)
    fit = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (p - labels) + 0.05 * fit
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        fit -= np.clip(np.linalg.solve(curve, slope), -3, 3)
    return max(float(fit[0]), 0.1) / spread, float(fit[1])


def chance(log_odds: np.ndarray) -> np.ndarray:
    """Log odds as a probability."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
