"""Toxic passages by maximum-scoring segments over token log-odds.

Every token carries the log-odds of standing in a toxic document, estimated
from labelled documents under a Dirichlet prior that shrinks rare tokens to
zero, minus a constant drift.  A linear scan per text finds all maximal
scoring segments; each is judged by the extreme-value distribution that the
best segment of a harmless text of the same length follows, and the evidence
of all significant segments becomes one calibrated probability.

The token model comes from a bounded sample of labelled rows
(``LabelledSample``); scoring reads every word of every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import short_batches, tidy

WORD = re.compile(r"[^\W\d_]+")
#: Shortest and longest word beginning that stands in for an unseen word.
STEM_LENGTHS = range(5, 10)
SCORE_SCHEMA = "score double, first_words array<int>, last_words array<int>, segment_scores array<double>"
SCORE_TYPE = pa.struct([("score", pa.float64()), ("first_words", pa.list_(pa.int32())),
                        ("last_words", pa.list_(pa.int32())), ("segment_scores", pa.list_(pa.float64()))])


@dataclass(frozen=True)
class LabelledSample:
    """Bounds of the labelled rows that the token model is fitted on.

    Hundreds of thousands of tokens are tried, so a token must stand out by
    ``min_z`` sigmas, which chance gives once in millions.
    """

    per_class: int = 6000
    min_documents: int = 3
    min_z: float = 5.0
    max_tokens: int = 50_000


@dataclass
class TokenModel:
    """Token log-odds with the extreme-value and calibration constants."""

    log_odds: dict[str, float] = field(default_factory=dict)
    drift: float = 0.2
    decay: float = 1.0
    weight: float = 1.0
    bias: float = -2.0

    def probability(self, found: float) -> float:
        """Calibrated probability of a toxic text for its summed evidence."""
        x = self.bias + self.weight * math.log1p(10 * found)
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, x))))


def features(text: str | None) -> set[str]:
    """Distinct words of a text (ending in a mark) and their beginnings."""
    words = set(WORD.findall((text or "").lower()))
    found = {w + "$" for w in words}
    for w in words:
        found.update(w[:n] for n in STEM_LENGTHS if n <= len(w))
    return found


def log_odds(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int,
             prior: float = 10.0) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds ratios of document counts and how many sigmas each stands out.

    The Dirichlet prior spreads ``prior`` pseudo-documents per class by the
    pooled frequency, so rare tokens shrink to zero.  The signed root of the
    likelihood ratio gives the sigmas; unlike a normal error it stays right
    where a token never occurs in one class.
    """
    share = (toxic + other) / max(1, n_toxic + n_other)
    a, b = toxic + prior * share, other + prior * share
    with np.errstate(divide="ignore", invalid="ignore"):  # tokens absent from this half
        ratio = np.log(a / (n_toxic + prior - a)) - np.log(b / (n_other + prior - b))

    def fit(k, n, p):
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(k > 0, k * np.log(p), 0.0) + np.where(n > k, (n - k) * np.log1p(-p), 0.0)

    gain = (fit(toxic, n_toxic, toxic / max(1, n_toxic)) + fit(other, n_other, other / max(1, n_other))
            - fit(toxic, n_toxic, share) - fit(other, n_other, share))
    return ratio, np.sign(ratio) * np.sqrt(2 * np.maximum(gain, 0))


class _TokenScores(dict):
    """Score of each word: its own log-odds, else those of its longest known beginning."""

    def __init__(self, model: TokenModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        known = self.model.log_odds
        score = known.get(word + "$")
        if score is None:
            score = next((known[word[:n]] for n in reversed(STEM_LENGTHS)
                          if n <= len(word) and word[:n] in known), 0.0)
        if len(self) > 200_000:
            self.clear()
        self[word] = score - self.model.drift
        return self[word]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) in one linear pass.

    Only positive scores can start or end a segment, so the pass walks those
    and takes what lies between them from the prefix sums.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        new = (i, i, total[i], total[i + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = (found[j][0], new[1], found[j][2], new[3])
            del found[j:]
    return [(a, b, float(hi - lo)) for a, b, lo, hi in found]


def scan(text: str | None, scores: _TokenScores) -> tuple[float, list[tuple[int, int, float]]]:
    """Summed evidence of a text's significant segments, and those segments in words.

    The best segment of a harmless text of n words exceeds s with probability
    about 1 - exp(-n exp(-decay s)); a segment's evidence is the -log10 of
    that, and segments whose evidence rounds to nothing are left out.
    """
    words = WORD.findall((text or "").lower())
    if not words:
        return 0.0, []
    total, kept = 0.0, []
    for first, last, s in segments(np.fromiter(map(scores.__getitem__, words), float, len(words))):
        expected = len(words) * math.exp(-scores.model.decay * s)
        found = -math.log10(max(-math.expm1(-expected), 1e-300))
        total += found
        if found >= 0.01:
            kept.append((first, last, s))
    return total, kept


def _token_model(tokens: list[str], toxic: np.ndarray, other: np.ndarray, n_toxic: int,
                 n_other: int, sample: LabelledSample) -> TokenModel:
    ratio, sigmas = log_odds(toxic, other, n_toxic, n_other)
    known = (toxic >= sample.min_documents) & (sigmas >= sample.min_z)
    return TokenModel({tokens[i]: float(ratio[i]) for i in np.flatnonzero(known)})


def _fit_calibration(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and bias of a one-feature logistic regression (Newton steps, light ridge)."""
    design = np.column_stack([x, np.ones_like(x)])
    w = np.array([1.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 0.01 * (w - [1.0, -2.0])
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]), 1e-3), float(w[1])


def fit_token_model(documents: DataFrame, labels: DataFrame,
                    sample: LabelledSample = LabelledSample()) -> TokenModel:
    """Fit the token model on labelled documents.

    ``labels`` (doc_id, toxic) holds the rows to learn from; rows with a null
    in either column are left out.  At most ``sample.per_class`` rows of each
    class are used, chosen by a hash of their id.  Without toxic rows the
    model knows no token and scores every text alike.
    """
    short_batches(documents)
    spark = documents.sparkSession
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    chosen = [tuple(r) for value in (0, 1)
              for r in known.where(F.col("toxic") == value)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample.per_class).collect()]
    if not any(toxic for _, toxic in chosen):
        return TokenModel()
    ids = spark.createDataFrame([(i, t, k % 2) for k, (i, t) in enumerate(chosen)],
                                "doc_id long, toxic int, half int")
    # At most 2 * per_class rows of three numbers: always small enough to broadcast.
    labelled = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    @tidy
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [Counter() for _ in range(4)]
        for batch in batches:
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                seen[2 * half + toxic].update(features(text))
            if sum(map(len, seen)) > 300_000:
                yield from _counted(seen)
                seen = [Counter() for _ in range(4)]
        yield from _counted(seen)

    counts = (labelled.mapInPandas(count, "token string, o0 long, t0 long, o1 long, t1 long")
              .groupBy("token").agg(*[F.sum(c).alias(c) for c in ("o0", "t0", "o1", "t1")])
              .where(F.col("t0") + F.col("t1") >= sample.min_documents))
    size = Counter((k % 2, t) for k, (_, t) in enumerate(chosen))
    n_toxic, n_other = size[0, 1] + size[1, 1], size[0, 0] + size[1, 0]
    lead = (F.col("t0") + F.col("t1")) / n_toxic - (F.col("o0") + F.col("o1")) / max(1, n_other)
    rows = counts.where(lead > 0).orderBy(lead.desc(), "token").limit(sample.max_tokens).toPandas()
    tokens = rows["token"].tolist()
    t0, t1, o0, o1 = (rows[c].to_numpy(float) for c in ("t0", "t1", "o0", "o1"))

    # Each half is scored by the model of the other, so calibration sees texts as new ones are seen.
    halves = [_token_model(tokens, t1, o1, size[1, 1], size[1, 0], sample),
              _token_model(tokens, t0, o0, size[0, 1], size[0, 0], sample)]

    @tidy
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = [_TokenScores(m) for m in halves]
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [
                scan(text, scores[half])[0] for text, half in zip(batch["text"], batch["half"])]})

    judged = labelled.mapInPandas(judge, "toxic int, found double").toPandas()
    model = _token_model(tokens, t0 + t1, o0 + o1, n_toxic, n_other, sample)
    model.weight, model.bias = _fit_calibration(np.log1p(10 * judged["found"].to_numpy()), judged["toxic"].to_numpy(float))
    return model


def _counted(seen: list[Counter]) -> Iterator[pd.DataFrame]:
    tokens = list(set().union(*seen))
    for start in range(0, len(tokens), 50_000):
        part = tokens[start:start + 50_000]
        yield pd.DataFrame({"token": part, **{name: [c[t] for t in part]
                                              for name, c in zip(("o0", "t0", "o1", "t1"), seen)}})


def score_toxicity(documents: DataFrame, model: TokenModel) -> DataFrame:
    """Append ``toxicity`` to every document: its score and its toxic passages.

    ``first_words``, ``last_words`` and ``segment_scores`` run in parallel,
    one entry for each scoring passage that chance does not explain.  Null and empty texts have none and
    score as the least suspicious text does.  Only ``text`` is read.
    """
    short_batches(documents)
    known = documents.sparkSession.sparkContext.broadcast(model)  # max_tokens entries at most

    @F.arrow_udf(SCORE_SCHEMA)
    @tidy
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = _TokenScores(known.value)
        for texts in batches:
            rows = []
            for text in texts:
                found, passages = scan(text.as_py(), scores)
                rows.append({"score": known.value.probability(found),
                             "first_words": [p[0] for p in passages],
                             "last_words": [p[1] for p in passages],
                             "segment_scores": [p[2] for p in passages]})
            yield pa.array(rows, SCORE_TYPE)

    return documents.withColumn("toxicity", score("text"))
