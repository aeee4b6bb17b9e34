"""Score text quality with support vectors on naive Bayes features.

A text is the set of its n-grams: three bytes in a row, and runs of one word repeated twice, four times
and so on, which is how generated filler gives itself away.  Each n-gram's indicator is scaled by the
logarithm of how much more often good texts have it than bad ones.  A linear hinge-loss model is fitted
to the scaled indicators by dual coordinate descent, one labelled text at a time.  A logistic curve,
fitted to labelled texts that the model has not seen, turns margins into probabilities.

The model is fitted on a bounded sample, ``SAMPLE_ROWS`` labelled documents with the smallest hashes of
their ids; a document whose id has a CRC-32 divisible by five is held out and never taught.  The fitted
weights have a fixed size, so scoring is one scan of the texts.

Edge cases: a NULL or empty text has no n-gram and gets the score of the margin's constant part; labels
that are NULL or have no document teach nothing; without a single labelled text of either kind every
score is 0.5; repeated rows and NULL ids are scored row by row, and a NULL id is not held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.llm.corpus import read_documents, small_parts, whole_text
from mercurio.llm.word_hashes import text_groups, word_hashes

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 8000
#: Documents that score below this are rejected.
ACCEPTED_SCORE = 0.3
_BUCKET_BITS = 18
_REPEATS = 1 << _BUCKET_BITS  # the buckets after those of the byte n-grams stand for runs of one word
_BUCKETS = _REPEATS + 32
_FACTOR = np.uint32(0x9E3779B1)


def ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-gram buckets of each text."""
    for data, bounds in text_groups(texts):
        wide = np.r_[data, np.zeros(2, np.uint8)].astype(np.uint32)
        codes = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * _FACTOR) >> np.uint32(32 - _BUCKET_BITS)
        words, places = word_hashes(data, bounds)
        for i in range(len(bounds) - 1):
            own = words[places[i]:places[i + 1]]
            changes = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True])
            longest = int(np.diff(changes).max(initial=1))
            runs = _REPEATS + np.arange(1, min(longest.bit_length(), 32), dtype=np.uint32)
            yield np.r_[np.unique(codes[bounds[i]:max(bounds[i], bounds[i + 1] - 2)]), runs].astype(np.uint32)


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its smoothed share in good texts over that in bad ones."""
    counts = [np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == kind]), minlength=_BUCKETS) + 1.0
              for kind in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, penalty: float = 1.0,
              passes: int = 12, seed: int = 5) -> np.ndarray:
    """Weights of the scaled indicators, the last one constant, by dual coordinate descent on the hinge loss."""
    weights, duals, signs = np.zeros(_BUCKETS + 1), np.zeros(len(texts)), np.where(good, 1.0, -1.0)
    scaled = [(np.r_[t, _BUCKETS], np.r_[ratios[t] / np.sqrt(max(len(t), 1)), 1.0]) for t in texts]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(texts)):
            where, values = scaled[i]
            slope = signs[i] * (weights[where] @ values) - 1
            updated = min(max(duals[i] - slope / (values @ values), 0.0), penalty)
            weights[where] += (updated - duals[i]) * signs[i] * values
            duals[i] = updated
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of a good text."""
    up, down = good.sum(), (~good).sum()
    target = np.where(good, (up + 1) / (up + 2), 1 / (down + 2))
    inputs, line = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(curve, inputs.T @ (chance - target) + 1e-3 * (line - [1, 0]))
    return float(line[0]), float(line[1])


@dataclass(frozen=True)
class QualityModel:
    """Weights per n-gram bucket, the constant margin, and the curve from margins to scores."""

    weights: np.ndarray
    constant: float
    slope: float
    offset: float

    def margin(self, text: np.ndarray) -> float:
        return float(self.weights[text].sum() / np.sqrt(max(len(text), 1)) + self.constant)

    def score(self, text: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.offset, -30, 30))))


def fit_model(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four fifths of the labelled texts and calibrate on the rest; the final weights use all."""
    def model(texts, good, curve=(1.0, 0.0)):
        ratios = log_count_ratios(texts, good)
        weights = fit_hinge(texts, good, ratios)
        return QualityModel((weights[:-1] * ratios).astype(np.float32), float(weights[-1]), *curve)

    taught = np.arange(len(texts)) % 5 > 0
    if min(np.bincount(good[taught].astype(int), minlength=2)) == 0:
        return QualityModel(np.zeros(_BUCKETS, np.float32), 0.0, 1.0, 0.0)
    first = model([t for t, x in zip(texts, taught) if x], good[taught])
    margins = np.array([first.margin(t) for t, x in zip(texts, taught) if not x])
    return model(texts, good, fit_logistic(margins, good[~taught]))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for measuring the model."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def teach(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on at most ``sample_rows`` documents (doc_id, text) that ``labels`` (doc_id, quality) marks."""
    def listed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_parts(texts):
            yield pa.array([t.tobytes() for t in ngrams(batch)], pa.binary())

    sample = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    taught = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id")
              .select("doc_id", "quality", F.arrow_udf(listed, "binary")("text").alias("ngrams")))
    rows = sorted(taught.limit(2 * sample_rows).collect(), key=lambda r: (r.doc_id * 2654435761 % 2**32, r.ngrams))
    return fit_model([np.frombuffer(r.ngrams, np.uint32) for r in rows], np.array([r.quality == 1 for r in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """The score of each text, from 0 to 1; higher means that the text is likelier to be good."""
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_parts(texts):
            yield pa.array([model.score(t) for t in ngrams(batch)], pa.float64())

    return F.arrow_udf(scored, "double")(whole_text(text_col))


def drop_poor_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model, taught by ``labels``, accepts, with all their columns."""
    return docs.filter(score_quality(docs, teach(docs, labels)) >= ACCEPTED_SCORE)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it was held out, its score, and whether it is accepted."""
    docs = read_documents(spark, data_dir)
    model = teach(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score_quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))
