"""Quality classifier: regularised quadratic discriminant over text statistics.

Each class is a normal distribution over transformed statistics of a text. Its
covariance is shrunk towards the pooled one and towards a multiple of the
identity, which keeps it well conditioned. A score is the difference of the two
log densities, each a Mahalanobis distance worked out with the Cholesky factor
of its covariance, turned into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm.texts import full_text
from revsight.session import materialize

STATISTICS = ("words", "word_length", "word_length_spread", "symbols", "digits", "capitals", "top_word",
              "distinct_words", "same_neighbours", "repeated_lines", "line_length")
SHRINK_TO_POOLED = 0.1
SHRINK_TO_SPHERE = 0.02
ACCEPTED = 0.7

SPACE, SYMBOL, DIGIT, CAPITAL, LETTER = range(5)
# The class of each UTF-8 byte; parts of characters beyond ASCII count as letters.
BYTE_CLASS = np.full(256, LETTER, np.uint8)
BYTE_CLASS[:128] = SYMBOL
BYTE_CLASS[[*range(33), 127]] = SPACE
BYTE_CLASS[ord("0"):ord("9") + 1] = DIGIT
BYTE_CLASS[ord("A"):ord("Z") + 1] = CAPITAL
BYTE_CLASS[ord("a"):ord("z") + 1] = LETTER


def log_odds(part: float, total: float) -> float:
    """Log odds of a share, kept finite when it is 0 or 1."""
    return math.log((part + 0.5) / (total - part + 0.5))


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one whole text, in the order of :data:`STATISTICS`."""
    data = text.encode("utf-8", "surrogatepass")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    lengths = np.fromiter(map(len, words), np.int64, n)
    kinds = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=5)
    printed = int(kinds.sum() - kinds[SPACE])
    counts = Counter(words)
    return [math.log(n), math.log(lengths.mean()), math.log1p(lengths.std()),
            log_odds(kinds[SYMBOL], printed), log_odds(kinds[DIGIT], printed), log_odds(kinds[CAPITAL], printed),
            log_odds(max(counts.values()), n), log_odds(len(counts), n),
            log_odds(sum(map(bytes.__eq__, words, words[1:])), n),
            log_odds(len(lines) - len(set(lines)), len(lines)), math.log(n / len(lines))]


def statistics_table(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text; null texts count as empty."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), statistics(full_text(documents)).alias("statistics"))


@dataclass(frozen=True)
class ClassDensity:
    """A normal distribution: log weight, mean and Cholesky factor of its covariance."""

    log_weight: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Log of weight times density, without the constant that all classes share."""
        distance = np.linalg.solve(self.factor, (rows - self.mean).T)
        return self.log_weight - np.log(np.diag(self.factor)).sum() - (distance ** 2).sum(axis=0) / 2


@dataclass(frozen=True)
class QualityModel:
    """The densities of low (0) and good (1) texts; without examples of one, the other is sure."""

    classes: dict[int, ClassDensity]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if len(self.classes) < 2:
            return np.full(len(rows), 0.0 if 0 in self.classes else 1.0)
        difference = self.classes[1].log_density(rows) - self.classes[0].log_density(rows)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit(labelled: DataFrame, to_pooled: float = SHRINK_TO_POOLED, to_sphere: float = SHRINK_TO_SPHERE) -> QualityModel:
    """Fit the discriminant on all rows of (statistics, quality).

    Only each class's count, means and covariances leave Spark. Covariances are
    mixed with ``to_pooled`` of the pooled one, then with ``to_sphere`` of an
    identity of the same trace.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    column = [F.col("statistics")[i] for i in range(size)]
    moments = (labelled.groupBy("quality")
               .agg(F.count("*").alias("rows"), F.array(*[F.avg(c) for c in column]).alias("mean"),
                    F.array(*[F.covar_pop(column[i], column[j]) for i, j in pairs]).alias("covariance")).collect())
    covariance = {}
    for row in moments:
        covariance[row["quality"]] = np.zeros((size, size))
        for (i, j), value in zip(pairs, row["covariance"], strict=True):
            covariance[row["quality"]][i, j] = covariance[row["quality"]][j, i] = value
    total = sum(row["rows"] for row in moments)
    pooled = sum(row["rows"] / total * covariance[row["quality"]] for row in moments)
    classes = {}
    for row in moments:
        mixed = (1 - to_pooled) * covariance[row["quality"]] + to_pooled * pooled
        sphere = np.eye(size) * max(np.trace(mixed) / size, 1e-6)
        classes[row["quality"]] = ClassDensity(math.log(row["rows"] / total), np.array(row["mean"]),
                                               np.linalg.cholesky((1 - to_sphere) * mixed + to_sphere * sphere))
    return QualityModel(classes)


def learn_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on the rows of ``statistics_table`` that ``labels`` (doc_id, quality) covers.

    Null labels are left out, and a document with several counts with the lowest.
    """
    learn = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality")))
    return fit(statistics.join(learn, "doc_id"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn quality from ``labels`` and score every document from its whole text alone.

    ``labels`` has doc_id and quality (1 good, 0 low); null labels are left out,
    and a document with several counts with the lowest. Returns doc_id and
    score, the probability that the text is good, one row per input row. Null
    and empty texts are scored like a text whose statistics are all 0. If no
    label says 0, all scores are 1, and if only 0 occurs, all are 0. An empty
    table gives no rows.
    """
    table = materialize(statistics_table(documents))  # texts are read once, for learning and scoring
    model = learn_quality(table, labels)

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(statistics.tolist(), dtype=float).reshape(len(statistics), -1)))

    return table.select("doc_id", score("statistics").alias("score"))


def good_documents(documents: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The documents whose score, as in :func:`score_quality`, is at least ``accepted``.

    Every row is judged by its own text, so rows with null or repeated ids are
    kept or dropped like any others.
    """
    model = learn_quality(statistics_table(documents), labels)

    @F.pandas_udf("boolean")
    def is_good(texts: pd.Series) -> pd.Series:
        rows = np.array(texts.map(text_statistics).tolist(), dtype=float).reshape(len(texts), -1)
        return pd.Series(model.score(rows) >= accepted)

    return documents.where(is_good(full_text(documents)))
