"""A quality classifier for documents: a factorisation machine over words, structure and length.

The features of a document are its hashed words, scaled to unit length, and
statistics of its structure. Besides a weight for each feature, the model gives each
a short factor vector, and two features interact by the product of theirs. The sum
over all pairs of features is half the squared sum of their vectors less the sum of
the squares, so a document is scored in time linear in its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundlab.llm.text import SPACE, words

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 10_000
#: Features that words are hashed to.
WORD_FEATURES = 2**16
FACTORS = 4
EPOCHS = 12
STATISTICS = ("length", "n_words", "distinct_words", "repeated_lines", "lines_per_word", "capitals", "digits", "marks", "word_length")
_BATCH = 200


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def measure(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: str = "n_chars") -> DataFrame:
    """(id, hashed, statistics) of every row of ``docs``, over its whole text; null text counts as empty.

    ``length`` names a column with the recorded length; the text's own stands in where
    that is null or the table has no such column. Other columns are not read.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    recorded = F.col(f"`{length}`").cast("double") if length in docs.columns else F.lit(None).cast("double")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        body.alias("text"),
        words(body).alias("words"),
        F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0).alias("lines"),
        recorded.alias("recorded"),
    )
    n, lines, chars = F.size("words"), F.size("lines"), F.length("text")

    def of(pattern: str) -> Column:
        return _share(chars - F.length(F.regexp_replace("text", pattern, "")), chars)

    statistics = {
        "length": F.log1p(F.greatest(F.coalesce("recorded", chars), F.lit(0.0))) / 20,
        "n_words": F.log1p(n) / 15,
        "distinct_words": _share(F.size(F.array_distinct("words")), n),
        "repeated_lines": _share(lines - F.size(F.array_distinct("lines")), lines),
        "lines_per_word": F.least(_share(lines, n), F.lit(1.0)),
        "capitals": of("[A-Z]+"),
        "digits": of("[0-9]+"),
        "marks": of(r"[^\p{L}\p{N}\s]+"),
        "word_length": F.least(_share(chars, n) / 20, F.lit(1.0)),
    }
    hashed = F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_FEATURES)).cast("int"))
    return rows.select("id", hashed.alias("hashed"), F.array(*[statistics[s].cast("double") for s in STATISTICS]).alias("statistics"))


@dataclass
class Features:
    """Documents as sparse rows: feature and value of every entry, and where each document starts."""

    feature: np.ndarray
    value: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, hashed: pa.Array, statistics: pa.Array) -> Features:
        """The statistics come first, then the words, whose counts are scaled to unit length."""
        n, k = len(hashed), len(STATISTICS)
        sizes = hashed.value_lengths().to_numpy()
        keys, counts = np.unique(np.repeat(np.arange(n), sizes) * WORD_FEATURES + hashed.flatten().to_numpy(), return_counts=True)
        owner, word = keys // WORD_FEATURES, keys % WORD_FEATURES
        scale = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, minlength=n))
        doc = np.concatenate([np.repeat(np.arange(n), k), owner])
        order = np.argsort(doc, kind="stable")
        feature = np.concatenate([np.tile(np.arange(k), n), word + k])[order]
        value = np.concatenate([statistics.flatten().to_numpy(), counts / scale[owner]])[order]
        return cls(feature, value, np.searchsorted(doc[order], np.arange(n + 1)))

    def rows(self, some: np.ndarray) -> Features:
        """The documents ``some``, in that order."""
        size = self.start[some + 1] - self.start[some]
        start = np.concatenate([[0], size.cumsum()])
        at = np.arange(start[-1]) + np.repeat(self.start[some] - start[:-1], size)
        return Features(self.feature[at], self.value[at], start)


class FactorisationMachine:
    """Weights (features x (1 + factors)): the first column is linear, the others are the factor vectors."""

    def __init__(self, bias: float, weights: np.ndarray):
        self.bias, self.weights = bias, weights

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per entry, value x weights; per document, their sums and the raw score."""
        parts = self.weights[x.feature] * x.value[:, None]
        sums = np.add.reduceat(parts, x.start[:-1], axis=0)
        squares = np.add.reduceat((parts[:, 1:] ** 2).sum(axis=1), x.start[:-1])
        return parts, sums, self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2

    def score(self, x: Features) -> np.ndarray:
        """The probability of label 1 for every document."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[2], -30, 30)))

    @classmethod
    def fit(cls, x: Features, label: np.ndarray, epochs: int = EPOCHS, rate: float = 0.02, decay: float = 1e-5, seed: int = 11) -> FactorisationMachine:
        """Logistic loss, minimised by Adam steps over small batches in a seeded order."""
        random = np.random.RandomState(seed)
        weights = np.zeros((len(STATISTICS) + WORD_FEATURES, 1 + FACTORS))
        weights[:, 1:] = random.normal(0, 0.05, (len(weights), FACTORS))
        machine = cls(0.0, weights)
        mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
        for _ in range(epochs):
            order = random.permutation(len(label))
            for at in range(0, len(order), _BATCH):
                some = order[at : at + _BATCH]
                part = x.rows(some)
                parts, sums, _ = machine._sums(part)
                error = (machine.score(part) - label[some]) / len(some)
                pull = np.repeat(error, np.diff(part.start)) * part.value
                gradient = decay * weights
                gradient[:, 0] += np.bincount(part.feature, pull, minlength=len(weights))
                rest = np.repeat(sums[:, 1:], np.diff(part.start), axis=0) - parts[:, 1:]
                for f in range(FACTORS):
                    gradient[:, 1 + f] += np.bincount(part.feature, pull * rest[:, f], minlength=len(weights))
                step += 1
                mean += 0.1 * (gradient - mean)
                spread += 0.001 * (gradient**2 - spread)
                weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
                machine.bias -= rate * error.sum() * 10
        return machine


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS) -> FactorisationMachine | None:
    """The model for ``labels`` (id, label) over the rows of ``docs``; None if no labelled row is among them.

    At most ``training_rows`` labels count, chosen by a hash of their ids. One task fits
    the model on their documents, in the order of the ids.
    """
    known = labels.where(F.col("label").isNotNull()).groupBy("id").agg(F.max("label").alias("label"))
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    # Bounded by training_rows, so that no other document is measured or shuffled.
    labelled = docs.join(F.broadcast(drawn.select(F.col("id").alias("_drawn"))), F.col(f"`{id_col}`") == F.col("_drawn"), "left_semi")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x = Features.of(*(table.column(c).combine_chunks() for c in ("hashed", "statistics")))
        machine = FactorisationMachine.fit(x, table.column("label").to_numpy().astype(float))
        return pa.table({"bias": [machine.bias], "weights": [machine.weights.astype(np.float32).tobytes()]})

    rows = measure(labelled, id_col, text).join(drawn, "id")
    fitted = rows.groupBy().applyInArrow(run, "bias double, weights binary").first()
    return fitted and FactorisationMachine(fitted["bias"], np.frombuffer(fitted["weights"], np.float32).reshape(-1, 1 + FACTORS).astype(float))


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(id, score) for every row of ``docs``: how likely it has label 1, learnt from ``labels`` (id, label).

    Labels other than 0 and 1 are not allowed, null ones are ignored, and of several
    for one id the largest counts. Empty and null texts are scored by their statistics,
    repeated rows alike. Without labels every score is 0.5, and an empty table gives no rows.
    """
    ids = docs.select(F.col(f"`{id_col}`").alias("id"))
    model = train(docs, labels, id_col, text, training_rows)
    if model is None:
        return ids.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                score = shared.value.score(Features.of(part.column("hashed"), part.column("statistics")))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score)], ["id", "score"])

    kind = ids.schema["id"].dataType.simpleString()
    return measure(docs, id_col, text).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
