"""Toxic documents, found by a chain of linear models.

Each category of the labels has a logistic model over hashed words and word
beginnings.  The models form a chain: a later one also sees the probabilities of the
earlier ones.  In training these come from models that have not seen the document
(out-of-fold), so a later model learns how far to trust them on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.letter_features import BUCKETS, text_features

#: Labelled documents to learn from; a hash of the id picks them.
SAMPLE_ROWS = 12_000
#: Features kept, those that tell a category's documents apart best.
KEPT_FEATURES = 2048
#: A feature of fewer sampled documents is chance.
LEAST_DOCUMENTS = 3
FOLDS = 5
#: Probability from which a document counts as toxic.
THRESHOLD = 0.5


@dataclass
class ToxicityChain:
    """Fitted models in chain order."""

    categories: tuple[str, ...]
    features: np.ndarray  # sorted buckets
    weights: np.ndarray  # category by (features, bias, earlier categories)

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row of category probabilities for each text."""
        place = np.full(BUCKETS, -1, np.int32)
        place[self.features] = np.arange(len(self.features))
        found = [np.zeros((0, len(self.categories)))]
        for rows, owner, buckets in text_features(column):
            at = place[buckets]
            hit = at >= 0
            owner, at = _distinct(owner[hit], at[hit], len(self.features))
            found.append(_chain(self.weights, owner, at, rows, len(self.features)))
        return np.concatenate(found)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, categories: tuple[str, ...],
                 id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Learn a chain over 0/1 columns of ``labels`` from at most ``sample_rows`` documents.

    Labels that are null, without a document or without a text are left out.  With no
    rows left, every probability is one half.
    """
    known = labels.select(F.col(id_col).alias("label_id"), *(F.col(c).cast("int").alias(f"c{i}") for i, c in
                                                             enumerate(categories))).dropna()
    chosen = known.orderBy(F.xxhash64("label_id"), "label_id").limit(sample_rows)
    names = [f"c{i}" for i in range(len(categories))]
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("label_id"), F.col(text_col).alias("text"))
    # The sample's size is bounded.
    sample = texts.join(F.broadcast(chosen), "label_id").select("label_id", "text", *names)
    fitted = (sample.groupBy(F.lit(0).alias("all")).applyInArrow(
        _train(names), "features array<int>, weights array<double>").first())
    if fitted is None:
        return ToxicityChain(categories, np.zeros(0, np.int32),
                             np.zeros((len(categories), 1 + len(categories))))
    return ToxicityChain(categories, np.array(fitted["features"], np.int32),
                         np.array(fitted["weights"]).reshape(len(categories), -1))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id of every row and the probability of each category (column ``p_<category>``).

    Null and empty texts are scored as texts without words.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = [f"p_{c}" for c in chain.categories]

    def run(batches):
        for batch in batches:
            found = chain.probabilities(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T.copy())],
                                             ["doc_id", *names])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"`{n}` double" for n in names)])
                            ).withColumnRenamed("doc_id", id_col)


def drop_toxic(docs: DataFrame, chain: ToxicityChain, category: str, *, text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose probability of ``category`` reaches the threshold."""
    which = chain.categories.index(category)

    @F.pandas_udf("double")
    def probability(text):
        import pandas as pd
        return pd.Series(chain.probabilities(pa.array(text, pa.string()))[:, which])

    return docs.where(probability(F.col(text_col)) < threshold)


def _distinct(owner: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(owner.astype(np.int64) * max(width, 1) + at)
    return both // max(width, 1), both % max(width, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _chain(weights: np.ndarray, owner: np.ndarray, at: np.ndarray, rows: int, width: int) -> np.ndarray:
    found = np.zeros((rows, len(weights)))
    for k, w in enumerate(weights):
        score = np.bincount(owner, w[at], rows) + w[width] + found[:, :k] @ w[width + 1:width + 1 + k]
        found[:, k] = _sigmoid(score)
    return found


def _train(names: list[str]):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("label_id").combine_chunks()
        truth = np.stack([table[n].to_numpy() for n in names], 1).astype(float)
        owners, buckets, first = [], [], 0
        for column in table["text"].chunks:
            for rows, owner, bucket in text_features(column):
                owner, bucket = _distinct(owner, bucket, BUCKETS)
                owners.append((owner + first).astype(np.int32))
                buckets.append(bucket.astype(np.int32))
                first += rows
        owner, bucket = np.concatenate(owners), np.concatenate(buckets)
        del owners, buckets
        features = _telling(owner, bucket, truth)
        place = np.full(BUCKETS, -1, np.int32)
        place[features] = np.arange(len(features))
        at = place[bucket]
        owner, at = owner[at >= 0], at[at >= 0]

        width, count = len(features), len(truth)
        weights = np.zeros((len(names), width + 1 + len(names)))
        earlier = np.zeros((count, 0))
        fold = np.arange(count) % FOLDS
        for k in range(len(names)):
            unseen = np.zeros(count)
            for f in range(FOLDS):
                w = _fit(owner, at, earlier, truth[:, k], fold != f, width)
                unseen = np.where(fold == f, _sigmoid(_score(w, owner, at, earlier, width)), unseen)
            w = _fit(owner, at, earlier, truth[:, k], np.ones(count, bool), width)
            weights[k, :len(w)] = w
            earlier = np.column_stack([earlier, unseen])
        return pa.table({"features": pa.array([features.tolist()], pa.list_(pa.int32())),
                         "weights": pa.array([weights.ravel().tolist()], pa.list_(pa.float64()))})
    return run


def _telling(owner: np.ndarray, bucket: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Buckets whose presence says most about some category (log-likelihood ratio)."""
    seen = np.bincount(bucket, minlength=BUCKETS).astype(float)
    best = np.zeros(BUCKETS)
    for k in range(truth.shape[1]):
        share = np.clip(truth[:, k].mean(), 1e-6, 1 - 1e-6)
        yes = np.bincount(bucket, truth[owner, k], BUCKETS)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (np.where(yes > 0, yes * np.log(yes / (seen * share)), 0)
                    + np.where(seen > yes, (seen - yes) * np.log((seen - yes) / (seen * (1 - share))), 0))
        best = np.maximum(best, np.where(seen >= LEAST_DOCUMENTS, np.nan_to_num(gain), 0))
    order = np.argsort(-best, kind="stable")[:KEPT_FEATURES]
    return np.sort(order[best[order] > 8])


def _score(w: np.ndarray, owner: np.ndarray, at: np.ndarray, earlier: np.ndarray, width: int) -> np.ndarray:
    return np.bincount(owner, w[at], len(earlier)) + w[width] + earlier @ w[width + 1:]


def _fit(owner: np.ndarray, at: np.ndarray, earlier: np.ndarray, truth: np.ndarray, use: np.ndarray,
         width: int, steps: int = 120, penalty: float = 1e-5) -> np.ndarray:
    """Logistic regression by gradient steps scaled to each weight (Adam)."""
    w = np.zeros(width + 1 + earlier.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    keep = use[owner]
    owner, at, n = owner[keep], at[keep], max(use.sum(), 1)
    for step in range(1, steps + 1):
        error = np.where(use, _sigmoid(_score(w, owner, at, earlier, width)) - truth, 0) / n
        slope = np.concatenate((np.bincount(at, error[owner], width), [error.sum()], earlier.T @ error))
        slope[:width] += penalty * w[:width]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        w -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return w
