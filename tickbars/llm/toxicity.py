"""Score texts for toxicity with a linear classifier over character n-grams.

Each n-gram's feature is its naive Bayes log-count ratio: how much more often
toxic than other labelled texts hold it.  Most n-grams say nothing, so only
those whose ratio stands out most clearly from chance are kept, and logistic
regression weighs them.  Scores come from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.text import LOWER, held_out, mix, read_documents, text_blocks

ORDERS = (4, 5, 6)
BUCKET_BITS = 20
FEATURES = 4096
#: At most about this many labelled rows train the model, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
TOXIC_SCORE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """``feature`` gives each n-gram bucket's row in ``weights``, or -1."""

    feature: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for rows, features in present_features(texts, self.feature):
            np.add.at(total, rows, self.weights[features])
        return 1 / (1 + np.exp(-total))


def present_features(texts: pa.Array, feature: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (row, bucket) pairs of the texts' n-grams, some rows at a time; with ``feature``, (row, feature) pairs of those it keeps."""
    for first, offsets, data in text_blocks(texts):
        grams = LOWER[data].astype(np.uint64)
        packed = grams
        pairs = [np.zeros(0, np.int64)]
        for order in range(2, max(ORDERS) + 1):
            packed = (packed[:-1] << np.uint64(8)) | grams[order - 1 :]
            if order not in ORDERS or not len(packed):
                continue
            bucket = (mix(packed + np.uint64(order << 56)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            at = np.arange(len(bucket)) if feature is None else np.flatnonzero(feature[bucket] >= 0)
            row = np.searchsorted(offsets, at, "right") - 1
            inside = at + order <= offsets[row + 1]
            kept = bucket[at[inside]] if feature is None else feature[bucket[at[inside]]]
            pairs.append((row[inside] << BUCKET_BITS) | kept)
        distinct = np.sort(np.concatenate(pairs))
        distinct = distinct[np.diff(distinct, prepend=-1) != 0]
        yield (distinct >> BUCKET_BITS) + first, distinct & ((1 << BUCKET_BITS) - 1)


def log_count_ratio(n_toxic: int, n_clean: int) -> tuple[Column, Column]:
    """Of columns toxic and clean: the smoothed log ratio of a bucket's share of toxic texts to its share of the others, and its z-score."""
    toxic, clean = F.col("toxic") + 1.0, F.col("clean") + 1.0
    ratio = F.log(toxic / (n_toxic + 2)) - F.log(clean / (n_clean + 2))
    return ratio, ratio / F.sqrt(1 / toxic - 1 / (n_toxic + 2) + 1 / clean - 1 / (n_clean + 2))


def fit_logistic(rows: np.ndarray, features: np.ndarray, ratios: np.ndarray, labels: np.ndarray, penalty: float = 1.0):
    """Weights of the ratio-scaled features and the bias, by accelerated gradient steps on the penalised log-loss."""
    values = ratios[features]
    squares = np.bincount(rows, values**2, len(labels))
    step = 1 / (0.25 * (squares.max(initial=0) + 1) * len(labels) ** 0.5 + penalty)
    weights = ahead = np.zeros(len(ratios) + 1)
    loss_before, momentum = np.inf, 1.0
    for _ in range(400):
        margin = np.bincount(rows, values * ahead[features], len(labels)) + ahead[-1]
        error = 1 / (1 + np.exp(-margin)) - labels
        gradient = np.append(np.bincount(features, values * error[rows], len(ratios)) + penalty * ahead[:-1], error.sum())
        new = ahead - step * gradient
        loss = np.logaddexp(0, margin).sum() - margin @ labels + penalty / 2 * (ahead[:-1] @ ahead[:-1])
        if loss > loss_before:
            momentum, step = 1.0, step / 2
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / next_momentum * (new - weights)
        weights, momentum, loss_before = new, next_momentum, loss
    return weights[:-1] * ratios, weights[-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on the documents that ``labels`` marks toxic 0 or 1, but for the held-out fourth.

    At most about ``training_rows`` labels are used, however many there are.  Without labels of both kinds every
    score is the share of toxic ones.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, training_rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1))
    # bounded by training_rows: an id and a label each
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    counted = {row["toxic"]: row["n"] for row in drawn.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = counted.get(1, 0), counted.get(0, 0)
    feature = np.full(1 << BUCKET_BITS, -1, np.int32)
    if not n_toxic or not n_clean:
        return ToxicityModel(feature, np.zeros(1), float(np.log((n_toxic + 1) / (n_clean + 10))))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for row, bucket in present_features(batch.column("text")):
                for label in (0, 1):
                    np.add.at(counts[label], bucket[toxic[row] == label], 1)
        used = np.flatnonzero(counts.any(0))
        columns = [pa.array(column) for column in (used, counts[1, used], counts[0, used])]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "toxic", "clean"])

    ratio, z = log_count_ratio(n_toxic, n_clean)
    sums = sample.mapInArrow(presence, "bucket bigint, toxic int, clean int").groupBy("bucket")
    ratios = sums.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).select("bucket", ratio.alias("ratio"), z.alias("z"))
    best = ratios.orderBy(F.abs("z").desc(), "bucket").limit(FEATURES).toPandas()
    feature[best["bucket"].to_numpy()] = np.arange(len(best))

    def vectors(texts: pa.Array) -> pa.Array:
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64)), *present_features(texts, feature)]
        row, found = map(np.concatenate, zip(*pairs))
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32)))

    rows = sample.select("toxic", F.arrow_udf(vectors, "array<int>")("text").alias("found")).toArrow()
    lengths = pc.list_value_length(rows["found"]).to_numpy()
    found = pc.list_flatten(rows["found"]).to_numpy()
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    weights, bias = fit_logistic(row, found, best["ratio"].to_numpy(), rows["toxic"].to_numpy().astype(float))
    return ToxicityModel(feature, weights, float(bias))


def toxicity_score(model: ToxicityModel):
    """A column function from text to a score of 0 to 1; null and empty texts get the score of no evidence."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return F.arrow_udf(score, "double")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more, by a model trained on ``labels``."""
    return docs.where(toxicity_score(fit_toxicity(docs, labels))(F.col("text")) < limit)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, with those that training never saw marked as held out."""
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
