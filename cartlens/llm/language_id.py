"""Language identification using sparse multinomial logistic regression on character n-grams.

Features are the hashed n-grams of the full text, TF-IDF weighted and L2-normalized. All labeled texts
contribute to the document frequencies and are partitioned into shards. Weights are trained using
follow-the-regularized-leader (FTRL) with an elastic net penalty (McMahan et al., 2013): in each epoch,
every shard starts from the shared state and Spark averages the updates. Every eighth text is held out
from training and used to calibrate the temperature that converts logits to probabilities.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.corpus import doc_id, unicode_text
from cartlens.llm.tasks import (
    Batches,
    column_values,
    eager_shuffle_cleanup,
    map_batches,
    map_column,
    repartition_evenly,
)
from cartlens.session import unless_configured
from cartlens.sources.files import ScratchDir, read_bytes, write_bytes

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_GRAM = 3
# Together with the feature count, this bounds the size of the model, which is collected and broadcast.
MAX_LANGUAGES = 200

_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_SHARD_EXAMPLES = 2_000
_CALIBRATION_FOLDS = 8
_TEMPERATURES = np.geomspace(0.02, 20, 241)
_FILE_TEXT_BYTES = 16 << 20
# A task may emit the full state regardless of input size, so give it this many bytes of text per state element.
_TEXT_BYTES_PER_CELL = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :func:`train_language_model`. ``epochs`` is the number of passes over all shards."""

    epochs: int = 3
    learning_rate: float = 0.5
    damping: float = 0.1
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums and the sums of squared gradients."""
        soft_thresholded = grad_sums - grad_sums.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.damping + np.sqrt(sq_grad_sums)) / self.learning_rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``rows`` maps each feature to its row in ``weights``. Features with all-zero weights share row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = _tf_idf(text, self.idf)
        return values @ self.weights.take(self.rows[features], axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not (self.languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        probs = _softmax(self.logits(text).astype(float) / self.temperature)
        return self.languages[probs.argmax()], float(probs.max())


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their counts. ASCII digits and punctuation count as spaces."""
    normalized = f" {text.lower()} ".encode().translate(_LETTERS_ONLY).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_GRAM):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    return np.unique(
        np.concatenate(hashes) >> np.uint32(32 - FEATURE_BITS), return_counts=True
    )


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    features = features.astype(np.intp)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / math.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros(_FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(doc_freqs, _count_ngrams(text.as_py())[0], 1)
    features = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})


def _compute_idf(labeled_docs: DataFrame, total: int) -> np.ndarray:
    partial_counts = map_batches(
        labeled_docs.select("text"),
        _count_document_frequencies,
        "feature long, documents long",
    )
    features, counts = (
        partial_counts.groupBy("feature").agg(F.sum("documents")).toArrow().columns
    )
    doc_freqs = np.bincount(features.to_numpy(), counts.to_numpy(), _FEATURES)
    return (1 + np.log((1 + total) / (1 + doc_freqs))).astype(np.float32)


def _deduplicate_batches(batches: Batches) -> Batches:
    """Deduplicate each batch so a frequently repeated text is shuffled to its shard only once per batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _prepare_examples(
    labeled_docs: DataFrame, counts: dict[str, int], shards: int, tasks: int
) -> DataFrame:
    """Return distinct texts with ``label``, ``shard`` and ``is_unseen``, grouped by shard in pseudorandom order.

    ``counts`` holds the number of distinct texts per language. Averaging would dilute a language that is
    rare in most shards, so languages with less than half the mean count are oversampled: they are split
    into fewer parts, and each part is replicated across several shards.
    """
    label = (F.array_position(F.lit(list(counts)), F.col("lang")) - 1).cast("int")
    deduped = map_batches(
        labeled_docs.select("text", label.alias("label")),
        _deduplicate_batches,
        "text string, label int",
    )
    min_per_shard = sum(counts.values()) / (2 * len(counts) * shards)
    part_counts = F.lit(
        [min(math.ceil(count / min_per_shard), shards) for count in counts.values()]
    )
    sharded = deduped.withColumn("parts", F.get(part_counts, "label")).withColumn(
        "shard",
        F.explode(
            F.sequence(F.pmod(F.xxhash64("text"), "parts"), F.lit(shards - 1), "parts")
        ),
    )
    # Partitioning by "parts" gives a text the same row number in all its shards, so it is held out of all or none.
    row_number = F.row_number().over(
        Window.partitionBy("shard", "parts").orderBy("draw", "label")
    )
    return (
        repartition_evenly(sharded, "shard", min(shards, tasks))
        .distinct()
        .withColumn("draw", F.xxhash64("text"))
        .withColumn("is_unseen", row_number % _CALIBRATION_FOLDS == 0)
        .filter(~F.col("is_unseen") | (F.col("shard") < F.col("parts")))
        .sortWithinPartitions("shard", "draw", "label")
        .select("text", "label", "shard", "is_unseen")
    )


def _train_shard(
    examples: Iterable[tuple],
    state: np.ndarray,
    idf: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Run one FTRL pass over a shard and return the optimizer state delta."""
    grad_sums, sq_grad_sums = local_state = state.copy()
    for _shard, text, label in examples:
        features, values = _tf_idf(text, idf)
        old_sums = grad_sums.take(features, axis=0)
        old_sq_sums = sq_grad_sums.take(features, axis=0)
        weights = training.weights(old_sums, old_sq_sums)
        error = _softmax(values @ weights)
        error[label] -= 1
        grad = np.outer(values, error)
        sq_grad_sums[features] = new_sq_sums = old_sq_sums + grad**2
        grad_sums[features] = (
            old_sums
            + grad
            - weights
            * (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
            / training.learning_rate
        )
    local_state -= state
    return local_state


def _run_epoch(
    batches: Batches, state: Broadcast, idf: Broadcast, training: TrainingConfig
) -> Batches:
    """Run one pass over each shard in this task and yield the sum of their state deltas."""
    deltas = np.zeros(state.value.shape)
    for _shard, examples in groupby(
        column_values(batches, "shard", "text", "label"), itemgetter(0)
    ):
        deltas += _train_shard(examples, state.value, idf.value, training)
    indices = np.flatnonzero(deltas)
    yield pa.record_batch(
        {"cell": indices.astype(np.int32), "change": deltas.ravel()[indices]}
    )


def _fit(
    examples: DataFrame,
    shards: int,
    size: int,
    classes: int,
    idf: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    sc = examples.sparkSession.sparkContext
    state = np.zeros((2, _FEATURES, classes), np.float32)
    idf_bc = sc.broadcast(idf)
    examples = examples.coalesce(
        max(size // (_TEXT_BYTES_PER_CELL * state.size), sc.defaultParallelism)
    )
    for _ in range(training.epochs):
        state_bc = sc.broadcast(state)
        deltas = map_batches(
            examples, _run_epoch, "cell int, change double", state_bc, idf_bc, training
        )
        indices, mean_deltas = (
            deltas.groupBy("cell")
            .agg((F.sum("change") / shards).cast("float"))
            .toArrow()
            .columns
        )
        state_bc.unpersist()
        state.ravel()[indices.to_numpy()] += mean_deltas.to_numpy()
    return training.weights(*state)


def _calibration_losses(batches: Batches, model: Broadcast, doubt: float) -> Batches:
    """Yield the total cross-entropy loss at each temperature, with ``doubt`` as the label smoothing factor."""
    losses = np.zeros(len(_TEMPERATURES))
    for text, label in column_values(batches, "text", "label"):
        scaled_logits = model.value.logits(text) / _TEMPERATURES[:, None]
        neg_log_probs = (
            np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True) - scaled_logits
        )
        losses += (1 - doubt) * neg_log_probs[:, label] + doubt * neg_log_probs.mean(
            axis=1
        )
    yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})


def _calibrated(model: LanguageModel, unseen: DataFrame) -> LanguageModel:
    """Fit the model's temperature on the held-out examples.

    Labels are smoothed as in Platt scaling; otherwise an error-free sample would drive the temperature to 0.
    """
    if not (count := unseen.count()):
        return model
    model_bc = unseen.sparkSession.sparkContext.broadcast(model)
    losses = map_batches(
        unseen,
        _calibration_losses,
        "temperature double, loss double",
        model_bc,
        1 / (count + 2),
    )
    best = (
        losses.groupBy("temperature")
        .agg(F.sum("loss").alias("loss"))
        .orderBy("loss", "temperature")
        .first()
    )
    return replace(model, temperature=best.temperature)


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of all labeled rows that contain a letter. The rows are shuffled once.

    Duplicate texts count once when fitting the weights and temperature. If no rows qualify, the
    returned model has no languages.
    """
    spark = docs.sparkSession
    labeled_docs = docs.select(unicode_text(), F.col("lang").cast("string")).filter(
        F.isnotnull("lang")
    )
    valid_docs = labeled_docs.filter(F.col("text").rlike(r"\p{L}"))
    language_stats = valid_docs.groupBy("lang").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.xxhash64("text")).alias("texts"),
        F.sum(F.octet_length("text")).alias("size"),
    )
    languages = language_stats.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageModel((), np.ones(0), np.zeros(0, np.int32), np.zeros((1, 0)))

    counts = {row.lang: row.texts for row in languages}
    text_bytes = sum(row.size for row in languages)
    idf = _compute_idf(valid_docs, sum(row.rows for row in languages))
    num_shards = math.ceil(sum(counts.values()) / _SHARD_EXAMPLES)
    num_files = max(
        text_bytes // _FILE_TEXT_BYTES, spark.sparkContext.defaultParallelism
    )
    with ScratchDir(spark, "language-id") as scratch:
        with eager_shuffle_cleanup(spark), unless_configured(
            spark, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            examples = scratch.stage(
                _prepare_examples(valid_docs, counts, num_shards, num_files)
            )
        weights = _fit(
            examples.filter(~F.col("is_unseen")),
            num_shards,
            text_bytes,
            len(counts),
            idf,
            training,
        )
        is_nonzero = weights.any(axis=1)
        row_indices = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
        sparse_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_nonzero]])
        return _calibrated(
            LanguageModel(tuple(counts), idf, row_indices, sparse_weights),
            examples.filter("is_unseen"),
        )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new NumPy archive so it can be trained on one labeled corpus and reused on others."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **vars(model))
    write_bytes(spark, path, buffer.getvalue())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model written to ``path`` by :func:`save_language_model`."""
    if not (content := read_bytes(spark, path)):
        raise FileNotFoundError(f"no language model at {path}")
    with np.load(io.BytesIO(content)) as archive:
        arrays = [archive[name] for name in ("idf", "rows", "weights")]
        return LanguageModel(
            tuple(archive["languages"].tolist()), *arrays, float(archive["temperature"])
        )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.predict(text.as_py()) for text in texts], result_type
        )

    return map_column(
        spark, unicode_text(), predict, "struct<lang_pred: string, score: double>"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and the calibrated probability ``score`` for each row.

    Each prediction depends only on the row's full text. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. IDs are passed through, so duplicate
    and null IDs need no special handling.
    """
    return docs.select(
        doc_id(), _prediction_column(docs.sparkSession, model).alias("best")
    ).select("doc_id", "best.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``. Does not shuffle.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(unicode_text().rlike(r"\p{L}"))
    return docs.filter(
        F.nullif(_prediction_column(docs.sparkSession, model)["score"], F.lit(0.0))
        >= min_score
    )
