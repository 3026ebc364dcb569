"""Document quality scoring with a factorisation machine (Rendle, 2010).

The features are hashed words, structural text statistics and optional metadata. Each feature has a
linear weight and a latent vector. Each feature pair contributes the dot product of its vectors, so
a word can be weighted differently in a short list than in long prose. The pairwise interactions are
computed in linear time as

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|² - sum of |v_i x_i|²) / 2.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2, tanh
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import as_bytes, sample_labelled_docs, texts

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10
NUM_BINS = 12

# Byte classes whose relative frequencies in a text are used as statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    string.whitespace,
    ".,;:'\"",
    "!?",
    "#$%&()*+-/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    float,
)
NUM_STATISTICS = len(_BYTE_CLASSES) + 6

# Start offset of each feature group. Feature 0 is always 1 and acts as the bias term.
_STATISTIC_OFFSET = 1
_BIN_OFFSET = _STATISTIC_OFFSET + NUM_STATISTICS
_METADATA_OFFSET = _BIN_OFFSET + NUM_STATISTICS * (NUM_BINS + 1)
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
NUM_FEATURES = _WORD_OFFSET + WORD_BUCKETS

LEARNING_RATE = 0.05
FACTOR_LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier. Each row of `parameters` is a feature's weight and latent vector."""

    parameters: np.ndarray
    metadata: Sequence[Column] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        metadata: Sequence[Column] = (),
        sample_size: int = 8000,
        rank: int = 8,
        passes: int = 2,
        min_steps: int = 16_000,
    ) -> "QualityModel":
        """Train on `labels` with columns (doc_id, label), where 1 is good and 0 is bad.

        Other label values, including null, and labels of unknown documents are ignored. At most
        `sample_size` distinct labelled texts are used. Training takes one gradient step per example
        for `passes` epochs, or for `min_steps` steps if that is more. `metadata` holds expressions
        on `docs` whose values, including null, are categorical features. With no training examples,
        every document scores 0.5.
        """
        valid_labels = labels.filter(F.col("label").isin(0, 1))
        valid_labels = valid_labels.select(
            "doc_id", F.col("label").cast("int").alias("label")
        )
        sample = sample_labelled_docs(
            _with_metadata_buckets(docs, metadata), valid_labels, sample_size
        )

        def build_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices, values = zip(*_extract_batch_features(batch))
                yield (
                    batch.select(["label", "digest"])
                    .append_column("features", pa.array(indices, pa.list_(pa.int32())))
                    .append_column("values", pa.array(values, pa.list_(pa.float32())))
                )

        def train(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("digest", "ascending"), ("label", "ascending")])
            inputs = list(zip(rows["features"].to_numpy(), rows["values"].to_numpy()))
            steps = max(passes * len(inputs), min_steps)
            parameters = _fit_adagrad(inputs, rows["label"].to_pylist(), rank, steps)
            return pa.table({"parameters": [parameters.tobytes()]})

        schema = "label int, digest bigint, features array<int>, values array<float>"
        all_examples = sample.mapInArrow(build_examples, schema).groupBy()
        model_rows = all_examples.applyInArrow(train, "parameters binary").collect()
        if not model_rows:
            return cls(np.zeros((NUM_FEATURES, 1 + rank), np.float32), metadata)
        return cls(
            np.frombuffer(model_rows[0][0], np.float32).reshape(NUM_FEATURES, -1),
            metadata,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `score`, the probability that it is good.

        Null text is scored as empty text, and identical text and metadata get identical scores. See
        `carrel.llm.corpus` for the handling of null or duplicate ids, long texts, extra columns and
        empty tables.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self.parameters)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [
                    _sigmoid(
                        log_odds(broadcast_params.value.take(indices, axis=0), values)
                    )
                    for indices, values in _extract_batch_features(batch)
                ]
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return _with_metadata_buckets(docs, self.metadata).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def log_odds(parameters: np.ndarray, values: np.ndarray) -> float:
    """Compute the model's logit from the parameter rows and values of the active features."""
    sums = values @ parameters
    squares = np.square(values) @ np.square(parameters)
    return float(sums[0] + (np.square(sums[1:]) - squares[1:]).sum() / 2)


def _sigmoid(logit: float) -> float:
    return (1 + tanh(logit / 2)) / 2


def _with_metadata_buckets(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    hashes = [
        F.xxhash64(F.lit(field_index), value)
        for field_index, value in enumerate(metadata)
    ]
    buckets = F.array(
        *[F.pmod(hash_col, F.lit(METADATA_BUCKETS)) for hash_col in hashes]
    )
    return texts(docs, metadata=F.array_distinct(buckets.cast("array<int>")))


def _extract_batch_features(batch: pa.RecordBatch) -> Iterator[Features]:
    return map(
        _extract_features,
        as_bytes(batch["text"]),
        batch["metadata"].to_numpy(zero_copy_only=False),
    )


def _extract_features(text: bytes, metadata: np.ndarray) -> Features:
    """Return feature indices and values. Each statistic yields a numeric and a binned feature."""
    word_counts = Counter(text.lower().split())
    word_buckets = (
        np.fromiter(map(crc32, word_counts), np.int64, len(word_counts)) % WORD_BUCKETS
    )
    buckets, bucket_indices = np.unique(word_buckets, return_inverse=True)
    counts = np.bincount(
        bucket_indices, np.fromiter(word_counts.values(), float, len(word_counts))
    )
    statistics = _compute_text_statistics(text, counts)
    bins = np.arange(NUM_STATISTICS) * (NUM_BINS + 1) + (statistics * NUM_BINS).astype(
        int
    )
    indices, values = zip(
        (np.arange(_BIN_OFFSET), np.append(1, 2 * statistics - 1)),
        (_BIN_OFFSET + bins, np.ones(NUM_STATISTICS)),
        (_METADATA_OFFSET + metadata, np.ones(len(metadata))),
        (_WORD_OFFSET + buckets, np.sqrt(counts / max(counts.sum(), 1))),
    )
    return np.concatenate(indices, dtype=np.int32), np.concatenate(
        values, dtype=np.float32
    )


def _compute_text_statistics(text: bytes, word_counts: np.ndarray) -> np.ndarray:
    """Compute byte composition, length and repetition statistics, each scaled to [0, 1]."""
    num_bytes = max(len(text), 1)
    num_words = max(word_counts.sum(), 1)
    lines = text.split(b"\n")
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    structure_stats = [
        log2(num_words) / 16,
        log2(1 + num_bytes / num_words) / 6,
        log2(1 + num_words / len(lines)) / 10,
        len(word_counts) / num_words,
        (word_counts.max(initial=0) / num_words) ** 0.5,
        1 - len(set(lines)) / len(lines),
    ]
    return np.minimum(np.append(np.sqrt(class_counts / num_bytes), structure_stats), 1)


def _fit_adagrad(
    inputs: list[Features], labels: list[int], rank: int, steps: int
) -> np.ndarray:
    """Fit the parameters by minimising logistic loss with SGD and AdaGrad step sizes."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.01, (NUM_FEATURES, 1 + rank)).astype(np.float32)
    parameters[:, 0] = 0
    learning_rates = np.array(
        [LEARNING_RATE, *[FACTOR_LEARNING_RATE] * rank], np.float32
    )
    grad_sq_sums = np.full_like(parameters, 0.1)
    for row in np.resize(rng.permutation(len(inputs)), steps):
        indices, values = inputs[row]
        weights = parameters.take(indices, axis=0)
        logit_grad = values[:, None] * (values @ weights - values[:, None] * weights)
        logit_grad[:, 0] = values
        gradient = (
            _sigmoid(log_odds(weights, values)) - labels[row]
        ) * logit_grad + WEIGHT_DECAY * weights
        grad_sq_sums[indices] = updated_sums = grad_sq_sums.take(
            indices, axis=0
        ) + np.square(gradient)
        parameters[indices] = weights - learning_rates * gradient / np.sqrt(
            updated_sums
        )
    return parameters
