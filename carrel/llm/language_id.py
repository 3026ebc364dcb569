"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams of the whole text. Each
family has a one-vs-rest classifier, so the model grows only linearly with the number of families.
Within a family, one-vs-one classifiers vote on the language. Each is trained on just two languages,
so its weights focus on the features that distinguish them.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.corpus import sample_labelled_docs, texts
from carrel.operators.core.joins import union_all
from carrel.operators.core.ordered import OrderedGroups
from carrel.sources.scratch import materialize, release

UNDETERMINED = "und"

# Language families by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

BUCKET_BITS = 14
MAX_NGRAM_LENGTH = 4

# Maximum number of families trained per task and broadcast per corpus scan. Each classifier takes
# 64 KiB; families beyond the broadcast limit require additional scans.
FAMILIES_PER_TASK = 16
FAMILIES_PER_SCAN = 512

PENALTY = 10.0
MAX_EPOCHS = 30
TOLERANCE = 0.05

# Log odds per unit of margin.
SIGMOID_SCALE = 10.0

# Maps non-letter ASCII characters to spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# `first` and `second` are a pairwise classifier's member indices; null for a family classifier.
_CLASSIFIER_SCHEMA = "family bigint, first bigint, second bigint, weights binary"
_PREDICTION_SCHEMA = (
    "doc_id bigint, margin double, lang_pred string, of_member double, odds double"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier, holding the family count and one `model` row per `family`.

    Each row lists the languages (`members`) and classifier weights (`machines`). The family's
    one-vs-rest classifier comes first, followed by the pairwise classifiers in pair order.
    """

    families: int
    model: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        sample_size: int = 4000,
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> "LanguageIdentifier":
        """Train on `text` and `lang`, skipping rows where either is null or the text has no letter.

        Supports any number of languages. Samples at most `sample_size` distinct texts, split evenly
        across languages, but always at least one per language. No task receives more than that many
        examples in addition to those of its assigned families.
        """
        corpus = texts(docs, label=F.col("lang").cast("string"))
        corpus = corpus.filter(F.col("label").isNotNull() & has_letter(F.col("text")))
        labels = materialize(corpus.select("doc_id", "label"))
        families_df = materialize(_group_by_family(labels, families))
        num_families, num_langs = families_df.agg(
            F.count("*"), F.sum(F.size("members"))
        ).first()

        samples_per_lang = max(sample_size // (num_langs or 1), 1)
        sample = sample_labelled_docs(
            corpus.drop("label"), labels, samples_per_lang, per_label=True
        )
        label_indices = families_df.select(
            "*", F.posexplode("members").alias("member", "label")
        )
        examples = materialize(_featurize_sample(sample).join(label_indices, "label"))
        classifiers = _train_family_classifiers(
            examples, num_families, sample_size
        ).union(_train_pairwise_classifiers(examples))
        sorted_weights = F.sort_array(
            F.collect_list(F.struct("first", "second", "weights"))
        ).weights
        weights_by_family = classifiers.groupBy("family").agg(
            sorted_weights.alias("machines")
        )
        model = materialize(families_df.join(weights_by_family, "family"))
        release(labels, families_df, examples)
        return cls(num_families, model)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and a `score` from 0 to 1, predicted from `text` alone.

        Texts that are null or have no letter get `und` with score 0, as do all texts if the model
        has no languages. Tied votes are broken by the sum of margins; remaining ties, and ties
        between families, go to the first language code. See `carrel.llm.corpus` for the handling of
        null or duplicate ids, long texts, extra columns and empty tables.
        """
        corpus = texts(docs)
        sc = docs.sparkSession.sparkContext
        if self.families <= FAMILIES_PER_SCAN:
            predictions = _scan(corpus, sc.broadcast(self._panel(0)))
            score = (F.col("of_member") / F.col("odds")).alias("score")
            return predictions.select("doc_id", "lang_pred", score)

        shard_predictions = []
        for first in range(0, self.families, FAMILIES_PER_SCAN):
            shard = sc.broadcast(self._panel(first))
            shard_predictions.append(
                materialize(_scan(corpus, shard).withColumn("earliest", F.lit(-first)))
            )
            shard.destroy()
        candidate = F.struct("margin", "earliest", "lang_pred", "of_member", "odds")
        predictions = (
            union_all(shard_predictions)
            .groupBy("doc_id")
            .agg(F.collect_list(candidate).alias("verdicts"))
        )
        best = F.col("best")

        def add_odds(acc: Column, x: Column) -> Column:
            return acc + x.odds * F.exp(SIGMOID_SCALE * (x.margin - best.margin))

        score = (best.of_member / F.aggregate("verdicts", F.lit(0.0), add_odds)).alias(
            "score"
        )
        predictions = predictions.withColumn("best", F.array_max("verdicts"))
        return predictions.select("doc_id", "best.lang_pred", score)

    def _panel(self, first: int) -> "_Panel":
        in_shard = F.col("family").between(first, first + FAMILIES_PER_SCAN - 1)
        rows = sorted(self.model.filter(in_shard).collect())
        flat_weights = (
            np.frombuffer(b"".join(row.machines), np.float32) for row in rows
        )
        matrices = [weights.reshape(-1, 1 << BUCKET_BITS).T for weights in flat_weights]
        family_weights = (
            np.stack([matrix[:, 0] for matrix in matrices], 1) if rows else None
        )
        pairwise_weights = [matrix[:, 1:].copy() for matrix in matrices]
        return _Panel([row.members for row in rows], family_weights, pairwise_weights)


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script, or null for null input."""
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class _Panel:
    """A model shard covering a subset of the families.

    `members` lists each family's languages. `between` holds the one-vs-rest family weights and
    `within` each family's pairwise weights, with one column per classifier.
    """

    members: Sequence[Sequence[str]]
    between: np.ndarray | None
    within: Sequence[np.ndarray]

    def identify(self, text: str) -> tuple[float, str, float, float]:
        """Return the top family margin, the language, its within-family probability and the odds.

        The odds are the softmax denominator over this shard's families, relative to the top family.
        """
        if not self.members or not any(map(str.isalpha, text)):
            return 0.0, UNDETERMINED, 0.0, 1.0
        buckets, values = _extract_ngram_features(text)
        margins = (values @ self.between.take(buckets, axis=0)).astype(float)
        family = margins.argmax()
        odds = np.exp(SIGMOID_SCALE * (margins - margins[family])).sum()
        pairwise_margins = (values @ self.within[family].take(buckets, axis=0)).tolist()
        member, member_prob = _vote_one_vs_one(
            len(self.members[family]), pairwise_margins
        )
        return margins[family], self.members[family][member], member_prob, odds


def _scan(corpus: DataFrame, shard: Broadcast) -> DataFrame:
    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = zip(
                *(shard.value.identify(text.as_py()) for text in batch["text"])
            )
            names = ["doc_id", "margin", "lang_pred", "of_member", "odds"]
            yield pa.record_batch([batch["doc_id"], *map(pa.array, predictions)], names)

    return corpus.mapInArrow(predict_batches, _PREDICTION_SCHEMA)


def _group_by_family(
    labels: DataFrame, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the sorted `members` of each observed `family`, indexed from 0 by first member."""
    label = F.col("label")
    family_keys = [
        F.when(label.isin(*members), min(members)) for members in families.values()
    ]
    grouped = materialize(
        labels.groupBy(F.coalesce(*family_keys, label))
        .agg(
            F.sort_array(F.collect_set(label)).alias("members"),
            F.min(label).alias("first"),
        )
        .select("members", "first")
    )
    indexed = OrderedGroups.of(grouped, [], ["first"]).count_before("family")
    return indexed.rows.select("family", "members")


def _vote_one_vs_one(size: int, margins: Iterable[float]) -> tuple[int, float]:
    """Return the class index with the most pairwise votes and its margin-based probability."""
    margins_by_class = [[] for _ in range(size)]
    for (first, second), margin in zip(combinations(range(size), 2), margins):
        margins_by_class[first].append(margin)
        margins_by_class[second].append(-margin)
    scores = [(sum(m > 0 for m in row), sum(row)) for row in margins_by_class]
    best_class = scores.index(max(scores))
    log_normalizer = np.logaddexp.reduce(
        [0.0, *(-SIGMOID_SCALE * m for m in margins_by_class[best_class])]
    )
    return best_class, float(np.exp(-log_normalizer))


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and square roots of their relative frequencies (unit L2 norm)."""
    words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts, ngrams = 0, text_bytes.astype(np.uint32)
    for shift in range(1, MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | text_bytes[shift:]
        hashed = ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
        counts = counts + np.bincount(hashed, minlength=1 << BUCKET_BITS)
    buckets = np.flatnonzero(counts > 0)
    counts = counts[buckets]
    return buckets, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _featurize_sample(sample: DataFrame) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, values = zip(
                *(_extract_ngram_features(text.as_py()) for text in batch["text"])
            )
            yield (
                batch.select(["label", "digest"])
                .append_column("buckets", pa.array(buckets, pa.list_(pa.int16())))
                .append_column("values", pa.array(values, pa.list_(pa.float32())))
            )

    schema = "label string, digest bigint, buckets array<smallint>, values array<float>"
    return sample.mapInArrow(featurize_batches, schema)


def _train_family_classifiers(
    examples: DataFrame, num_families: int, num_shared: int
) -> DataFrame:
    """Train a one-vs-rest classifier for each family.

    Every task receives the same `num_shared` examples, plus those of its assigned families.
    """
    per_task = FAMILIES_PER_TASK

    def train(rows: pa.Table) -> pa.Table:
        first = rows["task"][0].as_py() * per_task
        family_ids = np.arange(first, min(first + per_task, num_families))
        nulls = pa.nulls(len(family_ids), pa.int64())
        weights = _train_one_vs_rest(rows, "family", family_ids)
        return pa.table(
            {"family": family_ids, "first": nulls, "second": nulls, "weights": weights}
        )

    digest_cutoff = (
        examples.select("digest")
        .orderBy("digest")
        .limit(num_shared)
        .agg(F.max("digest"))
    )
    all_tasks = F.sequence(F.lit(0), F.lit(ceil(num_families / per_task) - 1))
    family_task = F.array(F.expr(f"int(family div {per_task})"))
    tasks = F.when(F.col("digest") <= digest_cutoff.first()[0], all_tasks).otherwise(
        family_task
    )
    task_examples = examples.drop("members").withColumn("task", F.explode(tasks))
    return task_examples.groupBy("task").applyInArrow(train, _CLASSIFIER_SCHEMA)


def _train_pairwise_classifiers(examples: DataFrame) -> DataFrame:
    """Train a classifier for each language pair in a family, using only that pair's examples."""
    pair_keys = ["family", "first", "second"]

    def train(rows: pa.Table) -> pa.Table:
        weights = _train_one_vs_rest(rows, "member", rows["first"][:1].to_numpy())
        return rows.select(pair_keys).slice(0, 1).append_column("weights", [weights])

    pair_examples = (
        examples.withColumn(
            "rival", F.explode(F.sequence(F.lit(0), F.size("members") - 1))
        )
        .filter(F.col("rival") != F.col("member"))
        .withColumn("first", F.least("member", "rival").cast("bigint"))
        .withColumn("second", F.greatest("member", "rival").cast("bigint"))
    )
    return (
        pair_examples.drop("members")
        .groupBy(pair_keys)
        .applyInArrow(train, _CLASSIFIER_SCHEMA)
    )


def _train_one_vs_rest(
    examples: pa.Table, label_col: str, targets: np.ndarray
) -> list[bytes]:
    """Return serialized one-vs-rest SVM weights for each target class in `label_col`."""
    examples = examples.sort_by([("digest", "ascending"), ("label", "ascending")])
    signs = np.where(examples[label_col].to_numpy()[:, None] == targets, 1.0, -1.0)
    buckets, values = (examples[name].to_numpy() for name in ("buckets", "values"))
    weights = _fit_linear_svms(buckets, values, signs).astype(np.float32)
    return [weight_vector.tobytes() for weight_vector in weights.T]


def _fit_linear_svms(
    buckets: np.ndarray, values: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Fit hinge-loss SVMs on unit-norm examples, returning one weight column per `signs` column.

    Uses dual coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, 2008).
    """
    weights = np.zeros((1 << BUCKET_BITS, signs.shape[1]))
    alphas = np.zeros(signs.shape)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        prev_alphas = alphas.copy()
        for row in rng.permutation(len(buckets)):
            slack = 1 - signs[row] * (values[row] @ weights.take(buckets[row], axis=0))
            new_alphas = np.minimum(np.maximum(alphas[row] + slack, 0), PENALTY)
            steps, alphas[row] = (new_alphas - alphas[row]) * signs[row], new_alphas
            for svm_index in steps.nonzero()[0]:
                weights[:, svm_index][buckets[row]] += steps[svm_index] * values[row]
        if np.abs(alphas - prev_alphas).max() < TOLERANCE:
            break
    return weights
