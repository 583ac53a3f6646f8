"""Grades text quality with ordinal regression on hashed word features.

The model is a cumulative link model (McCullagh, "Regression models for ordinal data", 1980). A
single weight vector scores each text, and ordered thresholds map the score to grades:

    P(grade > grades[i]) = sigmoid(score - thresholds[i])

This keeps the tail probabilities monotonic. The features are presence indicators for hashed words
and *stems*, plus the relative frequency of each word *shape*. A stem is a word prefix, which lets
the model generalise to unseen word forms. A shape encodes the character classes of a word's first
and last byte, and whether it repeats the previous word.

Words and stems are scaled by their log count ratio between lower and higher grades (Wang and
Manning, "Baselines and bigrams", 2012), so the L2 penalty suppresses those that are merely topical.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    lit,
    struct,
    xxhash64,
)

from billfold.llm import arrays
from billfold.llm.runtime import map_by_bytes, stored, unwrap_struct, to_utf8_bytes
from billfold.llm.words import Words
from billfold.shipping import ship_package

# Enough buckets to make hash collisions with weighted features negligible, even in very long texts.
_WORD_BITS = 40
_NUM_BUCKETS = 1 << _WORD_BITS
_STEM_BYTES = range(3, 9)
_BATCH_BYTES, _WORDS_AT_ONCE = 1 << 18, 1 << 17

# Non-ASCII bytes count as lowercase letters. Unlisted ASCII bytes share one extra, final class.
_CHAR_CLASSES = [ascii_lowercase, ascii_uppercase, digits, ".,;:", "!?", "\"'()[]{}<>"]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(0x80)
    ]
    + [0] * 0x80
)
_NUM_SHAPES = (len(_CHAR_CLASSES) + 1) ** 2 * 2
# With a shared L2 penalty, these scales regularise the few shapes far less than the many words.
_SHAPE_SCALE, _RATIO_SCALE = 10.0, 0.04


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """A fitted model: the sorted training ``grades``, the thresholds between them, and the weights.

    ``word_weights`` is aligned with the sorted ``buckets``. All other buckets have zero weight.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    word_weights: np.ndarray
    shape_weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the latent score of each binary text, on the same scale as the thresholds."""
        text_idx, buckets, shapes = _features(texts)
        is_known, word_idx = _look_up_buckets(self.buckets, buckets)
        word_scores = np.bincount(
            text_idx[is_known], self.word_weights[word_idx], len(texts)
        )
        return word_scores + shapes @ self.shape_weights

    def probability(self, score: Column, min_grade: float) -> Column:
        """Return the probability that a text with this score is graded ``min_grade`` or higher."""
        n_below = int(np.searchsorted(self.grades, min_grade))
        if n_below in (0, len(self.grades)):
            return lit(float(n_below == 0))
        return 1 / (1 + exp(float(self.thresholds[n_below - 1]) - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the expected grade for this score, or null if the model had no training data."""
        increments = zip(self.grades[1:], np.diff(self.grades).tolist(), strict=True)
        lowest = lit(next(iter(self.grades.tolist()), None)).cast("double")
        return sum(
            (self.probability(score, grade) * delta for grade, delta in increments),
            lowest,
        )


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 0.1,
    max_words: int = 100_000,
) -> OrdinalModel:
    """Fit a model on the ``text`` of documents that have a numeric ``grade`` in ``ratings``.

    At most ``max_examples`` ratings are used, sampled by a hash of their ``doc_id``. Rows with a
    null id or grade are ignored, and duplicates are dropped. A document with several distinct
    grades yields one example per grade. ``l2_penalty`` is the regularisation strength, and at
    most ``max_words`` words and stems are selected as features.
    """
    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    sample = stored(
        valid_ratings.orderBy(xxhash64("doc_id"), "grade").limit(max_examples)
    )
    examples = stored(
        docs.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
    )
    grades = np.sort(examples.select("grade").distinct().toArrow()["grade"].to_numpy())
    if len(grades) < 2:
        empty = np.empty(0, np.int64)
        return OrdinalModel(grades, empty, empty, empty, np.zeros(_NUM_SHAPES))

    selected_buckets, ratios = _select_informative_words(examples, grades, max_words)
    features = _build_example_features(examples, selected_buckets).toArrow()
    features = features.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    word_idx, offsets = arrays.flatten_lists(features["words"])
    objective = _NegativeLogLikelihood(
        level=np.searchsorted(grades, features["grade"].to_numpy()),
        example=np.repeat(np.arange(len(features), dtype=np.int32), np.diff(offsets)),
        word=word_idx,
        shapes=arrays.flatten_lists(features["shapes"])[0]
        .reshape(-1, _NUM_SHAPES)
        .astype(float),
        scales=ratios * _RATIO_SCALE,
        penalty=l2_penalty,
    )
    params = _minimise_lbfgs(
        objective, np.zeros(len(selected_buckets) + _NUM_SHAPES + len(grades) - 1)
    )
    word_weights, shape_weights, thresholds = objective.unpack(params)
    return OrdinalModel(
        grades,
        thresholds,
        selected_buckets,
        word_weights * objective.scales,
        shape_weights,
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``probability`` of ``min_grade`` or higher, and a ``kept`` flag.

    Texts are scored in full, with null treated as empty. Blank texts are never kept. A model with
    no training data keeps all others. Every row is returned, and the added columns overwrite
    existing columns of the same name.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_bytes(texts, _BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [broadcast_model.value.scores(texts[chunk]) for chunk in chunks]
            )
        )

    # Mark the UDF nondeterministic so that it runs once and is not inlined into a downstream filter.
    score_udf = arrow_udf(score_texts, "double").asNondeterministic()
    probability = model.probability(col("score"), min_grade)
    has_words = coalesce(col("row.text").rlike(r"\S"), lit(False))
    graded = docs.select(
        struct("*").alias("row"), score_udf(to_utf8_bytes("text")).alias("score")
    ).select(
        "row",
        model.expected_grade(col("score")).alias("expected_grade"),
        probability.alias("probability"),
        (has_words & (probability >= min_probability)).alias("kept"),
    )
    return unwrap_struct(graded, "row", "expected_grade", "probability", "kept")


def select_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` keeps, returning only the original columns."""
    wrapped = docs.select("text", struct("*").alias("row"))
    graded = grade_documents(wrapped, model, min_grade, min_probability)
    return unwrap_struct(graded.filter("kept"), "row")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract distinct (text index, word or stem bucket) pairs and scaled shape frequencies."""
    words = Words.of(texts)
    hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    text_idx = arrays.parent_indices(word_counts)
    pair_arrays = [
        (text_idx[selection] << _WORD_BITS)
        | (hashed >> np.uint64(64 - _WORD_BITS)).view(np.int64)
        for selection, hashed in [(slice(None), hashes), *words.stems(_STEM_BYTES)]
    ]
    pairs = np.sort(np.concatenate(pair_arrays))
    pairs = pairs[arrays.changes(pairs)]
    first_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts]]
    last_class = _BYTE_TO_CHAR_CLASS[words.data[words.starts + words.lengths - 1]]
    shape_idx = (
        first_class * (len(_CHAR_CLASSES) + 1) + last_class
    ) * 2 + arrays.changes(hashes, text_idx)
    shape_counts = np.bincount(
        text_idx * _NUM_SHAPES + shape_idx, minlength=len(texts) * _NUM_SHAPES
    )
    shape_freqs = (
        shape_counts.reshape(-1, _NUM_SHAPES) / np.maximum(word_counts, 1)[:, None]
    )
    return pairs >> _WORD_BITS, pairs % _NUM_BUCKETS, shape_freqs * _SHAPE_SCALE


def _look_up_buckets(
    known_buckets: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``buckets`` found in sorted ``known_buckets``, and their indices there."""
    indices = np.searchsorted(known_buckets, buckets)
    is_known = np.append(known_buckets, -1)[indices] == buckets
    return is_known, indices[is_known]


def _select_informative_words(
    examples: DataFrame, grades: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets whose frequency differs across a threshold, with their largest log count ratio.

    Other buckets get zero weight, so that noise from a long text's many rare words doesn't outweigh
    its few informative ones. Selection uses a G-test whose critical value increases with the number
    of buckets tested.
    """

    def count_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_idx, buckets, _ = _features(batch["text"])
        level = np.searchsorted(grades, batch["grade"].to_numpy())[text_idx]
        keys, counts = np.unique(level * _NUM_BUCKETS + buckets, return_counts=True)
        return pa.record_batch(
            [*np.divmod(keys, _NUM_BUCKETS), counts], ["level", "bucket", "n"]
        )

    cumulative_counts = [
        expr(f"sum(IF(level <= {i}, n, 0))") for i in range(len(grades) - 1)
    ]
    counts = stored(
        map_by_bytes(examples, "text", count_buckets, "level long, bucket long, n long")
        .groupBy("bucket")
        .agg(array(*cumulative_counts).alias("below"), F.sum("n").alias("n"))
    ).selectExpr("bucket", "n", "posexplode(below) AS (border, lower)")
    totals = counts.groupBy("border").agg(
        expr("try_divide(sum(lower), sum(n)) AS share"), count("*").alias("tested")
    )
    g_statistic = """2 * (
        IF(lower > 0, lower * ln(lower / (share * n)), 0)
        + IF(upper > 0, upper * ln(upper / ((1 - share) * n)), 0))"""
    log_ratio = "abs(ln((lower / share + 1) / (upper / (1 - share) + 1)))"
    selected = (
        counts.join(broadcast(totals), "border")
        .withColumn("upper", expr("n - lower"))
        .filter(f"{g_statistic} > ln(tested)")
        .groupBy("bucket")
        .agg(
            expr(f"max({g_statistic}) AS evidence"), expr(f"max({log_ratio}) AS ratio")
        )
        .orderBy(desc("evidence"), "bucket")
        .limit(max_words)
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_example_features(
    examples: DataFrame, selected_buckets: np.ndarray
) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_idx, buckets, shapes = _features(batch["text"])
        is_known, indices = _look_up_buckets(selected_buckets, buckets)
        word_idx = indices.astype(np.int32)
        row_bounds = np.arange(len(batch) + 1)
        return (
            batch.drop_columns("text")
            .append_column(
                "words",
                arrays.to_list_array(
                    word_idx, np.searchsorted(text_idx[is_known], row_bounds)
                ),
            )
            .append_column(
                "shapes",
                arrays.to_list_array(
                    np.float32(shapes).ravel(), row_bounds * _NUM_SHAPES
                ),
            )
        )

    schema = "doc_id long, grade double, words array<int>, shapes array<float>"
    typed_examples = examples.withColumn("doc_id", col("doc_id").cast("long"))
    return map_by_bytes(typed_examples, "text", extract_features, schema)


@dataclass(frozen=True, eq=False)
class _NegativeLogLikelihood:
    """The L2-regularised negative log-likelihood of the training examples, with its gradient.

    The parameters are the weights, the first threshold, and the log gaps between consecutive
    thresholds, which keeps them ordered. ``scales`` holds each word's feature value when present.
    """

    level: np.ndarray
    example: np.ndarray
    word: np.ndarray
    shapes: np.ndarray
    scales: np.ndarray
    penalty: float

    def unpack(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_weights, shape_weights, threshold_params = np.split(
            params, np.cumsum([len(self.scales), _NUM_SHAPES])
        )
        return (
            word_weights,
            shape_weights,
            np.cumsum(
                [threshold_params[0], *np.exp(threshold_params[1:].clip(-20, 20))]
            ),
        )

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        word_weights, shape_weights, thresholds = self.unpack(params)
        word_scores = _scatter_add(
            word_weights * self.scales, self.word, self.example, len(self.level)
        )
        scores = word_scores + self.shapes @ shape_weights
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = bounds[self.level] - scores
        upper = bounds[self.level + 1] - scores
        lower_loss = np.logaddexp(0, lower)
        upper_loss = np.logaddexp(0, -upper)
        gap_factor = -np.expm1(lower - upper)
        l2_loss = (
            self.penalty
            / 2
            * (word_weights @ word_weights + shape_weights @ shape_weights)
        )

        grad_lower = 1 / gap_factor - np.exp(-lower_loss)
        grad_upper = np.exp(-upper_loss) - 1 / gap_factor
        grad_scores = -grad_lower - grad_upper
        grad_bounds = np.bincount(self.level, grad_lower, len(bounds))
        grad_bounds += np.bincount(self.level + 1, grad_upper, len(bounds))
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_scaled_words = _scatter_add(
            grad_scores, self.example, self.word, len(word_weights)
        )
        grad_words = grad_scaled_words * self.scales + self.penalty * word_weights
        gradient = np.concatenate(
            [
                grad_words,
                grad_scores @ self.shapes + self.penalty * shape_weights,
                grad_gaps,
            ]
        )
        return (lower_loss + upper_loss - np.log(gap_factor)).sum() + l2_loss, gradient


def _scatter_add(
    values: np.ndarray, source_idx: np.ndarray, target_idx: np.ndarray, size: int
) -> np.ndarray:
    """Sum ``values[source_idx]`` by ``target_idx``, in chunks to avoid a large temporary array."""
    sums = np.zeros(size)
    for start in range(0, len(source_idx), _WORDS_AT_ONCE):
        chunk = slice(start, start + _WORDS_AT_ONCE)
        sums += np.bincount(target_idx[chunk], values.take(source_idx[chunk]), size)
    return sums


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=10)
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / max(np.linalg.norm(gradient), 1)
        for (param_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )

        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if not loss - new_loss > 1e-7 * loss:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
