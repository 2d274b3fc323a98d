"""Quality classifier: a linear SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary indicators of its hashed n-grams, scaled by their log-count ratio
between good and bad texts, which Spark counts over the labelled rows. A hinge-loss model is fitted
to these vectors by dual coordinate descent (Hsieh et al., 2008). Platt scaling, fitted on texts
held out from both steps, converts the margin to a probability (Platt, 1999).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from curvewright.llm import arrays, frames, training
from curvewright.llm.texts import NON_SPACE, Texts, hash_ngrams

FEATURE_BITS = 19
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4)

# Coordinate descent is sequential, so it runs on a sample capped at these row and text byte counts.
MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_BYTES = 16 << 20

# One of this many folds is held out for score calibration.
CALIBRATION_FOLDS = 5

MAX_EPOCHS = 50
TOLERANCE = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ``ratios`` and SVM ``weights``, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float


def fit_quality(
    examples: DataFrame,
    cost: float = 1.0,
    smoothing: float = 1.0,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on ``text`` and ``label`` (1 is good, 0 is bad); other labels and nulls are ignored.

    ``max_rows`` and ``max_bytes`` limit the sample used for SVM training and calibration. With no
    examples every text scores 0.5; with a single class, scores are biased towards that class.
    Duplicate texts all count towards the ratios, but are deduplicated in the sample.
    """
    labelled = training.prepare_labelled_texts(examples)
    is_calibration = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    counts, _ = training.count_features_by_class(
        labelled.where(~is_calibration), indicators, 1 << FEATURE_BITS
    )
    ratios = log_count_ratios(counts, smoothing)

    sample = training.bounded_sample(
        labelled, octet_length("text"), max_rows, max_bytes
    )
    featurised = frames.with_batch_columns(
        sample, ["text"], _extract_feature_lists, "features array<int>"
    )
    rows = training.collect(featurised.withColumn("calibrates", is_calibration))
    features, lengths = arrays.flatten_lists(rows["features"])
    vectors = np.split(features, np.cumsum(lengths))[:-1]
    signs = 2.0 * rows["label"].to_numpy() - 1
    is_holdout = rows["calibrates"].to_numpy()

    train_vectors = [vectors[i] for i in np.flatnonzero(~is_holdout)]
    weights, bias = dual_coordinate_descent(
        train_vectors, ratios, signs[~is_holdout], cost
    )
    margins = [
        weights[vectors[i]] @ _normalise(ratios[vectors[i]])
        for i in np.flatnonzero(is_holdout)
    ]
    slope, intercept = _calibrate(np.array(margins) + bias, signs[is_holdout] > 0)
    return QualityModel(
        ratios, weights.astype(np.float32), slope, intercept + slope * bias
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is good. Does not shuffle.

    Null and blank texts have no features, so their score depends only on the model's bias.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )
    slope, intercept = model.slope, model.intercept

    def score_batch(texts: pa.Array) -> dict:
        text_indices, features = indicators(texts)
        ratios, weights = (values[features] for values in broadcast_params.value)
        dot_products = np.bincount(text_indices, ratios * weights, len(texts))
        norms = np.sqrt(np.bincount(text_indices, ratios * ratios, len(texts)))
        margins = dot_products / np.where(norms > 0, norms, 1)
        return {"score": training.sigmoid(slope * margins + intercept)}

    return frames.with_batch_columns(docs, ["text"], score_batch, "score double")


def indicators(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs for hashed word and word-shape n-grams.

    A word's shape encodes the classes of its first and last characters and whether it repeats the
    previous word. Shapes capture all-caps, markup and repetition in out-of-vocabulary words.
    """
    texts = Texts.of(strings)
    words = texts.words(NON_SPACE)
    hashes, counts = words.hashes(), words.counts
    is_repeat = ~arrays.run_start_mask(hashes) & ~arrays.run_start_mask(
        arrays.parent_indices(counts)
    )
    first = BYTE_SHAPES[texts.data[words.starts]]
    last = BYTE_SHAPES[texts.data[words.ends - 1]]
    shapes = arrays.splitmix64(first << 9 | last << 1 | is_repeat)
    ngrams = [hash_ngrams(hashes, counts, size) for size in WORD_NGRAMS]
    ngrams += [hash_ngrams(shapes, counts, size) for size in SHAPE_NGRAMS]
    text_indices = np.concatenate(
        [arrays.parent_indices(lengths) for _, lengths in ngrams]
    )
    features = np.concatenate(
        [hashed >> np.uint64(64 - FEATURE_BITS) for hashed, _ in ngrams]
    )
    return arrays.distinct_pairs(text_indices, features)


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in label 1 to that in label 0.

    The ``smoothing`` pseudocounts are split between the labels in proportion to the observed
    counts, so an unseen feature has a log ratio of 0 regardless of class imbalance.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 2 * smoothing / totals.sum()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    vectors: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise half their squared norm plus ``cost`` times hinge loss.

    Example ``i`` is the L2-normalised ``ratios`` of the features ``vectors[i]``. Each step
    solves for one dual variable exactly and clips it to [0, cost].
    """
    values = [_normalise(ratios[features]) for features in vectors]
    hessian_diag = [float(value @ value) + 1 for value in values]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(vectors)):
            gradient = signs[i] * (weights[vectors[i]] @ values[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[vectors[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                max_step = max(max_step, abs(step) * hessian_diag[i])
        if max_step < TOLERANCE:
            break
    return weights, bias


def _normalise(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def _extract_feature_lists(texts: pa.Array) -> dict:
    text_indices, features = indicators(texts)
    return {"features": arrays.group_by_parent(features, text_indices, len(texts))}


def _calibrate(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic slope and intercept; small samples shrink towards a well-fitted SVM's values.

    Each step minimises a quadratic bound on the loss, so it converges even on separable margins.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([4.0, 0.0])
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior
    for _ in range(1000):
        gradient = (
            design.T @ (training.sigmoid(design @ params) - is_good) + params - prior
        )
        params = params - inv_hessian_bound @ gradient
    return float(params[0]), float(params[1])


def _byte_shape(byte: int) -> int:
    """Map a byte to its class: uppercase, digit or other letter. Symbols map to themselves."""
    character = bytes([byte])
    if character.isupper() or character.isdigit():
        return ord("A" if character.isupper() else "0")
    return ord("a") if character.islower() or byte >= 0x80 else byte


BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)])
