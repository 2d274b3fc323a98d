"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. An n-gram vector is the element-wise product of its
letter vectors, each rotated by its position, and a text profile is the sum of its n-gram vectors.
A language prototype is the sum of its text profiles. New texts are assigned the language whose
prototype has the highest cosine similarity.

Letter vectors are hashed from code points, so any script works and no alphabet is stored. Signs
are packed as bits, which reduces the product to an XOR.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from curvewright.llm import arrays, frames, training

UNDETERMINED = "und"

DIMENSIONS = 1024
NGRAM = 3

# Approximate cap on the number of training texts per language prototype.
MAX_TEXTS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 2000

# Texts are sampled by hash using log-scale bins; each bin grows the sample by about one percent.
STEPS_PER_DOUBLING = 64

# A text in an unknown script scores near 0, with a standard deviation of 1 / sqrt(DIMENSIONS).
MIN_SCORE = 0.08

# Maximum block sizes when multiplying n-gram weights by n-gram vectors to build profiles.
TEXTS_PER_BLOCK = 128
NGRAMS_PER_BLOCK = 512


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype per language, ordered alphabetically by language."""

    languages: list[str]
    prototypes: np.ndarray
    ngram: int


def fit_languages(
    examples: DataFrame,
    dimensions: int = DIMENSIONS,
    ngram: int = NGRAM,
    max_texts: int = MAX_TEXTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a prototype for each ``lang`` from its distinct texts that contain a letter.

    Languages with more than ``max_texts`` such texts are downsampled to about that many, keeping
    the smallest hashes. Duplicates, nulls and texts without letters never affect a prototype.

    Raises:
        ValueError: If the language count exceeds ``max_languages``, which caps the broadcast size.
    """
    if dimensions % 64 or dimensions < 64 * ngram:
        raise ValueError(
            "The dimensions must be a multiple of 64, and at least 64 per letter."
        )
    labelled = examples.select("text", col("lang").cast("string")).dropna()
    sample = _sample_per_language(
        labelled.where(col("text").rlike(r"\p{L}")), max_texts, max_languages
    )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        totals = defaultdict(int)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_BLOCK):
                block = batch[start : start + TEXTS_PER_BLOCK]
                fixed_point = np.rint(
                    2**24 * compute_profiles(block["text"], dimensions, ngram)
                )
                for lang, profile in zip(
                    block["lang"].to_pylist(), fixed_point.astype(np.int64)
                ):
                    totals[lang] += profile
        return {lang: total for lang, total in totals.items() if total.any()}

    sums = training.sum_vectors(sample, sum_profiles)
    prototypes = np.array(list(sums.values()), float).reshape(len(sums), dimensions)
    return LanguageModel(list(sums), _normalise_rows(prototypes), ngram)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity clipped to [0, 1]) for each full ``text``.

    Ties are broken alphabetically. Null texts and texts without letters get ``und`` and a score of
    0, as do all texts if the model has no languages. Does not shuffle.
    """
    schema = "lang_pred string, score double"
    return frames.with_batch_columns(
        docs, ["text"], _make_classifier(docs, model), schema
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Filter to rows classified as one of ``languages`` (default: any) with score >= ``min_score``."""
    classify = _make_classifier(docs, model)
    flag_col = frames.unique_column_name(docs, "accepted")
    allowed = list(model.languages if languages is None else languages)

    def flag_accepted(texts: pa.Array) -> dict:
        predictions = classify(texts)
        return {
            flag_col: np.isin(predictions["lang_pred"], allowed)
            & (predictions["score"] >= min_score)
        }

    return (
        frames.with_batch_columns(docs, ["text"], flag_accepted, f"{flag_col} boolean")
        .where(col(flag_col))
        .drop(flag_col)
    )


def make_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed pseudorandom vector for each letter, where a set bit represents -1."""
    word_indices = np.arange(dimensions // 64)
    return arrays.splitmix64(code_points.astype(np.int64)[:, None] << 32 | word_indices)


def compute_profiles(texts: pa.Array, dimensions: int, ngram: int) -> np.ndarray:
    """Return the unit-length profile of each text, or a zero vector if it has no letters.

    Each n-gram is weighted by the rounded square root of its count, so repeated words do not
    dominate. Integer weights also keep the sums exact regardless of how texts are batched.
    """
    letters, lengths, alphabet = _encode_letters(texts, ngram)
    ngram_counts = np.maximum(lengths - ngram + 1, 0)
    starts = arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], ngram_counts)
    ngram_ids, vocabulary = _index_ngrams(letters, len(alphabet), starts, ngram)
    text_indices = arrays.parent_indices(ngram_counts)
    flat_indices, occurrences = np.unique(
        ngram_ids * len(texts) + text_indices, return_counts=True
    )
    weights = np.rint(np.sqrt(occurrences))

    vectors = make_letter_vectors(alphabet, dimensions)
    rotated = [
        np.roll(vectors, ngram - 1 - position, axis=1) for position in range(ngram)
    ]
    negative_sums = np.zeros((len(texts), dimensions))
    for start in range(0, len(vocabulary), NGRAMS_PER_BLOCK):
        block = vocabulary[start : start + NGRAMS_PER_BLOCK]
        ngram_vectors = np.bitwise_xor.reduce(
            [lookup[letter_ids] for lookup, letter_ids in zip(rotated, block.T)]
        )
        block_slice = slice(
            *np.searchsorted(
                flat_indices, len(texts) * np.array([start, start + len(block)])
            )
        )
        weight_matrix = np.zeros((len(block), len(texts)), np.float32)
        weight_matrix.put(
            flat_indices[block_slice] - start * len(texts), weights[block_slice]
        )
        negative_sums += weight_matrix.T @ np.unpackbits(
            ngram_vectors.view(np.uint8), axis=1
        ).astype(np.float32)
    return _normalise_rows(
        np.bincount(flat_indices % len(texts), weights, len(texts))[:, None]
        - 2 * negative_sums
    )


def _sample_per_language(
    labelled: DataFrame, max_texts: int, max_languages: int
) -> DataFrame:
    """Sample texts per language, taking cutoffs from a histogram of distinct hashes to avoid a sort."""
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    hash_bin = floor(STEPS_PER_DOUBLING * log2(col("draw") + 1.0))
    binned = labelled.withColumn("draw", text_hash).withColumn("step", hash_bin)
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("step")
    ) - col("count")
    cutoffs = (
        binned.groupBy("lang", "step")
        .agg(count_distinct("draw").alias("count"))
        .withColumn("earlier", preceding_count)
        .where(col("earlier") < max_texts)
        .groupBy("lang")
        .agg(F.max("step"))
        .take(max_languages + 1)
    )
    if len(cutoffs) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    entries = (lit(value) for row in cutoffs for value in row)
    max_bin = create_map(*entries).cast("map<string, bigint>")[col("lang")]
    return binned.where(col("step") <= max_bin).select("text", "lang").distinct()


def _make_classifier(docs: DataFrame, model: LanguageModel) -> frames.BatchFunction:
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)
    labels = np.array([*model.languages, UNDETERMINED])
    ngram = model.ngram

    def classify(texts: pa.Array) -> dict:
        prototypes = broadcast_prototypes.value
        nearest = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if len(prototypes) else 0, TEXTS_PER_BLOCK):
            block = slice(start, start + TEXTS_PER_BLOCK)
            profiles = compute_profiles(texts[block], prototypes.shape[1], ngram)
            cosines = np.einsum("td,ld->tl", profiles, prototypes)
            nearest[block] = np.where(profiles.any(axis=1), cosines.argmax(axis=1), -1)
            scores[block] = cosines.max(axis=1).clip(0, 1)
        return {"lang_pred": labels[nearest], "score": scores}

    return classify


def _encode_letters(
    texts: pa.Array, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased texts as alphabet indices, their encoded lengths, and the alphabet.

    Texts are padded with a space at both ends, and each run of non-letters collapses to one space.
    """
    raw = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalised = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, unique_points)
    ]
    alphabet, alphabet_indices = np.unique(normalised, return_inverse=True)
    index_lookup = np.zeros(unique_points[-1] + 1, np.int32)
    index_lookup[unique_points] = alphabet_indices
    letters = index_lookup[code_points]

    starts = arrays.lengths_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = (letters > 0) | arrays.run_start_mask(letters)
    keep_mask[starts] = True
    return (
        letters[keep_mask],
        np.add.reduceat(keep_mask, starts, dtype=np.int64),
        alphabet,
    )


def _index_ngrams(
    letters: np.ndarray, base: int, starts: np.ndarray, ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the n-grams at ``starts``, returning their ids and the letters for each id."""
    codes = np.zeros(max(len(letters) - ngram + 1, 0), np.int64)
    for position in range(ngram):
        codes = codes * base + letters[position : position + len(codes)]
    encoded = pa.array(codes[starts]).dictionary_encode()
    vocabulary = np.unravel_index(encoded.dictionary.to_numpy(), (base,) * ngram)
    return encoded.indices.to_numpy().astype(np.int64), np.column_stack(vocabulary)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
