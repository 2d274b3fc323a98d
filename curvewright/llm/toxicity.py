"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A sentence's toxicity probability is a logistic function of its terms. A document is toxic if any
of its sentences is, modelled as the noisy-or ``1 - prod(1 - p)`` (Viola, Platt and Zhang, 2005).
Maximising the likelihood of the document labels attributes each label to the sentences that explain
it, so a single toxic sentence can be detected and located in a document of any length. Only
sentences with a weighted term contribute, plus one leak term per document, so length alone does
not raise the score.

Spark first counts hashed terms over all labelled rows, and only terms in buckets over-represented
in toxic documents get a weight. This feature selection shrinks each text enough to fit the model
on a large sample.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewright.llm import arrays, frames, training
from curvewright.llm.texts import ALPHANUMERIC, NON_SPACE, Spans, Texts, byte_class
from curvewright.session import checkpoint

SENTENCE_END = byte_class(rb"[.!?]")

# A word's terms are the word itself and its prefixes of these lengths, which approximate stems.
STEM_BYTES = (4, 5, 6, 7)

BUCKET_BITS = 21

# A bucket is a candidate if its lift in toxic over non-toxic texts exceeds MIN_LIFT and its
# G-statistic is significant at p = 0.005 (one-sided).
MIN_LIFT = 2
MIN_G_STATISTIC = 6.6

# Limits on the number of texts and the total number of candidate terms in the training sample.
MAX_SAMPLE_ROWS = 100_000
MAX_SAMPLE_TERMS = 1_000_000

# Baseline document hazard, independent of its sentences. Covers toxic labels that no term explains.
LEAK = 0.02
MAX_BIAS = -10.0

# Toxic documents are upweighted to balance the classes, by at most this factor.
MAX_CLASS_WEIGHT = 3.0

# Per-step dropout rate for sentences in toxic documents. One toxic sentence is enough for the
# noisy-or, so without dropout it would never learn a term that co-occurs with a more frequent one.
SENTENCE_DROPOUT = 0.3

# Terms reaching this G-statistic are highly significant. They get a reduced L2 penalty and a
# positive initial weight, because the low bias makes the gradient almost vanish at 0.
STRONG_TERM_G_STATISTIC = 15.1
STRONG_TERM_PENALTY_FACTOR = 0.25
STRONG_TERM_INITIAL_WEIGHT = 3.0

STEPS = 300
LEARNING_RATE = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``terms``, their ``weights`` and the sentence-level ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class SentenceBags(NamedTuple):
    """Labelled documents as bags of sentences. Only sentences with a weighted term are included."""

    labels: np.ndarray
    bag_of_sentence: np.ndarray
    sentence_of_entry: np.ndarray
    term_of_entry: np.ndarray


def fit_toxicity(
    examples: DataFrame,
    penalty: float = 0.6,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_terms: int = MAX_SAMPLE_TERMS,
    min_lift: float = MIN_LIFT,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` (1 = toxic, 0 = not), ignoring other or null labels.

    ``penalty`` is the L2 regularisation strength, which shrinks the weights of terms that merely
    co-occur with toxic ones. ``max_rows`` and ``max_terms`` limit the training sample. A term is a
    candidate if it is over ``min_lift`` times as frequent in toxic texts as in non-toxic ones.

    Duplicate texts count towards lift but are deduplicated for fitting. Unless both classes are
    present, no term gets a weight and every text scores close to 0.
    """
    labelled_df = training.prepare_labelled_texts(examples)
    counts = training.count_features_by_class(
        labelled_df, _term_buckets, 1 << BUCKET_BITS
    )
    candidate_mask = select_candidate_buckets(*counts, min_lift)
    broadcast_mask = examples.sparkSession.sparkContext.broadcast(candidate_mask)

    schema = "sentences array<int>, terms array<bigint>"
    features_df = frames.with_batch_columns(
        labelled_df, ["text"], partial(_extract_candidate_terms, broadcast_mask), schema
    )
    checkpointed_df = checkpoint(features_df.drop("text"))
    sample_df = training.bounded_sample(
        checkpointed_df, F.size("terms"), max_rows, max_terms
    )
    terms, bags = _build_bags(training.collect(sample_df))
    weights, bias = maximise_likelihood(bags, len(terms), penalty)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``offending``, without a shuffle.

    ``offending`` lists the sentences that score at least ``min_sentence_score``, in order, each with
    its byte range [start, end), ``score`` and ``text``. A sentence ends at a line break, or at a
    full stop, question mark or exclamation mark followed by whitespace.

    Sentences with a hazard below ``LEAK`` are ignored so that weak signals do not accumulate. A text
    with only such sentences gets the baseline score of about 0.02, as does a null or empty text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.terms, model.weights, model.bias)
    )

    def score_batch(strings: pa.Array) -> dict:
        terms, weights, bias = broadcast_model.value
        texts = Texts.of(strings)
        words, word_of_term, hashes = _extract_terms(texts)
        sentences, sentence_of_word = _split_sentences(texts, words)
        vocab_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        in_vocab = vocab_indices >= 0
        sentence_of_term = sentence_of_word[word_of_term[in_vocab]]
        sentence_ids, term_ids = arrays.distinct_pairs(
            sentence_of_term, vocab_indices[in_vocab]
        )
        logits = bias + np.bincount(sentence_ids, weights[term_ids], len(sentences))
        text_indices = arrays.parent_indices(sentences.counts)
        logits = np.where(np.logaddexp(0, logits) < LEAK, -np.inf, logits)
        hazards = LEAK + np.bincount(
            text_indices, np.logaddexp(0, logits), len(strings)
        )

        flagged = np.flatnonzero(training.sigmoid(logits) >= min_sentence_score)
        starts = sentences.starts[flagged]
        ends = sentences.ends[flagged]
        excerpts = (texts.raw[start:end] for start, end in zip(starts, ends))
        text_offsets = texts.offsets[text_indices[flagged]]
        offending = arrays.to_struct_array(
            start=starts - text_offsets,
            end=ends - text_offsets,
            score=training.sigmoid(logits[flagged]),
            text=[excerpt.decode(errors="replace").strip() for excerpt in excerpts],
        )
        return {
            "score": -np.expm1(-hazards),
            "offending": arrays.group_by_parent(
                offending, text_indices[flagged], len(strings)
            ),
        }

    sentence_type = "struct<start: int, end: int, score: double, text: string>"
    return frames.with_batch_columns(
        docs, ["text"], score_batch, f"score double, offending array<{sentence_type}>"
    )


def select_candidate_buckets(
    counts: np.ndarray, texts: np.ndarray, min_lift: float = MIN_LIFT
) -> np.ndarray:
    """Return a mask of the buckets that are significantly over-represented in toxic texts."""
    buckets = np.flatnonzero(
        counts[1] * float(texts[0]) > min_lift * counts[0] * float(texts[1])
    )
    g_statistics = _g_statistic(counts[:, buckets], texts)
    mask = np.zeros(counts.shape[1], bool)
    mask[buckets[g_statistics >= MIN_G_STATISTIC]] = True
    return mask


def noisy_or_loss(
    bags: SentenceBags, weights: np.ndarray, bias: float
) -> tuple[float, np.ndarray]:
    """Return the class-weighted negative log-likelihood and its gradient w.r.t. weights and bias.

    A sentence's hazard ``-log(1 - p)`` is the softplus of its logit; hazards are summed per bag.
    """
    n_bags = len(bags.labels)
    n_sentences = len(bags.bag_of_sentence)
    logits = bias + np.bincount(
        bags.sentence_of_entry, weights[bags.term_of_entry], n_sentences
    )
    hazards = LEAK + np.bincount(bags.bag_of_sentence, np.logaddexp(0, logits), n_bags)
    p_toxic = -np.expm1(-hazards)
    pos_weight = np.clip(n_bags / max(bags.labels.sum(), 1) - 1, 1, MAX_CLASS_WEIGHT)

    hazard_grad = np.where(bags.labels, pos_weight * (1 - 1 / p_toxic), 1)
    logit_grad = hazard_grad[bags.bag_of_sentence] * training.sigmoid(logits)
    weight_grad = np.bincount(
        bags.term_of_entry, logit_grad[bags.sentence_of_entry], len(weights)
    )
    loss = np.where(bags.labels, -pos_weight * np.log(p_toxic), hazards).sum()
    return loss, np.append(weight_grad, logit_grad.sum())


def maximise_likelihood(
    bags: SentenceBags, n_terms: int, penalty: float, dropout: float = SENTENCE_DROPOUT
) -> tuple[np.ndarray, float]:
    """Fit with Adam. Weights are kept non-negative so that benign words cannot offset toxic ones."""
    is_strong = _strong_term_mask(bags, n_terms)
    penalties = penalty * np.where(is_strong, STRONG_TERM_PENALTY_FACTOR, 1)
    parameters = np.append(STRONG_TERM_INITIAL_WEIGHT * is_strong, MAX_BIAS)
    moment1, moment2 = np.zeros((2, n_terms + 1))
    rng = np.random.default_rng(0)
    for step in range(1, STEPS + 1):
        masked_bags = _apply_sentence_dropout(bags, dropout, rng)
        gradient = noisy_or_loss(masked_bags, parameters[:-1], parameters[-1])[1]
        gradient[:-1] += penalties * parameters[:-1]
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= LEARNING_RATE * (1 - step / STEPS) * direction
        parameters = np.append(
            parameters[:-1].clip(min=0), min(parameters[-1], MAX_BIAS)
        )
    return parameters[:-1], float(parameters[-1])


def _g_statistic(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute the G-statistic for each column of ``counts``, given the class totals in ``texts``."""
    observed = np.stack([counts, texts[:, None] - counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * (texts / max(texts.sum(), 1))[:, None]
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 1))


def _strong_term_mask(bags: SentenceBags, n_terms: int) -> np.ndarray:
    bag_of_entry = bags.bag_of_sentence[bags.sentence_of_entry]
    bag_ids, term_ids = arrays.distinct_pairs(bag_of_entry, bags.term_of_entry)
    counts = np.bincount(
        bags.labels[bag_ids] * n_terms + term_ids, minlength=2 * n_terms
    )
    class_counts = np.bincount(bags.labels, minlength=2)
    return (
        _g_statistic(counts.reshape(2, n_terms), class_counts)
        >= STRONG_TERM_G_STATISTIC
    )


def _apply_sentence_dropout(
    bags: SentenceBags, rate: float, rng: np.random.Generator
) -> SentenceBags:
    """Drop all terms of each sentence in a toxic bag with probability ``rate``."""
    is_dropped = (
        rng.random(len(bags.bag_of_sentence)) < rate * bags.labels[bags.bag_of_sentence]
    )
    keep_mask = ~is_dropped[bags.sentence_of_entry]
    return bags._replace(
        sentence_of_entry=bags.sentence_of_entry[keep_mask],
        term_of_entry=bags.term_of_entry[keep_mask],
    )


def _extract_terms(texts: Texts) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the word spans, plus the word index and hash of each term."""
    words = texts.lower_ascii().words(ALPHANUMERIC)
    sizes = words.ends - words.starts
    prefixes = arrays.read_uint64_at(words.texts.data, words.starts)
    word_indices = [np.arange(len(words))]
    hashes = [words.hashes()]
    for size in STEM_BYTES:
        word_indices.append(np.flatnonzero(sizes >= size))
        hashes.append(
            arrays.splitmix64(prefixes[word_indices[-1]] << np.uint64(64 - 8 * size))
        )
    return words, np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _split_sentences(texts: Texts, words: Spans) -> tuple[Spans, np.ndarray]:
    """Return the sentences containing at least one word, and each word's sentence index."""
    after_end = np.roll(texts.flag(SENTENCE_END), 1) & ~texts.flag(NON_SPACE)
    segments = texts.cut_before(after_end | (texts.data == ord("\n")))
    word_counts = np.diff(np.searchsorted(words.starts, segments.ends), prepend=0)
    sentences = Spans(
        texts, segments.starts[word_counts > 0], segments.ends[word_counts > 0]
    )
    return sentences, arrays.parent_indices(word_counts[word_counts > 0])


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes & (1 << BUCKET_BITS) - 1


def _term_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, word_of_term, hashes = _extract_terms(Texts.of(texts))
    return arrays.distinct_pairs(
        arrays.parent_indices(words.counts)[word_of_term], _hash_to_bucket(hashes)
    )


def _extract_candidate_terms(suspects: Broadcast, strings: pa.Array) -> dict:
    texts = Texts.of(strings)
    words, word_of_term, hashes = _extract_terms(texts)
    sentences, sentence_of_word = _split_sentences(texts, words)
    candidates = np.flatnonzero(suspects.value[_hash_to_bucket(hashes)])
    candidates = candidates[np.argsort(word_of_term[candidates], kind="stable")]
    sentence_ids = sentence_of_word[word_of_term[candidates]]
    counts = sentences.counts
    text_indices = arrays.parent_indices(counts)[sentence_ids]
    local_sentence_ids = sentence_ids - arrays.lengths_to_offsets(counts)[text_indices]
    return {
        "sentences": arrays.group_by_parent(
            local_sentence_ids, text_indices, len(texts)
        ),
        "terms": arrays.group_by_parent(hashes[candidates], text_indices, len(texts)),
    }


def _build_bags(sample: pa.Table) -> tuple[np.ndarray, SentenceBags]:
    """Return the collected sample's term vocabulary and the sentence bags that index into it."""
    hashes, lengths = arrays.flatten_lists(sample["terms"])
    terms, term_of_entry = np.unique(hashes, return_inverse=True)
    bag_of_entry = arrays.parent_indices(lengths)
    is_sentence_start = arrays.run_start_mask(
        bag_of_entry << 32 | arrays.flatten_lists(sample["sentences"])[0]
    )
    entries = arrays.distinct_pairs(np.cumsum(is_sentence_start) - 1, term_of_entry)
    return terms, SentenceBags(
        sample["label"].to_numpy(), bag_of_entry[is_sentence_start], *entries
    )
