"""Jobs that apply the corpus operators to a data directory. Each takes (spark, data_dir).

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Jobs that train a
classifier hold out one fold of the documents, chosen by a checksum of the id, and flag it so that
accuracy can be evaluated.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
)

from curvewright.llm import (
    bpe,
    decontamination,
    frames,
    language,
    near_duplicates,
    neighbours,
    passages,
    quality,
    sharding,
    toxicity,
    vector_codes,
)
from curvewright.llm.inputs import default_vocabulary_path, read
from curvewright.session import prepare_lookup, checkpoint


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and a matched-item digest.

    ``hit_words`` lists the matches as zero-based, end-exclusive ranges of word indices.
    """
    marked = decontamination.mark_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    items_hash = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    counts = "n_words", "n_hit", _size("item_ids", "n_items")
    ranges = transform("hit_spans", lambda span: concat_ws("-", span.start, span.end))
    hit_words = array_join(ranges, ",").alias("hit_words")
    return marked.select(
        "doc_id", *counts, items_hash, "contaminated", "longest_match", hit_words
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    documents = read(spark, data_dir, "documents")
    return near_duplicates.mark_near_duplicates(
        documents, shingle_words=3, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, with a decision threshold of 0.3."""
    documents = _with_holdout_flag(
        read(spark, data_dir, "documents"), folds=5, held_out=0
    )
    model = quality.fit_quality(
        _training_examples(documents, read(spark, data_dir, "labels"), "quality")
    )
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", "held_out", "score", _prediction_column(0.3))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine of each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 50 == 0), k=5
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read(spark, data_dir, "documents")
    return bpe.encode(
        documents, vocabulary or default_vocabulary_path(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability (threshold 0.7) and first offending span."""
    documents = _with_holdout_flag(
        read(spark, data_dir, "documents"), folds=3, held_out=1
    )
    model = toxicity.fit_toxicity(
        _training_examples(documents, read(spark, data_dir, "labels"), "toxic")
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        "held_out",
        "score",
        _prediction_column(0.7),
        _size("offending", "n_offending"),
        get("offending", 0)["text"].alias("first_offending"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more were added.

    ``size`` is the text's byte length plus one separator. Null text counts as empty (checksum 0).
    """
    records = read(spark, data_dir, "documents").select(
        "doc_id",
        (length(frames.to_utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(frames.to_utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    weights = sharding.equal_shard_weights(shards)
    sharded = sharding.assign_shards(records, "doc_id", weights, ["size", "text_crc32"])
    scale_out_shard = sharding.shard_for_key(
        "doc_id", sharding.equal_shard_weights(shards + 1)
    )
    return sharded.select(
        *records.columns, "shard", "slot", scale_out_shard.alias("grown_shard")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur in an earlier document."""
    deduped = passages.cut_repeated_passages(read(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "text",
        _size("removed_spans", "n_removed_passages"),
        "n_removed_words",
        (col("n_removed_words") > 0).alias("has_repeats"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, scored by cosine similarity to the language's prototype."""
    documents = _with_holdout_flag(
        read(spark, data_dir, "documents"), folds=5, held_out=0
    )
    model = language.fit_languages(documents.where(~col("held_out")))
    predictions = language.identify_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 16-byte code and error, its label's total error, and a codebook digest.

    The total shows which labels are quantised poorly; null labels form one group. The digest
    identifies the codebooks needed to decode the codes.
    """
    vectors = read(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    encoded = vector_codes.encode_vectors(vectors, codebooks)
    # Wrap the label in a struct to make the join null-safe.
    codes = checkpoint(
        encoded.select("vec_id", "code", "error", struct("label").alias("group"))
    )
    label_errors = codes.groupBy("group").agg(F.sum("error").alias("label_error"))
    components = ",".join(map(str, codebooks.entries.flat))
    return codes.join(prepare_lookup(label_errors), "group").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def _with_holdout_flag(documents: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Add ``held_out``. Rows with a null id get a null flag and are excluded from training."""
    fold = crc32(col("doc_id").cast("string")) % folds
    return documents.withColumn("held_out", fold == held_out)


def _training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Join the texts in the training split to their distinct non-null labels."""
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label")).dropna().distinct()
    )
    train_docs = documents.where(~col("held_out")).select("doc_id", "text")
    return train_docs.join(prepare_lookup(valid_labels), "doc_id")


def _prediction_column(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def _size(column: str, name: str) -> Column:
    return size(column).cast("bigint").alias(name)
