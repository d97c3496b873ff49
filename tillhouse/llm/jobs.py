"""Jobs that run the corpus operators on a data folder with production parameters.

The folder must contain the Parquet tables that the job reads: ``documents`` (doc_id, text, lang),
``labels`` (doc_id, toxic), ``embeddings`` (vec_id, embedding, label) or ``files`` (doc_id, path,
text). Jobs that train a model hold out a fixed fold of the documents and flag it, so that accuracy
can be evaluated from the output. Token ids and texts are reported as digests, which allows two runs
to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from tillhouse.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    licenses,
    ngram_model,
    packing,
    simhash,
    token_counts,
    toxicity,
)
from tillhouse.llm.tokenizer import BroadcastTokenizer
from tillhouse.operators.sizing import ensure_parallelism

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Holdout fold per model as (fold_index, num_folds), where the fold is crc32(doc_id) % num_folds.
LANGUAGE_FOLD = (0, 5)
TOXICITY_FOLD = (1, 3)
NGRAM_FOLD = (2, 7)

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(fold_index: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold; false if its id is null."""
    fold = crc32(col("doc_id").cast("string")) % num_folds
    return fold.eqNullSafe(fold_index).alias("held_out")


def fit_toxicity_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    labels = read_table(spark, folder, "labels").filter(~is_held_out(*TOXICITY_FOLD))
    return toxicity.fit_lexicon(read_table(spark, folder, "documents"), labels)


def fit_language_model(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.fit(docs.filter(~is_held_out(*LANGUAGE_FOLD)))


def build_checksummed_pieces(
    docs: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Split documents into pieces for packing and add an ``ids_crc32`` checksum of their ids."""
    tokenizer = BroadcastTokenizer(docs.sparkSession, PACKING_TOKENIZER, tokenizers)
    return packing.split_into_pieces(docs, tokenizer).withColumn(
        "ids_crc32", crc32("ids")
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"), "doc_id")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences of at most 2048 tokens and return their positions."""
    return packing.pack_pieces(
        build_checksummed_pieces(_read_documents(spark, folder), tokenizers).drop("ids")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, flagging documents too far from every known language."""
    model = fit_language_model(read_table(spark, folder, "documents"))
    predictions = language_id.identify_languages(
        _read_documents(spark, folder).select("doc_id", "text"), model
    )
    return predictions.select(
        "doc_id", is_held_out(*LANGUAGE_FOLD), "lang_pred", "score", "rejected"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    hex_fingerprint = expr("lower(lpad(hex(fingerprint), 16, '0'))")
    return simhash.find_near_copies(_read_documents(spark, folder)).withColumn(
        "fingerprint", hex_fingerprint
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the labels."""
    scored = toxicity.score(
        _read_documents(spark, folder), fit_toxicity_lexicon(spark, folder)
    )
    return scored.select("doc_id", is_held_out(*TOXICITY_FOLD), "score", "predicted")


def bpe_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BroadcastTokenizer(spark, BYTE_TOKENIZER, tokenizers)
    docs = _read_documents(spark, folder).select("doc_id", "text")
    return bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        expr("sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256"),
        expr("sha2(decoded, 256) AS decoded_sha256"),
    )


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's licence, falling back to that of the nearest ancestor folder."""
    return licenses.scan_licenses(read_table(spark, folder, "files"))


def tokens_by_context_limit(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """For each context limit, count documents of that length and tokens kept after truncation.

    Every row also includes the corpus totals and exact length quantiles (``length_p50`` and so on).
    """
    tokenizer = BroadcastTokenizer(spark, BYTE_TOKENIZER, tokenizers)
    histogram = token_counts.length_histogram(_read_documents(spark, folder), tokenizer)
    quantiles = {
        f"length_p{percentile}": percentile / 100 for percentile in LENGTH_PERCENTILES
    }
    lengths = dict(
        token_counts.length_quantiles(histogram, list(quantiles.values())).collect()
    )
    quantile_columns = {
        name: lit(lengths.get(quantile)).cast("bigint")
        for name, quantile in quantiles.items()
    }
    return token_counts.context_limits(histogram).withColumns(quantile_columns)


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the n-gram and add-one unigram models."""
    docs = _read_documents(spark, folder)
    model = ngram_model.fit(docs.filter(~is_held_out(*NGRAM_FOLD)))
    train_tokens = lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return ngram_model.score(docs, model).select(
        "doc_id",
        is_held_out(*NGRAM_FOLD),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vector's near duplicates within its label and flag the vectors to keep."""
    return embedding_dedup.find_near_duplicates(read_table(spark, folder, "embeddings"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id kept for each document's duplicate group and its normalised text digest."""
    digest = sha2(exact_dedup.normalize_text(col("text")), 256)
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents"), text_sha256=digest
    )
