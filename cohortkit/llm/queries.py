"""Corpus operators with production settings, each a function of a session and an input folder.

The folder contains ``documents.parquet`` and, where needed, ``labels.parquet`` and
``benchmark.parquet``. Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import bpe, quality
from cohortkit.llm.decontamination import with_leaks
from cohortkit.llm.fingerprints import fit_lexicon, with_fingerprint
from cohortkit.llm.language_model_fit import fit_katz
from cohortkit.llm.near_duplicates import find_duplicate_classes
from cohortkit.llm.pseudonyms import pseudonymize
from cohortkit.llm.repeats import remove_repeats
from cohortkit.llm.token_counts import count_tokens
from cohortkit.llm.token_store import write_token_store
from cohortkit.runtime import with_tuned_shuffles
from cohortkit.sources.files import child, create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2

# Anyone can reverse pseudonyms made with the sample key. Set the option to a secret for real data.
PSEUDONYM_KEY_OPTION = "spark.cohortkit.pseudonym.secret"
SAMPLE_PSEUDONYM_KEY = "sample key, not secret"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return with_tuned_shuffles(spark.read.parquet(child(folder, f"{name}.parquet")))


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB SQL reference implementation for the tests."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def tokenizer_path(name: str) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to the sample key."""
    return spark.conf.get(PSEUDONYM_KEY_OPTION, SAMPLE_PSEUDONYM_KEY)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality classifier on a 75% split of the labels."""
    labels = table(spark, folder, "labels").filter(~_is_quality_holdout())
    return quality.fit_quality(
        table(spark, folder, "documents"), labels, metadata=["n_chars"]
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the model's context length."""
    counts_df = count_tokens(
        table(spark, folder, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_store_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, and read back each document's location and checksum."""
    store = write_token_store(
        table(spark, folder, "documents"),
        tokenizer_path(TRAINING_TOKENIZER),
        create_scratch_folder(spark, "token-store"),
        END_OF_DOCUMENT,
    )
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII with pseudonyms, and flag the documents that contained any."""
    pseudonymized = pseudonymize("text", pseudonym_key(spark)).alias("text")
    comparison_df = table(spark, folder, "documents").select(
        "doc_id", F.col("text").alias("raw"), pseudonymized
    )
    return comparison_df.selectExpr(
        "doc_id", "text", "NOT (text <=> raw) AS has_personal_data"
    )


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's packed token ``ids``, with digests of the ids and decoded text."""
    encoded_df = bpe.encode(docs, tokenizer_path(TRAINING_TOKENIZER), decoded=True)
    digests = {f"{name}_sha256": F.sha2(name, 256) for name in ("ids", "decoded")}
    return encoded_df.withColumns(digests).drop("decoded")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text, and return digests of the token ids and decoded text."""
    return encode_and_decode(table(spark, folder, "documents")).drop("ids")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_classes(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon fitted on the same corpus."""
    docs = table(spark, folder, "documents")
    return with_fingerprint(docs, fit_lexicon(docs)).select("doc_id", "fingerprint")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of leaked benchmark items and maximum containment score."""
    leaks_df = with_leaks(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "coalesce(array_max(leaks.containment), 0) AS containment",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all texts with a Katz bigram model trained on an 80% split."""
    docs = table(spark, folder, "documents")
    is_holdout = _in_fold(1, 5)
    model = fit_katz(
        docs.filter(~is_holdout), create_scratch_folder(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = table(spark, folder, "documents").select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        quality_model(spark, folder).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )
