"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output and the directory of corpus tables.
Its result is written to Parquet and read back, so losing an executor recomputes at most one stage's
tasks.

Every stage processes texts of any length without truncation and returns empty output for empty
input. All stages except the last preserve every column, regardless of its name or null values.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import queries
from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.near_duplicates import drop_near_duplicates
from cohortkit.llm.pseudonyms import pseudonymize_documents
from cohortkit.llm.quality import drop_low_quality
from cohortkit.runtime import build_session
from cohortkit.sources.files import child, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Null text is scored as empty text, and duplicate rows are all kept or all dropped. If no label
    is 0, nothing is dropped.
    """
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Null and blank texts form one cluster, null IDs sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are all kept
    or all dropped.
    """
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII, adjusting ``n_chars`` when a replaced month name changes the text length.

    All rows are kept, including duplicates. A null text or ``n_chars`` stays null.
    """
    n_chars = F.col("n_chars")
    text_length = F.coalesce(F.length("text"), F.lit(0))
    key = queries.pseudonym_key(spark)
    result_df = pseudonymize_documents(
        docs.withColumn("n_chars", n_chars - text_length), key
    )
    return result_df.withColumn("n_chars", n_chars + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ``ids``, with digests of the IDs and the decoded text.

    Each input row yields one output row, and ``doc_id`` is the only input column retained. Null or
    empty text produces no tokens.
    """
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. If it is
    omitted, results go to a scratch directory that lasts until the application ends.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(child(output_dir, name), compression="zstd")
        docs = spark.read.schema(result_df.schema).parquet(child(output_dir, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    if queries.pseudonym_key(spark) == queries.SAMPLE_PSEUDONYM_KEY:
        parser.error(f"set the Spark option {queries.PSEUDONYM_KEY_OPTION} to a secret")
    run(spark, args.corpus, args.output)


if __name__ == "__main__":
    main()
