"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Extra columns are packed into a struct where an operator's output could overwrite them.
Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct

from tallyfield.llm import line_dedup, mixing, quality, queries, simhash
from tallyfield.session import build_session
from tallyfield.shared import new_checkpoint_path
from tallyfield.sources.files import HadoopFolder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, empty, short and repetitive texts, and outliers within each language and source."""
    return quality.filter_by_quality(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate common lines across documents and update ``n_chars``. Keeps all rows; null text becomes empty."""
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("row")
    deduplicated_df = line_dedup.drop_common_lines(
        docs.select(metadata, "doc_id", "text")
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduplicated_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Null counts as a source; repeated documents keep their id."""
    packed_df = docs.select(struct("*").alias("row"), "doc_id", "source", "text")
    return mixing.mix_sources(packed_df, queries.compute_default_targets(docs)).select(
        "row.*"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, token count and checksums for every row, including duplicates. Null text has no tokens."""
    return queries.token_report(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def _find_successful_attempt(spark: SparkSession, folder: str) -> str | None:
    attempts = (f"{folder}/{name}" for name in HadoopFolder(spark, folder).names())
    return next(
        (
            attempt
            for attempt in attempts
            if "_SUCCESS" in HadoopFolder(spark, attempt).names()
        ),
        None,
    )


def resume_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, skipping stages already completed under ``output_dir``.

    Each stage attempt writes to its own Parquet directory, so an interrupted run loses only the stage in progress.
    Use a separate ``output_dir`` for each input dataset.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if (
            stage_path := _find_successful_attempt(spark, f"{output_dir}/{name}")
        ) is None:
            stage_path = f"{output_dir}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing each result to the shared directory."""
    return resume_pipeline(spark, sf_dir, new_checkpoint_path(spark, "corpus"))


def main() -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the tokens of a training mix."
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for all stages' results; finished ones are reused",
    )
    options = parser.parse_args()
    tokens_df = resume_pipeline(build_session(), options.input, options.output)
    tokens_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
