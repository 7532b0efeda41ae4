"""Queries that run each operator on a full table with default settings and report one row per document or result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    avg,
    col,
    count,
    crc32,
    lit,
    nullif,
    octet_length,
    sha2,
    size,
)

from tallyfield.llm import (
    bpe,
    licenses,
    line_dedup,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tallyfield.llm.columns import text_or_empty, word_count
from tallyfield.shared import new_checkpoint_path, stored

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 16
QUERY_ID_STEP = 50
NEIGHBOURS = 5
FOLDS, HELD_OUT_FOLD = 4, 2
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_default_targets(documents: DataFrame) -> DataFrame:
    """Allocate 1.5 times the total word count by round-robin weights 5, 2 and 1, capped at twice each source's size."""
    weighted = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(documents), SOURCE_WEIGHTS
    )
    return mixing.allocate_token_budget(weighted, BUDGET_SHARE, MAX_REPEATS)


def token_report(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, token count, checksums of the token ids and decoded text, and token ids."""
    return bpe.encode_and_decode(
        documents.select("doc_id", "text"), bpe.load_tokenizer(TOKENIZER_FILE)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target, using ``compute_default_targets``."""
    documents = read_table(spark, data_dir, "documents")
    with_size = documents.withColumn("size", word_count(text_or_empty("text")))
    mixed = mixing.mix_sources(
        with_size, compute_default_targets(documents), keep_unused=True
    )
    grouped = mixed.groupBy("doc_id", "size", "source_size", "target")
    return grouped.agg(
        (count("copy") * col("size")).alias("taken"), count("copy").alias("copies")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE
    )
    return groups.select(
        "doc_id",
        simhash.as_hex(col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to shared storage as WARC with deduplicated payloads, then read the records back."""
    warc_dir = new_checkpoint_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0)
    return warc.read_warc(spark, warc_dir).select(
        col("fields")[warc.PAGE_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")[warc.ORIGINAL_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of common lines dropped from each document and the checksum of the remaining text."""
    deduped = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and its language and source thresholds."""
    with_counts = quality.measure(read_table(spark, data_dir, "documents"))
    measured = stored(
        with_counts.select("doc_id", *quality.GROUP_COLUMNS, *quality.COUNT_COLUMNS),
        "quality-counts",
    )
    evaluated = quality.apply_thresholds(measured, quality.learn_thresholds(measured))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the checksums of its token ids and decoded text."""
    return token_report(read_table(spark, data_dir, "documents")).drop("token_ids")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size (with separator), checksum, shard and slot across 16 shards of equal row count."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + 1).alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        manifest, SHARDS, content=["size", "text_crc32"]
    )
    return assignments.select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the standard licences matching all or part of each document, and the line where the first match starts."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "digest",
        "whole_text_license",
        nullif(array_join("licenses", " AND "), lit("")).alias("licenses"),
        size("matches").alias("n_matches"),
        array_min("matches.first_line").alias("first_line"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise(col("embedding")).alias("vector")
    )
    return search.top_inner_products(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, holding out a quarter of the texts and labels from training.

    Training is positive-unlabelled: labels supply only the positive examples and the class prior, never negatives.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    prior = labels.agg(avg((col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positives = toxicity.sample_by_id(
        documents, labels.filter(col("toxic") == 1), toxicity.MAX_POSITIVES
    )
    model = toxicity.train_toxicity(positives, documents.filter(~is_held_out), prior)
    scored = toxicity.score_toxicity(documents, model)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
