"""Per-row report queries that run each operator on a directory of `documents`, `benchmark`, `labels` and `pages` tables.

Large outputs are reported as digests, so that two runs or two implementations can be compared cheaply.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.bpe import Tokenizer, encode_documents
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.language_model import score_corpus
from ordermart.llm.line_dedup import deduplicate_lines
from ordermart.llm.minhash import MinHash
from ordermart.llm.near_duplicates import find_near_duplicates
from ordermart.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from ordermart.llm.quality_classifier import classify_quality
from ordermart.llm.quality_rules import evaluate_quality
from ordermart.llm.sharding import assign_shards
from ordermart.llm.web_archives import read_archives, resolve_revisits, write_archives
from ordermart.sources.scratch import working_folder

FOLDS = 5
QUALITY_THRESHOLD = 0.3
SHARDS = 8


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL for a query that has one. The SQL expects views named after the tables."""
    return (resources.files(__package__) / f"{query_name}.sql").read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a language model trained on the whole corpus."""
    scores_df, _ = score_corpus(read_table(spark, data_dir, "documents"))
    return scores_df


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in a 10-gram shared with the benchmark, and which items match."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(item_ids_csv, 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out the labels of one fold of ids for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    train_labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scores_df = classify_quality(
        read_table(spark, data_dir, "documents"), train_labels_df
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    ).drop("row_key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed."""
    deduplicated_df = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_removed", F.size("removed_runs").alias("n_runs"), "text"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokens_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokens_with_digests(documents: DataFrame) -> DataFrame:
    """Encode documents with the multilingual vocabulary, adding digests of the token ids and decoded bytes."""
    return encode_documents(documents, Tokenizer.from_file(), with_bytes=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "token_ids",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archives and return the record metadata read back for each page."""
    with working_folder(spark, "web-archive") as temp_dir:
        archives = write_archives(read_table(spark, data_dir, "pages"), temp_dir)
        records_df = resolve_revisits(read_archives(archives, with_payloads=False))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign eight byte-balanced shards, co-locating identical texts. Adding a shard would move every boundary."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with the main underlying counts."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the four base kinds, plus all detected spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
