"""Clean raw documents and tokenize them into a training corpus.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

`<tables>` contains `documents.parquet` and `benchmark.parquet`. Every stage except the last returns the
retained documents with all their columns. Edge-case handling is defined by the underlying operators.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.line_dedup import drop_repeated_lines
from ordermart.llm.near_duplicates import drop_near_duplicates
from ordermart.llm.quality_rules import drop_low_quality
from ordermart.llm.queries import read_table, tokens_with_digests
from ordermart.session import build_session
from ordermart.sources.parquet_files import write_parquet
from ordermart.sources.scratch import new_scratch_path, working_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality texts and those under 50 words, including null and empty ones. Rules apply per row."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents left empty. Null and empty inputs pass through."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or a null id pass through."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts pass through."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and hash the decoded text for round-trip validation. Null and empty texts have no tokens."""
    return tokens_with_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the stages in order, materializing intermediate results, and write the output to a new directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark, "corpus-stages") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_parquet(
            final_stage(spark, docs, sf_dir),
            output_path or new_scratch_path(spark, "corpus"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
