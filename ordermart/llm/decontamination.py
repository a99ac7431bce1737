"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.documents import text_or_empty, exclude_rows
from ordermart.llm.phrase_index import build_index, find_phrases, indexed_documents
from ordermart.llm.words import LETTER_OR_DIGIT
from ordermart.operators.joins import lookup
from ordermart.operators.reshape import with_optimizer_barrier
from ordermart.sources.scratch import materialize, working_folder

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index of the documents and run `search_benchmark` against it."""
    with working_folder(documents.sparkSession, "phrase-index") as folder:
        return materialize(
            search_benchmark(
                build_index(documents, folder), benchmark, window_words, slop
            ),
            "overlap",
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns."""
    return exclude_rows(
        documents,
        find_contamination(documents, benchmark, window_words, slop).filter(
            "contaminated"
        ),
    )


def search_benchmark(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` per indexed row.

    `benchmark` must have `item_id` and `text` columns. Each item is split into n-grams of `window_words`
    words; shorter items are matched whole. A match may contain up to `slop` inserted words. `spans` holds
    the word ranges of all matches, `n_hit` the number of words they cover, and `item_ids` the matched items.

    Null or empty text has no words in either input. Rows with null or duplicate ids each get their own
    result. Items with a null id count towards `n_hit` but are not listed, and duplicate items count once.
    """
    ngrams = _benchmark_ngrams(benchmark, window_words)
    phrases = (
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrases = materialize(phrases, "phrases")
    phrase_items = lookup(ngrams.distinct(), phrases, "terms", "inner").drop("terms")

    matches = lookup(
        find_phrases(index, phrases, slop), phrase_items, "phrase_id", "inner"
    )
    hits = matches.groupBy("segment", "ordinal").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    joined = indexed_documents(index).join(hits, ["segment", "ordinal"], "left")
    joined = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    )
    n_hit = _count_covered_words(F.col("spans")).alias("n_hit")
    contaminated = (F.size("spans") > 0).alias("contaminated")
    return joined.select(
        "doc_id", "row_key", "n_words", n_hit, "item_ids", "spans", contaminated
    )


def _benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = with_optimizer_barrier(
        {"words": F.regexp_extract_all(lowercased, F.lit(f"{LETTER_OR_DIGIT}+"), 0)}
    )
    items = benchmark.select("item_id", words).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", F.explode(ngrams).alias("terms"))


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        n_covered = acc.words + max_end - F.greatest(acc.reach, span.start)
        return F.struct(n_covered.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), merge_span
    ).words
