"""Deduplicate runs of lines, keeping the first occurrence, using only built-in Spark operations.

The corpus, ordered by document id, forms one sequence of line ids. Its suffix array gives the longest
previously seen run starting at each line. Two optimizations shrink the sequence without changing the
result: a duplicate text is a single duplicate run, and a unique line terminates every run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.documents import select_id_and_text, text_or_empty
from ordermart.llm.suffix_array import SuffixArray
from ordermart.llm.words import NOT_SPACE
from ordermart.operators.joins import lookup
from ordermart.operators.reshape import with_optimizer_barrier
from ordermart.sources.scratch import Materializer, materialize, working_tables

# Shorter runs, such as a heading or a closing brace, repeat by chance and should be kept.
MIN_RUN_CHARS = 20


def deduplicate_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = MIN_RUN_CHARS
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed`, `removed_runs` and the deduplicated `text` for every row.

    Lines are split on LF and compared exactly. A maximal run of lines that also starts earlier, in the same
    document or in one with a smaller id, is removed if it has at least `min_lines` lines and `min_chars`
    characters, including internal newlines. `removed_runs` holds the zero-based `start` and exclusive
    `end` line of each removed run; runs may overlap.

    Null or empty text has no lines and is left unchanged. Null ids sort last, and ties are broken by the
    text digest. Rows with the same id and text are treated as one document and get the same result.
    """
    return _remove_duplicate_runs(documents, [], min_lines, min_chars)


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 1, min_chars: int = MIN_RUN_CHARS
) -> DataFrame:
    """Deduplicate lines as in `deduplicate_lines`, preserving all input columns.

    Documents left blank by deduplication are dropped. `n_chars`, if present, is recomputed for changed text.
    """
    deduplicated = _remove_duplicate_runs(
        documents, documents.drop("text").columns, min_lines, min_chars
    )
    is_changed = F.col("n_removed") > 0

    def restore_column(name: str) -> Column:
        if name == "n_chars":
            length = F.length("text").cast(documents.schema[name].dataType)
            return F.when(is_changed, length).otherwise(F.col("carried")[name])
        return F.col("text") if name.lower() == "text" else F.col("carried")[name]

    remaining = deduplicated.filter(~is_changed | F.col("text").rlike(NOT_SPACE))
    return remaining.select(
        *(restore_column(name).alias(name) for name in documents.columns)
    )


def _remove_duplicate_runs(
    documents: DataFrame, passthrough_cols: list[str], min_lines: int, min_chars: int
) -> DataFrame:
    with working_tables(documents.sparkSession, "line-dedup") as materializer:
        first_occurrences = materialize(
            _find_duplicate_runs(select_id_and_text(documents), materializer),
            "repeated-runs",
        )

    passthrough = (
        [
            F.struct(
                *(f"`{name.replace('`', '``')}`" for name in passthrough_cols)
            ).alias("carried")
        ]
        if passthrough_cols
        else []
    )
    projected = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *passthrough
    )
    joined = lookup(
        projected.withColumn("digest", _digest(text_or_empty())),
        first_occurrences,
        "digest",
    )

    text = F.col("text")
    lines = F.col("lines")
    runs = F.col("removed_runs")
    with_lines = joined.select(
        "*",
        with_optimizer_barrier(
            {"lines": F.when(text != "", F.split(text, "\n")).otherwise(F.array())}
        ),
    )
    full_text_run = F.array(
        F.struct(F.lit(0).alias("start"), F.size(lines).alias("end"))
    )
    duplicate_runs = F.when(
        F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("repeats")
    ).otherwise(full_text_run)

    def meets_min_length(run: Column) -> Column:
        prefix = F.slice(
            lines, run.start + 1, F.least(run.end - run.start, F.lit(min_chars + 1))
        )
        return (run.end - run.start >= max(min_lines, 1)) & (
            F.length(F.array_join(prefix, "\n")) >= min_chars
        )

    with_runs = with_lines.select(
        "*",
        with_optimizer_barrier(
            {
                "removed_runs": F.filter(
                    F.coalesce(duplicate_runs, F.array()), meets_min_length
                )
            }
        ),
    )
    deduplicated = with_runs.select(
        "*", with_optimizer_barrier({"kept": _lines_outside_runs(lines, runs)})
    )
    return deduplicated.select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size("kept")).cast("long").alias("n_removed"),
        runs,
        F.when(F.size(runs) > 0, F.array_join("kept", "\n"))
        .otherwise(text)
        .alias("text"),
        *projected.drop("doc_id", "text").columns,
    )


def _find_duplicate_runs(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each distinct text's `digest`, `first_id` and the maximal `repeats` in its first occurrence."""
    line_digests = F.transform(F.split("text", "\n"), lambda line: _digest(line))
    hashed = texts.select(
        "doc_id", _digest(F.col("text")).alias("digest"), line_digests.alias("lines")
    )
    distinct_texts = materializer(
        hashed.groupBy("digest", "lines").agg(F.min("doc_id").alias("first_id"))
    )

    # Append a null separator to each text; it takes up a position, so runs cannot cross text boundaries.
    sorted_texts = distinct_texts.orderBy(F.col("first_id").asc_nulls_last(), "digest")
    lines = sorted_texts.select(
        "digest",
        F.posexplode(F.concat("lines", F.array(F.lit(None)))).alias("number", "line"),
    )
    lines = materializer(
        lines.withColumn("position", F.monotonically_increasing_id())
    ).filter(F.col("line").isNotNull())

    spans = lines.groupBy("line").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    duplicate_lines = spans.filter(F.col("first") < F.col("last")).select(
        "line", "first", F.col("first").alias("symbol")
    )
    sequence = lookup(
        lines.select("line", "position"), duplicate_lines, "line", "inner"
    )
    repeats = (
        SuffixArray.build(sequence, materializer)
        .longest_repeats()
        .join(lines, "position")
    )

    run_struct = F.struct(
        F.col("number").alias("start"),
        (F.col("number") + F.col("length")).cast("int").alias("end"),
    )
    runs_by_text = repeats.groupBy("digest").agg(
        F.sort_array(F.collect_list(run_struct)).alias("runs")
    )
    # Run ends are non-decreasing, so a run is contained in another only if the previous run has the same end.
    maximal_runs = F.filter(
        "runs", lambda run, i: ~run.end.eqNullSafe(F.get("runs", i - 1).end)
    )
    return distinct_texts.join(runs_by_text, "digest", "left").select(
        "digest", "first_id", maximal_runs.alias("repeats")
    )


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. Run starts and ends must both be increasing."""

    def slice_gap(index: Column) -> Column:
        start = F.coalesce(F.get(runs, index - 1).end, F.lit(0))
        stop = F.coalesce(F.get(runs, index).start, F.size(lines))
        return F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), slice_gap))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))
