"""Test the report queries and the end-to-end pipeline on the sample tables."""

import hashlib
import re
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordermart.llm import queries
from ordermart.llm.bpe import Tokenizer
from ordermart.llm.personal_data import find_personal_data
from ordermart.llm.quality_rules import text_statistics
from tests.comparison import assert_same_result, assert_same_rows, connect_duckdb
from tests.llm.corpora import (
    corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


def run_query_with_labels(spark, data_dir, query):
    return (
        query(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_duplicate_groups", "archive_round_trip"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = connect_duckdb(sample_dir).sql(queries.get_reference_sql(name))
    assert_same_result(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_classifier_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    scored = run_query_with_labels(spark, sample_dir, queries.quality_scores)
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == scored.quality)[scored.held_out].mean() > 0.95

    scored.assign(quality=scored.quality ^ scored.held_out)[
        ["doc_id", "quality"]
    ].astype("int64").to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = run_query_with_labels(spark, str(tmp_path), queries.quality_scores)
    assert_same_rows(
        zip(rescored.doc_id, rescored.score), zip(scored.doc_id, scored.score)
    )


def test_quality_rules_agree_with_unseen_labels(spark, sample_dir):
    result = run_query_with_labels(spark, sample_dir, queries.quality_verdicts).query(
        "n_words >= 50"
    )
    assert (result.kept == result.quality).mean() > 0.99


def test_reports_pii_counts_and_spans(spark, tmp_path):
    # The contact details are synthetic.
    corpus(spark, [(1, "é a@b.c ssn 123-45-6789 1.2.3.4"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.personal_data_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(b"email:2:7,ip:24:31").hexdigest(),
            "email:2:7,ssn:12:23,ip:24:31",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


@pytest.mark.parametrize("operator", [find_personal_data, text_statistics])
def test_per_document_operators_avoid_shuffles_and_python_udfs(
    spark, sample_dir, capsys, operator
):
    operator(queries.read_table(spark, sample_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert "struct<doc_id:bigint,text:string>" in plan
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_tokens_and_digests_use_one_python_worker_per_task(spark, capsys):
    tokens = queries.tokens_with_digests(corpus(spark, make_edge_case_rows()))
    tokens.explain()
    assert re.findall(r"\w*(?:Python|Arrow|Pandas)\w*", capsys.readouterr().out) == [
        "MapInArrow"
    ]

    def make_expected_row(doc_id, text, ids):
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests, ids

    doc_ids, texts = zip(
        *((doc_id, text or "") for doc_id, text in make_edge_case_rows())
    )
    assert tokens.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert_same_rows(
        tokens.collect(),
        map(
            make_expected_row,
            doc_ids,
            texts,
            Tokenizer.from_file().encode(texts).to_pylist(),
        ),
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    boilerplate = generate_prose(99, 12)
    rows_to_drop = [
        (10, generate_prose(10).upper().replace(" ", "!! ")),
        (11, f"{boilerplate}\n{generate_prose(1, 200)}"),
        (12, replace_random_words(generate_prose(2, 200), 1, 0)),
        (13, f"{generate_prose(13)} {generate_prose(50, 10)}"),
    ]
    rows = [
        (1, f"{boilerplate}\n{generate_prose(1, 200)}"),
        (2, f"{generate_prose(2, 200)}\n{boilerplate}"),
        *rows_to_drop,
        *make_edge_case_rows(),
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_prose(50, 20)]}),
        tmp_path / "benchmark.parquet",
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).toArrow()
    texts = [
        text.decode()
        for text in Tokenizer.from_file().decode(result["token_ids"]).to_pylist()
    ]
    long_edge_case_rows = {
        row for row in make_edge_case_rows() if row[1] and len(set(row[1].split())) > 50
    }
    assert_same_rows(
        zip(result["doc_id"].to_pylist(), texts),
        [rows[0], (2, generate_prose(2, 200)), *long_edge_case_rows],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": ["item"]}), tmp_path / "benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_readme_example_runs(spark, sample_dir, tmp_path):
    (code,) = re.findall(
        r"```python\n(.*?)```",
        Path(queries.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(
        code.replace('"tables/', f'"{sample_dir}/').replace('"out/', f'"{tmp_path}/'),
        {},
    )
