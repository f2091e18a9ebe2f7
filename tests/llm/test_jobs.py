"""Test the jobs and the corpus pipeline on sample tables and edge cases."""

import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from shelfline import session
from shelfline.llm import jobs
from shelfline.llm.__main__ import main
from shelfline.llm.bpe import decode_tokens
from shelfline.session import materialize
from shelfline.statements import load_statement
from shelfline.storage import list_directory
from tests.conftest import get_sample_dir
from tests.llm.corpus import to_sorted_tuples, generate_text, table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize(
    "name", ["exact_copies", "boilerplate_lines", "archived_pages", "url_verdicts"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sample_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(load_statement(name))
        result_df = getattr(jobs, name)(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert to_sorted_tuples(result_df) == to_sorted_tuples(expected.fetchall())


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.source_mix, jobs.url_verdicts])
def test_job_needs_no_python_on_executors(spark, tiny_dir, job, monkeypatch):
    captured_dfs, original_store = [], session._store
    monkeypatch.setattr(
        session,
        "_store",
        lambda df, path: captured_dfs.append(df) or original_store(df, path),
    )
    captured_dfs.append(job(spark, tiny_dir))
    for captured_df in captured_dfs:
        plan = captured_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.url_verdicts, 0),
        (jobs.similar_embeddings, 1),
        (jobs.boilerplate_lines, 1),
        (jobs.source_mix, 3),
        (jobs.near_copies, 3),
        (jobs.exact_copies, 3),
    ],
)
def test_job_retains_only_temp_tables_read_by_result(spark, tiny_dir, job, tables):
    entries_before = set(list_directory(spark, session.get_shared_folder(spark)))
    assert job(spark, tiny_dir).collect()
    new_entries = (
        set(list_directory(spark, session.get_shared_folder(spark))) - entries_before
    )
    assert sum(name.startswith("table-") for name in new_entries) == tables


def test_cli_applies_blocklist_and_cleans_up_temp_tables(spark, tmp_path):
    urls = ["http://ads.spam.org/", "http://ham.org/", "http://adult-x.example.net/"]
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id BIGINT, url STRING"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    spark.sql("SELECT 'Spam.org' AS domain").write.parquet(f"{tmp_path}/blocked")
    entries_before = set(list_directory(spark, session.get_shared_folder(spark)))
    path_args = ["--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    main(["url_verdicts", *path_args, "--blocklist", f"{tmp_path}/blocked"])
    verdicts_df = spark.read.parquet(f"{tmp_path}/out/url_verdicts").select(
        "page_id", "verdict"
    )
    assert to_sorted_tuples(verdicts_df) == [(0, "block"), (1, "allow"), (2, "allow")]
    assert (
        set(list_directory(spark, session.get_shared_folder(spark))) <= entries_before
    )


def test_cli_writes_lossless_token_round_trip(spark, tiny_dir, tmp_path):
    main(["token_round_trip", "--data", tiny_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/token_round_trip").select(
        "doc_id", "decoded_sha256"
    )
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    assert to_sorted_tuples(output_df) == to_sorted_tuples(
        docs_df.selectExpr("doc_id", "sha2(text, 256)")
    )


def test_toxicity_is_detected_in_held_out_documents(spark):
    # The smaller samples hold out only a handful of toxic documents, too few to measure recall.
    data_dir = get_sample_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = jobs.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]


def test_each_pipeline_stage_handles_edge_cases(spark, tmp_path):
    # The toxic terms are nonsense words made up for this test.
    text = generate_text(0, 300)
    texts = {
        n: generate_text(n, 40) + " grumbak snorvel plitzo" * (n <= 20)
        for n in range(1, 100)
    }
    texts |= {
        100: text,
        101: text,
        102: text + " more",
        103: None,
        104: "",
        105: generate_text(-1, 30_000),
    }
    texts |= {None: "no id"}
    rows = [
        (n, doc_text, None, None if n == 105 else "web", None)
        for n, doc_text in texts.items()
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n <= 20)) for n in range(100)], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = input_df = table(spark, [*rows, rows[50]], DOCUMENTS_SCHEMA)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["toxicity"] == Counter([*range(21, 106), 51, None])
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [51, 100, 103]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([102])
    assert ids_by_stage["mixing"] - Counter([105]) == Counter(
        [*range(21, 100), 101, None] * 3
    )
    assert ids_by_stage["encoding"] == ids_by_stage["mixing"]
    decoded_rows = decode_tokens(docs_df, jobs.load_tokenizer(), "doc_id").collect()
    assert all(row.decoded == texts[row.id].encode() for row in decoded_rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
