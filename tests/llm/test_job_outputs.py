"""Tests for the outputs written by the jobs. All chats and texts are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import arrow_table, sorted_tuples
from tests.llm.corpus import documents_table
from tillcast import cli
from tillcast.llm import jobs
from tillcast.llm.tables import CONVERSATIONS
from tillcast.sources.files import exists

GREETING = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"


def write_source(source_dir: Path, rows: list[tuple]) -> str:
    source_dir.mkdir()
    pq.write_table(documents_table(rows), source_dir / "documents.parquet")
    return str(source_dir)


def test_each_deduplication_run_writes_its_decisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    crawls = {
        "monday": [(1, "old news"), (2, "old  news")],
        "tuesday": [(3, "old news"), (4, "fresh news")],
    }
    for day, rows in crawls.items():
        source = write_source(tmp_path / day, rows)
        cli.main(
            ["exact_duplicates", source, "--output", str(tmp_path / "out")],
            cli.discover_jobs(jobs),
        )
    run_dirs = sorted((tmp_path / "out" / "decisions").iterdir())
    assert [
        sorted_tuples(spark.read.parquet(str(run_dir)), "doc_id", "keep_id", "kept")
        for run_dir in run_dirs
    ] == [
        [(1, 1, True), (2, 1, False)],
        [(3, 1, False), (4, 4, True)],
    ]


def test_formats_chat_files_and_returns_unmapped_lines(spark, tmp_path):
    messages = [
        {"role": "user", "content": "Hi"},
        {"role": "assistant", "content": "Hello"},
    ]
    lines = [
        *map(
            json.dumps,
            [{"messages": messages}, {"prompt": "Hi", "completion": "Hello"}, {"q": 1}],
        ),
        "{cut off",
    ]
    (tmp_path / "chats.jsonl").write_text("\n".join(lines))
    result_df = jobs.formatted_chat_records(spark, str(tmp_path))
    assert sorted_tuples(
        result_df, "layout", "formatted", "loss_spans", "unmapped"
    ) == [
        (None, None, None, '{"q": 1}'),
        (None, None, None, "{cut off"),
        ("messages", GREETING, [(52, 57)], None),
        ("prompt", GREETING, [(52, 57)], None),
    ]
    assert all(
        file.endswith("/chats.jsonl") for (file,) in sorted_tuples(result_df, "file")
    )


def test_formats_conversations_with_custom_trained_role(spark, tmp_path):
    turns = [
        dict(zip(CONVERSATIONS.columns, row))
        for row in [(7, 1, "assistant", "Hello"), (7, 0, "user", "Hi")]
    ]
    pq.write_table(
        arrow_table(turns, CONVERSATIONS.columns), tmp_path / "conversations.parquet"
    )
    assert sorted_tuples(
        jobs.formatted_conversations(spark, str(tmp_path), "user")
    ) == [(7, 0, GREETING, [(17, 19)])]


def test_pipeline_deletes_intermediate_results_but_not_source(
    spark, tmp_path, monkeypatch
):
    input_files = []

    def drop_first(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        return docs.filter(docs.doc_id > len(input_files))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 3)
    result_df = corpus_pipeline.run(
        spark,
        write_source(tmp_path / "corpus", [(doc_id, "text") for doc_id in range(1, 6)]),
    )
    assert sorted_tuples(result_df, "doc_id") == [(4,), (5,)]
    assert [exists(spark, file) for file in input_files] == [True, False, False]
