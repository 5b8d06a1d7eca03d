"""Test the jobs and the pipeline on sample and empty tables, and the pipeline on edge-case rows."""

import random
import zlib
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import arrow_table, run_in_parallel
from tests.compare import assert_same_table
from tests.llm.corpus import (
    documents,
    documents_table,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tillcast.llm import jobs
from tillcast.llm.tables import BENCHMARK, LABELS
from tillcast.llm.token_counts import default_tokenizer
from tillcast.plans.crosscheck import crosscheck_sql
from tillcast.sources.workspace import materialize

JOBS = [
    corpus_pipeline.run,
    jobs.near_duplicate_components,
    jobs.class_model_scores,
    jobs.toxicity_scores,
    jobs.hilbert_shard_assignment,
    jobs.training_sequence_index,
    jobs.language_mixing_rates,
    jobs.exact_duplicates,
    jobs.benchmark_contamination,
    jobs.token_counts,
]


def computed(job, spark, source: str):
    return job(spark, source).toArrow()


def stage_by_stage(spark, source: str, table) -> list:
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        table = materialize(stage(spark, table, source))
        outputs.append(table.toArrow())
    return outputs


@pytest.fixture(scope="module")
def tables(sample) -> dict[str, pd.DataFrame]:
    return {
        name: pd.read_parquet(Path(sample) / f"{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }


@pytest.fixture(scope="module")
def results(spark, sample, tables, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("no_documents")
    pq.write_table(documents_table([]), empty_dir / "documents.parquet")
    for table in (LABELS, BENCHMARK):
        pq.write_table(
            arrow_table([], table.columns), empty_dir / f"{table.name}.parquet"
        )
    # Synthetic documents: a clean text, its near-duplicate, a toxic text and one that quotes the benchmark.
    text = " ".join(random_words(random.Random(1), 300, "jkqxz"))
    contaminated_text = "See: " + tables["benchmark"].text[3]
    synthetic_rows = enumerate(
        [text, text + " more", "you stupid idiot, pathetic loser", contaminated_text]
    )
    edge_case_df = with_conflicting_columns(
        documents(spark, [*synthetic_rows, *edge_case_rows()])
    )
    tasks = {job: partial(computed, job, spark, sample) for job in JOBS}
    tasks |= {
        (job, "empty"): partial(computed, job, spark, str(empty_dir)) for job in JOBS
    }
    return run_in_parallel(
        {"odd": partial(stage_by_stage, spark, sample, edge_case_df)} | tasks
    )


@pytest.fixture(scope="module")
def result(results, tables):
    """Return a function that joins a job's output to the documents, asserting one row per document."""

    def join_with_documents(job) -> pd.DataFrame:
        joined_df = (
            results[job]
            .result()
            .to_pandas()
            .merge(tables["documents"], on="doc_id", validate="1:1")
        )
        assert len(joined_df) == len(tables["documents"])
        return joined_df

    return join_with_documents


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.near_duplicate_components])
def test_job_matches_reference_sql(results, tables, job):
    connection = duckdb.connect().register("documents", tables["documents"])
    assert_same_table(
        results[job].result(), connection.sql(crosscheck_sql(job)).to_arrow_table()
    )


def test_shards_contain_every_document(result):
    actual = result(jobs.hilbert_shard_assignment).sort_values(["shard", "slot"])
    assert actual.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in actual.text
    ]
    assert actual["size"].tolist() == [len(text.encode()) + 1 for text in actual.text]
    assert (actual.slot == actual.groupby("shard").cumcount()).all() and set(
        actual.shard.value_counts()
    ) == {62, 63}


def test_token_counts_and_sequences_match_reference_tokenizer(result, results):
    actual = result(jobs.token_counts)
    encodings = Tokenizer.from_file(default_tokenizer()).encode_batch(
        actual.text.tolist(), add_special_tokens=False
    )
    assert actual.n_tokens.tolist() == [len(encoding.ids) for encoding in encodings]
    assert (actual.over_limit == (actual.n_tokens > 512)).all()
    assert (
        results[jobs.training_sequence_index].result().to_pandas().n_tokens.sum()
        == (actual.n_tokens + 1).sum()
    )


def test_class_model_outperforms_unigram_on_held_out_documents(result):
    actual = result(jobs.class_model_scores)
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in actual.doc_id
    ]
    assert (actual.train_tokens == actual.n_tokens[~actual.held_out].sum()).all()
    assert (actual.score > actual.base_score)[actual.held_out].mean() > 0.9


def test_toxicity_matches_held_out_labels(result, tables):
    actual = result(jobs.toxicity_scores).merge(tables["labels"]).query("held_out")
    assert (actual.predicted == actual.toxic).mean() > 0.95 and actual.predicted[
        actual.toxic == 1
    ].mean() > 0.85


def test_contamination_flags_exactly_the_documents_quoting_the_benchmark(
    result, tables
):
    actual = result(jobs.benchmark_contamination)
    benchmark_texts = tables["benchmark"].text
    assert actual.contaminated.tolist() == [
        any(item in text for item in benchmark_texts) for text in actual.text
    ]


def test_mixing_rates_match_language_weights(result):
    actual = result(jobs.language_mixing_rates)
    shares = (actual.rate * actual.tokens).groupby(
        actual.lang
    ).sum() / actual.tokens.sum()
    assert shares.to_dict() == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.01)


def test_pipeline_produces_clean_balanced_corpus(result, results):
    corpus_df = results[corpus_pipeline.run].result().to_pandas()
    rejected_ids = [*result(jobs.toxicity_scores).query("predicted == 1").doc_id]
    rejected_ids += [*result(jobs.benchmark_contamination).query("contaminated").doc_id]
    assert len(corpus_df) > 400 and not corpus_df.doc_id.isin(rejected_ids).any()
    assert (
        result(jobs.near_duplicate_components)
        .merge(corpus_df.doc_id)
        .component_id.is_unique
    )
    shares = corpus_df.groupby("lang").n_chars.sum() / corpus_df.n_chars.sum()
    assert shares.to_dict() == pytest.approx(jobs.LANGUAGE_WEIGHTS, abs=0.05)
    assert sorted(set(corpus_df.shard)) == list(range(16))


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, results):
    outputs = results["odd"].result()
    ids = [
        [0, 1, 2, 3, *(doc_id for doc_id, _ in edge_case_rows())],
        *(output["doc_id"].to_pylist() for output in outputs),
    ]
    removed_ids = [
        sorted((Counter(before) - Counter(after)).elements())
        for before, after in pairwise(ids)
    ]
    # Document 1004 is 1003 in uppercase, and 1100 is the duplicated row.
    assert removed_ids == [[2], [1, 1004, 1100], [3], [], []]
    assert all(
        output.column_names == with_conflicting_columns(documents(spark, [])).columns
        for output in outputs
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_with_same_columns(results, job):
    actual = results[job, "empty"].result()
    assert (actual.num_rows, actual.column_names) == (
        0,
        results[job].result().column_names,
    )
