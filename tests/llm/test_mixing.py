import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.builders import sorted_tuples
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tillcast.llm.mixing import fit_domain_classifier, fit_mixture

DOMAIN_ALPHABETS = {"large": "abc", "middle": "def", "small": "ghi"}


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(6)
    domains = rng.choices(list(DOMAIN_ALPHABETS), [7, 2, 1], k=900)
    rows = [
        (
            doc_id,
            " ".join(random_words(rng, rng.randint(5, 60), DOMAIN_ALPHABETS[domain])),
            domain,
        )
        for doc_id, domain in enumerate(domains)
    ]
    mixed_domain_rows = [
        (doc_id, " ".join(random_words(rng, 14, "abc") + random_words(rng, 16, "ghi")))
        for doc_id in range(900, 1000)
    ]
    return documents(spark, rows + mixed_domain_rows)


@pytest.fixture(scope="module")
def classifier(table):
    return fit_domain_classifier(
        table.where("doc_id % 2 = 0"), "lang", max_examples=300
    )


def collect_mixture_arrays(mixture) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's per-domain token counts, sampling rate and number of copies."""
    tokens, posteriors, rates, copies = map(
        np.array, zip(*sorted_tuples(mixture.rates.drop("document")))
    )
    return tokens[:, None] * posteriors, rates, copies


def test_classifies_held_out_texts_and_assigns_mixed_texts_to_both_domains(
    table, classifier
):
    languages = dict(table.select("doc_id", "lang").collect())
    posteriors = {
        row.document.doc_id: row.posteriors
        for row in classifier.memberships(table).collect()
    }
    assert all(
        classifier.domains[np.argmax(posteriors[doc_id])] == languages[doc_id]
        for doc_id in range(1, 900, 2)
    )
    large, middle, small = np.mean(
        [posteriors[doc_id] for doc_id in range(900, 1000)], axis=0
    )
    assert (
        min(large, small) > 0.1
        and middle < 0.01
        and large + middle + small == pytest.approx(1)
    )


def test_expected_and_sampled_token_shares_match_targets(table, classifier):
    mixture = fit_mixture(
        table, classifier, {"large": 2, "middle": 1, "small": 1, "unheard of": 9}
    )
    tokens, rates, copies = collect_mixture_arrays(mixture)
    np.testing.assert_allclose(
        rates @ tokens / tokens.sum(), [0.5, 0.25, 0.25], atol=1e-3
    )
    np.testing.assert_allclose(
        copies @ tokens / tokens.sum(), [0.5, 0.25, 0.25], atol=0.04
    )
    assert (np.abs(copies - rates) < 1).all() and rates.min() >= 0
    mixed_df = mixture.apply(table)
    expected_copies = {
        row.document.doc_id: row.copies
        for row in mixture.rates.where("copies > 0").collect()
    }
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    for df in (classifier.memberships(table), mixture.rates, mixed_df):
        assert not re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )


def test_infeasible_targets_yield_least_squares_solution(table, classifier):
    mixture = fit_mixture(
        table, classifier, {"large": 0, "small": 1}, max_rate=2.0, total_tokens=30_000
    )
    tokens, rates, _ = collect_mixture_arrays(mixture)
    targets = np.array(list(mixture.target_tokens.values()))
    reference_rates = np.ones(len(rates))
    for _ in range(5000):
        errors = (reference_rates @ tokens - targets) / tokens.sum(axis=0)
        reference_rates = np.clip(
            reference_rates - tokens @ errors / tokens.sum(axis=1), 0, 2
        )
    np.testing.assert_allclose(rates @ tokens, reference_rates @ tokens, atol=150)
    assert (rates.min(), rates.max()) == (0, 2)
    assert targets[1] == pytest.approx(30_000 * tokens[:, 1].sum() / tokens.sum())


def test_filtering_rates_does_not_recompute_gradient_steps(table, classifier):
    sampled_df = fit_mixture(table, classifier, {"large": 1, "small": 1}).rates.where(
        "copies > 0"
    )
    plan = sampled_df._jdf.queryExecution().optimizedPlan().toString()
    assert "greatest" not in plan and len(plan) < 500


@pytest.mark.parametrize("language", [None, "only"])
def test_preserves_edge_case_rows_when_no_rebalancing_is_needed(spark, language):
    edge_case_df = with_conflicting_columns(
        documents(spark, [(*row, language) for row in edge_case_rows()])
    )
    mixed_df = fit_mixture(
        edge_case_df,
        fit_domain_classifier(edge_case_df, "lang"),
        {"en": 1.0},
        max_rate=1.0,
    ).apply(edge_case_df)
    assert mixed_df.columns == edge_case_df.columns and sorted_tuples(
        mixed_df
    ) == sorted_tuples(edge_case_df)


def test_empty_input_returns_no_rows(spark, classifier):
    empty_df = documents(spark, [])
    assert (
        fit_mixture(empty_df, classifier, {"large": 1.0}).apply(empty_df).collect()
        == []
    )
