"""Resample a corpus to target domain weights when a document may belong to multiple domains.

All document processing uses DataFrame expressions; no Python runs on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import document_key, materialize_lookup, unique_column_name
from tillcast.sources.workspace import materialize, release_materialized

MAX_DOMAINS = 64
WORD_BUCKETS = 1 << 16
STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes classifier. `weights` has one row of per-domain log probabilities per word hash `bucket`."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame

    def memberships(self, documents: DataFrame, evidence_words: int = 8) -> DataFrame:
        """Return each `document` with its word count (`tokens`) and its `posteriors`, ordered like `domains`.

        Words are strongly correlated, so a text's mean log probability is scaled by at most `evidence_words`.
        This lets a mixed text belong to multiple domains. Duplicate rows are merged and their token counts summed.
        """
        domain_indices = range(len(self.domains))
        words = _explode_word_buckets(
            documents.select(document_key().alias("document"), "text").select(
                "document.*", "text"
            )
        )
        mean_cols = [F.avg(f"weight{i}").alias(f"mean{i}") for i in domain_indices]
        doc_stats = (
            words.join(F.broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id", "text_hash")
            .agg(F.count("bucket").alias("tokens"), *mean_cols)
        )
        effective_words = F.least("tokens", F.lit(evidence_words))
        logits = F.array(
            *(
                effective_words * F.coalesce(f"mean{i}", F.lit(0.0))
                + self.log_priors[i]
                for i in domain_indices
            )
        )
        posteriors = F.transform(
            "odds",
            lambda odds: odds / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x),
        )
        return (
            doc_stats.withColumn("logits", logits.cast("array<double>"))
            .withColumn(
                "odds",
                F.transform(
                    "logits", lambda logit: F.exp(logit - F.array_max("logits"))
                ),
            )
            .select(
                F.struct("doc_id", "text_hash").alias("document"),
                "tokens",
                posteriors.alias("posteriors"),
            )
        )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. `rates` holds each `document`'s `tokens`, `posteriors`, `rate` and sampled `copies`. Totals are per domain."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled number of copies of each fitted document, with its columns unchanged."""
        key_col, copies_col, copy_index_col = (
            unique_column_name(documents, name)
            for name in ("document", "copies", "copy")
        )
        sampled = self.rates.filter("copies > 0").select(
            F.col("document").alias(key_col), F.col("copies").alias(copies_col)
        )
        joined = documents.join(
            materialize_lookup(sampled), document_key() == F.col(key_col)
        )
        return joined.withColumn(
            copy_index_col, F.explode(F.sequence(F.lit(1), copies_col))
        ).drop(key_col, copies_col, copy_index_col)


def fit_domain_classifier(
    labelled: DataFrame, domain_col: str, max_examples: int = 20_000
) -> DomainClassifier:
    """Fit a classifier that predicts `domain_col` from `text`, on up to about `max_examples` rows sampled by `doc_id` hash.

    Rows with a null domain are ignored. If no rows remain, the classifier has no domains.
    """
    examples = labelled.select(
        "doc_id", "text", F.col(domain_col).cast("string").alias("domain")
    ).dropna(subset="domain")
    domain_sizes = dict(
        sorted(examples.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect())
    )
    if len(domain_sizes) > MAX_DOMAINS:
        raise ValueError(f"{domain_col} has more than {MAX_DOMAINS} values")
    # Stratify the sample equally across domains, so that small domains are learnt as well as large ones.
    is_sampled = F.lit(False)
    for name, size in domain_sizes.items():
        is_sampled |= (F.col("domain") == name) & (
            F.pmod(F.xxhash64("doc_id"), F.lit(size)) < max_examples / len(domain_sizes)
        )
    count_cols = [
        F.count_if(F.col("domain") == name).alias(f"count{i}")
        for i, name in enumerate(domain_sizes)
    ]
    words = _explode_word_buckets(examples.filter(is_sampled).drop("doc_id")).dropna(
        subset="bucket"
    )
    counts = materialize(
        words.groupBy("bucket").agg(F.count("*").alias("words"), *count_cols)
    )
    num_buckets, *totals = counts.agg(
        F.count("*"), *(F.sum(f"count{i}") for i in range(len(domain_sizes)))
    ).first()
    weights = [
        F.log((F.col(f"count{i}") + 0.5) / ((total or 1) + 0.5 * num_buckets)).alias(
            f"weight{i}"
        )
        for i, total in enumerate(totals)
    ]
    log_priors = [
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    ]
    return DomainClassifier(
        list(domain_sizes), log_priors, counts.select("bucket", *weights)
    )


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 500,
) -> Mixture:
    """Fit a sampling rate from 0 to `max_rate` per document, so that each domain's expected tokens match its target.

    A document contributes rate * tokens * posterior to a domain. Domains missing from `weights` keep their current
    share, and the listed domains split the remainder; domains unknown to the classifier are ignored. `total_tokens`
    defaults to the corpus size, or to the largest size that `max_rate` allows if that is smaller.

    Rates start uniform and are optimised by projected gradient descent on the squared errors until every total is
    within `tolerance` of its target, as a fraction of all tokens, or the error plateaus. Infeasible targets therefore
    yield the closest feasible mixture. `copies` is the rate, stochastically rounded using a hash seeded with `seed`.

    Null or empty texts have zero tokens, and their posteriors equal the priors. Duplicate rows share one rate and
    copy count; null ids are allowed. With no domains or no tokens, rates stay uniform. Other columns are ignored.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive, and no weight negative")
    checkpoint = materialize(classifier.memberships(documents))
    corpus_tokens, *domain_tokens = (
        total or 0.0
        for total in checkpoint.agg(
            F.sum("tokens"), *_domain_token_totals(classifier, F.lit(1))
        ).first()
    )
    shares = _target_shares(classifier.domains, domain_tokens, weights)
    if total_tokens is None:
        total_tokens = min(
            [
                corpus_tokens,
                *(
                    max_rate * available / share
                    for available, share in zip(domain_tokens, shares)
                    if share
                ),
            ]
        )
    targets = [share * total_tokens for share in shares]

    initial_rate = F.lit(
        min(total_tokens / corpus_tokens if corpus_tokens else 1.0, max_rate)
    ).cast("double")
    state = checkpoint.withColumns({"rate": initial_rate, "ahead": initial_rate})
    prev_error, momentum_steps = math.inf, 0
    for step in range(1, max_steps + 1):
        totals_df = state.agg(
            F.array(*_domain_token_totals(classifier, F.col("rate"))),
            F.array(*_domain_token_totals(classifier, F.col("ahead"))),
        )
        expected, lookahead = (
            [total or 0.0 for total in totals] for totals in totals_df.first()
        )
        residuals = [estimate - target for estimate, target in zip(expected, targets)]
        error = math.sqrt(
            sum(
                residual**2 / available
                for residual, available in zip(residuals, domain_tokens)
                if available
            )
        )
        if (
            all(abs(residual) <= tolerance * total_tokens for residual in residuals)
            or abs(prev_error - error) <= 1e-5 * error
        ):
            uniform_draw = F.pmod(
                F.xxhash64("document", F.lit(seed)), F.lit(1 << 52)
            ) / (1 << 52)
            # Materialize to block predicate pushdown, which would inline each pending step into the next and grow exponentially.
            rates = materialize(
                state.drop("ahead").withColumn(
                    "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
                )
            )
            release_materialized(checkpoint)
            return Mixture(
                rates,
                dict(zip(classifier.domains, targets)),
                dict(zip(classifier.domains, expected)),
            )
        # Normalising each residual by its domain's token count makes 1 a safe step size. Momentum restarts on overshoot.
        gradients = [
            (estimate - target) / available if available else 0.0
            for estimate, target, available in zip(lookahead, targets, domain_tokens)
        ]
        momentum_steps = momentum_steps + 1 if error < prev_error else 1
        state = _projected_gradient_step(
            state, gradients, (momentum_steps - 1) / (momentum_steps + 2), max_rate
        )
        prev_error = error
        if step % STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
            release_materialized(checkpoint)
            checkpoint = state
    raise RuntimeError(f"the rates have not settled after {max_steps} steps")


def _projected_gradient_step(
    state: DataFrame,
    domain_gradients: Sequence[float],
    momentum: float,
    max_rate: float,
) -> DataFrame:
    """Apply one accelerated projected-gradient step to all rates (Beck and Teboulle, 2009)."""
    gradient = sum(
        F.col("posteriors")[i] * domain_gradient
        for i, domain_gradient in enumerate(domain_gradients)
    )
    updated = state.withColumn(
        "moved",
        F.least(F.greatest(F.col("ahead") - gradient, F.lit(0.0)), F.lit(max_rate)),
    )
    lookahead = F.col("moved") + momentum * (F.col("moved") - F.col("rate"))
    return updated.withColumns({"rate": F.col("moved"), "ahead": lookahead}).drop(
        "moved"
    )


def _domain_token_totals(classifier: DomainClassifier, rate: Column) -> list[Column]:
    return [
        F.sum(rate * F.col("tokens") * F.col("posteriors")[i])
        for i in range(len(classifier.domains))
    ]


def _target_shares(
    domains: Sequence[str], domain_tokens: Sequence[float], weights: Mapping[str, float]
) -> list[float]:
    shares = {
        name: tokens / (sum(domain_tokens) or 1)
        for name, tokens in zip(domains, domain_tokens)
    }
    weighted_domains = [name for name in domains if name in weights and shares[name]]
    available_share = sum(shares[name] for name in weighted_domains)
    total_weight = sum(weights[name] for name in weighted_domains)
    return list(
        (
            shares
            | {
                name: available_share * weights[name] / total_weight
                for name in weighted_domains
                if total_weight
            }
        ).values()
    )


def _explode_word_buckets(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per word with its hash `bucket`. A text with no words is kept, with a null bucket."""
    words = df.withColumn("word", F.explode_outer(F.split("text", r"\s+"))).drop("text")
    return words.withColumn(
        "bucket",
        F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))),
    )
