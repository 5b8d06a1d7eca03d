"""Jobs that run the corpus operators on stored tables with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chat_layouts import with_canonical_turns
from tillcast.llm.chat_template import group_turns, with_formatted_text
from tillcast.llm.class_model import fit_class_model
from tillcast.llm.decontamination import with_benchmark_matches
from tillcast.llm.digest_index import DigestIndex
from tillcast.llm.jaccard_join import jaccard_components
from tillcast.llm.mixing import fit_domain_classifier, fit_mixture
from tillcast.llm.sharding import write_shards
from tillcast.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS
from tillcast.llm.token_counts import default_tokenizer, with_token_counts
from tillcast.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from tillcast.llm.training_order import write_training_order
from tillcast.sources.files import join_path, list_names
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import resolve_output_folder

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOXICITY_THRESHOLD = 0.3
# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def formatted_chat_records(
    spark: SparkSession, source: str, trained_role: str = "assistant"
) -> DataFrame:
    """Build training text and loss spans from JSON Lines chat records in any mix of layouts.

    Returns `file`, `fingerprint`, `layout`, `formatted` and `loss_spans` for each line. If a line matches no known
    layout, its text is null and the raw line is returned in `unmapped`.
    """
    records = spark.read.text(str(source)).select(
        F.col("_metadata.file_path").alias("file"), "value"
    )
    formatted = with_formatted_text(
        with_canonical_turns(records, "value"), trained_role
    )
    unmapped = F.when(F.isnull("layout"), F.col("value")).alias("unmapped")
    return formatted.select(
        "file", "fingerprint", "layout", "formatted", "loss_spans", unmapped
    )


def formatted_conversations(
    spark: SparkSession, source: str, trained_role: str = "assistant"
) -> DataFrame:
    """Build training text and loss spans from a table with one row per turn. Long conversations span several `part`s."""
    return with_formatted_text(
        group_turns(read_table(spark, source, CONVERSATIONS)), trained_role
    ).drop("turns")


def hilbert_shard_assignment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the documents to `shards` as 16 shards with equal row counts, and return their shard assignments.

    Returns `doc_id`, `size` (UTF-8 bytes plus 1), `text_crc32`, `law` (the balancing strategy), `shard`, `slot`,
    `grown_shard` (null, as adding a shard requires repartitioning the Hilbert curve) and `curve_index`, all read
    back from the written files.
    """
    folder = join_path(resolve_output_folder(spark, output), "shards")
    documents = read_table(spark, source, DOCUMENTS.needing(*SHARD_DIMENSIONS))
    shards = write_shards(documents, folder, SHARD_DIMENSIONS, SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shards.rows.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicate_components(
    spark: SparkSession, source: str, width: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count, near-duplicate component id and link count."""
    return jaccard_components(read_table(spark, source, DOCUMENTS), width, percent)


def training_sequence_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    key: int = 0,
) -> DataFrame:
    """Write the documents as shuffled token sequences to `training_order`, and return one row per sequence."""
    documents = read_table(spark, source, DOCUMENTS)
    folder = join_path(resolve_output_folder(spark, output), "training_order")
    return write_training_order(
        documents,
        folder,
        tokenizer_file or default_tokenizer(),
        sequence_length,
        key=key,
    )


def class_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a class-based bigram model trained on six of seven folds."""
    documents = read_table(spark, source, DOCUMENTS)
    held_out = _is_held_out(7)
    model = fit_class_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting passages."""
    return with_toxicity(
        read_table(spark, source, DOCUMENTS), train_toxicity_model(spark, source)
    ).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "evidence",
        "passages",
    )


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity model on 75% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(
        read_table(spark, source, DOCUMENTS),
        read_table(spark, source, LABELS).filter(~_is_held_out(4)),
    )


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    return with_token_counts(
        read_table(spark, source, DOCUMENTS), tokenizer_file or default_tokenizer()
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def benchmark_contamination(
    spark: SparkSession, source: str, error_percent: int = 20
) -> DataFrame:
    """Return a contamination flag for each document, with the matching benchmark items and their offsets."""
    documents = read_table(spark, source, DOCUMENTS)
    benchmark = read_table(spark, source, BENCHMARK)
    annotated = with_benchmark_matches(
        documents.select("doc_id", "text"), benchmark, error_percent
    )
    return annotated.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def language_mixing_rates(
    spark: SparkSession, source: str, max_rate: float = 4.0, seed: int = 0
) -> DataFrame:
    """Compute per-document sampling rates so that the mix of predicted languages matches `LANGUAGE_WEIGHTS`."""
    documents = read_table(spark, source, DOCUMENTS.needing("lang"))
    classifier = fit_domain_classifier(documents, "lang")
    mixture = fit_mixture(documents, classifier, LANGUAGE_WEIGHTS, max_rate, seed=seed)
    domains = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    predicted_idx = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return mixture.rates.select(
        "document.doc_id",
        "tokens",
        F.get(domains, predicted_idx).alias("domain"),
        F.arrays_zip(
            domains.alias("domain"), F.col("posteriors").alias("posterior")
        ).alias("memberships"),
        "rate",
        "copies",
    )


def exact_duplicates(
    spark: SparkSession, source: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Deduplicate the documents against `digest_index`, creating it if needed, and return keep/drop decisions.

    If `output` is set, each run also writes its result to the next numbered folder under `decisions`.
    """
    index = DigestIndex(
        spark, join_path(resolve_output_folder(spark, output), "digest_index")
    )
    decisions = index.deduplicate(read_table(spark, source, DOCUMENTS), instalments)
    if not output:
        return decisions
    previous_run_ids = map(
        int, filter(str.isdecimal, list_names(spark, join_path(output, "decisions")))
    )
    folder = join_path(
        output, "decisions", f"{max(previous_run_ids, default=0) + 1:06d}"
    )
    decisions.write.parquet(folder)
    return spark.read.schema(decisions.schema).parquet(folder)


def _is_held_out(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)
