"""Build training shards from raw documents: toxicity filtering, near-deduplication, decontamination, language mixing.

Each stage consumes the full output of the previous stage. The first four only filter rows, so extra columns pass
through unchanged and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import decontaminate
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.jobs import (
    LANGUAGE_WEIGHTS,
    SHARD_DIMENSIONS,
    SHARDS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
)
from tillcast.llm.mixing import fit_domain_classifier, fit_mixture
from tillcast.llm.sharding import assign_shards
from tillcast.llm.tables import BENCHMARK, DOCUMENTS
from tillcast.llm.toxicity import drop_toxic
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import materialize, release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on labelled data in `sf_dir`. Null and empty texts score lowest."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (Jaccard >= 80% on five-word shingles).

    Rows with no words or a null id are kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample without replacement to the largest mixture that matches the target language weights.

    The classifier is trained on rows with a `lang`. All rows, labelled or not, are then classified by text alone.
    """
    return fit_mixture(
        docs, fit_domain_classifier(docs, "lang"), LANGUAGE_WEIGHTS, max_rate=1.0
    ).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `curve_index`, `shard` and `slot`, and order all rows by them. Nulls sort first."""
    return assign_shards(docs, SHARD_DIMENSIONS, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage.

    Each intermediate result is released once the next is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
