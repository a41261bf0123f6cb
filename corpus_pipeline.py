"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage is a function ``(spark, docs, sf_dir)`` that returns the retained rows of ``docs`` with
their columns unchanged. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables.

Every stage treats null text as empty, processes text without truncation, passes extra columns
through regardless of name, and returns no rows for empty input. Null ids, sources and languages
are treated as regular values.
"""

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm import recipe
from tripyard.llm.decontamination import drop_contaminated
from tripyard.llm.exact_dedup import drop_exact_duplicates
from tripyard.llm.mixing import sample_mixture
from tripyard.llm.quality import drop_low_quality
from tripyard.llm.recipe import read_table
from tripyard.llm.simhash import drop_near_duplicates
from tripyard.runtime import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents. If
    there are no labels, all documents are kept. Duplicate rows are kept or dropped together.
    """
    model = recipe.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, recipe.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest
    id. Identical rows are collapsed into one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash and keep the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item or contain a shorter item
    in full."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target topic, language and source proportions. Duplicate rows get the same
    sampling decision."""
    return sample_mixture(
        docs, recipe.mixture_targets(), recipe.tokens(), recipe.MIXTURE_FRACTION
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_quotes),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared directory as
    Parquet and read back by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
