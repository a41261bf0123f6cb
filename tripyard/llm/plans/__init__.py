"""Predefined plans for the text operators, each a function of ``(spark, sf_dir)``.

``sf_dir`` holds the Parquet tables ``documents``, ``pages``, ``labels`` and ``benchmark``. Every
plan processes all rows and untruncated texts with the settings in :mod:`tripyard.llm.recipe`. Plans
that can be expressed in SQL have a reference query in :mod:`tripyard.llm.plans.sql`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import recipe
from tripyard.llm.decontamination import find_contamination
from tripyard.llm.exact_dedup import mark_exact_duplicates, without_white_space
from tripyard.llm.html_extraction import fit_extractor, extract_main_text
from tripyard.llm.lm_scoring import score_documents
from tripyard.llm.mixing import draw_mixture
from tripyard.llm.page_layouts import generate_training_pages
from tripyard.llm.recipe import read_table
from tripyard.llm.simhash import mark_near_duplicates
from tripyard.llm.substring_dedup import remove_repeated_passages
from tripyard.llm.token_counts import count_tokens
from tripyard.llm.warc import read_archives, resolve_records, write_archives
from tripyard.runtime import new_scratch_path


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep."""
    marked = mark_exact_duplicates(read_table(spark, sf_dir, "documents"))
    return marked.withColumn(
        "text_sha256", F.sha2(without_white_space(F.col("text")), 256)
    ).drop("text")


def trimmed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes, words and tokens in each document."""
    return count_tokens(
        read_table(spark, sf_dir, "documents"), recipe.load_vocabulary()
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    marked = mark_near_duplicates(read_table(spark, sf_dir, "documents"))
    return marked.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page with a model trained on common site layouts."""
    text = extract_main_text("html", fit_extractor(generate_training_pages(spark)))
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    docs = read_table(spark, sf_dir, "documents")
    mixture = draw_mixture(
        docs, recipe.mixture_targets(), recipe.tokens(), recipe.MIXTURE_FRACTION
    )
    return mixture.selectExpr(
        "row.doc_id",
        "cell.value_0 as topic",
        "row.lang",
        "row.source",
        "tokens as n_tokens",
        "rate as probability",
        "copies > 0 as sampled",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    files = write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return resolve_records(read_archives(files, archive_dir)).drop("record_id", "url")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under language models fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = recipe.is_text_held_out()
    scores = score_documents(docs, docs.filter(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = recipe.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(
        "doc_id",
        recipe.is_label_held_out().alias("held_out"),
        model.score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )
