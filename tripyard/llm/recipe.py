"""Table loading and settings shared by the predefined plans and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.documents import assign_fold
from tripyard.llm.mixing import MixtureTarget, keyword_topic, word_count
from tripyard.llm.quality import QualityModel, fit_quality
from tripyard.llm.token_counts import UnigramVocabulary

QUALITY_THRESHOLD = 0.3
MIXTURE_FRACTION = 0.5
VOCABULARY_FILE = "piece_bpe_32k.model"

# Keywords used to classify a text by topic. The first matching topic takes precedence.
TOPIC_KEYWORDS = {
    "legal": ["copyright", "license"],
    "technical": ["://", "password", "token"],
    "contact": ["@", "phone"],
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{str(directory).rstrip('/')}/{name}.parquet")


def load_vocabulary(directory: str | None = None) -> UnigramVocabulary:
    """Load the tokenizer vocabulary from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return UnigramVocabulary.from_sentencepiece(
        os.path.join(directory, VOCABULARY_FILE)
    )


def is_label_held_out() -> Column:
    """Return true for the one in five ``doc_id`` values whose labels are held out for testing."""
    return assign_fold(F.col("doc_id"), 5) == 0


def is_text_held_out() -> Column:
    """Return true for the one in seven ``doc_id`` values held out from language model training."""
    return assign_fold(F.col("doc_id"), 7) == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on the labels that are not held out."""
    return fit_quality(docs, labels.filter(~is_label_held_out()))


def mixture_targets() -> list[MixtureTarget]:
    """Return the targets: slightly upweighted rare topics, 50% English, sqrt-weighted sources."""
    return [
        MixtureTarget(keyword_topic("text", TOPIC_KEYWORDS, "general"), exponent=0.9),
        MixtureTarget("lang", {"en": 0.5}),
        MixtureTarget("source", exponent=0.5),
    ]


def tokens() -> Column:
    """Return the word count used as a document's size in the mixture."""
    return word_count("text")
