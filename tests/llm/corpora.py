"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row kept size score fingerprint content cell rate copies luck tokens word count value "
    "start _hash _word _salt"
).split()


def documents(spark, rows) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'{name}' as `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of one to four syllables. No two seeds share a word 5-gram."""
    rng = random.Random(seed)
    syllables = "an be ci do er fu ga hi in jo ka le mo né or pi qu re st th".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, *indices: int, mark: str = "x") -> str:
    """Replace the word at each of ``indices`` with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{n}" if n in indices else word for n, word in enumerate(text.split())
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def edge_case_rows() -> list[tuple]:
    """Return rows covering null and duplicate ids; null, blank, very short and very long texts;
    and Unicode and control characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (None, generate_text(1, 60)),
        (None, None),
        (4, generate_text(2, 70)),
        (4, generate_text(2, 70)),
        (4, "Another text under the same id"),
        (-(2**63), "a"),
        (2**63 - 1, "İSTANBUL ß É nbsp \x00 \x1c\x85 😀 漢字"),
        (5, generate_text(3, 150_000)),
        (6, "z" * 300_000),
    ]
