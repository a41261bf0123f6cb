"""Sampling a corpus to target shares of tokens on several dimensions at once.

Iterative proportional fitting (Deming and Stephan, 1940) scales the sampling rates of one dimension
after the other until all targets hold together. It works on *cells*, the token totals of each
combination of values, so a hot source is one row per cell. Only built-in functions are used.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column
from tripyard.llm.documents import WHITESPACE, document_key, null_to_empty
from tripyard.operators.joins import fits_broadcast, lookup_join
from tripyard.runtime import checkpoint, stage

MAX_SWEEPS = 50
TOLERANCE = 1e-3

# A target that cannot be met would raise its factor without end.
_MAX_FACTOR = 1e12


@dataclass(frozen=True)
class MixtureTarget:
    """The shares of the sampled tokens that the values of ``column`` should have.

    ``shares`` fixes some of them. The other values, null among them, split the rest in proportion
    to their tokens raised to ``exponent``: 1 keeps their proportions and 0 makes them equal. If a
    share has no tokens to draw from, the others grow in proportion.
    """

    column: ColumnOrName
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("Shares may not be negative or add up to more than 1.")


def word_count(text: ColumnOrName) -> Column:
    """The number of words between ASCII white space, as a stand-in for tokens."""
    return F.regexp_count(null_to_empty(text), F.lit(f"[^{WHITESPACE}]+")).cast(
        "bigint"
    )


def keyword_topic(
    text: ColumnOrName, keywords: Mapping[str, Sequence[str]], other: str
) -> Column:
    """The first topic of which the text contains a keyword in any case, or else ``other``."""

    def topic_of(lower: Column) -> Column:
        hits = (
            F.when(lower.contains(keyword.lower()), topic)
            for topic in keywords
            for keyword in keywords[topic]
        )
        return F.coalesce(*hits, F.lit(other))

    # As the argument of a lambda, the text is lower-cased once for all keywords.
    return F.transform(F.array(F.lower(text)), topic_of)[0]


def fit_sampling_rates(
    docs: DataFrame,
    targets: Sequence[MixtureTarget],
    tokens: ColumnOrName,
    fraction: float,
    max_copies: float = 1.0,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Each ``cell`` with its ``tokens`` and the ``rate`` at which to sample its documents.

    The rates aim at ``fraction`` of all tokens, and none exceeds ``max_copies``. Where that bound
    or the data rule the targets out, later targets prevail. Null and negative token counts are
    zero. It warns if a sweep still moves over a thousandth of the sample after ``max_sweeps``.
    """
    if not targets or fraction <= 0 or max_copies <= 0:
        raise ValueError(
            "Mixing needs a target, a positive fraction and positive copies."
        )
    size = F.greatest(as_column(tokens), F.lit(0))
    cells = stage(
        docs.groupBy(_cell_key(targets)).agg(F.sum(size).cast("double").alias("tokens"))
    )
    with_margin = partial(_with_marginal_total, small=fits_broadcast(cells))
    for number, target in enumerate(targets):
        supplied = with_margin(cells, number, F.col("tokens"))
        cells = checkpoint(
            supplied.withColumn(f"weight_{number}", _target_weight(number, target))
        )
    cells, budget = _with_quotas(cells, targets, fraction)

    rate = F.least("factor", F.lit(float(max_copies)))
    cells = cells.withColumn("factor", F.lit(float(fraction)))
    for _ in range(max_sweeps):
        cells = cells.withColumn("rate_before", rate)
        for number in range(len(targets)):
            correction = F.coalesce(
                F.try_divide(f"quota_{number}", "margin"), F.lit(1.0)
            )
            factor = F.least(F.col("factor") * correction, F.lit(_MAX_FACTOR))
            cells = with_margin(cells, number, F.col("tokens") * rate).withColumn(
                "factor", factor
            )
        cells = stage(cells)
        moved = cells.agg(
            F.sum(F.col("tokens") * F.abs(rate - F.col("rate_before")))
        ).first()[0]
        if (moved or 0) <= TOLERANCE * budget:
            break
    else:
        warnings.warn(
            f"The mixture has not settled after {max_sweeps} sweeps.", stacklevel=2
        )
    return cells.select("cell", "tokens", rate.alias("rate"))


def draw_mixture(
    docs: DataFrame,
    targets: Sequence[MixtureTarget],
    tokens: ColumnOrName,
    fraction: float,
    max_copies: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Each whole ``row`` as a struct, with its ``cell``, ``tokens``, ``rate`` and ``copies``.

    The rates come from :func:`rake`, and a cell has one field ``value_<n>`` for each target. A
    rate of 2.3 gives two copies, and a third with probability 0.3. The draw depends only on the
    seed, the id and the text, so it is the same in every run and for all repeats of a row.

    Null is a value like any other on every dimension. A row without tokens is drawn at the rate of
    its cell, and a long one counts with all its tokens. Inside ``row``, no column of the caller can
    clash with the added ones. An empty table gives no rows.
    """
    rates = fit_sampling_rates(docs, targets, tokens, fraction, max_copies)
    luck = F.shiftrightunsigned(F.xxhash64(document_key(), F.lit(seed)), 32) / 2.0**32
    size = as_column(tokens).alias("tokens")
    rows = docs.select(
        F.struct("*").alias("row"), _cell_key(targets), size, luck.alias("luck")
    )
    return lookup_join(rows, rates.select("cell", "rate"), "cell").selectExpr(
        "row", "cell", "tokens", "rate", "int(floor(rate + luck)) as copies"
    )


def sample_mixture(
    docs: DataFrame,
    targets: Sequence[MixtureTarget],
    tokens: ColumnOrName,
    fraction: float,
    max_copies: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Each row, with all its columns unchanged, as often as :func:`draw_mixture` draws it."""
    drawn = draw_mixture(docs, targets, tokens, fraction, max_copies, seed)
    return drawn.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def _cell_key(targets: Sequence[MixtureTarget]) -> Column:
    values = (as_column(target.column).cast("string") for target in targets)
    return F.struct(
        *(value.alias(f"value_{n}") for n, value in enumerate(values))
    ).alias("cell")


def _with_marginal_total(
    cells: DataFrame, number: int, amount: Column, small: bool
) -> DataFrame:
    """Set ``margin`` to the sum of ``amount`` over the cells with the same value of a target.

    A window would put all cells of a common language into one task. The struct lets null join.
    """
    valued = cells.withColumn("value", F.struct(f"cell.value_{number}")).drop("margin")
    margins = valued.groupBy("value").agg(F.sum(amount).alias("margin"))
    return lookup_join(valued, margins, "value", small=small)


def _target_weight(number: int, target: MixtureTarget) -> Column:
    """The ``fixed`` share or ``free`` weight of a cell's value, and the cell's ``part`` of it."""
    supply = F.nullif("margin", F.lit(0.0))
    value = F.col(f"cell.value_{number}")
    listed = (
        F.when(value == str(name), float(share))
        for name, share in target.shares.items()
    )
    fixed = F.coalesce(*listed, F.lit(None).cast("double"))
    return F.struct(
        fixed.alias("fixed"),
        F.when(fixed.isNull(), supply**target.exponent).alias("free"),
        (F.col("tokens") / supply).alias("part"),
    )


def _with_quotas(
    cells: DataFrame, targets: Sequence[MixtureTarget], fraction: float
) -> tuple[DataFrame, float]:
    """The cells with the tokens to draw for each of their values, and the tokens to draw in all."""
    totals = cells.selectExpr(
        "coalesce(sum(tokens), 0) as tokens",
        *(
            f"coalesce(sum(weight_{number}.{kind} * weight_{number}.part), 0) as {kind}_{number}"
            for number in range(len(targets))
            for kind in ("fixed", "free")
        ),
    ).first()
    budget, quotas = totals["tokens"] * fraction, []
    for number, target in enumerate(targets):
        weight = F.col(f"weight_{number}")
        free_total = totals[f"free_{number}"]
        rest = max(0.0, 1 - sum(target.shares.values())) if free_total else 0.0
        share = F.coalesce(weight["fixed"], weight["free"] * rest / (free_total or 1))
        available = totals[f"fixed_{number}"] + rest
        quotas.append((share * budget / (available or 1)).alias(f"quota_{number}"))
    return cells.select("cell", "tokens", *quotas), budget
