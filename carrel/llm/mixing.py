"""Sampling a corpus so that its tokens meet target shares by source, language and topic at once.

Weighting by one of these alone upsets the others. Iterative proportional fitting (Deming and
Stephan, 1940) adjusts a factor per value of each in turn, until all marginals hold. A document is
then kept with the product of its factors as its probability.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from carrel.functions.columns import as_column
from carrel.llm.corpus import document_key
from carrel.operators.joins import lookup
from carrel.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 500
EXPONENT = 0.7

_TOLERANCE = 1e-6
_MAX_FACTOR = 1e30
_MAX_LOCAL_CELLS = 200_000
# A level is a value behind this mark, or empty for null, so that joins match null as well.
_LEVEL_PREFIX = "="


@dataclass(frozen=True)
class Marginal:
    """The shares of the mix's tokens that the values of one column are to have.

    The values named in ``shares`` get those. The others divide the rest in proportion to their
    tokens raised to ``exponent``: 1 keeps their proportions and 0 makes them equal. Every value has
    a target of its own, however rare it is, and so has null.
    """

    value: Column | str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = EXPONENT

    def __post_init__(self):
        shares = self.shares.values()
        if min(shares, default=0) < 0 or sum(shares) > 1 + _TOLERANCE:
            raise ValueError("Shares lie from 0 to 1 and sum to at most 1")


@dataclass(frozen=True)
class Mixture:
    """A fitted mix: for each marginal, a document's level and a table of all levels' factors.

    ``deviation`` is the largest gap between an expected and a wanted marginal, as a share of the
    mix. It is near 0 unless the targets contradict each other.
    """

    levels: Mapping[str, Column]
    factors: Mapping[str, DataFrame]
    deviation: float

    @property
    def converged(self) -> bool:
        """Whether every target is met."""
        return self.deviation < _TOLERANCE

    def reading(self, values: Sequence[Column | str]) -> "Mixture":
        """The same mix for a table that has each marginal's value in another column."""
        return replace(self, levels=dict(zip(self.levels, map(_level_key, values))))

    def weigh(
        self,
        documents: DataFrame,
        carry: Sequence[Column | str] = ("*",),
        seed: int = 0,
        key: Column | str | None = None,
    ) -> DataFrame:
        """Each document's ``carry``, its ``probability`` of being kept, and if it is ``selected``.

        These two replace columns of the same names. Id and text decide the draw, or a ``key`` that
        stands for them, so a retried task draws the same. ``carry`` is shuffled only for a marginal
        with too many values to broadcast.
        """
        verdict = "probability", "selected"
        drawn = self._drawn(
            documents, carry, seed, document_key() if key is None else key
        )
        return drawn.withColumn("row", col("row").dropFields(*verdict)).select(
            "row.*", *verdict
        )

    def draw(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """The whole rows of the documents that :meth:`weigh` selects."""
        return (
            self._drawn(documents, ["*"], seed, document_key())
            .filter("selected")
            .select("row.*")
        )

    def _drawn(
        self,
        documents: DataFrame,
        carry: Sequence[Column | str],
        seed: int,
        key: Column | str,
    ) -> DataFrame:
        chance = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53
        rows = documents.select(
            struct(*carry).alias("row"),
            chance.alias("chance"),
            *(level.alias(name) for name, level in self.levels.items()),
        )
        selected = col("chance") < col("probability")
        return _with_probability(rows, self.factors).withColumn("selected", selected)


def fit_mixture(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column | str,
    keep_share: float,
    *,
    max_sweeps: int = MAX_ITERATIONS,
    local_cells: int = _MAX_LOCAL_CELLS,
) -> Mixture:
    """Rake the tokens of all documents to the marginals, for a mix of ``keep_share`` of them.

    No document is repeated: a value with too few tokens is kept whole, and the others make up for
    it. Null or negative token counts are 0; such documents are drawn like others with their values,
    and a value without any tokens has a factor of 1. Repeated rows each count, and are drawn
    together. A corpus without tokens is kept whole. If a target is still missed after
    ``max_sweeps``, by however little, that is logged and the mix has not ``converged``.

    Up to ``local_cells`` combinations of values are raked in memory, and more across the cluster.
    That affects the speed and never the result.
    """
    if not 0 < keep_share <= 1 or not marginals:
        raise ValueError(
            "A mix needs a marginal, and a keep_share above 0 and at most 1"
        )
    named = {f"level{n}": marginal for n, marginal in enumerate(marginals)}
    levels = {name: _level_key(marginal.value) for name, marginal in named.items()}
    counted = documents.select(
        *(level.alias(name) for name, level in levels.items()),
        greatest(tokens, lit(0)).alias("tokens"),
    )
    cells = materialize(counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    total, size = cells.agg(F.sum("tokens"), F.count("*")).first()
    if not total:
        return Mixture({}, {}, 0.0)

    supply = (col("tokens") / (keep_share * total)).alias("supply")
    fit = _fit_in_memory if size <= local_cells else _fit_distributed
    mixture = Mixture(levels, *fit(cells.select(*levels, supply), named, max_sweeps))
    if not mixture.converged:
        message = "After %d sweeps, a target is still off by %.2g of the mix"
        log.warning(message, max_sweeps, mixture.deviation)
    return mixture


def build_nested_marginal(
    documents: DataFrame,
    value: str,
    within: str,
    tokens: str,
    exponent: float = EXPONENT,
) -> Marginal:
    """Targets that even out a few values ``within`` each value of another evened-out column.

    If the two columns go together, as topics do with languages, evening out each on its own would
    set targets that contradict each other. These never do.
    """
    cells = documents.filter(col(tokens) > 0).groupBy(within, value).sum(tokens)
    own, same = cells[2], Window.partitionBy(within)
    wish = (
        F.sum(own).over(same) ** exponent
        * own**exponent
        / F.sum(own**exponent).over(same)
    )
    wishes = dict(cells.withColumn("wish", wish).groupBy(value).sum("wish").collect())
    # Rounding hides the order in which the tasks' sums came in.
    total = sum(wishes.values())
    return Marginal(
        value, {own: round(wish / total, 9) for own, wish in wishes.items()}
    )


def rake(
    supply: np.ndarray,
    indexes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    max_sweeps: int = MAX_ITERATIONS,
) -> tuple[list[np.ndarray], float]:
    """The factors for each dimension's levels, and the largest gap to a target that remains.

    Cell ``c`` lies at level ``indexes[d][c]`` of dimension ``d``. It gives its ``supply`` times the
    product of its factors, but never more than all of it.
    """
    factors = [np.ones(len(target)) for target in targets]

    def reached(dimension: int) -> np.ndarray:
        weights = math.prod(factor[index] for factor, index in zip(factors, indexes))
        given = supply * np.minimum(weights, 1)
        return np.bincount(indexes[dimension], given, len(targets[dimension]))

    for _ in range(max_sweeps):
        corrected = 0
        for dimension, target in enumerate(targets):
            now = reached(dimension)
            corrected += abs(now - target).sum()
            change = np.divide(target, now, out=np.ones_like(now), where=now > 0)
            factors[dimension] = np.minimum(factors[dimension] * change, _MAX_FACTOR)
        if corrected < _TOLERANCE:
            break
    return factors, float(
        max(abs(reached(d) - target).max() for d, target in enumerate(targets))
    )


def _level_key(value: Column | str) -> Column:
    return coalesce(
        concat(lit(_LEVEL_PREFIX), as_column(value).cast("string")), lit("")
    )


def _explicit_shares(marginal: Marginal) -> dict[str, float]:
    return {
        f"{_LEVEL_PREFIX}{value}": float(share)
        for value, share in marginal.shares.items()
    }


def _with_probability(rows: DataFrame, factors: Mapping[str, DataFrame]) -> DataFrame:
    """The rows with the product of their levels' factors, or 1 if that is less."""
    weighed = rows.withColumn("probability", lit(1.0))
    product = col("probability") * coalesce("factor", lit(1.0))
    for name, table in factors.items():
        joined = lookup(weighed, table.select(name, "factor"), name, skewed_like=rows)
        weighed = joined.withColumn("probability", product).drop("factor")
    return weighed.withColumn("probability", least("probability", lit(1.0)))


def _fit_in_memory(
    cells: DataFrame, marginals: Mapping[str, Marginal], max_sweeps: int
) -> tuple[dict[str, DataFrame], float]:
    """Each marginal's table of levels and factors, and the deviation, from :func:`rake`."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in marginals])
    supply = table["supply"].to_numpy()
    coded = [table[name].combine_chunks().dictionary_encode() for name in marginals]
    indexes = [own.indices.to_numpy() for own in coded]
    targets = [
        _compute_target_shares(
            marginal, own.dictionary.to_pylist(), np.bincount(index, supply)
        )
        for marginal, own, index in zip(marginals.values(), coded, indexes)
    ]
    factors, deviation = rake(supply, indexes, targets, max_sweeps)
    tables = {
        name: cells.sparkSession.createDataFrame(
            pa.table({name: own.dictionary, "factor": factor})
        )
        for name, own, factor in zip(marginals, coded, factors)
    }
    return tables, deviation


def _fit_distributed(
    cells: DataFrame, marginals: Mapping[str, Marginal], max_sweeps: int
) -> tuple[dict[str, DataFrame], float]:
    """The sweeps of :func:`rake` on stored tables, of which only totals are collected."""
    # The tables are replaced in turn, so the newest are one for each marginal.
    state = Scratch(keep=len(marginals))
    tables = {}
    for name, marginal in marginals.items():
        with Scratch():
            levels = materialize(
                cells.groupBy(name).agg(F.sum("supply").alias("supply"))
            )
            target = _target_column(marginal, levels, name).alias("target")
            tables[name] = state.store(
                levels.select(name, target, lit(1.0).alias("factor"))
            )

    def reached(name: str) -> DataFrame:
        given = F.sum(col("supply") * col("probability")).alias("now")
        return (
            _with_probability(cells, tables)
            .groupBy(name)
            .agg(given)
            .join(tables[name], name)
        )

    now, target = col("now"), col("target")
    change = when(now > 0, target / now).otherwise(1.0)
    factor = least(col("factor") * change, lit(_MAX_FACTOR)).alias("factor")
    gap = F.abs(now - target).alias("gap")
    for _ in range(max_sweeps):
        for name in marginals:
            tables[name] = state.store(
                reached(name).select(name, "target", factor, gap)
            )
        gaps = reduce(
            DataFrame.union, (table.select("gap") for table in tables.values())
        )
        if gaps.agg(F.sum("gap")).first()[0] < _TOLERANCE:
            break
    return tables, max(reached(name).agg(F.max(gap)).first()[0] for name in tables)


def _target_column(marginal: Marginal, levels: DataFrame, name: str) -> Column:
    """:func:`_targets` for a stored table of levels and their ``supply``."""
    shares = _explicit_shares(marginal)
    supply = col("supply")
    by_level = create_map(*(lit(part) for entry in shares.items() for part in entry))
    named = by_level.cast("map<string, double>")[col(name)]
    other = when(named.isNull() & (supply > 0), supply**marginal.exponent).otherwise(
        0.0
    )
    rest = max(round(1 - sum(shares.values()), 9), 0)
    wish = coalesce(named, other * rest / (levels.agg(F.sum(other)).first()[0] or 1))

    scale, known = 0.0, -1
    while True:
        exhausted = wish * scale > supply
        count, given, wished = levels.agg(
            count_if(exhausted),
            F.sum(when(exhausted, supply).otherwise(0.0)),
            F.sum(when(~exhausted, wish)),
        ).first()
        if count == known or not wished:
            return least(wish * scale, supply)
        scale = max(scale, (1 - given) / wished)
        known = count


def _compute_target_shares(
    marginal: Marginal, levels: list[str], supply: np.ndarray
) -> np.ndarray:
    """Each level's share of the mix. What one can't supply goes to the others in proportion."""
    shares = _explicit_shares(marginal)
    named = np.array([shares.get(level, np.nan) for level in levels])
    others = np.where(np.isnan(named) & (supply > 0), supply**marginal.exponent, 0)
    rest = max(round(1 - sum(shares.values()), 9), 0)
    wishes = np.nan_to_num(named) + others * rest / (others.sum() or 1)

    exhausted = np.zeros(len(supply), bool)
    while True:
        scale = (1 - supply[exhausted].sum()) / (wishes[~exhausted].sum() or 1)
        targets = np.where(exhausted, supply, wishes * scale)
        if (targets <= supply).all():
            return targets
        exhausted |= targets > supply
