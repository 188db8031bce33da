"""Sample a corpus to a target data mixture using iterative proportional fitting (raking).

Documents are aggregated to one row per cell, a combination of dimension values such as source,
language and topic. Per-cell sampling rates are raked until the expected token counts match the
targets of all dimensions, then each document is sampled at its cell's rate. Only native Spark
functions are used.
"""

import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    create_map,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    try_divide,
    when,
    zeroifnull,
)

from lossbook.functions.columns import ColumnOrName, as_column
from lossbook.llm.frames import (
    composite_key,
    deterministic_uniform,
    whole_text,
    join_group_values,
    split_words,
)
from lossbook.operators.joins import lookup
from lossbook.operators.skew import find_hot_keys_from_counts
from lossbook.storage import ScratchFolder, checkpoint, scratch_space

_SWEEPS_PER_CONVERGENCE_CHECK = 4
# Cap the raking weight, which would otherwise diverge for a level that cannot reach its target.
_MAX_WEIGHT = 1e12

_AddTotalFn = Callable[[DataFrame, Column, Column], DataFrame]


@dataclass(frozen=True)
class Marginal:
    """Target token distribution along one dimension.

    A level's share is proportional to ``weight * tokens ** exponent``. With the default exponent,
    the weights define the shares directly. Without weights, an exponent of 1 preserves the corpus
    distribution and a smaller exponent flattens it. Levels with no documents get no share.

    Attributes:
        weights: Weight per level, keyed by the level as a string, or None for the null level. If
            provided, unlisted levels get zero weight.
    """

    level: ColumnOrName
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if self.weights is not None and (min(self.weights.values(), default=-1) < 0):
            raise ValueError("weights must name a level and must not be negative")

    def pull(self, level: Column, tokens: Column) -> Column:
        """Return a level's unnormalized target share."""
        if self.weights is None:
            return tokens**self.exponent
        non_null_weights = {
            key: float(weight)
            for key, weight in self.weights.items()
            if key is not None
        }
        weight_map = create_map(*map(lit, chain(*non_null_weights.items()))).cast(
            "map<string, double>"
        )
        weight = when(level.isNull(), self.weights.get(None, 0.0)).otherwise(
            weight_map[level]
        )
        return zeroifnull(weight) * tokens**self.exponent


def rake(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    tokens: ColumnOrName,
    budget: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
    one_task_cells: int = 200_000,
) -> DataFrame:
    """Fit sampling rates and return each cell's ``key``, ``n_rows``, ``tokens`` and ``probability``.

    Probabilities are capped at 1, so documents are never upsampled. A level with fewer tokens
    than its target is kept in full, and the other levels of its dimension cover the shortfall to
    the extent that the other targets require. If targets conflict, later marginals take precedence.

    Args:
        tokens: Token count per document. Nulls and values below 1 are treated as 1.
        budget: Fraction of all tokens to keep.
        tolerance: Raking has converged when a sweep changes no probability by more than this.
        max_sweeps: Iteration limit. If raking has not converged by then, the latest rates are
            returned with a warning.
        one_task_cells: Maximum number of cells to rake in a single task, without a shuffle. Larger
            inputs use aggregations and joins, with the same result.
    """
    if not 0 < budget <= 1:
        raise ValueError(f"budget must be above 0 and at most 1, got {budget}")
    with scratch_space(documents.sparkSession) as scratch:
        cells = scratch.hold(
            documents.groupBy(_marginal_cell_key(marginals).alias("key")).agg(
                count("*").alias("n_rows"), F.sum(_token_count(tokens)).alias("tokens")
            )
        )
        n_cells, total_tokens = cells.agg(
            count("*"), zeroifnull(F.sum("tokens"))
        ).first()
        use_single_task = n_cells <= one_task_cells
        add_total = (
            _add_total_by_window
            if use_single_task
            else _make_add_total_by_join(scratch)
        )

        def materialize(df: DataFrame) -> DataFrame:
            return scratch.hold(df).coalesce(1) if use_single_task else scratch.hold(df)

        cells = cells.coalesce(1) if use_single_task else cells
        for dim_index, marginal in enumerate(marginals):
            cells = _with_target(
                cells, dim_index, marginal, budget * total_tokens, add_total
            )
        cells = cells.withColumn("weight", lit(budget))
        for _ in range(0, max_sweeps, _SWEEPS_PER_CONVERGENCE_CHECK):
            for _ in range(_SWEEPS_PER_CONVERGENCE_CHECK):
                cells = _run_raking_sweep(cells, len(marginals), add_total)
            cells = materialize(cells)
            if cells.filter(
                F.abs(_sampling_probability() - col("earlier")) > tolerance
            ).isEmpty():
                break
        else:
            warnings.warn(
                f"raking has not settled after {max_sweeps} sweeps", stacklevel=2
            )
        return checkpoint(
            cells.select("key", "n_rows", "tokens", _sampling_probability())
        )


def sample_mixture(
    documents: DataFrame,
    marginals: Sequence[Marginal],
    tokens: ColumnOrName,
    budget: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's raked sampling ``probability`` and a ``kept`` flag for sampled rows.

    The random draw depends only on the seed, ``doc_id`` and ``text``, so it is reproducible on any
    cluster and duplicate rows are kept or dropped together. Null is treated as a regular level,
    and null or empty texts are sampled like any other. Existing columns with the same names are
    overwritten, and empty input gives an empty result. The corpus is scanned twice and is shuffled
    only if the cell table is too large to broadcast.
    """
    return sample_at_rates(
        documents, marginals, rake(documents, marginals, tokens, budget), seed
    )


def sample_at_rates(
    documents: DataFrame, marginals: Sequence[Marginal], rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample like ``sample_mixture``, using ``rates`` precomputed by ``rake``.

    The rates may have been fitted on a narrow projection of the documents.
    """
    docs_with_rates = join_group_values(
        documents, _marginal_cell_key(marginals), rates.drop("tokens")
    )
    return docs_with_rates.withColumn(
        "kept", deterministic_uniform(lit(seed), "doc_id", "text") < col("probability")
    )


def build_mix_report(
    mixture: DataFrame, marginals: Sequence[Marginal], tokens: ColumnOrName
) -> DataFrame:
    """Compare token shares in the unfiltered output of ``sample_mixture`` with their targets.

    Returns one row per ``dimension`` (the marginal's index) and ``level``, including null levels.
    If ``expected_share`` differs from ``target_share``, the target is infeasible. ``drawn_share``
    differs from ``expected_share`` only by sampling noise, and ``corpus_share`` is the share before
    sampling. A share is null if its total is zero, and empty input gives an empty result.
    """
    token_count = _token_count(tokens)
    metrics = ("corpus", "target", "expected", "drawn")
    cells = mixture.groupBy(_marginal_cell_key(marginals).alias("key")).agg(
        F.sum(token_count).alias("corpus"),
        F.sum(token_count * col("probability")).alias("expected"),
        F.sum(token_count * col("kept").cast("int")).alias("drawn"),
    )
    unnormalized_shares = array(
        *(marginal.pull(col("level"), col("corpus")) for marginal in marginals)
    )
    levels = checkpoint(
        cells.select(posexplode("key").alias("dimension", "level"), "*")
        .groupBy("dimension", "level")
        .agg(*(F.sum(metric).alias(metric) for metric in cells.columns[1:]))
        .withColumn("target", get(unnormalized_shares, "dimension"))
    )
    totals = levels.groupBy("dimension").agg(
        *(F.sum(metric).alias(f"all_{metric}") for metric in metrics)
    )
    shares = (
        try_divide(metric, f"all_{metric}").alias(f"{metric}_share")
        for metric in metrics
    )
    return levels.join(broadcast(totals), "dimension").select(
        "dimension", "level", *shares
    )


def word_count(column: str = "text") -> Column:
    """Approximate the token count without a tokenizer: the word count plus one end-of-text token."""
    return size(split_words(whole_text(column))) + 1


def _marginal_cell_key(marginals: Sequence[Marginal]) -> Column:
    return composite_key(*(marginal.level for marginal in marginals))


def _token_count(tokens: ColumnOrName) -> Column:
    return greatest(as_column(tokens).cast("double"), lit(1.0))


def _sampling_probability() -> Column:
    return least("weight", lit(1.0)).alias("probability")


def _with_target(
    cells: DataFrame,
    dim_index: int,
    marginal: Marginal,
    token_budget: float,
    add_total: _AddTotalFn,
) -> DataFrame:
    """Add the target token count for each cell's level in the given dimension."""
    level = col("key")[dim_index]
    target_col = f"target_{dim_index}"
    total = col("total")
    with_level_tokens = add_total(cells, col("tokens"), level)
    with_raw_shares = with_level_tokens.withColumn(
        target_col, marginal.pull(level, total)
    )
    with_share_total = add_total(
        with_raw_shares, col(target_col) * col("tokens") / total, size("key")
    )
    return with_share_total.withColumn(
        target_col, zeroifnull(token_budget * try_divide(target_col, total))
    )


def _run_raking_sweep(
    cells: DataFrame, n_dimensions: int, add_total: _AddTotalFn
) -> DataFrame:
    """Rescale the weights to match each dimension's targets in turn."""
    cells = cells.withColumn("earlier", _sampling_probability())
    for dim_index in range(n_dimensions):
        cells = add_total(
            cells, col("tokens") * _sampling_probability(), col("key")[dim_index]
        )
        factor = zeroifnull(try_divide(f"target_{dim_index}", "total"))
        cells = cells.withColumn(
            "weight", least(col("weight") * factor, lit(_MAX_WEIGHT))
        )
    return cells


def _add_total_by_window(cells: DataFrame, value: Column, level: Column) -> DataFrame:
    return cells.withColumn("total", F.sum(value).over(Window.partitionBy(level)))


def _make_add_total_by_join(scratch: ScratchFolder) -> _AddTotalFn:
    def add_total(cells: DataFrame, value: Column, level: Column) -> DataFrame:
        cells = scratch.hold(
            cells.withColumns({"value": value, "level": composite_key(level)})
        )
        agg_exprs = F.sum("value").alias("total"), count("*").alias("n_cells")
        totals = scratch.hold(cells.groupBy("level").agg(*agg_exprs))
        hot_keys = find_hot_keys_from_counts(totals, ["level"], "n_cells")
        joined = lookup(cells.drop("total"), totals, ["level"], hot=hot_keys)
        return joined.drop("value", "level", "n_cells")

    return add_total
