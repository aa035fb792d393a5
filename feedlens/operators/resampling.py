"""Deterministic random sampling and bootstrapping.

Every random number is derived from the seed and the row's keys. Results are therefore independent
of input ordering and partitioning, and task retries produce the same output.
Units are read more than once, so they should be materialized.

Functions that run on executors are nested so that Spark serializes them with the task. Executors
need NumPy and pandas, but do not need this library installed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedlens.functions.distributions import SIGNIFICANCE_LEVEL, is_significant
from feedlens.functions.metrics import ctr, totals
from feedlens.operators.joins import lookup
from feedlens.operators.ordering import with_row_index
from feedlens.operators.significance import welch_test_from_summaries
from feedlens.operators.units import ARMS, in_arm

PAIR_DRAWS = 10_000
SUBSAMPLE_SIZE = 500
SUBSAMPLE_TESTS = 10_000
BOOTSTRAP_REPLICATES = 2_000

_UNITS_PER_BLOCK = 200_000
_UNITS_PER_TASK = 4_000_000
_REPLICATES_PER_RUN = 250

_PandasBatches = Iterator[pd.DataFrame]


def _replicate_rows(rows: DataFrame, name: str, num_copies: int) -> DataFrame:
    if num_copies < 1:
        raise ValueError(f"at least one {name} is needed, got {num_copies}")
    return rows.withColumn(name, explode(sequence(lit(1), lit(num_copies))))


def _repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition across all cores, since AQE sizes tasks by bytes and these rows are small but costly."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _row_seed(seed: int, *key_cols: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 1)


def _schema(rows: DataFrame, key_cols: Sequence[str], extra_ddl: str) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in key_cols), *StructType.fromDDL(extra_ddl)]
    )


def _draw_indices(
    units: DataFrame, by: Sequence[str], draws: int, seed: int
) -> DataFrame:
    populations = units.groupBy(*by).agg(count("*").alias("population"))
    index = _row_seed(seed, *by, "draw") % col("population")
    return _replicate_rows(populations, "draw", draws).select(
        *by, "draw", index.alias("index")
    )


def draw_with_replacement(
    units: DataFrame, by: Sequence[str], draws: int, seed: int
) -> DataFrame:
    """Sample ``draws`` units per population uniformly with replacement, numbered by ``draw``."""
    sampled_indices = lookup(_draw_indices(units, by, draws, seed))
    return (
        with_row_index(units, by, "user_id")
        .join(sampled_indices, [*by, "index"])
        .drop("index")
    )


def draw_without_replacement(
    units: DataFrame, by: Sequence[str], quotas: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Sample each population without replacement per ``replicate``, numbering units by ``position``.

    ``quotas`` has one row per population with its exact size, ``population``, and the ``sample_size``
    to draw. Indices are sampled first and then joined to the units, so the cost is that of the
    samples plus one pass over the units, instead of one shuffle of the units per replicate.
    """
    key_cols = [*by, "replicate"]

    def sample_indices(batches: _PandasBatches) -> _PandasBatches:
        for pdf in batches:
            indices = [
                np.random.default_rng(row_seed).choice(population, size, replace=False)
                for row_seed, population, size in zip(
                    pdf.seed, pdf.population, pdf.sample_size
                )
            ]
            yield pdf[key_cols].assign(indexes=indices)

    sample_specs = _replicate_rows(
        quotas.where(col("sample_size") > 0), "replicate", replicates
    )
    return (
        _repartition_across_cores(
            sample_specs.withColumn("seed", _row_seed(seed, *key_cols))
        )
        .mapInPandas(
            sample_indices, _schema(sample_specs, key_cols, "indexes array<long>")
        )
        .select(*key_cols, posexplode("indexes").alias("position", "index"))
        .withColumn("position", col("position") + 1)
        .join(lookup(with_row_index(units, by, "user_id")), [*by, "index"])
        .drop("index")
    )


def arm_sizes(
    units: DataFrame, by: Sequence[str], sample_size: int = SUBSAMPLE_SIZE
) -> DataFrame:
    """Return ``n_a``, ``n_b`` and the ``sample_size`` to use, capped at half the smaller arm."""
    sizes = units.groupBy(*by).agg(
        *(count_if(in_arm(arm)).alias(f"n_{arm}") for arm in ARMS)
    )
    capped_size = least(lit(sample_size), floor(least("n_a", "n_b") / 2))
    return sizes.withColumn("sample_size", capped_size.cast("int"))


def _arm_quotas(sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    population_cols = [col(f"n_{arm}").alias(arm) for arm in ARMS]
    return sizes.unpivot([*by, "sample_size"], population_cols, "arm", "population")


def subsample_arms(
    units: DataFrame, by: Sequence[str], sizes: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Repeatedly subsample both arms of each comparison, using the sizes from :func:`arm_sizes`."""
    return draw_without_replacement(
        units, [*by, "arm"], _arm_quotas(sizes, by), replicates, seed
    )


def _build_value_blocks(
    units: DataFrame, value: str, by: Sequence[str], quotas: DataFrame
) -> DataFrame:
    """Hash-partition each population by user into ``blocks`` bounded-length ``numbers`` arrays.

    ``sizes`` lists the lengths of all the population's blocks; ``place`` is this block's index in it.
    """
    key_cols = [*by, "block"]
    blocked_df = units.join(quotas, list(by))
    blocked_df = blocked_df.withColumn("block", pmod(xxhash64("user_id"), "blocks"))
    block_window = Window.partitionBy(*by).orderBy("block")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_metadata = (
        blocked_df.groupBy(*quotas.columns, "block")
        .count()
        .withColumn("place", row_number().over(block_window) - 1)
        .withColumn("sizes", collect_list("count").over(full_window))
    )
    sorted_values = sort_array(collect_list(col(value).cast("double"))).alias("numbers")
    return (
        blocked_df.groupBy(*key_cols).agg(sorted_values).join(block_metadata, key_cols)
    )


def subsample_summaries(
    units: DataFrame,
    value: str,
    by: Sequence[str],
    quotas: DataFrame,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Summarize subsamples like those of :func:`draw_without_replacement`; ``value`` must be non-null.

    Sampled rows are never emitted, and each is drawn once. A hypergeometric draw splits the sample
    between the two halves of a population's blocks, recursively down to single blocks. Each block
    recomputes only its ancestor splits, then draws its allocation and emits one summary row per sample.
    """
    summary_ddl = (
        "replicate int, count long, mean double, var double, min double, max double"
    )

    def allocate_sample_counts(
        block: dict, first_replicate: int, num_samples: int
    ) -> np.ndarray:
        counts = np.full(num_samples, block["sample_size"])
        sizes = block["sizes"]
        low, high = 0, len(sizes)
        while high - low > 1:
            mid = (low + high) // 2
            half_sizes = sizes[low:mid].sum(), sizes[mid:high].sum()
            rng = np.random.default_rng([block["seed"], first_replicate, low, high])
            left_counts = rng.hypergeometric(*half_sizes, counts)
            is_left = block["place"] < mid
            counts, low, high = (
                (left_counts, low, mid)
                if is_left
                else (counts - left_counts, mid, high)
            )
        return counts

    def sample_distinct_indices(rng, block_size: int, counts: np.ndarray) -> np.ndarray:
        """Draw indices with replacement for all samples at once, then redraw any duplicates."""
        pending = np.repeat(np.arange(len(counts)) * block_size, counts)
        accepted = []
        while len(pending):
            candidates = np.sort(pending + rng.integers(block_size, size=len(pending)))
            is_duplicate = np.append(False, candidates[1:] == candidates[:-1])
            for previous in filter(len, accepted):
                is_duplicate |= (
                    previous.take(previous.searchsorted(candidates), mode="clip")
                    == candidates
                )
            accepted.append(candidates[~is_duplicate])
            pending = pending[is_duplicate]
        return np.sort(np.concatenate(accepted), kind="stable") % block_size

    def summarize_block(
        block: dict, first_replicate: int, num_samples: int
    ) -> pd.DataFrame:
        counts = allocate_sample_counts(block, first_replicate, num_samples)
        values = block["numbers"]
        block_idx = block["place"]
        rng = np.random.default_rng(
            [block["seed"], first_replicate, block_idx, block_idx + 1]
        )
        sampled = (
            values[sample_distinct_indices(rng, len(values), counts)]
            if counts.any()
            else []
        )
        replicate_ids = first_replicate + np.flatnonzero(counts)
        counts = counts[counts > 0]
        offsets = np.cumsum(counts) - counts
        means = np.add.reduceat(sampled, offsets) / counts
        sum_sq_dev = np.add.reduceat((sampled - np.repeat(means, counts)) ** 2, offsets)
        return pd.DataFrame(
            {
                **{name: block[name] for name in by},
                "replicate": replicate_ids,
                "count": counts,
                "mean": means,
                "var": sum_sq_dev / np.maximum(counts - 1, 1),
                "min": np.minimum.reduceat(sampled, offsets),
                "max": np.maximum.reduceat(sampled, offsets),
            }
        )

    def summarize_batches(batches: _PandasBatches) -> _PandasBatches:
        for pdf in batches:
            for block in pdf.to_dict("records"):
                chunk_size = _REPLICATES_PER_RUN * block["blocks"]
                for start in range(1, replicates + 1, chunk_size)[
                    block["copy"] - 1 :: block["copies"]
                ]:
                    yield summarize_block(
                        block, start, min(chunk_size, replicates + 1 - start)
                    )

    quotas = lookup(
        quotas.withColumn("blocks", ceil(col("population") / _UNITS_PER_BLOCK))
    )
    total_units = quotas.agg(F.sum("population")).first()[0] or 0
    num_cores = units.sparkSession.sparkContext.defaultParallelism
    # With fewer blocks than cores, copy each block and distribute its replicates across the copies.
    return (
        _build_value_blocks(units, value, by, quotas)
        .withColumns(
            {"seed": _row_seed(seed, *by), "copies": ceil(num_cores / col("blocks"))}
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .repartition(max(num_cores, total_units // _UNITS_PER_TASK))
        .mapInPandas(summarize_batches, _schema(units, by, summary_ddl))
    )


def subsample_tests(
    units: DataFrame,
    value: str,
    by: Sequence[str],
    sizes: DataFrame,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Run Welch's t-test on each replicate's subsamples, skipping sample sizes below two."""
    quotas = _arm_quotas(sizes.where(col("sample_size") >= 2), by)
    summaries = subsample_summaries(
        units, value, [*by, "arm"], quotas, replicates, seed
    )
    return welch_test_from_summaries(summaries, [*by, "replicate"])


def rejection_rate(
    tests: DataFrame, by: Sequence[str] = (), level: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return the percentage of tests significant at ``level`` as ``false_positive_pct``."""
    rate = try_divide(100 * count_if(is_significant("p_value", level)), count("*"))
    return tests.groupBy(*by).agg(rate.alias("false_positive_pct"))


def arm_difference(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return arm b's value minus arm a's as ``difference``. Expects one row per key and arm."""
    a, b = (F.max(when(in_arm(arm), col(value))) for arm in ARMS)
    return rows.groupBy(*by).agg((b - a).alias("difference"))


def sampled_superiority(
    units: DataFrame, value: str, by: Sequence[str], draws: int, seed: int
) -> DataFrame:
    """Return ``greater_pct``, the percentage of ``draws`` random pairs where arm a is strictly greater.

    ``by`` identifies a comparison. Sampled indices are broadcast, so there should be few comparisons.
    """
    non_null_df = units.where(col(value).isNotNull()).select(
        *by, "arm", "user_id", value
    )
    sampled_indices = broadcast(_draw_indices(non_null_df, [*by, "arm"], draws, seed))
    sampled_df = with_row_index(non_null_df, [*by, "arm"], "user_id").join(
        sampled_indices, [*by, "arm", "index"]
    )
    greater_pct = try_divide(100 * count_if(col("difference") < 0), count("difference"))
    return (
        arm_difference(sampled_df, value, [*by, "draw"])
        .groupBy(*by)
        .agg(greater_pct.alias("greater_pct"))
    )


def bootstrap_ctr(
    units: DataFrame, by: Sequence[str], replicates: int, seed: int
) -> DataFrame:
    """Compute each group's pooled CTR per ``replicate``, using Poisson(1) bootstrap weights.

    Units with equal views and likes are interchangeable, and the weights of k of them sum to one
    Poisson(k) draw. Drawing that instead gives exactly the same distribution, at a cost that scales
    with the number of distinct (views, likes) pairs rather than the number of users.
    """
    sum_cols = ("weighted_views", "weighted_likes")

    def compute_weighted_sums(batches: _PandasBatches) -> _PandasBatches:
        for pdf in batches:
            for group_key, group_pdf in pdf.groupby(list(by)):
                weighted_sums = np.zeros((2, replicates), np.int64)
                for row in group_pdf.itertuples():
                    weights = np.random.default_rng(row.seed).poisson(
                        row.units, replicates
                    )
                    weighted_sums += np.outer([row.views, row.likes], weights)
                columns = zip([*by, *sum_cols], [*group_key, *weighted_sums])
                yield pd.DataFrame(dict(columns, replicate=range(1, replicates + 1)))

    unit_counts = (
        units.groupBy(*by, "views", "likes")
        .agg(count("*").alias("units"))
        .withColumn("seed", _row_seed(seed, *by, "views", "likes"))
    )
    schema = _schema(
        units, by, "weighted_views long, weighted_likes long, replicate int"
    )
    return (
        _repartition_across_cores(unit_counts)
        .mapInPandas(compute_weighted_sums, schema)
        .groupBy(*by, "replicate")
        .agg(*totals(*sum_cols))
        .withColumn("ctr", ctr("weighted_likes", "weighted_views"))
    )
