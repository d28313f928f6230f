"""Fit a two-way effects model with one effect per key in each factor, such as learners and assessments.

The model is ``outcome ~ effect of the first key + effect of the second``, with a ridge penalty that makes
the optimum unique. There is one parameter per key, so the parameters stay in DataFrames: only a few inner
products per sweep are collected to the driver.

Observations are partitioned once by first key into *blocks*, and second keys are partitioned into *shards*. Both
are cached. In each sweep, shards send effects to the blocks that reference them and receive partial sums, so the
observations are never reshuffled.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.operators.joins import SAMPLE_FRACTION, lookup
from markledger.operators.sizing import repartition_by_key
from markledger.sources.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_cleanup,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

HISTORY_SIZE = 6
BLOCK_ROWS = 250_000
BLOCKS_PER_TASK = 4
SHARD_KEYS = 100_000
# A second key with more observations than this would cause skew by placing too many first keys in one block.
HOT_KEY_ROWS = 5_000
MAX_NEWTON_STEPS = 100


class ConvergenceError(RuntimeError):
    """Raised when the effects do not converge within the maximum number of sweeps."""


@dataclass(frozen=True)
class Family:
    """A model family that defines how outcomes depend on the linear predictor (the sum of the effects).

    Attributes:
        mean: Inverse link function, mapping the linear predictor to the expected outcome.
        slope: Derivative of the inverse link, expressed as a function of the mean.
        damp: Damps a Newton step to prevent overshooting.
        guess: Estimates an initial effect from the sum and count of a key's outcomes.
    """

    mean: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]
    damp: Callable[[np.ndarray], np.ndarray]
    guess: Callable[[Column, Column], Column]


LEAST_SQUARES = Family(
    mean=lambda predictor: predictor,
    slope=lambda mean: np.ones_like(mean),
    damp=lambda step: step,
    guess=lambda total, count: total / (count + 4),
)
LOGISTIC = Family(
    mean=lambda predictor: 1 / (1 + np.exp(-predictor)),
    slope=lambda mean: mean * (1 - mean),
    damp=lambda step: np.sign(step) * np.log1p(np.abs(step)),
    guess=lambda total, count: F.log((total + 2) / (count - total + 2)),
)


def fit_two_way_effects(
    observations: DataFrame,
    first: DataFrame,
    second: DataFrame,
    family: Family,
    penalty: float,
    tolerance: float,
    max_sweeps: int = 200,
) -> tuple[DataFrame, DataFrame]:
    """Return each factor's keys with their fitted ``effect``, or raise ``ConvergenceError``.

    Each sweep solves for the first factor with the second held fixed, then takes one Newton step per second key.
    Anderson acceleration (Walker and Ni, 2011) extrapolates the second factor from recent sweeps, which reduces
    the number of sweeps by more than half.

    Args:
        observations: Both key columns and a double ``outcome``. Read multiple times. Rows containing a null do not
            contribute to the fit, and a key with only null outcomes gets a null effect.
        first: The first factor's distinct keys, followed by their initial ``effect``. The observations for any
            one of these keys must fit in a single task.
        second: The same for the second factor, which should be the one with fewer keys. These keys may have any
            number of observations.
        penalty: Ridge penalty. Half this value times the sum of squared effects is added to half the squared
            error, or to the negative log-likelihood.
        tolerance: The fit converges once a sweep's final Newton steps change no effect by more than this value.
    """
    spark, (first_key, second_key) = observations.sparkSession, (
        first.columns[0],
        second.columns[0],
    )
    rows = observations.select(first_key, second_key, "outcome").toDF(
        "first", "second", "outcome"
    )
    rows = rows.dropna(subset=["first", "second"])
    row_count = rows.count()
    if not row_count:
        return first.limit(0), second.limit(0)

    block_count = math.ceil(row_count / BLOCK_ROWS)
    shard_count = second.count() // SHARD_KEYS + 1
    tasks = max(
        math.ceil(block_count / BLOCKS_PER_TASK),
        min(block_count, spark.sparkContext.defaultParallelism),
    )
    shard = F.pmod(
        F.xxhash64(F.col("second").cast(rows.schema["second"].dataType)),
        F.lit(shard_count),
    ).cast("int")
    first_type, second_type = (data_type for _, data_type in rows.dtypes[:2])

    def pack_blocks() -> DataFrame:
        partitioned = (
            _assign_blocks(rows, first, row_count, block_count)
            .repartition(tasks, "block")
            .withColumn("shard", shard)
        )
        return partitioned.groupBy("block").applyInArrow(
            lambda block: _pack_block(block),
            f"block int, starts binary, lengths binary, places binary, outcomes binary, keys array<{first_type}>, "
            f"needs array<struct<second: {second_type}, shard: int, observed: boolean>>",
        )

    blocks = materialize_with_cleanup(spark, "blocks", pack_blocks)
    required_keys = blocks.select("block", F.posexplode("needs")).select(
        "block", "pos", "col.*"
    )
    initial_effects = second.select(second_key, F.col("effect").cast("double")).toDF(
        "second", "effect"
    )
    shard_schema = f"shard int, blocks binary, places binary, effect binary, observed binary, keys array<{second_type}>"
    shards = materialize(
        _apply_cogrouped(
            "shard",
            required_keys,
            initial_effects.withColumn("shard", shard),
            _pack_shard,
            shard_schema,
        ),
        "shards",
    )

    with (
        _cache_partitioned(blocks.drop("needs"), tasks, "block") as blocks,
        _cache_partitioned(shards, shard_count, "shard") as shards,
    ):
        accelerator = _AndersonAccelerator(shards)
        routes = shards.select("shard", "blocks", "places")

        def apply_per_block(
            cached_blocks: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            routed_effects = accelerator.with_effects(
                routes, _send_effects, "block int, shard int, effect binary"
            )
            return _apply_cogrouped(
                "block",
                cached_blocks,
                routed_effects,
                func,
                schema,
                family,
                penalty,
                tolerance,
            )

        for sweep in range(1, max_sweeps + 1):
            sums_schema = "shard int, block int, effect binary, pull binary, slope binary, step double"
            max_step = accelerator.advance(
                routes,
                apply_per_block(blocks.drop("keys"), _send_sums, sums_schema),
                family,
                penalty,
            )
            log.debug("sweep %d moved an effect by %.3g", sweep, max_step)
            if max_step <= tolerance:
                log.info("effects converged in %d sweeps", sweep)
                first_effects = apply_per_block(
                    blocks, _extract_first_effects, f"key {first_type}, effect double"
                )
                second_effects = accelerator.with_effects(
                    shards, _extract_second_effects, f"key {second_type}, effect double"
                )
                return (
                    materialize(first_effects.toDF(first_key, "effect"), "effects"),
                    materialize(second_effects.toDF(second_key, "effect"), "effects"),
                )
    raise ConvergenceError(
        f"after {max_sweeps} sweeps an effect still moved by {max_step:.3g}"
    )


def _assign_blocks(
    rows: DataFrame, first: DataFrame, row_count: int, block_count: int
) -> DataFrame:
    """Add each row's ``block`` id and the initial effect (``start``) of its first key.

    First keys are assigned by the minimum hash of their second keys, excluding hot keys. This tends to co-locate
    learners who share assessments, so few blocks need any one assessment's effect. The assignment affects only
    shuffle volume, not the fitted effects.
    """
    sample_counts = rows.sample(SAMPLE_FRACTION, seed=1).groupBy("second").count()
    hot_keys = materialize(
        sample_counts.where(F.col("count") > HOT_KEY_ROWS * SAMPLE_FRACTION), "crowded"
    )
    flagged = lookup(
        rows, hot_keys.select("second", F.lit(True).alias("crowded")), "second", "left"
    )
    min_hash = F.min(F.when(F.col("crowded").isNull(), F.xxhash64("second"))).over(
        Window.partitionBy("first")
    )
    block = F.pmod(
        F.hash(F.coalesce(min_hash, F.xxhash64("first"))), F.lit(block_count)
    ).cast("int")
    initial_effects = first.select(
        first.columns[0], F.col("effect").cast("double")
    ).toDF("first", "start")
    partitioned = repartition_by_key(
        flagged.repartition("first"), row_count, "first"
    ).join(initial_effects, "first", "left")
    return partitioned.select(*rows.columns, "start", block.alias("block"))


@contextmanager
def _cache_partitioned(rows: DataFrame, tasks: int, key: str) -> Iterator[DataFrame]:
    """Cache rows partitioned by ``key`` so that cogrouping on it does not reshuffle them.

    Uses at least two partitions, because Spark would reshuffle a single partition.
    """
    cached = rows.repartition(max(tasks, 2), key).persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _apply_cogrouped(
    key: str, left: DataFrame, right: DataFrame, func: Callable, schema: str, *settings
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each group. The inputs may share lineage."""
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(key) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda lhs, rhs: func(lhs, rhs, *settings), schema
    )


class _AndersonAccelerator:
    """Combines the effects from recent sweeps using the weights that minimise their combined residual."""

    def __init__(self, starts: DataFrame):
        self._states = IterationCheckpoints("history", keep=HISTORY_SIZE)
        self._history = [starts]
        self._mix = [1.0]
        self._products = np.zeros((0, 0))

    def with_effects(self, shards: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each shard, passing its effect history and the mixing weights."""
        effects = reduce(DataFrame.union, self._aged("effect", len(self._mix)))
        return _apply_cogrouped("shard", shards, effects, func, schema, self._mix)

    def advance(
        self, routes: DataFrame, partial_sums: DataFrame, family: Family, penalty: float
    ) -> float:
        """Take a Newton step from the blocks' partial sums, checkpoint it and return the sweep's largest step."""
        num_previous = min(len(self._products), HISTORY_SIZE - 1)
        shard_inputs = partial_sums.withColumns(
            {"age": F.lit(None).cast("int"), "residual": F.lit(None).cast("binary")}
        )
        for residuals in self._aged("residual", num_previous):
            shard_inputs = shard_inputs.unionByName(residuals, allowMissingColumns=True)
        state_schema = "shard int, effect binary, residual binary, step double, products array<double>"
        state = _apply_cogrouped(
            "shard", routes, shard_inputs, _update_shard, state_schema, family, penalty
        )

        inner_products = [
            F.sum(F.col("products")[age]).alias(f"product_{age}")
            for age in range(num_previous + 1)
        ]
        checkpoint, metrics = self._states.save(
            state, F.max("step").alias("largest_step"), *inner_products
        )
        self._history = [checkpoint, *self._history[:num_previous]]
        self._mix = self._weights(
            [metrics[f"product_{age}"] for age in range(num_previous + 1)]
        )
        return metrics["largest_step"]

    def _aged(self, column: str, count: int) -> list[DataFrame]:
        return [
            self._history[age].select("shard", F.lit(age).alias("age"), column)
            for age in range(count)
        ]

    def _weights(self, inner_products: list[float]) -> list[float]:
        """Compute weights that sum to 1 from the latest residual's inner products with itself and earlier residuals."""
        num_previous = len(inner_products) - 1
        if not num_previous or not 0 < inner_products[0] <= self._products[0, 0]:
            # Restart if the residual grew or there is nothing to extrapolate from.
            # An unaccelerated sweep always improves the fit.
            self._products = np.array([inner_products[:1]])
            return [1.0]
        self._products = np.pad(self._products[:num_previous, :num_previous], (1, 0))
        self._products[0, :] = self._products[:, 0] = inner_products
        scale = np.diag(self._products) ** -0.5
        weights = scale * np.linalg.solve(
            self._products * np.outer(scale, scale) + 1e-12 * np.eye(num_previous + 1),
            scale,
        )
        return (weights / weights.sum()).tolist()


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block's observations into one row, grouped by first key.

    ``needs`` lists the block's second keys in shard order, and ``places`` holds each observation's index into it.
    """
    rows = rows.sort_by("shard")
    first_keys, second_keys = (
        rows[name].combine_chunks().dictionary_encode() for name in ("first", "second")
    )
    first_idx = first_keys.indices.to_numpy()
    second_idx = second_keys.indices.to_numpy()
    valid_idx = np.flatnonzero(rows["outcome"].is_valid().to_numpy())
    valid_idx = valid_idx[np.argsort(first_idx[valid_idx], kind="stable")]
    shards = rows["shard"].to_numpy()[np.unique(second_idx, return_index=True)[1]]
    observed = np.bincount(second_idx[valid_idx], minlength=len(shards)) > 0
    required_keys = pa.StructArray.from_arrays(
        [second_keys.dictionary, shards, observed], ["second", "shard", "observed"]
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "starts": _pack_arrays(
                rows["start"]
                .fill_null(0.0)
                .to_numpy()[np.unique(first_idx, return_index=True)[1]]
            ),
            "lengths": _pack_arrays(
                np.bincount(
                    first_idx[valid_idx], minlength=len(first_keys.dictionary)
                ).astype(np.int32)
            ),
            "places": _pack_arrays(second_idx[valid_idx]),
            "outcomes": _pack_arrays(
                rows["outcome"].to_numpy()[valid_idx].astype(np.float64)
            ),
            "keys": _to_single_list_array(first_keys.dictionary),
            "needs": _to_single_list_array(required_keys),
        }
    )


def _pack_shard(needs: pa.Table, starts: pa.Table) -> pa.Table:
    """Pack a shard's keys, initial effects and routing table into one row.

    The routing table holds a block id and key index for each key a block requires, in that block's key order.
    """
    needs = needs.sort_by([("block", "ascending"), ("pos", "ascending")])
    second_keys = needs["second"].combine_chunks().dictionary_encode()
    keys = second_keys.dictionary
    second_idx = second_keys.indices.to_numpy()
    effects = (
        starts["effect"]
        .take(pc.index_in(keys, starts["second"].combine_chunks()))
        .fill_null(0.0)
    )
    shard = {
        "shard": (needs if len(needs) else starts)["shard"][:1],
        "blocks": _pack_arrays(needs["block"].to_numpy()),
        "places": _pack_arrays(second_idx),
        "effect": _pack_arrays(effects.to_numpy()),
        "observed": _pack_arrays(
            np.bincount(second_idx, needs["observed"].to_numpy()) > 0
        ),
        "keys": _to_single_list_array(keys),
    }
    return pa.table(shard).slice(0, len(keys))


def _send_effects(
    shard: pa.Table, history: pa.Table, weights: Sequence[float]
) -> pa.Table:
    blocks, offsets = np.unique(
        _unpack_arrays(shard["blocks"], np.int32), return_index=True
    )
    effects = np.split(
        _mix_effects(history, weights)[_unpack_arrays(shard["places"], np.int32)],
        offsets[1:],
    )
    return pa.table(
        {
            "block": blocks,
            "shard": pa.repeat(shard["shard"][0], len(blocks)),
            "effect": _pack_arrays(*effects),
        }
    )


def _solve_block(
    block: pa.Table, sent: pa.Table, family: Family, penalty: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a block's fitted first-key effects, the predicted outcomes and the size of the final Newton step."""
    effects, outcomes = _unpack_arrays(block["starts"]), _unpack_arrays(
        block["outcomes"]
    )
    first_idx = np.repeat(
        np.arange(len(effects)), _unpack_arrays(block["lengths"], np.int32)
    )
    second_effects = _unpack_arrays(sent.sort_by("shard")["effect"])[
        _unpack_arrays(block["places"], np.int32)
    ]
    for _ in range(MAX_NEWTON_STEPS):
        means = family.mean(effects[first_idx] + second_effects)
        gradient, slope = (
            np.bincount(first_idx, terms, len(effects))
            for terms in (outcomes - means, family.slope(means))
        )
        step = _newton_step(effects, gradient, slope, family, penalty)
        effects, max_step = effects + step, np.abs(step).max()
        if max_step <= tolerance:
            break
    return effects, family.mean(effects[first_idx] + second_effects), max_step


def _send_sums(
    block: pa.Table, sent: pa.Table, family: Family, penalty: float, tolerance: float
) -> pa.Table:
    """Return a block's gradient (``pull``) and slope sums per second key, with one row per shard.

    The slope only scales the Newton step, so single precision is sufficient for it.
    """
    _, means, max_step = _solve_block(block, sent, family, penalty, tolerance)
    sent, second_idx = sent.sort_by("shard"), _unpack_arrays(block["places"], np.int32)
    *offsets, key_count = np.cumsum(pc.binary_length(sent["effect"]).to_numpy() // 8)
    gradient = np.bincount(
        second_idx, _unpack_arrays(block["outcomes"]) - means, key_count
    ).astype(np.float64)
    slope = np.bincount(second_idx, family.slope(means), key_count).astype(np.float32)
    partial_sums = {
        "pull": _pack_arrays(*np.split(gradient, offsets)),
        "slope": _pack_arrays(*np.split(slope, offsets)),
    }
    return pa.table(
        {name: sent[name] for name in ("shard", "block", "effect")}
        | partial_sums
        | {"step": [max_step] * len(sent)}
    )


def _update_shard(
    shard: pa.Table, received: pa.Table, family: Family, penalty: float
) -> pa.Table:
    """Return a shard's updated effects, their residual, and its inner products with itself and earlier residuals."""
    partial_sums = received.filter(received["age"].is_null()).sort_by("block")
    history = received.filter(received["age"].is_valid()).sort_by("age")
    second_idx = _unpack_arrays(shard["places"], np.int32)
    gradient = np.bincount(second_idx, _unpack_arrays(partial_sums["pull"]))
    slope = np.bincount(second_idx, _unpack_arrays(partial_sums["slope"], np.float32))
    effects = np.empty_like(gradient)
    effects[second_idx] = _unpack_arrays(partial_sums["effect"])

    step = _newton_step(effects, gradient, slope, family, penalty)
    residual = (step * np.sqrt(slope + penalty)).astype(np.float32)
    residuals = np.vstack(
        [
            residual,
            _unpack_arrays(history["residual"], np.float32).reshape(-1, len(step)),
        ],
        dtype=np.float64,
    )
    return pa.table(
        {
            "shard": shard["shard"],
            "effect": _pack_arrays(effects + step),
            "residual": _pack_arrays(residual),
            "step": [np.abs(np.append(step, partial_sums["step"].to_numpy())).max()],
            "products": [(residuals * residuals[0]).sum(axis=1)],
        }
    )


def _extract_first_effects(
    block: pa.Table, sent: pa.Table, family: Family, penalty: float, tolerance: float
) -> pa.Table:
    effects, _, _ = _solve_block(block, sent, family, penalty, tolerance)
    unobserved = _unpack_arrays(block["lengths"], np.int32) == 0
    return pa.table(
        {
            "key": pc.list_flatten(block["keys"]),
            "effect": pa.array(effects, mask=unobserved),
        }
    )


def _extract_second_effects(
    shard: pa.Table, history: pa.Table, weights: Sequence[float]
) -> pa.Table:
    effects = pa.array(
        _mix_effects(history, weights),
        mask=~_unpack_arrays(shard["observed"], np.bool_),
    )
    return pa.table({"key": pc.list_flatten(shard["keys"]), "effect": effects})


def _newton_step(
    effects: np.ndarray,
    pull: np.ndarray,
    slope: np.ndarray,
    family: Family,
    penalty: float,
) -> np.ndarray:
    curvature = slope + penalty
    return family.damp(
        np.divide(
            pull - penalty * effects,
            curvature,
            np.zeros_like(effects),
            where=curvature != 0,
        )
    )


def _mix_effects(history: pa.Table, weights: Sequence[float]) -> np.ndarray:
    effects = _unpack_arrays(history.sort_by("age")["effect"]).reshape(len(weights), -1)
    return sum(weight * effect for weight, effect in zip(weights, effects))


def _pack_arrays(*arrays: np.ndarray) -> pa.Array:
    """Serialise each array to one binary value so Spark can shuffle it without per-element processing."""
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _unpack_arrays(values: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
