"""Ridge Cox regression on sparse vectors, for feature spaces too large for a dense matrix.

Maximises the same objective as `cox.fit_cox` without forming the Hessian. Each iteration makes two
passes over the stored entries: one sums hazards per event time, the other residuals per feature.
Centring affects neither the partial likelihood nor the penalty, so rows can stay sparse.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit

from holdfast.errors import InvalidDataError
from holdfast.functions.vectors import vector_entries
from holdfast.models.newton import dot, maximise_without_hessian
from holdfast.models.ties import tie_fractions
from holdfast.models.training import (
    sum_over_partitions,
    coalesce_batches,
    encode_outcomes,
    compute_num_tasks,
)
from holdfast.operators.survival import collect_event_times
from holdfast.sources.folders import Folder
from holdfast.sources.scratch import materialise_with_metrics

# The coefficients are broadcast, and the optimiser holds about twenty arrays of the same size.
MAX_FEATURES = 10_000_000
# The fit has converged when the log-likelihood cannot improve by more than this.
_TOLERANCE = 1e-13
# A standard deviation below this fraction of the mean is rounding error in a constant feature.
_CONSTANT_TOLERANCE = 1e-12
_ROWS_PER_TASK = 5_000


@dataclass(frozen=True, eq=False)
class SparseCox:
    """A Cox model with a coefficient, training mean and sample standard deviation per feature.

    Coefficients are log hazard ratios per unit. Features that were constant in training have a
    standard deviation and coefficient of 0.
    """

    coefficients: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, features_col: str = "features", penalty: float = 0.1
    ) -> "SparseCox":
        """Fit on rows with a vector in `features_col`, a `duration` and a `churned` flag.

        Ties use Efron's method, and the penalty is `penalty` * n / 2 per squared standardised
        coefficient. All coefficients are 0 if there are no events or no rows.
        """
        if penalty <= 0:
            raise ValueError("the ridge penalty must be positive")
        entries_df = train_df.select(
            "duration", "churned", *vector_entries(features_col)
        )
        entries_df, metrics = materialise_with_metrics(
            entries_df, rows=count("*"), width=F.max("size")
        )
        num_rows = metrics["rows"]
        num_features = metrics["width"] or 0
        if num_features > MAX_FEATURES:
            raise InvalidDataError(
                f"a model cannot hold more than {MAX_FEATURES:,} features"
            )
        if num_features == 0:
            return cls(*np.zeros((3, 0)))

        event_times = collect_event_times(entries_df)
        with _Blocks.of(
            entries_df, event_times, compute_num_tasks(num_rows, _ROWS_PER_TASK)
        ) as blocks:
            problem = _Problem.of(
                blocks, num_rows, num_features, len(event_times), penalty
            )
            curvatures = problem.ridge, problem.ridge + problem.tie_weights.sum()
            solution = maximise_without_hessian(
                problem.at, np.zeros(num_features), _TOLERANCE, *curvatures
            )
        return cls(solution * problem.scales, problem.means, problem.deviations)

    def risk(
        self, spark: SparkSession, features_col: Column | str = "features"
    ) -> Column:
        """Return the row's hazard relative to a customer at the training means."""
        coefficients_bc = spark.sparkContext.broadcast(self.coefficients)
        offset = dot(self.coefficients, self.means)

        @arrow_udf("double")
        def relative_hazard(indices: pa.Array, values: pa.Array) -> pa.Array:
            rows = _Rows.of(indices, values, np.zeros(len(indices)))
            return pa.array(rows.hazards(coefficients_bc.value, offset))

        if not self.coefficients.any():
            return lit(1.0)
        return relative_hazard(*vector_entries(features_col)[1:])

    def table(self, spark: SparkSession) -> DataFrame:
        """Return `coefficient`, `hazard_ratio`, `train_mean` and `train_sd` per `feature_index`."""
        columns = {
            "feature_index": np.arange(len(self.means), dtype=np.int32),
            "coefficient": self.coefficients,
            "hazard_ratio": np.exp(self.coefficients),
            "train_mean": self.means,
            "train_sd": self.deviations,
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, folder: Folder) -> None:
        (folder / "coefficients").write_table(self.table(folder.spark))

    @classmethod
    def load(cls, folder: Folder) -> "SparseCox":
        table = (folder / "coefficients").read_table("saved Cox model").toArrow()
        table = table.sort_by("feature_index").select(
            ["coefficient", "train_mean", "train_sd"]
        )
        return cls(*(column.to_numpy() for column in table.columns))


class _Rows(NamedTuple):
    """Executor-side sparse rows: flattened entries, plus an entry count and outcome bin per row."""

    indices: np.ndarray
    values: np.ndarray
    counts: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, indices: pa.Array, values: pa.Array, outcome_bins: np.ndarray
    ) -> "_Rows":
        arrays = (
            indices.flatten(),
            values.flatten(),
            indices.value_lengths(),
            outcome_bins,
        )
        return cls(*map(np.asarray, arrays, _ROW_TYPES))

    def hazards(self, coefficients: np.ndarray, offset: float) -> np.ndarray:
        row_ids = np.arange(len(self.counts)).repeat(self.counts)
        log_hazards = np.bincount(
            row_ids, self.values * coefficients[self.indices], len(self.counts)
        )
        with np.errstate(over="ignore"):
            return np.exp(log_hazards - offset)


_ROW_TYPES = (np.int32, np.float64, np.int32, np.int32)


class _Blocks(NamedTuple):
    """Training rows serialised into binary blocks and cached for repeated passes."""

    packed: DataFrame
    tasks: int

    @classmethod
    @contextmanager
    def of(
        cls, entries_df: DataFrame, event_times: list[int], num_tasks: int
    ) -> Iterator["_Blocks"]:
        def serialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                rows = _Rows.of(
                    batch["indices"],
                    batch["values"],
                    encode_outcomes(batch, event_times),
                )
                yield pa.record_batch(
                    [[array.tobytes()] for array in rows], _Rows._fields
                )

        schema = ", ".join(f"`{name}` binary" for name in _Rows._fields)
        packed_df = (
            entries_df.repartition(num_tasks)
            .mapInArrow(serialise_batches, schema)
            .persist()
        )
        try:
            yield cls(packed_df, num_tasks)
        finally:
            packed_df.unpersist()

    def add_up(
        self,
        update_fn: Callable[[_Rows, np.ndarray, np.ndarray], None],
        shape: tuple[int, ...],
        feature_params: np.ndarray | None = None,
    ) -> np.ndarray:
        """Aggregate in one pass, calling `update_fn(rows, feature_params, acc)` on each block."""
        params_bc = self.packed.sparkSession.sparkContext.broadcast(feature_params)

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            acc = np.zeros(shape)
            for batch in batches:
                for block in zip(*batch.columns, strict=True):
                    buffers = (field.as_buffer() for field in block)
                    update_fn(
                        _Rows(*map(np.frombuffer, buffers, _ROW_TYPES)),
                        params_bc.value,
                        acc,
                    )
            return acc

        try:
            return sum_over_partitions(
                self.packed, self.tasks, aggregate_partition, shape
            )
        finally:
            params_bc.destroy()


@dataclass(frozen=True, eq=False)
class _Problem:
    """Optimisation inputs that are constant across iterations.

    Attributes:
        scales: Factors converting standardised coefficients to original units; 0 for constant
            features.
        tie_times: The 1-based event time index of each term in Efron's sums.
        tie_shares: The fraction of tied events that each term removes from the risk set.
    """

    blocks: _Blocks
    cells: int
    ridge: float
    means: np.ndarray
    deviations: np.ndarray
    scales: np.ndarray
    tie_times: np.ndarray
    tie_shares: np.ndarray
    tie_weights: np.ndarray

    @classmethod
    def of(
        cls,
        blocks: _Blocks,
        num_rows: int,
        num_features: int,
        num_times: int,
        penalty: float,
    ) -> "_Problem":
        num_bins = 2 * (num_times + 1)

        def add_values(rows: _Rows, _, acc: np.ndarray) -> None:
            np.add.at(acc, rows.indices, rows.values)
            np.add.at(acc, num_features + rows.cells, 1.0)

        def add_squares(rows: _Rows, means: np.ndarray, acc: np.ndarray) -> None:
            np.add.at(acc[0], rows.indices, (rows.values - means[rows.indices]) ** 2)
            np.add.at(acc[1], rows.indices, 1.0)

        sums, counts = np.split(
            blocks.add_up(add_values, (num_features + num_bins,)), [num_features]
        )
        means = sums / num_rows
        sum_squares, num_stored = blocks.add_up(add_squares, (2, num_features), means)
        stddevs = np.sqrt(
            (sum_squares + (num_rows - num_stored) * means**2) / max(num_rows - 1, 1)
        )
        stddevs[stddevs <= _CONSTANT_TOLERANCE * np.abs(means)] = 0
        scales = np.divide(1, stddevs, out=np.zeros(num_features), where=stddevs > 0)

        ties = [tie_fractions(round(num_events)) for num_events in counts[3::2]]
        tie_times = np.arange(1, num_times + 1).repeat(
            [len(fractions) for fractions, _ in ties]
        )
        terms = np.concatenate([np.zeros((2, 0)), *ties], axis=1)
        return cls(
            blocks,
            num_bins,
            penalty * num_rows,
            means,
            stddevs,
            scales,
            tie_times,
            *terms,
        )

    def at(self, standardised_coefficients: np.ndarray) -> "_Likelihood":
        return _Likelihood(self, standardised_coefficients)


class _Likelihood:
    """The penalised log-likelihood at a point. The gradient is computed lazily in a second pass."""

    def __init__(self, problem: _Problem, point: np.ndarray):
        self._problem = problem
        self._point = point
        self._coefficients = point * problem.scales
        self._centre = offset = dot(self._coefficients, problem.means)

        def add_hazards(rows: _Rows, coefficients: np.ndarray, acc: np.ndarray) -> None:
            hazards = rows.hazards(coefficients, offset)
            np.add.at(acc, rows.cells, hazards)
            with np.errstate(divide="ignore", invalid="ignore"):
                acc[-1] += np.log(hazards[rows.cells % 2 == 1]).sum()

        sums = problem.blocks.add_up(
            add_hazards, (problem.cells + 1,), self._coefficients
        )
        censored_sums, event_sums = sums[:-1].reshape(-1, 2).T
        risk_set_sums = np.cumsum((censored_sums + event_sums)[::-1])[::-1]
        time_idx = problem.tie_times
        with np.errstate(divide="ignore", invalid="ignore"):
            self._totals = (
                risk_set_sums[time_idx] - problem.tie_shares * event_sums[time_idx]
            )
            self.value = sums[-1] - dot(problem.tie_weights, np.log(self._totals))
        self.value -= problem.ridge / 2 * dot(point, point)

    @cached_property
    def gradient(self) -> np.ndarray:
        problem, offset = self._problem, self._centre
        increments, tie_corrections = (
            np.bincount(problem.tie_times, weights / self._totals, problem.cells // 2)
            for weights in (
                problem.tie_weights,
                problem.tie_weights * problem.tie_shares,
            )
        )
        # Expected events at relative hazard 1. For rows with an event, Efron's correction reduces
        # the final hazard increment.
        exposures = np.column_stack(
            [np.cumsum(increments), np.cumsum(increments) - tie_corrections]
        ).ravel()

        def add_residuals(
            rows: _Rows, coefficients: np.ndarray, acc: np.ndarray
        ) -> None:
            expected_events = rows.hazards(coefficients, offset) * exposures[rows.cells]
            residuals = rows.cells % 2 - expected_events
            np.add.at(acc, rows.indices, rows.values * residuals.repeat(rows.counts))

        score = problem.blocks.add_up(
            add_residuals, self._point.shape, self._coefficients
        )
        return score * problem.scales - problem.ridge * self._point
