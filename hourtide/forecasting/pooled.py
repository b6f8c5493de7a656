"""Pooled forecasting: one gradient-boosted tree model per group of series, trained across the cluster.

A group's training rows stay distributed and are never collected into one task. The trained trees are
small, so they are broadcast and each task runs the recursive forecast for its own series, which avoids
one Spark job per forecast hour.

Series are normalized first. Dividing by the mean absolute training value puts high- and low-volume
stations on the same scale, and a signed square root keeps spikes at near-zero stations from
dominating the squared error.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lit,
    nullifzero,
    posexplode,
    regexp_extract,
    signum,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hourtide.columns import PANEL_LAYOUT, PanelLayout
from hourtide.forecasting.base import Forecaster, SeriesPredictor
from hourtide.forecasting.pool_training import PoolTrainer
from hourtide.forecasting.trees import NODE, forest_predictor
from hourtide.functions.numbers import (
    array_mean,
    ascending_sequence,
    evaluate_once,
    is_finite,
)
from hourtide.operators.arrow import Record
from hourtide.operators.features import with_running_means
from hourtide.session import MAX_CONCURRENT_ACTIONS, checkpoint, run_concurrently

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000
# While the driver chooses one pool's splits, tasks from other pools keep the cores busy.
TASKS_PER_CORE = 2
# MLlib trees do not support missing values. The sentinel is below all real feature values, so a split can isolate it.
MISSING_SENTINEL = -1e9


def _consecutive_lag_runs(lags: Sequence[int]) -> list[tuple[int, int]]:
    """Return ``(first lag, length)`` for each run of consecutive ``lags``, in input order."""
    runs = [
        [lag for _, lag in run]
        for _, run in itertools.groupby(enumerate(lags), lambda pair: pair[1] - pair[0])
    ]
    return [(run[0], len(run)) for run in runs]


@dataclass(frozen=True)
class Features:
    """A pooled model's features, in order: ``lags`` and rolling ``means`` of the series, then ``known`` covariates.

    The trees learn the residual from a baseline, the mean of the ``anchor`` lags. Using seasonal lags keeps a
    long recursive forecast from drifting out of phase. When the history is too short for any anchor lag, the
    ``early_anchor`` lags are the fallback. The first ``warm_up`` hours are excluded from training.
    """

    lags: tuple[int, ...]
    anchor: tuple[int, ...]
    means: tuple[int, ...] = ()
    known: tuple[str, ...] = ()
    warm_up: int = 0
    early_anchor: tuple[int, ...] = ()

    @property
    def memory(self) -> int:
        """The maximum lookback of the features, in hours."""
        return max((*self.lags, *self.anchor, *self.early_anchor, *self.means))

    def training_rows(
        self, series: DataFrame, keys: Sequence[str], weight_col: str | None = None
    ) -> DataFrame:
        """Build ``features``, ``label`` and ``weight`` per training hour from packed series with a ``model.level``."""
        level = col("model.level")
        position = col("position")
        normalized = transform(
            "history", lambda value: signum(value) * sqrt(F.abs(value) / level)
        )
        df = series.withColumn("values", evaluate_once(normalized))
        offsets = ascending_sequence(1, size("values") + max(self.lags, default=0))
        latest_first = transform(
            offsets,
            lambda n: coalesce(
                get("values", size("values") - n), lit(MISSING_SENTINEL)
            ),
        )
        df = df.withColumn("latest_first", evaluate_once(latest_first))
        df = df.select("*", posexplode("values").alias("position", "value"))

        def average_lags(lags: Sequence[int]) -> Column:
            lagged = [get("values", position - lag) for lag in lags]
            n_present = sum((value.isNotNull().cast("int") for value in lagged), lit(0))
            return try_divide(sum(map(zeroifnull, lagged), lit(0.0)), n_present)

        # Read each run of consecutive lags as one slice to keep the generated code small.
        lag_slices = [
            F.slice("latest_first", size("values") - position + lag, length)
            for lag, length in _consecutive_lag_runs(self.lags)
        ]
        anchor = coalesce(average_lags(self.anchor), average_lags(self.early_anchor))
        train_df = df.select(
            *keys,
            "position",
            "value",
            (concat(*lag_slices) if lag_slices else array()).alias("lags"),
            *[get(name, position).alias(name) for name in self.known],
            (col("value") - zeroifnull(anchor)).alias("label"),
            # A minimum weight keeps a pool trainable even if all of its hours have weight 0.
            (
                greatest(get(weight_col, position), lit(1e-6))
                if weight_col
                else lit(1.0)
            ).alias("weight"),
        )
        train_df = with_running_means(
            train_df, self.means, PanelLayout(tuple(keys), "position", "value")
        )
        non_lag_cols = [*(f"mean_{span}" for span in self.means), *self.known]
        imputed = [
            when(is_finite(name), col(name)).otherwise(MISSING_SENTINEL)
            for name in non_lag_cols
        ]
        inputs = concat("lags", array(*imputed))
        return train_df.filter(position >= self.warm_up).select(
            array_to_vector(inputs).alias("features"), "label", "weight"
        )

    def inputs_and_anchor(
        self, windows: np.ndarray, covariates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the same features and anchor as ``training_rows``, in NumPy.

        Each row of ``windows`` holds the last ``memory`` normalized values, NaN-padded before the series starts.
        """
        means = [windows[:, -span:].mean(axis=1) for span in self.means]
        inputs = np.column_stack(
            [windows[:, np.negative(self.lags)], *means, covariates]
        )
        anchor = np.zeros(len(windows))
        for lags in filter(None, (self.early_anchor, self.anchor)):
            lagged = windows[:, np.negative(lags)]
            n_present = np.isfinite(lagged).sum(axis=1)
            np.divide(
                np.nansum(lagged, axis=1), n_present, out=anchor, where=n_present > 0
            )
        return np.where(np.isfinite(inputs), inputs, MISSING_SENTINEL), anchor


TWO_DAY_LAG_FEATURES = Features(lags=tuple(range(1, 49)), anchor=(24, 48), warm_up=48)


def _convert_mllib_trees(trees: Sequence[Row], learning_rate: float) -> Record:
    """Convert saved MLlib trees to the ``forecasting.trees`` format. MLlib applies no shrinkage to the first tree."""
    nodes, roots = [], []
    for tree in sorted(trees, key=lambda tree: tree.number):
        nodes_by_id, queue = {node.id: node for node in tree.nodes}, [0]
        roots.append(len(nodes))
        for position, node in enumerate(nodes_by_id[node_id] for node_id in queue):
            if node.leftChild < 0:
                nodes.append(
                    (0, 0, node.prediction * (learning_rate if tree.number else 1.0))
                )
            else:
                nodes.append((node.feature, len(queue) - position, node.threshold))
                queue += [node.leftChild, node.rightChild]
    nodes = np.array(nodes, NODE)
    return {
        "base": 0.0,
        "roots": np.array(roots),
        **{name: nodes[name].copy() for name in NODE.names},
    }


@dataclass(frozen=True)
class _BroadcastForestPredictor(SeriesPredictor):
    """Applies broadcast pooled models, keyed by path, to individual series."""

    features: Features
    forests: Broadcast

    @property
    def known(self) -> tuple[str, ...]:
        return self.features.known

    def _known(self, series: Record, start: int, length: int) -> np.ndarray:
        covariates = np.full((length, len(self.known)), np.nan)
        for column, name in enumerate(self.known):
            values = series[name][start : start + length]
            covariates[: len(values), column] = values
        return covariates

    def _compressed(self, series: Record) -> np.ndarray:
        values = np.sign(series["history"]) * np.sqrt(
            np.abs(series["history"]) / series["model"]["level"]
        )
        return np.concatenate([np.full(self.features.memory, np.nan), values])

    def extend(self, batch: Sequence[Record], horizon: int) -> np.ndarray:
        lookback = self.features.memory
        predict = forest_predictor(
            [self.forests.value[series["model"]["path"]] for series in batch]
        )
        covariates = np.stack(
            [self._known(series, len(series["history"]), horizon) for series in batch]
        )
        values = np.stack(
            [
                np.concatenate(
                    [self._compressed(series)[-lookback:], np.empty(horizon)]
                )
                for series in batch
            ]
        )
        for step in range(horizon):
            inputs, anchor = self.features.inputs_and_anchor(
                values[:, step : step + lookback], covariates[:, step]
            )
            values[:, lookback + step] = anchor + predict(inputs[:, None, :])[:, 0]
        forecasts = values[:, lookback:]
        return (
            forecasts
            * np.abs(forecasts)
            * np.array([[series["model"]["level"]] for series in batch])
        )

    def one_step(self, series: Record) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(
            self._compressed(series)[:-1], self.features.memory
        )
        inputs, anchor = self.features.inputs_and_anchor(
            windows, self._known(series, 0, len(windows))
        )
        fitted = (
            anchor
            + forest_predictor([self.forests.value[series["model"]["path"]]])(
                inputs[None]
            )[0]
        )
        fitted[: self.features.warm_up] = np.nan
        return fitted * np.abs(fitted) * series["model"]["level"]


@dataclass(frozen=True)
class PooledBoosting(Forecaster):
    """Trains one model per combination of the ``pool`` columns and saves it under ``folder`` in MLlib's format.

    Each series' ``model`` holds its scale factor, ``level``, and the ``path`` to its pool's trees. ``weight``
    optionally names an array column with a sample weight for each training hour.
    """

    folder: str
    pool: tuple[str, ...] = PANEL_LAYOUT.group
    features: Features = TWO_DAY_LAG_FEATURES
    weight: str | None = None
    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    min_leaf_rows: int = 20
    seed: int = 42
    keys: tuple[str, ...] = PANEL_LAYOUT.keys

    @property
    def known(self) -> tuple[str, ...]:
        return self.features.known + ((self.weight,) if self.weight else ())

    def fit(self, series: DataFrame) -> DataFrame:
        mean_abs = array_mean(transform("history", lambda value: F.abs(value)))
        level = coalesce(nullifzero(mean_abs), lit(1.0)).alias("level")
        folder = f"{self.folder}/fit-{uuid.uuid4().hex}"
        path = concat(
            lit(f"{folder}/pool-"), F.hex(xxhash64(lit(0), *self.pool))
        ).alias("path")
        n_rows = size("history") - self.features.warm_up
        models = checkpoint(
            series.withColumn("model", when(n_rows > 0, struct(path, level)))
        )
        pools = (
            models.filter(n_rows > 0)
            .groupBy("model.path")
            .agg(F.sum(n_rows).alias("n_rows"))
            .collect()
        )
        pools_by_size = sorted(pools, key=lambda pool: -pool.n_rows)
        n_slots = TASKS_PER_CORE * series.sparkSession.sparkContext.defaultParallelism
        n_concurrent_rows = sum(
            pool.n_rows for pool in pools_by_size[:MAX_CONCURRENT_ACTIONS]
        )
        rows_per_task = min(math.ceil(n_concurrent_rows / n_slots), MAX_ROWS_PER_TASK)
        run_concurrently(
            series.sparkSession,
            [
                partial(self._train, models, *pool, rows_per_task)
                for pool in pools_by_size
            ],
        )
        return models

    def _train(
        self, models: DataFrame, path: str, n_rows: int, rows_per_task: int
    ) -> None:
        # Every tree level collects one histogram per partition, so grow the partition count slowly
        # until partitions reach MAX_ROWS_PER_TASK.
        n_partitions = max(
            math.isqrt(n_rows // MIN_ROWS_PER_TASK),
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
        )
        # Seeded bin selection depends on partitioning and row order, so both must be determined by the keys alone.
        pool_series = models.filter(col("model.path") == path).repartition(
            n_partitions, *self.keys
        )
        train_df = self.features.training_rows(
            pool_series.sortWithinPartitions(*self.keys), self.keys, self.weight
        )
        trainer = PoolTrainer(
            self.n_trees,
            self.max_depth,
            self.learning_rate,
            self.min_leaf_rows,
            self.seed,
        )
        trainer.train(train_df, path, max_tasks=math.ceil(n_rows / rows_per_task))

    def _load_forests(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> dict[str, Record]:
        """Load each pool's model onto the driver, keyed by path.

        A model has fewer than ``n_trees * 2 ** (max_depth + 1)`` nodes, regardless of the training set size.
        """
        if not paths:
            return {}
        node = struct(
            *[
                f"nodeData.{name}"
                for name in ("id", "prediction", "leftChild", "rightChild")
            ],
            col("nodeData.split.featureIndex").alias("feature"),
            get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        )
        pool = regexp_extract(
            col("_metadata.file_path"), r"/(fit-\w+/pool-\w+)/data/", 1
        ).alias("pool")
        nodes = spark.read.parquet(*[f"{path}/data" for path in paths]).select(
            pool, "treeID", node.alias("node")
        )
        trees = nodes.groupBy("pool", col("treeID").alias("number")).agg(
            collect_list("node").alias("nodes")
        )
        trees = trees.collect()
        return {
            path: _convert_mllib_trees(
                [tree for tree in trees if path.endswith(tree.pool)], self.learning_rate
            )
            for path in paths
        }

    def predict(self, models: DataFrame) -> DataFrame:
        spark = models.sparkSession
        paths = [
            path
            for (path,) in models.select("model.path").dropna().distinct().collect()
        ]
        forests = spark.sparkContext.broadcast(self._load_forests(spark, paths))
        return _BroadcastForestPredictor(self.features, forests).predict(models)
