"""A small neural network trained in mini-batches on every worker.

In each pass, every task starts from the common weights and takes gradient steps
over mini-batches of its own rows. The weights of all tasks are then averaged,
weighted by rows. Weights and losses are stored pass by pass, so training goes on
from the last stored pass after a stop, or when more passes are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.streaming.sinks import read_batches, write_batch


def initial_weights(layers: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    parts = [np.vstack((rng.normal(0, (2 / a) ** 0.5, (a, b)), np.zeros((1, b)))) for a, b in zip(layers, layers[1:])]
    return np.concatenate([p.ravel() for p in parts])


def _matrices(weights: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    """Views of ``weights``: one matrix per layer, its last row added to every output."""
    out, at = [], 0
    for a, b in zip(layers, layers[1:]):
        out.append(weights[at:at + (a + 1) * b].reshape(a + 1, b))
        at += (a + 1) * b
    return out


def class_chances(weights: np.ndarray, layers: Sequence[int], x: np.ndarray) -> list[np.ndarray]:
    """Outputs of every layer, the input first and the chance of each class last."""
    matrices, outputs = _matrices(weights, layers), [x]
    for k, m in enumerate(matrices):
        z = outputs[-1] @ m[:-1] + m[-1]
        if k < len(matrices) - 1:
            outputs.append(np.maximum(z, 0))
        else:
            e = np.exp(z - z.max(axis=1, keepdims=True))
            outputs.append(e / e.sum(axis=1, keepdims=True))
    return outputs


def descend(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, y: np.ndarray, rate: float) -> float:
    """Move ``weights`` one step against the gradient of a mini-batch; return the loss before it."""
    outputs, matrices = class_chances(weights, layers, x), _matrices(weights, layers)
    loss = float(-np.log(np.maximum(outputs[-1][np.arange(len(y)), y], 1e-300)).mean())
    error = outputs[-1].copy()
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    for k in range(len(matrices) - 1, -1, -1):
        before = (error @ matrices[k][:-1].T) * (outputs[k] > 0) if k else None
        matrices[k][:-1] -= rate * (outputs[k].T @ error)
        matrices[k][-1] -= rate * error.sum(axis=0)
        error = before
    return loss


def train(rows: DataFrame, layers: Sequence[int], work: str, passes: int, batch: int = 32, rate: float = 0.1,
          seed: int = 1) -> DataFrame:
    """Train on ``features`` (array) and ``label`` (class number) until ``passes`` are stored below ``work``.

    Returns the loss of every step: pass, worker, step, n_rows and loss. ``rows``
    should be stored, as each pass reads them again.
    """
    spark = rows.sparkSession
    done, weights = last_weights(spark, work)
    if weights is None:
        weights = initial_weights(layers, seed)

    def one_pass(number: int, start: np.ndarray):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, worker, steps = start.copy(), TaskContext.get().partitionId(), []
            rng = np.random.default_rng((seed, number, worker))
            for frame in frames:
                x, y = np.stack(frame["features"].to_numpy()), frame["label"].to_numpy()
                order = rng.permutation(len(y))
                for at in range(0, len(y), batch):
                    part = order[at:at + batch]
                    steps.append((len(part), descend(own, layers, x[part], y[part], rate)))
            if steps:
                sizes, losses = zip(*steps)
                yield pd.DataFrame({"worker": [worker], "sizes": [list(sizes)], "losses": [list(losses)], "weights": [own]})
        return run

    for number in range(done + 1, passes + 1):
        learned = rows.select("features", "label").mapInPandas(
            one_pass(number, weights), "worker int, sizes array<long>, losses array<double>, weights array<double>")
        write_batch(learned, f"{work}/steps", number)
        stored = spark.read.parquet(f"{work}/steps/batch={number}")
        size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
        # One row per weight, whatever the number of workers.
        mean = (stored.select(size.alias("n"), F.posexplode("weights").alias("at", "w")).groupBy("at")
                .agg((F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("w")).orderBy("at").toPandas())
        if len(mean):
            weights = mean["w"].to_numpy()
        saved = spark.createDataFrame([(weights.tolist(),)], "weights array<double>")
        write_batch(saved, f"{work}/weights", number)
    steps = F.posexplode(F.arrays_zip("sizes", "losses")).alias("step", "s")
    return read_batches(spark, f"{work}/steps").select(F.col("batch").alias("pass"), "worker", steps).select(
        "pass", "worker", "step", F.col("s.sizes").alias("n_rows"), F.col("s.losses").alias("loss"))


def last_weights(spark, work: str) -> tuple[int, np.ndarray | None]:
    """The last stored pass and its weights; (0, None) before the first."""
    try:
        saved = read_batches(spark, f"{work}/weights").orderBy(F.desc("batch")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return saved.batch, np.array(saved.weights)
