"""Training utilities shared by the two text classifiers: bounded sampling and the optimiser."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from salesmart.llm.documents import text_key
from salesmart.operators.ordering import first_per_key

Batch = TypeVar("Batch")


def sample_ids(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the first ``sample_size`` rows ordered by ``lot``, a hash of ``doc_id``."""
    return (
        df.withColumn("lot", xxhash64("doc_id", lit("lot")))
        .orderBy("lot")
        .limit(sample_size)
    )


def sample_texts(texts: DataFrame, sampled_ids: DataFrame, max_bytes: int) -> DataFrame:
    """Join the output of ``sample_ids`` to its full ``text``, up to ``max_bytes`` in ``lot`` order.

    ``place`` is the zero-based row number. Only the sampled ids are broadcast and only their texts
    are shuffled. Rows are deduplicated by id. Texts larger than ``max_bytes // 16`` are skipped.
    """
    text_bytes = octet_length("text")
    candidates = texts.filter(text_bytes <= max_bytes // 16).withColumnRenamed(
        "doc_id", "id"
    )
    matches = candidates.join(
        broadcast(sampled_ids), col("id").eqNullSafe(col("doc_id"))
    )
    window = Window.orderBy("lot")
    sample = first_per_key(matches, ["lot"], text_key()).withColumns(
        {
            "place": row_number().over(window) - 1,
            "bytes": F.sum(text_bytes).over(window),
        }
    )
    return sample.filter(col("bytes") <= max_bytes)


def make_batch_slices(n_examples: int, batch_size: int) -> list[slice]:
    """Return strided slices that split the examples into batches of roughly equal size."""
    n_batches = math.ceil(n_examples / batch_size)
    return [slice(start, None, n_batches) for start in range(n_batches)]


def iterate_epochs(
    batches: Sequence[Batch], epochs: int, least_steps: int
) -> Iterator[Batch]:
    """Cycle through the batches ``epochs`` times, extending small samples to ``least_steps``."""
    return islice(cycle(batches), max(epochs * len(batches), least_steps))


class AdaGrad:
    """AdaGrad optimiser for sparse gradients, with a decaying per-weight learning rate."""

    def __init__(self, size: int, rate: float, damping: float):
        self.weights = np.zeros(size, np.float32)
        self._squares = np.full(size, damping, np.float32)
        self._rate = rate

    def step(self, slots: np.ndarray | slice, gradient: np.ndarray) -> None:
        """Apply a gradient update to the weights at ``slots``, which must be distinct indices."""
        self._squares[slots] += gradient**2
        self.weights[slots] -= self._rate * gradient / np.sqrt(self._squares[slots])
