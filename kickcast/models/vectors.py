"""Spark helpers for model training: fit a small model per group, or sum a statistic over all rows."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.probabilities import PROB_COLS


def as_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack ``columns`` into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [table[name].to_numpy(zero_copy_only=False) for name in columns]
    )


def empty_forecasts(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the probability columns added, for models with no training data."""
    return df.withColumns(dict.fromkeys(PROB_COLS, F.lit(None).cast("double"))).limit(0)


def fit_each_group(
    df: DataFrame,
    keys: Sequence[str],
    fit: Callable[[pa.Table], Mapping[str, Sequence]],
    model_ddl: str,
) -> DataFrame:
    """Apply ``fit`` to each bounded-size group and return the group's ``keys`` with the model columns.

    Fitting is compute-heavy relative to input size, so callers should repartition with :func:`spread` first.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        model = fit(group)
        key_indices = np.zeros(max(map(len, model.values())), np.int64)
        return pa.table(
            {**{name: group[name].take(key_indices) for name in keys}, **model}
        )

    types = dict(df.dtypes)
    key_ddl = ", ".join(f"{name} {types[name]}" for name in keys)
    return df.groupBy(*keys).applyInArrow(fit_group, f"{key_ddl}, {model_ddl}")


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-size ``statistic`` over all Arrow batches of ``df`` and return it as a flat array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.ravel(sum(map(statistic, batches), start=0.0))
        yield pa.record_batch(
            {"index": np.arange(len(partial_sum)), "value": partial_sum}
        )

    partial_sums = df.mapInArrow(sum_partition, "index bigint, value double")
    totals = partial_sums.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("index")["value"].to_numpy()
