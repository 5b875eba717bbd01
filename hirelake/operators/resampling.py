"""Percentile intervals of resampled sums, without drawing samples.

Resampling n counts means to draw n of them with replacement and to add them up, over and over. The
sum's distribution is that of one draw, convolved n times with itself. A Fourier transform does this
in one step, on a window of fixed size around the mean, so neither n nor the counts' size matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places that a sum's distribution is computed at; they span at least 16 standard deviations.
PLACES = 4096


def sum_interval(values: np.ndarray, times: np.ndarray, outside: float = 0.025) -> tuple[float, float]:
    """The percentiles ``outside`` and 1 - ``outside`` of a sum of as many draws as there are counts.

    ``values`` are the different counts and ``times`` says how many counts have each. Where a place
    stands for several sums, a count's weight is split over the two nearest places, which keeps the mean.
    """
    n, lowest = int(times.sum()), int(values.min())
    above, weights = values - lowest, times / n
    mean = float(above @ weights)
    spread = np.sqrt(n * float((above - mean) ** 2 @ weights))
    step = max(1, int(np.ceil(16 * spread / PLACES)))
    place, rest = np.divmod(above, step)
    one = np.bincount(place % PLACES, weights * (1 - rest / step), PLACES)
    one += np.bincount((place + 1) % PLACES, weights * rest / step, PLACES)
    many = np.fft.irfft(np.fft.rfft(one) ** n, PLACES)
    places = int(n * mean / step) - PLACES // 2 + np.arange(PLACES)
    below = np.cumsum(many[places % PLACES])
    # The transform is off by some 1e-13.
    found = places[np.searchsorted(below, [outside - 1e-9, 1 - outside - 1e-9])]
    low, high = np.clip(found * step, 0, n * int(above.max())) + n * lowest
    return float(low), float(high)


def _intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(None, None) if n == 1 else sum_interval(np.array(values), np.array(times))
                 for n, values, times in zip(*(batch.column(name).to_pylist() for name in ("n", "values", "times")))]
        names = [name for name in batch.schema.names if name not in ("values", "times")]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *(
            pa.array([pair[i] for pair in found], pa.float64()) for i in (0, 1))], [*names, "low", "high"])


def resampled_sums(counts: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per group: ``total`` and number ``n`` of its counts, and the 95% interval ``low`` to ``high`` of
    their resampled sum, null for a single count. Equal counts are counted before they are gathered."""
    alike = counts.groupBy(*groups, F.col(value).cast("long").alias("_value")).agg(F.count(F.lit(1)).alias("_times"))
    gathered = alike.groupBy(*groups).agg(
        F.sum(F.col("_value") * F.col("_times")).alias("total"), F.sum("_times").alias("n"),
        F.collect_list(F.struct("_value", "_times")).alias("_c")).select(
            *groups, "total", "n", F.col("_c._value").alias("values"), F.col("_c._times").alias("times"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in gathered.schema if f.name not in ("values", "times"))
    return gathered.mapInArrow(_intervals, f"{kept}, low double, high double")
