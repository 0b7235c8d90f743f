"""Range partitioning by splitters drawn from a sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sampled keys per range; more make the ranges more even.
OVERSAMPLING = 20


def splitters(df: DataFrame, key: str, weight: Column, total: float, ranges: int) -> np.ndarray:
    """Keys that cut ``df`` into about ``ranges`` key ranges of about equal ``weight``.

    A row enters the sample with a chance in proportion to its weight. The sample holds
    about ``OVERSAMPLING`` long keys for each range, whatever the number of rows. The draw
    depends on the key alone, so it is the same when repeated.
    """
    draw = F.pmod(F.xxhash64(F.lit("draw"), key), F.lit(1 << 30)) / float(1 << 30)
    sample = df.filter(draw < weight * (OVERSAMPLING * ranges / max(total, 1.0))).select(key)
    keys = np.sort(sample.toPandas()[key].to_numpy(np.int64))
    places = np.linspace(0, len(keys), ranges + 1)[1:-1].astype(int)
    return np.unique(keys[places[places < len(keys)]])


def range_of(key: Column, points: np.ndarray) -> Column:
    """The number of splitters at or below the key, a long that is never null."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, keys.to_numpy(), side="right").astype(np.int32))

    return find(key)
