"""Principal components of a few numeric columns.

The covariance matrix of k standardised columns is one aggregation of
k * (k + 1) / 2 co-moments; its eigen-decomposition is a k x k problem solved
on the driver, and the projections are plain column expressions.  Nothing
row-sized leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_components(df: DataFrame, cols: list[str], k: int = 2) -> DataFrame:
    """Add ``pc1`` .. ``pc{k}``: projections of the standardised ``cols`` (mean
    0, population std 1, constant columns 0) on the leading eigenvectors of
    their covariance matrix, each signed so its largest-magnitude loading is
    positive."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    z = {}
    for c in cols:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        z[c] = (F.col(c) - F.lit(mean)) / F.lit(std) if std and std > 0 else F.lit(0.0)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    cov = df.select(*[z[c].alias(c) for c in cols]).agg(
        *[F.covar_pop(a, b).alias(f"{a}|{b}") for a, b in pairs]).first()
    mat = np.zeros((len(cols), len(cols)))
    for a, b in pairs:
        i, j = cols.index(a), cols.index(b)
        mat[i, j] = mat[j, i] = cov[f"{a}|{b}"] or 0.0
    values, vectors = np.linalg.eigh(mat)
    order = np.argsort(values)[::-1][:k]
    out = df
    for n, idx in enumerate(order, start=1):
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        proj = sum((F.lit(float(w)) * z[c] for w, c in zip(v, cols)), F.lit(0.0))
        out = out.withColumn(f"pc{n}", proj)
    return out
