"""Distributed least squares over many tall-and-skinny matrices (TSQR).

Each task reduces its rows of a matrix to a small triangular factor by QR decomposition, and the
factors are then reduced the same way. The normal equations would be simpler, but would lose half
of the significant digits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_min_norm_weights(df: DataFrame) -> DataFrame:
    """For each ``matrix``, find the weights that minimize the norm of its weighted column sum.

    Each input row holds its ``matrix`` key, its ``cells`` and a per-cell ``noise`` bound. The
    weights are returned in ``shares`` and sum to 1. They may be negative, but ridge regularization
    keeps them from growing so large that they only fit noise.
    """
    df = df.selectExpr("matrix", "array_append(cells, noise) AS cells")
    partial_factors = df.sortWithinPartitions("matrix").mapInPandas(
        _triangular_factor_rows, df.schema
    )
    factors_by_matrix = partial_factors.repartition("matrix").sortWithinPartitions(
        "matrix"
    )
    return factors_by_matrix.mapInPandas(_shares, df.schema).withColumnRenamed(
        "cells", "shares"
    )


def _triangular_factors(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each matrix's key and triangular factor R. Rows must be sorted by ``matrix``."""
    chunks = (
        chunk for batch in batches for chunk in batch.groupby("matrix", sort=False)
    )
    for matrix_id, matrix_chunks in groupby(chunks, itemgetter(0)):
        r_factor = []
        for _, chunk in matrix_chunks:
            r_factor = np.linalg.qr(np.array([*r_factor, *chunk["cells"]]), mode="r")
        yield matrix_id, r_factor


def _triangular_factor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for matrix_id, r_factor in _triangular_factors(batches):
        yield pd.DataFrame({"matrix": matrix_id, "cells": list(r_factor)})


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for matrix_id, r_factor in _triangular_factors(batches):
        r_factor = r_factor / (np.abs(r_factor).max() or 1)
        n_cols = r_factor.shape[1] - 1
        noise = np.linalg.norm(r_factor[:, -1])
        ridge = max(noise, np.finfo(float).eps) * np.eye(n_cols)
        ridge_factor = np.linalg.qr(np.vstack([r_factor[:, :n_cols], ridge]), mode="r")
        weights = np.linalg.solve(
            ridge_factor, np.linalg.solve(ridge_factor.T, np.ones(n_cols))
        )
        yield pd.DataFrame({"matrix": [matrix_id], "cells": [weights / weights.sum()]})
