"""Geodesy: WGS84 distance and Earth-centred coordinates.

Spark has no geodesic distance function, and Vincenty's inverse formula (Survey
Review, 1975) iterates, so written as one Spark expression it becomes a very large
tree. It is therefore a vectorised NumPy kernel behind a pandas UDF: Arrow hands it
whole column batches, and the spatial operators call it only for candidate pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

VINCENTY_ITERATIONS = 200


def vincenty(lon1, lat1, lon2, lat2, iterations: int = VINCENTY_ITERATIONS) -> np.ndarray:
    """Metres between points on the WGS84 ellipsoid, element-wise over arrays.

    Coincident points give 0. The iteration does not settle for nearly opposite points
    of the globe; such a pair raises an error instead of giving a wrong distance.
    """
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    lon1, lat1, lon2, lat2 = (np.radians(np.asarray(v, dtype=float)) for v in (lon1, lat1, lon2, lat2))
    big_l = lon2 - lon1
    u1, u2 = np.arctan((1 - f) * np.tan(lat1)), np.arctan((1 - f) * np.tan(lat2))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(iterations):
            last = lam
            sl, cl = np.sin(lam), np.cos(lam)
            sin_s = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(sin_s, cos_s)
            sin_a = np.where(sin_s == 0, 0.0, cu1 * cu2 * sl / np.where(sin_s == 0, 1.0, sin_s))
            cos2a = 1.0 - sin_a * sin_a
            cos2sm = np.where(cos2a == 0, 0.0, cos_s - 2.0 * su1 * su2 / np.where(cos2a == 0, 1.0, cos2a))
            c = f / 16 * cos2a * (4.0 + f * (4.0 - 3.0 * cos2a))
            lam = big_l + (1.0 - c) * f * sin_a * (sigma + c * sin_s * (cos2sm + c * cos_s * (-1.0 + 2.0 * cos2sm ** 2)))
            moved = np.abs(lam - last)
            if not (moved > 1e-12).any():
                break
        else:
            raise ValueError("distance between nearly opposite points does not converge")
        # sin_s, cos_s, sigma, cos2a and cos2sm belong to the last lambda used
        u_sq = cos2a * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_s * (cos2sm + big_b / 4 * (cos_s * (-1 + 2 * cos2sm ** 2)
                                                         - big_b / 6 * cos2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos2sm ** 2)))
        dist = b * big_a * (sigma - d_sigma)
    same = (lon1 == lon2) & (lat1 == lat2)
    return np.where(same | (sin_s == 0), 0.0, dist)


@F.pandas_udf(T.DoubleType())
def _vincenty_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    out = pd.Series(vincenty(lon1.to_numpy(), lat1.to_numpy(), lon2.to_numpy(), lat2.to_numpy()), index=lon1.index)
    missing = lon1.isna() | lat1.isna() | lon2.isna() | lat2.isna()
    return out.mask(missing)


def geodesic_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Column: metres between (lon1, lat1) and (lon2, lat2) on WGS84; NULL if any is NULL."""
    return _vincenty_udf(lon1, lat1, lon2, lat2)


def _rad(x: Column) -> Column:
    return x * F.lit(math.pi / 180.0)


def ecef(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Earth-centred, Earth-fixed x, y, z in metres of a WGS84 point at height 0."""
    e2 = WGS84_F * (2 - WGS84_F)
    phi, lam = _rad(lat), _rad(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(e2) * F.sin(phi) * F.sin(phi))
    return (n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam), n * F.lit(1 - e2) * F.sin(phi))
