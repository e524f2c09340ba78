"""Pointy-top hexagon binning in a local planar projection.

Degrees are projected to kilometres with a fixed reference latitude (a parameter, never taken from the
data), so ids are stable across runs. Hexagon ``(q, r)`` in axial coordinates has its centre at
``(E*sqrt(3)*(q + r/2), 1.5*E*r)`` for edge length ``E``; a point belongs to the hexagon with the nearest
centre (cube-coordinate rounding). Ids are ``'q:r'``; they are not ids of any standard hexagon index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_DEG_LON_EQUATOR = 111.32
KM_PER_DEG_LAT = 110.57
REFERENCE_LAT_DEG = 10.0
EDGE_KM = 0.461
SQRT3 = math.sqrt(3.0)


def _kx(ref_lat: float) -> float:
    return KM_PER_DEG_LON_EQUATOR * math.cos(math.radians(ref_lat))


def hex_axial(lon: Column, lat: Column, edge_km: float = EDGE_KM, ref_lat: float = REFERENCE_LAT_DEG) -> Column:
    """struct(q, r) of the hexagon whose centre is nearest the point."""
    x = lon * F.lit(_kx(ref_lat))
    y = lat * F.lit(KM_PER_DEG_LAT)
    qf = (F.lit(SQRT3 / 3.0) * x - F.lit(1.0 / 3.0) * y) / F.lit(edge_km)
    rf = (F.lit(2.0 / 3.0) * y) / F.lit(edge_km)
    sf = -qf - rf
    rq, rr, rs = F.round(qf, 0), F.round(rf, 0), F.round(sf, 0)
    dq, dr, ds = F.abs(rq - qf), F.abs(rr - rf), F.abs(rs - sf)
    q_off = (dq > dr) & (dq > ds)
    q = F.when(q_off, -rr - rs).otherwise(rq)
    r = F.when(q_off, rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.struct(q.cast("long").alias("q"), r.cast("long").alias("r"))


def hex_id(axial: Column) -> Column:
    return F.concat(axial["q"].cast("string"), F.lit(":"), axial["r"].cast("string"))


def hex_centre(q: Column, r: Column, edge_km: float = EDGE_KM, ref_lat: float = REFERENCE_LAT_DEG) -> Column:
    """struct(lon, lat) of hexagon (q, r)'s centre in degrees."""
    cx = F.lit(edge_km * SQRT3) * (q + r / F.lit(2.0))
    cy = F.lit(1.5 * edge_km) * r
    return F.struct((cx / F.lit(_kx(ref_lat))).alias("lon"), (cy / F.lit(KM_PER_DEG_LAT)).alias("lat"))


def projected(lon: Column, lat: Column, ref_lat: float = REFERENCE_LAT_DEG) -> Column:
    return F.struct((lon * F.lit(_kx(ref_lat))).alias("x"), (lat * F.lit(KM_PER_DEG_LAT)).alias("y"))
