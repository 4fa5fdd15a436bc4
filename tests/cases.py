"""Builders for small hand-made inputs."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal

from aerolog import schemas

UTC = dt.timezone.utc
BASE_MESSAGE = "101325 hPa; 45% (humidity); 21 °C; 25.0 IAQ;  500 ppm (eCO2); 0.50 VOC"
AGENT = "SensorNode/4000000007"


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def body_for(message: str, uptime: int = 123456) -> str:
    return 'data={"msg":"' + b64(message) + '"}&uptime=' + str(uptime)


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def requests_df(spark, rows):
    """rows: (request_id, received_at, user_agent, body); landed_at = received_at."""
    data = [(rid, ts(r) if isinstance(r, str) else r, ts(r) if isinstance(r, str) else r, ua, body)
            for rid, r, ua, body in rows]
    return spark.createDataFrame(data, schemas.REQUESTS)


def readings_df(spark, rows):
    """rows: (id, created_at, node, hpa, hum, temp, iaq, eco2, voc) with iaq/voc as text."""
    data = [(i, ts(c), n, h, hu, t, None if q is None else Decimal(q), e, None if v is None else Decimal(v))
            for i, c, n, h, hu, t, q, e, v in rows]
    return spark.createDataFrame(data, schemas.READINGS)


# Node, label, floor: two rooms share a floor, and one of them sends nothing.  Other ids in the cases are not registered.
NODES = [(71, "cellar", -1), (4000000007, "kitchen", 0), (72, "porch", 0), (4000000009, "loft", 2)]


def nodes_df(spark):
    return spark.createDataFrame(NODES, schemas.NODES)
