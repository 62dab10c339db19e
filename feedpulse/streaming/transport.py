"""Where published payloads go.

A transport receives, per micro-batch, a DataFrame of payload rows and must
either deliver all of them or raise, so that a failed batch is replayed by
the stream (at-least-once delivery). Payload rows carry their route, batch
id and chunk, which a receiver can use as an idempotency key.
"""

from __future__ import annotations

import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileTransport:
    """Writes each route's payloads to ``<root>/<route>/batch_id=<n>``,
    replacing that batch's folder, so a replayed batch leaves one copy. The
    payloads are written by as many tasks as computed them (no funnel into
    one writer)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def publish(self, route: str, payloads: DataFrame, batch_id: int) -> None:
        payloads.write.mode("overwrite").parquet(f"{self.root}/{route}/batch_id={batch_id}")

    def read(self, spark: SparkSession, route: str) -> DataFrame:
        """Everything published on a route, with its ``batch_id``."""
        return spark.read.parquet(f"{self.root}/{route}")


def post_json(url: str, body: bytes, headers: dict, timeout_s: float) -> int:
    """POST ``body`` and return the HTTP status."""
    req = urllib.request.Request(url, data=body, method="POST", headers=headers)
    with urllib.request.urlopen(req, timeout=timeout_s) as resp:
        return resp.status


class HttpTransport:
    """POSTs each payload as ``application/json`` to ``<base_url>/<route>``
    from the executors, with an idempotency key ``route/batch/chunk``. A
    non-2xx answer or a network error fails the task, and so the batch,
    which the stream then replays. ``post`` (a picklable function with the
    signature of :func:`post_json`) replaces the HTTP call, e.g. for a proxy."""

    def __init__(self, base_url: str, timeout_s: float = 30.0, post=post_json):
        self.base_url = base_url.rstrip("/")
        self.timeout_s = timeout_s
        self.post = post

    def publish(self, route: str, payloads: DataFrame, batch_id: int) -> None:
        url, timeout, post = f"{self.base_url}/{route}", self.timeout_s, self.post

        def post_partition(rows):
            for r in rows:
                headers = {"content-type": "application/json",
                           "x-idempotency-key": f"{route}/{batch_id}/{r['_key']}"}
                status = post(url, r["payload"].encode("utf-8"), headers, timeout)
                if not 200 <= status < 300:
                    raise RuntimeError(f"{url} answered {status}")

        key = F.concat_ws("/", *[F.col(c).cast("string") for c in payloads.columns if c != "payload"])
        payloads.select("payload", key.alias("_key")).foreachPartition(post_partition)
