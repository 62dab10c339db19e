"""The HTTP transport posts every payload once per batch with its key, and a
refused post fails the batch."""

import functools
import glob
import json
import os

import pytest

from feedpulse.streaming.transport import HttpTransport
from tests import fake_receiver


def test_every_payload_is_posted_with_its_key(spark, scratch):
    payloads = spark.createDataFrame([(0, "[1]"), (1, "[2,3]"), (2, "[]")], "chunk int, payload string")
    post = functools.partial(fake_receiver.record_into, scratch)
    HttpTransport("http://receiver.invalid", post=post).publish("api/add_log", payloads, 7)
    got = [json.load(open(p)) for p in glob.glob(os.path.join(scratch, "*.json"))]
    assert sorted(g["body"] for g in got) == ["[1]", "[2,3]", "[]"]
    assert {g["url"] for g in got} == {"http://receiver.invalid/api/add_log"}
    assert sorted(g["headers"]["x-idempotency-key"] for g in got) == [
        "api/add_log/7/0", "api/add_log/7/1", "api/add_log/7/2"]
    assert all(g["headers"]["content-type"] == "application/json" for g in got)


def test_refused_post_fails_the_batch(spark):
    payloads = spark.createDataFrame([(0, "[1]")], "chunk int, payload string")
    with pytest.raises(Exception):
        HttpTransport("http://receiver.invalid", post=fake_receiver.refuse).publish("api/add_log", payloads, 0)
