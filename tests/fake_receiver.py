"""A stand-in for the payload receiver: records each request as a JSON file
in a folder (made up for the tests; no network involved)."""

import json
import os
import uuid


def record_into(folder, url, body, headers, timeout_s):
    with open(os.path.join(folder, f"{uuid.uuid4().hex}.json"), "w") as f:
        json.dump({"url": url, "body": body.decode("utf-8"), "headers": headers}, f)
    return 200


def refuse(url, body, headers, timeout_s):
    return 503
