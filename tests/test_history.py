"""Versions of listings against a loop over messages in order."""

from __future__ import annotations

import datetime as dt
import json
import random

from jobpulse.operators.history import CONTENT, listing_versions
from jobpulse.schemas import MESSAGE_DDL

START = dt.datetime(2026, 12, 1)


def plain_versions(messages) -> set[tuple]:
    latest, found = {}, {}
    for partition, offset, time, _, value in sorted(messages, key=lambda m: (m[2], m[0], m[1])):
        fields = json.loads(value)
        listing, content = fields.get("list_id"), tuple(fields.get(name) for name in CONTENT)
        if listing is None:
            continue
        versions = found.setdefault(listing, [])
        if versions and latest[listing] == content:
            versions[-1][1] += 1
        else:
            versions.append([content, 1, time])
        latest[listing] = content
    return {
        (listing, n + 1, *content, count, since, versions[n + 1][2] if n + 1 < len(versions) else None)
        for listing, versions in found.items()
        for n, (content, count, since) in enumerate(versions)
    }


def test_versions_equal_a_loop_over_messages(spark):
    draw = random.Random(5)
    messages = []
    for offset in range(600):
        fields = {"list_id": draw.choice(["a", "a", "a", "b", "c", None]), "subject": draw.choice(["x", "x", "y", None])}
        fields["min_salary"] = draw.choice([0.0, 5.0e6])
        value = json.dumps({k: v for k, v in fields.items() if v is not None}).encode()
        time = START + dt.timedelta(minutes=20 * draw.randrange(200))
        messages.append((offset % 2, offset // 2, time, None, value))
    got = listing_versions(spark.createDataFrame(messages, MESSAGE_DDL)).collect()
    assert len(got) > 50
    assert {tuple(row) for row in got} == plain_versions(messages) and len(got) == len(plain_versions(messages))


def test_no_messages_give_no_versions(spark):
    assert listing_versions(spark.createDataFrame([], MESSAGE_DDL)).count() == 0
