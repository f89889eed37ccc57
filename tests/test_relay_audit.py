"""The relay audit against a comparison of all pairs, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from meterline.operators.relay_audit import EVENT_SCHEMA
from meterline.streaming.relay_audit import RelayAudit


def made_up_events():
    rng, start = random.Random(6), dt.datetime(2019, 10, 7, 9)
    return [(rng.choice(["record", "post"]), i % 190, start + dt.timedelta(seconds=rng.randint(0, 2500)),
             rng.choice(["ann", "ann", "bob"]), rng.randint(1, 4)) for i in range(200)]


@pytest.mark.parametrize("order", ["time", "reverse", "mixed"])
def test_findings_equal_a_comparison_of_all_pairs(spark, scratch, order):
    events = made_up_events()
    alone = Counter()
    for kind, source, at, name, followers in events:
        if not any(k != kind and (n, f) == (name, followers) and abs(t - at) <= dt.timedelta(seconds=60)
                   for k, _, t, n, f in events):
            alone["no_post" if kind == "record" else "no_record", source, at, name, followers] += 1
    assert 20 < sum(alone.values()) < 180
    if order != "mixed":
        events.sort(key=lambda e: e[2], reverse=order == "reverse")
    audit = RelayAudit(spark, scratch)
    for batch in range(4):
        rows = spark.createDataFrame(events[50 * batch:50 * batch + 50], EVENT_SCHEMA)
        audit.add(rows, batch)
        if batch == 2:  # a restart repeats the last batch
            audit = RelayAudit(spark, scratch)
            audit.add(rows, batch)
    assert Counter(map(tuple, audit.findings().collect())) == alone
