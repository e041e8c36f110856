"""Feature drift against a plain calculation, with missing values and sources without rows."""

from __future__ import annotations

import math
import random

from voltcast.models.drift import feature_drift


def test_distances_are_exact_and_missing_sources_null(spark):
    rng = random.Random(3)
    draw = lambda shift: rng.choice([None, math.nan, -0.0, 0.0, rng.gauss(shift, 1), float(round(rng.gauss(shift, 3)))])
    rows = [(source, draw(shift), 5.0 if source == "train" else 6.0, None) for source, shift, n in (("train", 0, 700), ("history", 1, 300)) for _ in range(n)]
    df = spark.createDataFrame(rows, "source string, a double, b double, c double")
    found = {(r.source, r.feature): r for r in feature_drift(df, features=("a", "b", "c")).collect()}
    assert len(found) == 6
    known = {s: [a for source, a, _, _ in rows if source == s and a is not None and not math.isnan(a)] for s in ("train", "history")}
    upto = lambda s, x: sum(v <= x for v in known[s]) / len(known[s])
    want = max(abs(upto("train", x) - upto("history", x)) for x in known["train"] + known["history"])
    a = found["history", "a"]
    assert math.isclose(a.distance, want) and a.rows == 300
    assert math.isclose(a.null_share, 1 - len(known["history"]) / 300) and math.isclose(a.train_null_share, 1 - len(known["train"]) / 700)
    assert found["history", "b"].distance == 1.0
    assert (found["history", "c"].distance, found["history", "c"].null_share) == (None, 1.0)
    assert [tuple(found["request", f])[2:4] + (found["request", f].distance,) for f in "abc"] == [(0, None, None)] * 3
    assert {r.rows for r in feature_drift(df.limit(0), features=("a",)).collect()} == {0}
