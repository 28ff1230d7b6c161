"""The flip test against comparing all pairs of rows."""

import math
import random
from operator import ne

import pytest
from pyspark.sql import functions as F

from lathe.operators.flip import flip_test, left_out
from lathe.plans import traffic
from lathe.plans.capture import decoded_good_events
from lathe.sources.capture import REQUEST_FEATURES


def all_pairs(rows, features, k=5):
    """rows: dicts with group, member, pred, score and the features."""
    found = {}
    for r in rows:
        r["values"] = [r[f] for f in features]
    for group in {r["group"] for r in rows}:
        own = [r for r in rows if r["group"] == group and r["member"] is True]
        others = [r for r in rows if r["group"] == group and r["member"] is False]
        up = down = gap = 0
        for r in own if others else []:
            apart = [sum(map(ne, r["values"], o["values"])) for o in others]
            farthest = sorted(apart)[:k][-1]
            near = [o for o, d in zip(others, apart) if d <= farthest]
            votes = sum(o["pred"] for o in near)
            up += r["pred"] == 0 and 2 * votes > len(near)
            down += r["pred"] == 1 and 2 * votes < len(near)
            gap += r["score"] - sum(o["score"] for o in near) / len(near)
        if own:
            found[group] = (len(own), len(others), up, down, (up - down) / len(own) if others else None, gap / len(own) if others else None)
    return found


def check(found, expected):
    assert len(found) == len(expected)
    for r in found:
        want = expected[r[0]]
        assert tuple(r[1:5]) == want[:4]
        assert all(a == b or math.isclose(a, b, abs_tol=1e-9) for a, b in zip(r[5:], want[4:]))


@pytest.mark.parametrize("compared", [0, 40, 5000])
def test_counts_by_keys_and_comparisons_agree_with_all_pairs(spark, compared):
    rng = random.Random(compared)
    features = ["a", "b", "c.d", "e"]
    rows = []
    for i in range(700):
        values = {f: rng.choice([None, "x", "y", "z", "w"][: 2 + j]) for j, f in enumerate(features)}
        score = rng.random()
        # One group has few others, one has none, and some rows belong to neither side.
        member = {"few": i % 60 != 0, "none": True}.get(group := rng.choice(["g", "h", "few", "none", None]), rng.choice([True, False, False, None]))
        rows.append({"group": group, "member": member, "pred": int(score > 0.5), "score": score, **values})
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "group string, member boolean, pred int, score double, a string, b string, `c.d` string, e string")
    check(flip_test(table, F.col("member"), "pred", "score", features, ["group"], compared=compared).collect(), all_pairs(rows, features))


def test_plans_do_not_grow_with_the_number_of_choices(spark):
    features = [f"f{i}" for i in range(13)]
    rows = spark.range(5).select("id", *[F.col("id").cast("string").alias(f) for f in features])
    sizes = [len(left_out(rows, ["id"], features, [], radius).select("key")._jdf.queryExecution().analyzed().toString()) for radius in (1, 6)]
    assert left_out(rows, ["id"], features, [], 6).count() == 5 * 1716
    assert sizes[1] < 20 * sizes[0]


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_requests(spark, table, request):
    folder = request.getfixturevalue(table)
    features = [f for f in REQUEST_FEATURES if f != "age"]
    events = decoded_good_events(spark, folder).filter("score is not null and age is not null").collect()
    rows = [{"group": r.endpoint, "member": r.age >= 60, "pred": int(r.score >= 0.5), "score": r.score, **{f: r[f] for f in features}} for r in events]
    check(traffic.flip_test(spark, folder).collect(), all_pairs(rows, features))
