"""Click bursts, nearest known cells and tag combinations, by hand and against plain searches."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from adtrail.operators import inventory
from adtrail.operators.bursts import click_peaks
from adtrail.operators.inventory import tag_combinations
from adtrail.operators.nearest_cells import nearest_known_cells
from adtrail.plans import audience, geo
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(audience.click_bursts, audience.CLICK_BURSTS_SQL),
                                      (geo.nearest_business_areas, geo.NEAREST_BUSINESS_AREAS_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, str(data_root / folder)), str(data_root / folder), sql)


def test_peaks_over_midnight(spark):
    """Made-up clicks of two devices, one of them in bursts around midnight."""
    r = random.Random(4)
    clicks = [("a", r.randrange(80_000, 95_000)) for _ in range(300)] + [("b", -1), ("b", 3598), ("b", 3599), ("b", 7198)]
    found = {x.source: tuple(x)[2:] for x in click_peaks(spark.createDataFrame([("device", s, at) for s, at in clicks], "kind string, source string, at long")).collect()}
    times = [at for s, at in clicks if s == "a"]
    peak = max((sum(at <= t < at + 3600 for t in times), -at) for at in times)
    assert found == {"a": (300, peak[0], -peak[1]), "b": (4, 2, -1)}


def test_far_and_missing_cells(spark):
    def cells(*names):
        return spark.createDataFrame([(n, f"area {n}") for n in names], "geohash string, business_area string")

    # Either side of the date line, and cells that are known or not valid.
    near = nearest_known_cells(cells("8000000p", "wx4g0bce", "xbpbpbpz"), cells("xbpbpbpb", "wx4g0bce", "wx4g0bca", "s0000000")).collect()
    assert {r.geohash: r.known_cell for r in near}["wx4g0bce"] == "wx4g0bce"
    assert {r.geohash: r.known_cell for r in near}["8000000p"] == "xbpbpbpb"
    assert [tuple(r) for r in nearest_known_cells(cells("wx4g0bce"), cells("short")).collect()] == [("wx4g0bce", None, None, None)]
    assert nearest_known_cells(cells("wx4g0bce").limit(0), cells("wx4g0bce")).count() == 0


def all_combinations(tagged, least):
    """Every set of tags that stands in at least `least` events, by intersecting the events of each tag."""
    events = defaultdict(int)
    for event, tag in tagged:
        events[tag] |= 1 << event
    single = sorted((t, e) for t, e in events.items() if e.bit_count() >= least)
    found, todo = {}, [((t,), e, i) for i, (t, e) in enumerate(single)]
    while todo:
        tags, held, i = todo.pop()
        found[tags] = held.bit_count()
        for j in range(i + 1, len(single)):
            both = held & single[j][1]
            if both.bit_count() >= least:
                todo.append(((*tags, single[j][0]), both, j))
    return found


def test_combinations_equal_a_plain_search(spark):
    r = random.Random(8)
    tagged = [(e, t) for e in range(700) for t in {f"t{int(r.expovariate(0.2))}" for _ in range(8)}]
    got = tag_combinations(spark.createDataFrame(tagged, "event long, tag string"), 0.01).collect()
    found = all_combinations(tagged, 7)
    assert {tuple(x.tags): x.events for x in got} == {tags: n for tags, n in found.items() if len(tags) > 1}
    for x in got[:200]:
        expected = 700.0
        for t in x.tags:
            expected *= found[t,] / 700
        assert x.lift == pytest.approx(x.events / expected)
    assert tag_combinations(spark.createDataFrame([], "event long, tag string"), 0.01).count() == 0


def test_combinations_in_portions(spark, monkeypatch):
    """Sets are counted in all events, also where few of a portion carry them; tags a and b meet in the first tenth only."""
    monkeypatch.setattr(inventory, "PORTION", 1000)
    monkeypatch.setattr(inventory, "CARRIERS", 2)
    monkeypatch.setattr(inventory, "SETS", 5)
    r = random.Random(5)
    tagged = [(e, t) for e in range(600) for t in {*r.sample("cdefgh", 3), *("ab" if e < 60 else r.choice("ab"))}]
    tagged += [(e, f"rare {e}") for e in range(600)]
    got = tag_combinations(spark.createDataFrame(tagged, "event long, tag string").repartition(3), 0.05)
    found = all_combinations(tagged, 30)
    assert {tuple(x.tags): x.events for x in got.collect()} == {tags: n for tags, n in found.items() if len(tags) > 1}
    assert found["a", "b"] == 60


def test_inventory_of_the_log(spark, sf001):
    rows = {tuple(r.tags): r.events for r in audience.targeting_inventory(spark, sf001, min_share=0.03).collect()}
    total = spark.read.parquet(f"{sf001}/ad_events.parquet").count()
    assert rows and all(list(tags) == sorted(set(tags)) and n >= 0.03 * total for tags, n in rows.items())
    for tags, n in rows.items():  # each smaller set is listed too, with at least as many events
        assert len(tags) == 2 or all(rows[tags[:i] + tags[i + 1:]] >= n for i in range(len(tags)))
