"""Person ids kept current day by day equal those of all links at once."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators.graph import connected_components
from adtrail.operators.fused import split_people
from adtrail.operators.people import keep_oldest_ids, keep_people, updated_people
from adtrail.operators.profiles import identified_rows
from adtrail.plans import identity
from helpers import log_rows
from oracle import assert_same


def test_updates_equal_a_full_run(spark):
    r = random.Random(6)
    links = [(f"k{r.randrange(400):03}", f"k{r.randrange(400):03}") for _ in range(300)] + [("k399", f"n{i}") for i in range(50)]
    r.shuffle(links)
    people = connected_components(spark.createDataFrame(links[:150], "src string, dst string"), id_col="key")
    for part in (links[150:200], links[200:], links[:9]):
        people = updated_people(people, spark.createDataFrame(part, "src string, dst string"))
    whole = connected_components(spark.createDataFrame(links, "src string, dst string"), id_col="key")
    assert sorted(map(tuple, people.select("key", "component").collect())) == sorted(map(tuple, whole.collect()))


def test_a_later_run_reads_only_new_days(spark, scratch_dir):
    def landed(*rows):
        log = log_rows(spark, [{"imei": imei, "mac": mac, "title": day} for day, imei, mac in rows])
        return identified_rows(log).withColumn("at", F.try_to_timestamp("title"))

    first = [("2026-03-01 23:59:59", "A", "X"), ("2026-03-02 00:00:00", "B", "Y"), ("", "C", "X")]
    assert {tuple(r) for r in keep_people(landed(*first), "at", scratch_dir).collect()} == {("IMA", "IMA"), ("MCX", "IMA"), ("IMB", "IMB"), ("MCY", "IMB")}
    # The first days' rows are gone from the log, and their ids stay; the new row joins both people.
    again = keep_people(landed(("2026-03-04 08:00:00", "A", "Y"), ("2026-03-02 10:00:00", "D", "Z")), "at", scratch_dir)
    assert {tuple(r) for r in again.collect()} == {(k, "IMA") for k in ("IMA", "IMB", "MCX", "MCY")}


def test_older_people_keep_their_id(spark, scratch_dir):
    def landed(*rows):
        log = log_rows(spark, [{"imei": imei, "mac": mac, "title": at} for at, imei, mac in rows])
        return identified_rows(log).withColumn("at", F.expr("try_cast(title AS timestamp_ntz)"))

    first = [("2026-03-01 12:00:00", "Z", "Y"), ("2026-03-01 12:00:00.5", "B", "C"), ("", "D", "C")]
    ids = {r.key: r.person_id for r in keep_oldest_ids(landed(*first), "at", scratch_dir).collect()}
    assert ids == {"IMZ": "IMZ", "MCY": "IMZ", "IMB": "IMB", "MCC": "IMB"}
    # The first files are gone from the log. A row links both people, and the older id stays though it sorts last.
    again = keep_oldest_ids(landed(("2026-03-02 00:00:00", "B", "Y"), ("2026-03-02 00:00:00", "A", "C")), "at", scratch_dir).collect()
    assert {r.key: r.person_id for r in again} == dict.fromkeys(["IMZ", "MCY", "IMB", "MCC", "IMA"], "IMZ")
    assert {r.key: str(r.first_landed) for r in again if r.key in ("IMB", "IMA")} == {
        "IMB": "2026-03-01 12:00:00.500000", "IMA": "2026-03-02 00:00:00"}


def test_ids_do_not_depend_on_the_files_taken_at_once(spark, sf001, scratch_dir):
    log = identified_rows(spark.read.parquet(f"{sf001}/landed_events.parquet"))
    one, all_at_once = (keep_oldest_ids(log, "landed_at", f"{scratch_dir}/{n}", n).collect() for n in (5, 100))
    assert sorted(one) == sorted(all_at_once)


def test_a_placeholder_no_longer_joins_people(spark):
    """Made-up devices of three ids each, all of which also report the mac 0."""
    rows = []
    for i in range(30):
        rows += [{"imei": f"d{i}", "idfa": f"d{i}", "androidid": f"d{i}"}, {"imei": f"d{i}", "mac": "0"}]
    found = split_people(identified_rows(log_rows(spark, rows))).collect()
    assert len({r.component for r in found}) == 1
    people = {}
    for r in found:
        people.setdefault(r.person, set()).add(r.key[2:])
    assert sorted(map(sorted, people.values())) == sorted([[f"D{i}"] for i in range(30)] + [["0"]])
    assert split_people(identified_rows(log_rows(spark, []))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(identity.stable_person_ids, identity.STABLE_PERSON_IDS_SQL),
                                      (identity.split_fused_persons, identity.SPLIT_FUSED_PERSONS_SQL)])
def test_landed_and_split_people_match_reference_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, str(data_root / folder)), str(data_root / folder), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    assert_same(identity.person_ids_by_day(spark, str(data_root / folder)), str(data_root / folder), identity.PERSON_IDS_BY_DAY_SQL)


def test_stored_people_are_not_broadcast(spark):
    """A broadcast passes through Spark's driver, so stored ids may not travel by one, however few they are here."""
    people = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "key string, component string")
    updated = updated_people(people, spark.createDataFrame([("c", "b"), ("d", "c")], "src string, dst string"))
    assert {tuple(r) for r in updated.collect()} == {(k, "a") for k in "abcd"}
    assert "Broadcast" not in updated._jdf.queryExecution().executedPlan().toString()


def test_people_of_one_event_are_linked_by_its_first_key(spark, monkeypatch):
    """An event's n keys take n links, not one for each of their pairs."""
    links = []

    def counted(edges, *args, **kwargs):
        links.append(edges.count())
        return connected_components(edges, *args, **kwargs)

    monkeypatch.setattr("adtrail.operators.fused.connected_components", counted)
    keys = [f"k{i}" for i in range(10)]
    people = split_people(spark.createDataFrame([(keys,)], "keys array<string>"))
    assert {tuple(r) for r in people.collect()} == {(k, "k0", "k0") for k in keys}
    assert links[0] == 10
