"""Results kept per delivery, the ranking of all trips and waiting cabs, against plain recomputation."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.kpis import with_ratios
from cabmetrics.operators.queues import waiting_times
from cabmetrics.plans import cleaning_jobs, delivery_jobs, kpi_jobs
from cabmetrics.plans.context import TripContext


def queue_by_hand(events, patience):
    """Pickups, served pickups and waiting time per zone and slot, one event after the other."""
    waiting, found = {}, {}
    for zone, at, pickup in sorted(events):
        cabs = waiting.setdefault(zone, deque())
        if not pickup:
            cabs.append(at)
            continue
        while cabs and cabs[0] < at - patience:
            cabs.popleft()
        row = found.setdefault((zone, at // patience), [0, 0, 0])
        row[0] += 1
        if cabs:
            row[1] += 1
            row[2] += at - cabs.popleft()
    return found


@pytest.mark.parametrize("dropoffs", [0.3, 0.5, 0.7])
def test_waiting_times_equal_a_queue_worked_off_in_order(spark, dropoffs):
    rng = np.random.default_rng(int(10 * dropoffs))
    events = [(int(z), int(at), bool(p)) for z, at, p in zip(rng.integers(1, 4, 3000), rng.integers(0, 1500, 3000), rng.random(3000) > dropoffs)]
    events += [(9, 0, False), (9, 20, True), (10, 0, False), (10, 21, True), (11, 5, True), (11, 5, False)]
    got = waiting_times(spark.createDataFrame(events, "zone int, at long, pickup boolean"), 20).collect()
    assert {(r["zone"], r["slot"]): [r["pickups"], r["served"], r["waited"]] for r in got} == queue_by_hand(events, 20)


def test_every_trip_has_its_place(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = kpi_jobs.trip_profit_rank(spark, tables).toPandas()
    want = with_ratios(TripContext(spark, tables).eligible).select("trip_id", "fare_per_mile").toPandas()
    ratio = want["fare_per_mile"].round(9)
    want["rank"] = ratio.rank(ascending=False)
    want["lower"] = (ratio.rank(method="min") - 1) / len(want) * 100
    got, want = (t.sort_values(["trip_id", "fare_per_mile"]) for t in (got, want))
    assert len(got) == len(want) and np.allclose(got["profit_rank"], want["rank"]) and np.allclose(got["lower_pct"], want["lower"])


def test_fences_of_spans_lie_within_the_allowed_positions(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = delivery_jobs.fences_from_stored_sketches(spark, tables).toPandas()
    trips = cleaning_jobs.basic_valid_trips(spark, tables).withColumn("delivery", delivery_jobs.number())
    trips = trips.select("delivery", *[F.col(c).cast("double") for c in ("trip_distance", "fare_amount")]).toPandas()
    months = trips["delivery"].nunique()
    assert len(got) == months * (months + 1)
    for row in got.itertuples():
        values = np.sort(trips.loc[trips["delivery"].between(row.from_delivery, row.to_delivery), row.column])
        assert row.n == len(values)
        for q, share in ((row.q1, 0.25), (row.q3, 0.75)):
            first, last = np.searchsorted(values, q) + 1, np.searchsorted(values, q, "right")
            assert first <= last and first - 0.01 * row.n - 1 <= share * row.n <= last + 0.01 * row.n + 1


def test_a_delivery_that_comes_again_replaces_its_summary(spark, scratch):
    def trips(*rows):
        return spark.createDataFrame(rows, "data_file_year long, data_file_month long, v int")

    def summary(own):
        read.extend(r[0] for r in own.select("delivery").distinct().collect())
        return own.groupBy("delivery").agg(F.sum("v").alias("v"))

    def total(table, again=()):
        read.clear()
        return {tuple(r) for r in delivery_jobs.summarise(spark, table, scratch, summary, again).collect()}, sorted(read)

    read = []
    assert total(trips((2022, 1, 1), (2022, 2, 2))) == ({(202201, 1), (202202, 2)}, [202201, 202202])
    assert total(trips((2022, 1, 5), (2022, 2, 2), (2022, 3, 3))) == ({(202201, 1), (202202, 2), (202203, 3)}, [202203])
    assert total(trips((2022, 1, 5), (2022, 2, 2)), [202201]) == ({(202201, 5), (202202, 2), (202203, 3)}, [202201])


def test_zone_kpis_after_each_delivery(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = delivery_jobs.zone_kpis_incremental(spark, tables).toPandas()
    context = TripContext(spark, tables)
    every = context.trips
    deliveries = sorted({(r[0], r[1]) for r in every.select(*delivery_jobs.DELIVERY).distinct().collect()})
    assert sorted(set(zip(got["data_file_year"], got["data_file_month"]))) == deliveries
    for year, month in (deliveries[3], deliveries[-1]):
        so_far = TripContext(spark, tables)
        so_far.trips = every.where(delivery_jobs.number() <= 100 * year + month)
        want = so_far.zone_efficiency.toPandas().sort_values(["Zone", "Borough"])
        own = got[(got["data_file_year"] == year) & (got["data_file_month"] == month)].sort_values(["Zone", "Borough"])
        assert own["trip_count"].tolist() == want["trip_count"].tolist()
        for column in ("avg_fare_per_mile", "avg_fare_per_min", "avg_speed_mph"):
            assert np.allclose(own[column], want[column], rtol=1e-9)
