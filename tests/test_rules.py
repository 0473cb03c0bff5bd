"""Boundary cases of the cleaning rules, computed by hand."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES
from cabmetrics.functions.formatting import money_text, percent_text
from cabmetrics.functions.parsing import ascii_int_id, lenient_double
from cabmetrics.functions.time import duration_minutes, time_band
from cabmetrics.operators import validity as V
from cabmetrics.operators.kpis import efficiency_kpis, kpi_eligible, overall_kpis
from cabmetrics.operators.outliers import filter_iqr, filter_iqr_chain, fit_fences
from cabmetrics.operators.quality import quality_impact
from cabmetrics.operators.ranking import average_rank, top_k
from cabmetrics.operators.zones import attach_zones
from cabmetrics.plans import layers as L

T0 = datetime(2022, 3, 1, 8, 0, 0)


def values(spark, xs, name="v", dtype="double"):
    return spark.createDataFrame([(None if x is None else float(x),) for x in xs], f"{name} {dtype}")


def test_time_order_keeps_strictly_earlier_and_rejects_the_rest(spark):
    rows = [(T0, T0 + timedelta(seconds=1)), (T0, T0), (T0, T0 - timedelta(seconds=1)), (T0, None)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert V.keep(df, V.time_order()).count() == 1
    assert V.reject(df, V.time_order()).count() == 3


def test_positive_measures_treat_nan_and_null_as_failing(spark):
    fares = [0.01, 0.0, -5.0, None, float("nan")]
    df = spark.createDataFrame([(1.0, f) for f in fares], "trip_distance double, fare_amount double")
    typed = V.measures_as_double(df)
    assert V.keep(typed, V.positive_measures()).count() == 1
    assert V.reject(typed, V.positive_measures()).count() == 4


def test_exact_quartiles_interpolate_and_fences_are_inclusive(spark):
    df = values(spark, [1, 2, 3, 4, 5, 100], "trip_distance")
    f = fit_fences(df, "trip_distance")
    assert (f.n, f.q1, f.q3, f.lower, f.upper) == (6, 2.25, 4.75, -1.5, 8.5)
    kept, _ = filter_iqr(df, "trip_distance")
    assert sorted(r[0] for r in kept.collect()) == [1, 2, 3, 4, 5]


def test_value_on_the_upper_fence_is_kept(spark):
    df = values(spark, [1, 2, 3, 4, 7], "trip_distance")
    f = fit_fences(df, "trip_distance")
    assert f.upper == 7.0
    assert filter_iqr(df, "trip_distance")[0].count() == 5


def test_zero_iqr_keeps_only_the_quartile_value(spark):
    df = values(spark, [5, 5, 5, 5, 9], "trip_distance")
    assert sorted(r[0] for r in filter_iqr(df, "trip_distance")[0].collect()) == [5, 5, 5, 5]


def test_repeated_values_weigh_as_often_as_they_occur(spark):
    df = values(spark, [1, 1, 2, 3, 3, 3], "trip_distance")
    f = fit_fences(df, "trip_distance")
    assert (f.q1, f.q3) == (1.25, 3.0)


def test_fare_fences_use_the_distance_survivors(spark):
    pairs = [(1.0, 10.0), (2.0, 11.0), (3.0, 12.0), (4.0, 13.0), (5.0, 18.0), (100.0, 40.0)]
    df = spark.createDataFrame(pairs, "trip_distance double, fare_amount double")
    kept, fences = filter_iqr_chain(df, ("trip_distance", "fare_amount"))
    assert sorted(r[0] for r in kept.select("trip_distance").collect()) == [1, 2, 3, 4]
    assert fences[1].n == 5


def test_empty_input_gives_null_fences_and_keeps_nothing(spark):
    df = values(spark, [], "trip_distance")
    f = fit_fences(df, "trip_distance")
    assert (f.n, f.q1, f.upper) == (0, None, None)
    assert filter_iqr(df, "trip_distance")[0].count() == 0


def test_passenger_default_fills_missing_and_keeps_zero(spark):
    df = spark.createDataFrame([(None,), (0,), (3,)], "passenger_count bigint")
    out = V.fill_passenger_default(df).collect()
    assert [r[0] for r in out] == [1, 0, 3]


def test_caps_are_strict(spark):
    rows = [(99.99, 499.99), (100.0, 10.0), (1.0, 500.0)]
    df = spark.createDataFrame(rows, "trip_distance double, fare_amount double")
    assert V.keep(df, V.within_caps()).collect()[0]["trip_distance"] == 99.99
    assert V.keep(df, V.within_caps()).count() == 1


def test_rename_aliases_and_reject_both_spellings(spark):
    df = spark.createDataFrame([(T0, T0)], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    renamed = L.rename_aliases(df, {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"})
    assert renamed.columns == ["pickup_datetime", "dropoff_datetime"]
    both = spark.createDataFrame([(T0, T0)], "tpep_pickup_datetime timestamp_ntz, pickup_datetime timestamp_ntz")
    with pytest.raises(ValueError):
        L.rename_aliases(both, {"tpep_pickup_datetime": "pickup_datetime"})


def test_sixty_seconds_is_not_eligible_but_sixty_and_a_half_is(spark):
    rows = [(T0, T0 + timedelta(seconds=60)), (T0, T0 + timedelta(seconds=60, milliseconds=500))]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    df = df.withColumns({"trip_distance": F.lit(1.0), "fare_amount": F.lit(5.0), "Zone": F.lit("A"), "Borough": F.lit("B")})
    refined = L.refine(df)
    minutes = [r["trip_duration"] for r in refined.collect()]
    assert minutes[0] == 1.0 and math.isclose(minutes[1], 1.0083333333, rel_tol=1e-9)
    assert kpi_eligible(refined).count() == 1


def test_duration_is_wall_clock_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2022-03-13 02:00 does not exist in New York; zone-less times still differ by two hours.
        df = spark.createDataFrame([(datetime(2022, 3, 13, 1, 30), datetime(2022, 3, 13, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(duration_minutes("a", "b")).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_lenient_double_parses_text_and_nan_becomes_null(spark):
    df = spark.createDataFrame([("1.5",), ("abc",), ("NaN",)], "v string")
    assert [r[0] for r in df.select(lenient_double("v")).collect()] == [1.5, None, None]


@pytest.mark.parametrize(
    "hour,label",
    [(0, "Madrugada"), (5, "Madrugada"), (None, "Madrugada"), (6, "Mañana (Pico)"), (9, "Mañana (Pico)"),
     (10, "Mediodía (Valle)"), (15, "Mediodía (Valle)"), (16, "Tarde (Pico)"), (19, "Tarde (Pico)"),
     (20, "Noche (Valle)"), (23, "Noche (Valle)")],
)
def test_time_bands(spark, hour, label):
    df = spark.createDataFrame([(hour,)], "h int")
    assert df.select(time_band("h")).first()[0] == label


def test_zone_join_keeps_every_trip_and_missing_names_stay_out_of_kpis(spark):
    zones = spark.createDataFrame(
        [(1, "Boro", None, "Core"), (2, None, "Named", "Core"), (3, "Boro", "Three", "Core")],
        "LocationID int, Borough string, Zone string, service_zone string",
    )
    trips = spark.createDataFrame([("1",), ("2",), ("999",), (None,), (" 03",), ("3.0",)], "pickup_location_id string")
    joined = attach_zones(trips, zones, ascii_int_id("pickup_location_id"))
    got = {r["pickup_location_id"]: r["LocationID"] for r in joined.collect()}
    assert got == {"1": 1, "2": 2, "999": None, None: None, " 03": 3, "3.0": None}
    complete = joined.where(F.col("Zone").isNotNull() & F.col("Borough").isNotNull())
    assert complete.count() == 1


def kpi_frame(spark, rows):
    data = [(z, "B", d, f, T0, T0 + timedelta(minutes=10)) for z, d, f in rows]
    df = spark.createDataFrame(
        data, "Zone string, Borough string, trip_distance double, fare_amount double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    )
    return kpi_eligible(L.refine(df))


def test_zone_kpis_are_means_of_per_trip_ratios(spark):
    kpis = efficiency_kpis(kpi_frame(spark, [("A", 1.0, 10.0), ("A", 4.0, 10.0)]), ["Zone", "Borough"])
    assert kpis.first()["avg_fare_per_mile"] == 6.25


def test_overall_kpis_weigh_every_zone_the_same(spark):
    kpis = efficiency_kpis(kpi_frame(spark, [("A", 1.0, 10.0), ("A", 4.0, 10.0), ("C", 3.0, 6.0)]), ["Zone", "Borough"])
    row = overall_kpis(kpis).first()
    assert row["avg_fare_per_mile"] == 4.125 and row["zone_count"] == 2


def test_overall_kpis_of_no_zones(spark):
    empty = spark.createDataFrame([], "avg_fare_per_mile double, avg_fare_per_min double, avg_speed_mph double")
    row = overall_kpis(empty).first()
    assert row["zone_count"] == 0 and row["avg_fare_per_mile"] is None


def test_average_rank_shares_tied_positions(spark):
    df = spark.createDataFrame([(9.0,), (7.0,), (7.0,), (3.0,), (None,)], "v double")
    ranks = sorted(
        (r["v"] if r["v"] is not None else -1, r["r"]) for r in df.select("v", average_rank("v").alias("r")).collect()
    )
    assert ranks == [(-1, None), (3.0, 4.0), (7.0, 2.5), (7.0, 2.5), (9.0, 1.0)]


def test_ranks_of_n_rows_sum_to_n_n_plus_one_over_two(spark):
    df = spark.createDataFrame([(float(x % 4),) for x in range(11)], "v double")
    total = df.select(average_rank("v").alias("r")).agg(F.sum("r")).first()[0]
    assert total == 11 * 12 / 2


def test_top_k_breaks_ties_by_zone_then_borough(spark):
    rows = [(f"Z{i:02d}", "B", 5.0) for i in range(11, 0, -1)]
    df = spark.createDataFrame(rows, "Zone string, Borough string, avg_fare_per_mile double")
    order = [F.col("avg_fare_per_mile").desc(), F.col("Zone"), F.col("Borough")]
    top = top_k(df, order, 10).orderBy("position").collect()
    assert [r["Zone"] for r in top] == [f"Z{i:02d}" for i in range(1, 11)]
    assert [r["position"] for r in top] == list(range(1, 11))


def test_quality_impact_counts_negative_and_missing_fares(spark):
    raw = spark.createDataFrame([(10.0,), (20.0,), (-5.0,), (None,)], "fare_amount double")
    clean = spark.createDataFrame([(10.0,), (20.0,)], "fare_amount double")
    row = quality_impact(raw, clean).first()
    assert (row["raw_rows"], row["clean_rows"], row["discarded_rows"]) == (4, 2, 2)
    assert row["discarded_pct_text"] == "50.00%"
    assert (row["gross_revenue"], row["net_revenue"], row["revenue_impact_pct"]) == (25.0, 30.0, -20.0)


def test_quality_impact_of_empty_input(spark):
    empty = spark.createDataFrame([], "fare_amount double")
    row = quality_impact(empty, empty).first()
    assert (row["raw_rows"], row["gross_revenue"], row["net_revenue"]) == (0, 0.0, 0.0)
    assert row["discarded_pct"] is None and row["discarded_pct_text"] is None and row["revenue_impact_pct"] is None


def test_report_formats_round_half_to_even_and_group_thousands(spark):
    df = spark.createDataFrame([(0.125, 1234567.891)], "p double, m double")
    row = df.select(percent_text("p"), money_text("m")).first()
    assert tuple(row) == ("0.12%", "$1,234,567.89")


def test_kept_plus_rejected_is_the_input(spark, data_root):
    from cabmetrics.plans.context import TripContext

    ctx = TripContext(spark, f"{data_root}/sf0.001")
    raw = ctx.raw.count()
    assert V.keep(ctx.raw, V.time_order()).count() + V.reject(ctx.raw, V.time_order()).count() == raw
    assert ctx.trusted.count() == ctx.cleaning.cleaned.count()  # the zone join adds and drops nothing
    demand = ctx.refined.groupBy("day_of_week", "time_band").count().agg(F.sum("count")).first()[0]
    assert demand == ctx.refined.count()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from cabmetrics.plans.context import TripContext

    ctx = TripContext(spark, f"{data_root}/sf0.001")
    a = sorted(ctx.zone_efficiency.collect())
    ctx2 = TripContext(spark, f"{data_root}/sf0.001")
    ctx2.__dict__["trips"] = ctx2.trips.repartition(7)
    b = sorted(ctx2.zone_efficiency.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x["Zone"] == y["Zone"] and x["trip_count"] == y["trip_count"]
        assert math.isclose(x["avg_fare_per_mile"], y["avg_fare_per_mile"], rel_tol=1e-12)
        assert x["profitability_rank"] == y["profitability_rank"]


def test_default_rules_are_the_documented_thresholds():
    r = DEFAULT_RULES
    assert (r.year, r.iqr_factor, r.passenger_default, r.distance_cap, r.fare_cap, r.min_kpi_minutes, r.top_k) == (
        2022, 1.5, 1, 100.0, 500.0, 1.0, 10
    )


def test_fence_chain_from_one_histogram_equals_fitting_in_turn(spark, data_root):
    from cabmetrics.operators.outliers import fit_fence_chain
    from cabmetrics.plans.context import TripContext

    validated = TripContext(spark, f"{data_root}/sf0.01").cleaning.validated
    chained = fit_fence_chain(validated, ("trip_distance", "fare_amount"))
    distance = fit_fences(validated, "trip_distance")
    fare = fit_fences(validated.where(distance.keeps()), "fare_amount")
    assert chained == [distance, fare]


def test_fence_chain_on_the_hand_computed_pairs(spark):
    from cabmetrics.operators.outliers import fit_fence_chain

    pairs = [(1.0, 10.0), (2.0, 11.0), (3.0, 12.0), (4.0, 13.0), (5.0, 18.0), (100.0, 40.0), (2.0, 11.0)]
    df = spark.createDataFrame(pairs, "trip_distance double, fare_amount double")
    d, f = fit_fence_chain(df, ("trip_distance", "fare_amount"))
    assert d.n == 7 and f.n == 6
    assert (d.q1, d.q3) == (2.0, 4.5)
