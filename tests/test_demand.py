"""Demand and staleness reports on rows built here."""

import datetime as dt
from meterline.operators.duration_model import learn_durations, predict_durations


def test_durations_come_from_the_closest_known_group(spark):
    at = lambda hour: dt.datetime(2024, 1, 2, hour)
    rows = [(1, 2, at(9), 10.0)] * 40 + [(1, 2, at(20), 30.0)] * 50 + [(1, 3, at(9), 7.0)] * 6 + [(4, 3, at(9), 50.0)]
    schema = "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp, trip_duration_minutes double"
    model = learn_durations(spark.createDataFrame(rows, schema))
    asked = [(1, 2, at(9), 0.0), (1, 2, at(2), 0.0), (1, 3, at(3), 0.0), (1, 99, at(3), 0.0), (98, 99, at(3), 0.0)]
    got = predict_durations(spark.createDataFrame(asked, schema), model).collect()
    assert sorted(r.predicted_minutes for r in got) == [7.0, 10.0, 30.0, 30.0, 30.0]
    nothing = learn_durations(spark.createDataFrame([], schema))
    assert predict_durations(spark.createDataFrame(asked[:1], schema), nothing).first().predicted_minutes == 1.0
