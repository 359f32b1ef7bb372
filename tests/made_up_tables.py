"""Schemas and rows of small tables made up for the tests."""

import datetime as dt
import hashlib

TIME = dt.datetime(2024, 3, 3, 12, 30)  # a Sunday

TRIP = ("unique_key string, taxi_id string, trip_start_timestamp timestamp_ntz, trip_end_timestamp timestamp_ntz, trip_seconds bigint, "
        "trip_miles double, pickup_census_tract bigint, dropoff_census_tract bigint, pickup_community_area bigint, "
        "dropoff_community_area bigint, fare double, tips double, tolls double, extras double, trip_total double, "
        "payment_type string, company string, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double")
RENTAL = ("rental_id bigint, duration bigint, bike_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, start_station_id bigint, "
          "start_station_name string, end_station_id bigint, end_station_name string, start_latitude double, start_longitude double, "
          "end_latitude double, end_longitude double")
WEATHER = "station_id string, obs_date date, temp double, dewp double, max double, min double, prcp double"
PREDICTION = "rental_id bigint, model string, predicted_duration array<struct<tables:struct<value:double>>>"
SCORE = "model_version string, unique_key string, score double, scored_at timestamp_ntz"
MESSAGE = ("message_sid string, received_at timestamp_ntz, sender string, num_media int, media array<struct<content_type:string,url:string>>, "
           "labels array<struct<description:string,score:double>>, logos array<struct<description:string,score:double>>, "
           "faces array<struct<joy_likelihood:string,anger_likelihood:string,sorrow_likelihood:string,surprise_likelihood:string>>")
RUN = ("run_id string, study_id string, trial_id string, model_name string, data_version string, params string, history string, "
       "export_version bigint, finished_at timestamp_ntz")


def h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def trip(key, **values):
    return {"unique_key": key, "taxi_id": "t", "trip_start_timestamp": TIME, "pickup_latitude": 41.0, **values}


def rental(key, **values):
    return {"rental_id": key, "bike_id": 1, "start_date": TIME, "start_station_id": 5, "end_station_id": 6, "start_latitude": 51.5,
            "start_longitude": -0.1, "end_latitude": 51.5, "end_longitude": -0.104, **values}
