"""Jobs on small tables made up for these tests, against results worked out by hand."""

import base64
import datetime as dt
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from featurework.plans import census, issues, messages, rentals, runs, taxi
from made_up_tables import MESSAGE, PREDICTION, RENTAL, RUN, SCORE, TIME, TRIP, WEATHER, h, rental, rows, trip


# Trips


def test_extract_keeps_a_split_with_a_latitude_between_both_bounds(spark, save):
    keys = [f"k{i}" for i in range(30)]
    data = [trip(k, fare=math.nan, pickup_community_area=7, pickup_census_tract=17031000000) for k in keys]
    data += [trip("no latitude", pickup_latitude=None), trip(keys[0]), trip("late", trip_start_timestamp=TIME + dt.timedelta(days=9))]
    root = save("trips", TRIP, data)
    train, held_out = taxi.trip_extract(spark, root), taxi.trip_extract(spark, root, "eval")
    count = {name: sum((h(k) % 3 == 0) == held for k in [*keys, keys[0], "late"]) for name, held in (("train", False), ("eval", True))}
    assert (train.count(), held_out.count()) == (count["train"], count["eval"])
    first = train.where("pickup_community_area IS NOT NULL").first()
    assert (first.pickup_community_area, first.pickup_census_tract, math.isnan(first.fare)) == ("7", "17031000000", True)
    assert (first.trip_start_month, first.trip_start_hour, first.trip_start_day, first.trip_start_timestamp) == (3, 12, 1, 1709469000)
    bounds = ("2024-03-03 12:30:00", "2024-03-13 00:00:00")
    assert taxi.trip_extract(spark, root, "train" if h("late") % 3 else "eval", *bounds).count() == 1
    assert {(r.unique_key, r.bucket, r.split) for r in taxi.trip_hash_split(spark, root).collect()} == {
        (r["unique_key"], h(r["unique_key"]) % 3, "train" if h(r["unique_key"]) % 3 else "eval") for r in data}


def test_recent_trips_end_with_the_reference_time_and_begin_after_its_start(spark, save):
    day = dt.timedelta(days=1)
    root = save("trips", TRIP, [trip(str(i), trip_start_timestamp=TIME - i * day) for i in range(5)])
    assert rows(taxi.trip_recent_window(spark, root, 2), "unique_key") == [("0",), ("1",)]
    assert rows(taxi.trip_recent_window(spark, root, 2, TIME - day), "unique_key") == [("1",), ("2",)]


def test_missing_values_are_marked_or_filled(spark, save):
    root = save("trips", TRIP, [trip("a", payment_type="", company=" ", fare=0.0, tips=math.nan), trip("b", trip_seconds=0, trip_miles=2.5)])
    text = {r.unique_key: r for r in taxi.trip_conform_missing(spark, root).collect()}
    assert (text["a"].payment_type, text["a"].company, text["a"].fare, math.isnan(text["a"].tips)) == (None, " ", 0.0, True)
    zeros = {r.unique_key: r for r in taxi.trip_conform_missing(spark, root, zero_is_missing=True).collect()}
    assert (zeros["a"].fare, zeros["b"].trip_seconds, zeros["b"].trip_miles, math.isnan(zeros["a"].tips)) == (None, None, 2.5, True)
    filled = {r.unique_key: r for r in taxi.trip_fill_missing(spark, root).collect()}
    assert tuple(filled["b"]) == ("b", "", "", 0.0, 0.0, 2.5, 0, 41.0, 0.0) and math.isnan(filled["a"].tips)


def test_sample_takes_the_smallest_seeded_hashes(spark, save):
    keys = [f"k{i}" for i in range(50)]
    root = save("trips", TRIP, [trip(k) for k in keys])
    assert rows(taxi.trip_sample(spark, root, 7, seed=3), "unique_key") == sorted((k,) for k in sorted(keys, key=lambda k: h(f"3:{k}"))[:7])


def test_distributions_have_equal_bins_and_top_values(spark, save):
    fares = [0.0, 0.5, 9.99, 10.0, None, math.nan]
    root = save("trips", TRIP, [trip(str(i), fare=f, payment_type=p) for i, (f, p) in enumerate(zip(fares, ["x", "x", "b", "a", None, "X"]))])
    got = taxi.trip_distributions(spark, root, top=3)
    assert rows(got.where("feature = 'fare'"), "bin", "count") == [(1, 2), (10, 2)]
    assert rows(got.where("feature = 'payment_type'"), "bin", "value", "count") == [(1, "x", 2), (2, "X", 1), (3, "a", 1)]


def scored_trips(save):
    save("trips", TRIP, [trip("p", fare=10.0, tips=3.0, company="c"), trip("n", fare=10.0, tips=2.0), trip("m", fare=8.0, tips=4.0, company="c")])
    score = [("a", "p", 0.95), ("a", "n", 0.9), ("b", "p", 0.15), ("b", "m", 1.0), ("b", "n", 0.1), ("a", "unknown trip", 0.5)]
    return save("trip_scores", SCORE, [{"model_version": m, "unique_key": k, "score": s} for m, k, s in score])


def test_scores_are_calibrated_in_ten_buckets(spark, save):
    got = rows(taxi.trip_calibration(spark, scored_trips(save)))
    assert [(r[0], r[1], r[4], r[6]) for r in got] == [("a", 10, 2, 0.5), ("b", 10, 1, 1.0), ("b", 2, 2, 0.5)]


def test_two_models_line_up_slice_by_slice(spark, save):
    got = {(r.slice, r.value_1): tuple(r)[3:] for r in taxi.compare_model_runs(spark, scored_trips(save)).collect()}
    assert got["overall", None] == (2, 1.0, 3, 1.0, 0.0)
    assert got["company", "c"] == (1, None, 2, None, None) and got["company", None] == (1, None, 1, None, None)


def test_own_metrics_stand_beside_the_built_in_ones(spark, save):
    got = {r.metric: r.value for r in taxi.trip_custom_metrics(spark, scored_trips(save)).where("model_version = 'b' AND slice = 'overall'").collect()}
    assert got == pytest.approx({"n": 3, "mean_label": 2 / 3, "mean_score": 1.25 / 3, "auc": 1.0, "share_above_half": 1 / 3, "mean_fare": 28 / 3})


# Rentals


def weather(day=TIME.date(), **values):
    return {"station_id": "900101", "obs_date": day, "temp": 50.0, "dewp": 40.0, "max": 75.0, "min": 30.0, "prcp": 99.99, **values}


def predicted_rentals(save):
    cold = TIME - dt.timedelta(days=1)
    save("weather", WEATHER, [weather(), weather(), weather(cold.date(), max=40.0), weather(station_id="900102", max=99.0)])
    save("rentals", RENTAL, [rental(1, duration=100), rental(2, duration=200), rental(3, duration=300, end_longitude=-0.1), rental(4),
                             rental(5, duration=60, start_date=cold, start_station_id=9)])
    value = {1: [130.0, 1.0], 2: [210.0], 3: [1.0], 4: [20.0], 5: []}
    made = [{"rental_id": k, "model": "m", "predicted_duration": [((v,),) for v in vs]} for k, vs in value.items()]
    return save("rental_predictions", PREDICTION, [*made, made[0]])


def test_predictions_by_weekday_temperature_and_station(spark, save):
    root = predicted_rentals(save)
    assert rows(rentals.rental_pred_by_weekday(spark, root)) == [("m", 1, 120.0, 150.0), ("m", 7, None, 60.0)]
    assert rows(rentals.rental_pred_by_extreme_temp(spark, root)) == [("m", 75.0, 120.0, 150.0)]
    assert rows(rentals.rental_residual_by_station(spark, root)) == [("m", 5, pytest.approx(statistics.stdev([30, 10])), 20.0), ("m", 9, None, None)]


def test_regression_metrics_of_known_errors(spark, save):
    got = rentals.rental_regression_metrics(spark, predicted_rentals(save)).first()
    errors, actual = [30, 10, -299], [100, 200, 300]
    squares = sum(e * e for e in errors)
    assert tuple(got) == ("m", 3, *(pytest.approx(x) for x in (
        squares / 3, math.sqrt(squares / 3), 339 / 3, 1 - squares / 20_000, 100 * sum(abs(e) / a for e, a in zip(errors, actual)) / 3,
        math.sqrt(sum((math.log1p(a + e) - math.log1p(a)) ** 2 for e, a in zip(errors, actual)) / 3))))


def test_examples_join_the_weather_of_the_day(spark, save):
    root = predicted_rentals(save)
    got = {r.rental_id: r for r in rentals.rental_weather_examples(spark, root).collect()}
    assert set(got) == {1, 2, 3, 5} and got[1].split == ("eval" if h("1") % 10 == 0 else "train")
    assert (got[1].prcp, got[1].max, got[5].max, got[1].day_of_week, got[1].start_station_id) == (None, 75.0, 40.0, "1", "5")
    assert got[1].loc_cross == "POINT(-0.1 51.5)POINT(-0.1 51.5)" and got[3].euclidean == 0
    assert got[1].euclidean == pytest.approx(6_371_010 * math.radians(0.004) * math.cos(math.radians(51.5)), rel=1e-6)
    schema = {r.column: (r.data_type, r.nullable, r.role) for r in rentals.rental_schema_override(spark, root).collect()}
    assert schema["duration"] == ("double", False, "target") and schema["ts"][2] == "time" and schema["max"] == ("double", True, "feature")
    assert schema["bike_id"] == ("string", True, "categorical")
    request = {r.rental_id: json.loads(r.request) for r in rentals.rental_scoring_requests(spark, root).collect()}
    fields = json.loads(base64.b64decode(request[1]["instances"][0]["input"]["b64"]))
    assert fields["loc_cross"] == got[1].loc_cross and fields["euclidean"] == got[1].euclidean and "duration" not in fields
    back = rows(rentals.rental_weather_examples_files(spark, root), "file_set", "duration", "prcp", "max")
    assert back == sorted(((r.split, r.duration, 0.0, r.max) for r in got.values()), key=repr)


# Census lines


def test_census_features_and_their_choice(spark, save):
    line = "39, Private, 77516, Masters, 13, Single, Sales, Wife, Other, Male, 2174, 0, 40, Utopia, >50K"
    root = save("census_lines", "file string, line_no bigint, line string", [
        {"file": "x/income.data", "line_no": 1, "line": line}, {"file": "x/income.test", "line_no": 1, "line": f"{line}."}])
    chosen = census.census_select_features(spark, root, include=["age", "race", "fnlwgt"], exclude=["race"])
    assert rows(chosen) == [("x/income.data", 1, 39, 1), ("x/income.test", 1, 39, 1)]
    assert rows(census.census_hash_buckets(spark, root))[0] == ("x/income.data", 1, h(" Sales") % 100, h(" Utopia") % 100)
    wide, deep = census.census_assemble_features(spark, root).select("wide", "deep").first()
    assert len(set(wide.indices)) == len(wide.indices) == 12 and max(wide.indices) < wide.size and deep[:5] == [39, 13, 2174, 0, 40]


def test_batches_cover_epochs_in_hash_order(spark, save):
    line = "39, Private, 7, Masters, 13, Single, Sales, Wife, Other, Male, 0, 0, 40, Utopia, >50K"
    root = save("census_lines", "file string, line_no bigint, line string", [{"file": "income.data", "line_no": i, "line": line} for i in range(1, 8)])
    want = [(e, (7 * e + k) // 3, 7 * e + k, n) for e in (0, 1) for k, n in enumerate(sorted(range(1, 8), key=lambda n: h(f"5:{e}:{n}")))]
    assert rows(census.census_epoch_batches(spark, root, 3, 2, 5)) == sorted(want, key=repr)
    assert rows(census.census_epoch_batches(spark, root, 3, 2, 5, take=3)) == sorted((w for w in want if w[1] < 3), key=repr)


# Images and files


IMAGE = "key string, split string, cls int, pixels array<float>"


# Issues


def test_issue_pairs_shards_and_urls(spark, save):
    url = "https://code.example.org/o/r/issues/{}"
    data = [{"issue_url": url.format(i), "title": None if i == 1 else f"t\0{i}", "body": f" b{i}\r\n\0", "created_at": TIME} for i in range(40)]
    root = save("issues", "issue_url string, title string, body string, created_at timestamp_ntz", [*data, data[0]])
    got = rows(issues.issue_text_pairs(spark, root))
    assert len(got) == 41 and (url.format(1), " b1\r\n", "") in got and (url.format(2), " b2\r\n", "t2") in got
    capped = rows(issues.issue_text_pairs(spark, root, max_rows=5), "issue_url")
    assert capped == sorted((u,) for u in sorted([r["issue_url"] for r in [*data, data[0]]], key=h)[:5])
    for r in issues.issue_summary_prepare(spark, root).collect():
        bucket = h(r.issue_url) % 100
        assert (r.split, r.shard) == (("train", bucket) if bucket < 90 else ("eval", bucket - 90))
    assert (url.format(7), "https://api.example.org/repos/o/r/issues/7") in rows(issues.issue_api_urls(spark, root))


# Picture messages


def test_faces_labels_and_replies(spark, save):
    face = ("VERY_LIKELY", "UNKNOWN", "POSSIBLE", "very_likely")
    picture = {"num_media": 1, "media": [("image/png", "u")], "sender": "s", "received_at": TIME}
    data = [{"message_sid": "full", **picture, "faces": [face] * 11, "labels": [("b", 0.5), ("a", 0.5), ("d", 0.00005), ("c", 0.0005)], "logos": [("l", 1.0), ("k", 0.1)]},
            {"message_sid": "bare", **picture}, {"message_sid": "gif", **picture, "media": [("image/gif", "u"), ("image/png", "u")]},
            {"message_sid": "none", **picture, "num_media": 0, "media": None}]
    root = save("messages", MESSAGE, [*data, data[0]])
    counts = {(r.emotion, r.likelihood): r.faces for r in messages.message_likelihood_counts(spark, root).collect()}
    assert len(counts) == 12 and {k: n for k, n in counts.items() if n} == {("joy", "VERY_LIKELY"): 10, ("sorrow", "POSSIBLE"): 10}
    top = rows(messages.message_top_annotations(spark, root).where("kind <> 'face'"), "kind", "rank", "description")
    assert top == [("label", 1, "a"), ("label", 2, "b"), ("label", 3, "c"), ("logo", 1, "l")]
    reply = {r.message_sid: r.reply for r in messages.message_reply_texts(spark, root).collect()}
    assert reply == {"none": "No media attachments found.", "gif": "We are not able to process this type of attachment.", "bare": " No labels found.",
                     "full": "\nScore is 0.5 for a\nScore is 0.5 for b\nScore is 0.0005 for c\nLogo score is 1.0 for l"
                             "\nWe found 10 people who are very likely experiencing joy\nWe found 10 people who are possibly experiencing sorrow"}


@pytest.mark.parametrize("number", [0.0, 1.0, 0.5, 0.001, 0.000999, 0.0001, 0.000123, 0.00005, 1.25e-7, 1e-12, 0.1 + 0.2])
def test_numbers_are_written_as_short_as_they_read_back(spark, number):
    from featurework.operators.annotations import number_text
    assert spark.range(1).select(number_text(F.lit(number))).first()[0] == repr(number)


# Training runs


def test_best_trials_versions_and_last_epochs(spark, save):
    def run(key, trial, history, version=1, params="{}"):
        return {"run_id": key, "study_id": "s", "trial_id": trial, "model_name": "m", "data_version": "d", "params": params,
                "history": history, "export_version": version, "finished_at": TIME}

    root = save("runs", RUN, [
        run("r1", "t1", '{"val_mae": [5, 3, 4], "root_mean_squared_error": [1, 2001]}', 7, None), run("r2", "t1", '{"val_mae": [7, NaN]}', 9, '{"a": 1}'),
        run("r3", "t2", '{"val_mae": [5], "root_mean_squared_error": [9999, 2000]}', 9), run("r4", "t3", '{"val_mae": [6]', 8), run("r5", "t0", '{"val_mae": [9]}')])
    assert rows(runs.run_best_trials(spark, root)) == [("s", 1, "t1", 5.0, '{"a": 1}'), ("s", 2, "t2", 5.0, "{}")]
    assert rows(runs.run_latest_version(spark, root)) == [("m", 9, "r3")]
    assert rows(runs.run_gate_last_epoch(spark, root)) == [("r1", False), ("r2", False), ("r3", True), ("r4", False), ("r5", False)]
    assert all(r.deploy for r in runs.run_gate_last_epoch(spark, root, {"val_mae": 0.0}).collect())
