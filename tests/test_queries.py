import math
import os

import duckdb
import pytest

from featurework.plans import census, contracts, messages, rentals, taxi, tips


def _duck(root, sql):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).fetchall()


def _same(got, want):
    key = lambda r: repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in r))
    a, b = sorted(map(tuple, got), key=key), sorted(map(tuple, want), key=key)
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float)
        else x == y for ra, rb in zip(a, b) for x, y in zip(ra, rb))


@pytest.mark.parametrize("query, sql", [
    (rentals.rental_residual_by_station, rentals.RENTAL_RESIDUAL_BY_STATION_SQL),
    (rentals.rental_regression_metrics, rentals.RENTAL_REGRESSION_METRICS_SQL),
    (taxi.trip_custom_metrics, taxi.TRIP_CUSTOM_METRICS_SQL),
    (tips.trip_operating_points, tips.TRIP_OPERATING_POINTS_SQL),
    (census.census_file_validate, census.CENSUS_FILE_VALIDATE_SQL),
    (contracts.trip_monthly_validate, contracts.TRIP_MONTHLY_VALIDATE_SQL),
    (messages.message_reply_texts, messages.MESSAGE_REPLY_TEXTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_equals_its_reference_sql(spark, data_dir, query, sql):
    root = f"{data_dir}/sf0.01"
    want = _duck(root, sql)
    assert want and _same(query(spark, root).collect(), want)
