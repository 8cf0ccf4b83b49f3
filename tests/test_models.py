"""The case forecast against a brute-force computation and on held-out
days; the salary model on rows with a known relation and on the postings."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from support import duck_rows, duckdb_connection, spark_rows, tables_dir

from tablewright.operators.vocabulary import load_vocabulary
from tablewright.plans import epidemic as E
from tablewright.plans import jobs as J
from tablewright.plans import salary_model as M
from tablewright.sources.tables import table_path


def _brute_force_forecast(latest: pd.DataFrame, horizon=14, window=7) -> dict:
    out = {}
    rows = latest[latest["continent"].fillna("").str.strip() != ""]
    rows = rows[rows["new_cases"].notna()]
    for (iso, loc), g in rows.groupby(["iso_code", "location"]):
        last = g["date"].max()
        age = g["date"].map(lambda d: (last - d).days)
        recent_vals = g.loc[age < window, "new_cases"]
        prior_vals = g.loc[(age >= window) & (age < 2 * window), "new_cases"]
        before_recent = g.loc[age >= window, "date"]
        before_prior = g.loc[age >= 2 * window, "date"]
        recent_from = before_recent.max() if len(before_recent) else None
        prior_from = before_prior.max() if len(before_prior) else None
        recent_days = (last - recent_from).days if recent_from else window
        prior_days = (recent_from - prior_from).days if recent_from and prior_from else window
        recent = recent_vals.sum() / recent_days if len(recent_vals) else None
        prior = prior_vals.sum() / prior_days if len(prior_vals) else None
        growth = 1.0
        if recent is not None and prior is not None and max(recent, prior) > 0:
            mean = (max(recent, 0) + max(prior, 0)) / 2
            growth = (max(recent, 0) + mean) / (max(prior, 0) + mean)
        level = max(recent or 0.0, 0.0)
        for h in range(1, horizon + 1):
            out[(iso, loc, last + dt.timedelta(days=h))] = level * growth ** (h / window)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_brute_force(spark, folder):
    d = tables_dir(folder)
    con = duckdb_connection(d)
    latest = con.execute(E.DAILY_UPSERT_SQL).df()
    latest["date"] = pd.to_datetime(latest["date"]).dt.date
    expected = _brute_force_forecast(latest)
    rows = spark_rows(
        E.case_forecast(spark.read.parquet(table_path(d, "covid_deaths"))).select(
            "iso_code", "location", "forecast_date", "predicted_new_cases"
        )
    )
    actual = {(r[0], r[1], r[2]): r[3] for r in rows}
    assert actual.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(actual[k], v, rel_tol=1e-9, abs_tol=1e-9), k


def test_forecast_beats_zero_on_held_out_days(spark):
    deaths = spark.read.parquet(table_path(tables_dir("sf0.01"), "covid_deaths"))
    # Hold out two weeks in the middle of the active period.
    active = deaths.filter(F.col("new_cases") > 0)
    cutoff = active.agg(F.percentile_approx(F.unix_date("date"), 0.5)).first()[0]
    cutoff = dt.date(1970, 1, 1) + dt.timedelta(days=cutoff)
    forecast = E.case_forecast(deaths.filter(F.col("date") <= cutoff))
    predicted = forecast.groupBy("location").agg(F.sum("predicted_new_cases").alias("p"))
    latest = E.latest_day_versions(deaths)
    window = (F.col("date") > cutoff) & (F.col("date") <= F.date_add(F.lit(cutoff), 14))
    actual = (
        E.country_rows(latest).filter(window).groupBy("location").agg(F.sum("new_cases").alias("a"))
    )
    pairs = spark_rows(predicted.join(actual, "location"))
    assert pairs and any(a for _, _, a in pairs)
    model_error = sum(abs(p - a) for _, p, a in pairs)
    zero_error = sum(abs(a) for _, _, a in pairs)
    assert model_error < zero_error


def test_salary_model_learns_a_planted_relation(spark):
    terms = load_vocabulary(spark.read.parquet(table_path(tables_dir("odd"), "posting_terms")))
    rng = random.Random(7)
    regions = {"North": 0.0, "South": -6000.0, "Capital": 9000.0}
    rows = []
    # Made-up postings whose midpoint follows a known rule plus small noise.
    for i in range(1500):
        senior = rng.random() < 0.3
        years = float(rng.randint(0, 10))
        region = rng.choice(list(regions))
        salary = 25000.0 + 4000.0 * years + (12000.0 if senior else 0.0) + regions[region]
        rows.append(
            (
                i,
                ("Senior " if senior else "") + "Data Analyst",
                "SQL, Excel" if rng.random() < 0.5 else "Python",
                "IT/Computer - Software",
                years,
                region,
                f"{region} Province",
                salary + rng.gauss(0, 500),
            )
        )
    schema = (
        "row_id long, job_title string, skills_required string, job_specializations string, "
        "experience_required double, region string, province string, mean_salary double"
    )
    df = spark.createDataFrame(rows, schema)
    accuracy = spark_rows(M.model_accuracy(df, terms))
    assert {r[0] for r in accuracy} == set(regions)
    for region, n, model_mae, baseline_mae, model_rmse, baseline_rmse in accuracy:
        assert n > 0 and model_mae < 0.2 * baseline_mae and model_rmse < baseline_rmse
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    model = M.fit_salary_model(M.model_features(train, terms))
    scored = model.transform(M.model_features(test, terms))
    err = scored.select(
        F.sqrt(F.avg((F.col(M.PREDICTION) - F.col("mean_salary")) ** 2)).alias("rmse"),
        F.stddev("mean_salary").alias("spread"),
    ).first()
    assert err["rmse"] < 0.1 * err["spread"]


def test_salary_model_bounds_its_title_words(spark):
    assert M.salary_pipeline(title_words=7).getStages()[1].getVocabSize() == 7


def test_salary_model_estimates_every_undisclosed_posting(spark):
    d = tables_dir("sf0.01")
    out = M.salary_model_report(spark, d)
    rows = spark_rows(out.select("row_id", M.PREDICTION))
    expected = duck_rows(
        duckdb_connection(d),
        J._POPULATIONS_SQL + "SELECT row_id FROM final WHERE mean_salary IS NULL",
    )
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in expected)
    assert all(r[1] is not None and r[1] >= 0 for r in rows)
