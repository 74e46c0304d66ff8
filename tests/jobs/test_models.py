"""Tests that models beat simple baselines on holdout data and handle edge cases and nulls."""

from collections import Counter
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkroster.functions.employee import is_in_range, location, metadata_value
from sparkroster.models import recommendations, traits
from sparkroster.models.clusters import FEATURES, cluster_records, employee_clusters
from sparkroster.models.forecast import forecast_hires, hiring_forecast
from sparkroster.models.inactivity import inactivity_model
from sparkroster.models.salary import predict_salaries, salary_model
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.tables import read_clean_employees
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.rows import make_employee, create_dataframe, write_data_folder


def as_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


def test_salary_model_beats_level_mean_baseline(spark, large_dir):
    employees_df = read_clean_employees(spark, large_dir).where(is_in_range("salary"))
    labeled_pdf = as_pandas(
        employees_df.select("id", "salary", metadata_value("level").alias("level"))
    )
    labeled_pdf = labeled_pdf.fillna({"level": "missing"})
    train_pdf = labeled_pdf[labeled_pdf.id % 5 != 0]
    holdout_pdf = labeled_pdf[labeled_pdf.id % 5 == 0]
    level_means = holdout_pdf.level.map(train_pdf.groupby("level").salary.mean())
    baseline_mae = (
        (level_means.fillna(train_pdf.salary.mean()) - holdout_pdf.salary).abs().mean()
    )

    is_test_row = F.col("is_holdout") & is_in_range("salary")
    scored_pdf = as_pandas(salary_model(spark, large_dir).where(is_test_row))
    assert len(scored_pdf) == len(holdout_pdf)
    assert (
        scored_pdf.predicted_salary - scored_pdf.salary
    ).abs().mean() < 0.6 * baseline_mae


def test_saved_salary_model_scores_new_records_without_holdout_leakage(spark, tmp_path):
    salaries = {"Legal": 120_000, "Depot": 40_000}
    rows = [
        make_employee(id, department, salary=200_000 if id % 5 == 0 else salary)
        for id in range(200)
        for department, salary in salaries.items()
    ]
    salary_model(spark, write_data_folder(tmp_path, employees=rows), str(tmp_path))
    weights_df = OutputFolder(spark, str(tmp_path)).read("salary_model")
    unseen_df = create_dataframe(
        spark,
        [
            make_employee(1, "Legal"),
            make_employee(2, "Depot"),
            make_employee(3, "Unseen"),
        ],
    )
    predicted = dict(
        collect_rows(
            predict_salaries(unseen_df, weights_df).select("id", "predicted_salary")
        )
    )
    assert [predicted[1], predicted[2]] == pytest.approx(
        list(salaries.values()), rel=0.02
    )
    assert predicted[2] < predicted[3] < predicted[1]


def test_salary_model_fits_high_cardinality_department_feature(
    shuffling_spark, tmp_path
):
    salaries = np.random.default_rng(0).uniform(30_000, 200_000, 15_000)
    rows = [
        make_employee(id, f"Team {id // 5}", salary=salaries[id // 5])
        for id in range(5 * len(salaries))
    ]
    scored_df = salary_model(
        shuffling_spark, write_data_folder(tmp_path, employees=rows)
    )
    holdout_pdf = as_pandas(scored_df.where("is_holdout"))
    mae = (holdout_pdf.predicted_salary - holdout_pdf.salary).abs().mean()
    assert mae < 0.2 * np.abs(salaries - salaries.mean()).mean()


def test_learns_feature_that_occurs_only_in_identical_feature_vectors(spark, tmp_path):
    rows = [
        make_employee(id, age=(25, 60)[id % 2], is_active=id % 2 == 0)
        for id in range(6000)
    ]
    scored_df = inactivity_model(spark, write_data_folder(tmp_path, employees=rows))
    risks = dict(collect_rows(scored_df.select("is_active", "risk").distinct()))
    assert risks == pytest.approx({True: 0, False: 1}, abs=0.02)


def test_logs_when_fit_does_not_converge(spark, sample_dir, monkeypatch, caplog):
    monkeypatch.setattr(traits, "MAX_PASSES", 1)
    salary_model(spark, sample_dir)
    assert "had not settled" in caplog.text


def test_inactivity_risk_is_calibrated_and_beats_satisfaction_baseline(
    spark, large_dir
):
    is_test_row = (F.col("id") % 5 == 0) & F.isnotnull("is_active")
    holdout_df = read_clean_employees(spark, large_dir).where(is_test_row)
    labeled_pdf = as_pandas(holdout_df.select("is_active", "satisfaction_score"))
    baseline_auc = area_under_curve(
        -labeled_pdf.satisfaction_score.fillna(np.inf), ~labeled_pdf.is_active
    )

    scored_pdf = as_pandas(inactivity_model(spark, large_dir).where(is_test_row))
    assert scored_pdf.is_holdout.all()
    assert scored_pdf.risk.mean() == pytest.approx(
        (~scored_pdf.is_active).mean(), abs=0.02
    )
    assert area_under_curve(scored_pdf.risk, ~scored_pdf.is_active) > baseline_auc + 0.1


@pytest.mark.parametrize(
    ("job", "highest"), [(salary_model, 1e7), (inactivity_model, 1)]
)
def test_scores_all_edge_case_records(spark, awkward_dir, job, highest):
    scores = [row[-1] for row in collect_rows(job(spark, awkward_dir))]
    assert len(scores) == read_clean_employees(spark, awkward_dir).count()
    assert all(0 < score < highest for score in scores)


@pytest.mark.parametrize(
    "job",
    [
        salary_model,
        inactivity_model,
        employee_clusters,
        hiring_forecast,
        recommendations.skill_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows_equal(job(spark, empty_dir), [])


def test_clustering_converges_with_low_within_cluster_variance(spark, large_dir):
    clustered_pdf = as_pandas(employee_clusters(spark, large_dir))
    features = clustered_pdf[list(FEATURES)].astype(float)
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(clustered_pdf.cluster_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), clustered_pdf.cluster_id
    ]
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() > 0.97
    assert assigned_sq_distances.sum() < 0.55 * (points**2).to_numpy().sum()


def test_duplicate_records_do_not_collapse_clusters(spark):
    rows = [make_employee(1)] * 500 + [
        make_employee(age, age=age) for age in (31, 32, 33, 80, 81)
    ]
    clustered_df = (
        cluster_records(create_dataframe(spark, rows))
        .select("id", "cluster_id")
        .distinct()
    )
    assert sorted(cluster for _, cluster in collect_rows(clustered_df)) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_recommendations_match_brute_force_scoring(shuffling_spark, awkward_dir):
    skills_df = recommendations.collect_skills(
        read_clean_employees(shuffling_spark, awkward_dir)
    )
    skills_by_id = {id: [None, *skills] for id, skills in collect_rows(skills_df)}
    skill_counts = Counter(
        skill for skills in skills_by_id.values() for skill in skills
    )
    pair_counts = Counter(
        pair for skills in skills_by_id.values() for pair in permutations(skills, 2)
    )

    def get_top_skills(skills):
        def score(candidate):
            damping = recommendations.CONFIDENCE_DAMPING
            return max(
                pair_counts[skill, candidate] / (skill_counts[skill] + damping)
                for skill in skills
            )

        return sorted(
            skill_counts.keys() - skills,
            key=lambda candidate: (-score(candidate), candidate),
        )[:5]

    expected = [
        (id, *ranked_skill)
        for id, skills in skills_by_id.items()
        for ranked_skill in enumerate(get_top_skills(skills), 1)
    ]
    assert_rows_equal(recommendations.recommend_skills(skills_df), expected)


def test_recommendations_beat_popularity_baseline_on_holdout_skills(spark, large_dir):
    train_skills = dict(
        collect_rows(
            recommendations.collect_skills(read_clean_employees(spark, large_dir))
        )
    )
    holdout_skills = {
        id: skills.pop()
        for id, skills in train_skills.items()
        if id % 5 == 0 and len(skills) >= 3
    }
    skill_counts = Counter(
        skill for skills in train_skills.values() for skill in skills
    )
    popular_skills = [skill for skill, _ in skill_counts.most_common()]
    baseline_hits = sum(
        skill
        in [
            candidate
            for candidate in popular_skills
            if candidate not in train_skills[id]
        ][:5]
        for id, skill in holdout_skills.items()
    )
    recommended = collect_rows(
        recommendations.skill_recommendations(spark, large_dir).drop("place")
    )
    assert len(set(recommended)) == 5 * len(train_skills)
    assert len(holdout_skills.items() & set(recommended)) > 2 * baseline_hits


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    hires_df = read_clean_employees(spark, large_dir).where(F.year("join_date") == 2024)
    prior_year_hires = Counter(
        collect_rows(hires_df.select(location(), F.month("join_date")))
    )
    forecast = collect_rows(hiring_forecast(spark, large_dir, year=2025))
    error = sum(abs(predicted - actual) for *_, actual, predicted in forecast)
    baseline_error = sum(
        abs(prior_year_hires[loc, month] - actual) for loc, month, actual, _ in forecast
    )
    assert error < 0.8 * baseline_error


def test_forecast_extrapolates_growth_without_target_year_leakage(spark):
    hires = {2022: 1, 2023: 2, 2024: 4, 2025: 30}
    rows = [
        make_employee(1, join_date=date(year, 3, 1))
        for year, n in hires.items()
        for _ in range(n)
    ]
    rows.append(make_employee(2, location="NEW", join_date=date(2025, 1, 1)))
    zero_hire_months = [("NYC", month, 0, 0.0) for month in range(1, 13) if month != 3]
    assert_rows_equal(
        forecast_hires(create_dataframe(spark, rows), 2025),
        [("NYC", 3, 30, 8.0), *zero_hire_months],
    )


def test_forecast_does_not_treat_bulk_import_as_seasonality(spark):
    months = [
        date(year, month, 1) for year in range(2020, 2025) for month in range(1, 13)
    ]
    rows = [
        make_employee(1, join_date=day) for day in months + [date(2022, 6, 1)] * 1000
    ]
    forecast_df = forecast_hires(create_dataframe(spark, rows), 2025)
    assert all(0.9 < predicted < 3.5 for *_, predicted in collect_rows(forecast_df))


def test_forecast_preserves_annual_seasonal_peak(spark):
    hires = {month: 300 if month == 9 else 1 for month in range(1, 13)}
    months = list(Counter(hires).elements())
    join_dates = [
        date(year, month, 1) for year in range(2021, 2025) for month in months
    ]
    forecast_df = forecast_hires(
        create_dataframe(
            spark, [make_employee(1, join_date=day) for day in join_dates]
        ),
        2025,
    )
    assert_rows_equal(
        forecast_df, [("NYC", month, 0, float(count)) for month, count in hires.items()]
    )


def test_forecast_uses_old_history_without_recent_hires(spark):
    rows = [make_employee(1, join_date=date(year, 5, 1)) for year in (2010, 2011)] * 3
    assert_rows_equal(
        forecast_hires(create_dataframe(spark, rows), 2025)
        .groupBy()
        .sum("forecast_hires"),
        [(3.0,)],
    )
