"""Tests for the logit model against a NumPy reference, and for the other models' holdout accuracy and invariants."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketloom.crosscheck import load_sql
from basketloom.plans.mart.view import mart_view
from basketloom.plans.mart.visits import visits_in_mart
from basketloom.plans.models import queries, tokens
from basketloom.plans.models.forest import ForestSettings, cross_validate, fit_forest
from basketloom.plans.models.logit import fit_logit
from basketloom.plans.models.next_week import predict_next_week
from basketloom.plans.models.review_category import predict_categories
from basketloom.plans.models.study import Study, read_builds_csv
from basketloom.plans.models.training import TrainingSet
from basketloom.sources.csv_files import csv_writer
from basketloom.sources.tables import Tables, create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    make_df,
    collect_sorted_rows,
    read_source_rows,
    write_tables,
)

SMALL_FOREST = ForestSettings(trees=5, depth=3)


def make_builds(*pairs) -> list[dict]:
    return [
        {"build_id": build_id, "glyph_ids": glyph_ids, "win_rate": win_rate}
        for build_id, (glyph_ids, win_rate) in enumerate(pairs)
    ]


def filter_valid_builds(builds: list[dict]) -> list[dict]:
    valid_builds = (
        b
        for b in builds
        if b["glyph_ids"] is not None
        and b["win_rate"] is not None
        and 0 <= b["win_rate"] <= 1
    )
    return sorted(valid_builds, key=lambda build: build["build_id"])


def assert_logit_matches_numpy(spark, builds: list[dict]) -> None:
    token_lists = [
        build["glyph_ids"].split(",") for build in filter_valid_builds(builds)
    ]
    vocabulary = sorted(
        {token for build_tokens in token_lists for token in build_tokens}
    )
    x = np.array(
        [
            [build_tokens.count(token) for token in vocabulary]
            for build_tokens in token_lists
        ],
        dtype=float,
    )
    y = np.array([build["win_rate"] for build in filter_valid_builds(builds)])
    beta = np.zeros(len(vocabulary))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv(x.T * (p * (1 - p)) @ x)
        beta += covariance @ x.T @ (y - p)
    std_errors = np.sqrt(np.diag(covariance))
    p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in beta / std_errors]
    expected = np.array(
        [
            beta,
            std_errors,
            beta / std_errors,
            p_values,
            beta - 1.959964 * std_errors,
            beta + 1.959964 * std_errors,
        ]
    )

    model = fit_logit(TrainingSet.of(make_df(spark, "glyph_builds", builds)))
    summary = sorted(model.summary().collect())
    assert [(row.feature, row.converged) for row in summary] == [
        (f"g{token}", True) for token in vocabulary
    ]
    np.testing.assert_allclose(
        [row[1:7] for row in summary], expected.T, rtol=1e-6, atol=1e-9
    )
    log_likelihood = np.sum(y * (x @ beta) - np.logaddexp(0, x @ beta))
    null_log_likelihood = np.sum(y * np.log(y.mean()) + (1 - y) * np.log(1 - y.mean()))
    expected_fit_stats = (
        len(y),
        len(builds) - len(y),
        len(vocabulary),
        log_likelihood,
        null_log_likelihood,
        1 - log_likelihood / null_log_likelihood,
    )
    assert tuple(model.goodness().first()) == pytest.approx(expected_fit_stats)


def test_logit_matches_numpy(spark, data):
    assert_logit_matches_numpy(spark, read_source_rows(data, "glyph_builds"))


@pytest.mark.parametrize(
    "builds",
    [
        pytest.param(make_builds(("a,a", 0.3)), id="one build"),
        pytest.param(
            make_builds(("a", 0.2), ("a,b", 0.7), ("a,b,b", 0.8)),
            id="a token in every build",
        ),
        pytest.param(make_builds(("a", 0.5), ("b", 0.5), ("a,b", 0.5)), id="all even"),
        pytest.param(
            make_builds(
                ("a", 0.0), ("a", 1.0), ("a", 1.0), ("b", 0.0), ("a,b", 1.0), ("b", 1.0)
            ),
            id="binary",
        ),
        pytest.param(
            make_builds(
                ("a", 0.9), ("b", 0.2), (",".join("a" * 120), 0.0), ("a,b", 1e-6)
            ),
            id="an outlier",
        ),
    ],
)
def test_logit_matches_numpy_on_solvable_edge_cases(spark, builds):
    assert_logit_matches_numpy(spark, builds)


@pytest.mark.parametrize(
    "builds",
    [
        pytest.param(
            make_builds(("a,b", 0.3), ("a,b,c", 0.6), ("c", 0.5), ("a,a,b,b", 0.2)),
            id="twin tokens",
        ),
        pytest.param(
            make_builds(
                ("a,c", 0.3), ("b,c", 0.6), ("a,b,c,c", 0.5), ("a,a,b,c,c,c", 0.1)
            ),
            id="a sum of two",
        ),
        pytest.param(
            make_builds(("a", 0.3), ("a,b", 1.0), ("b", 1.0), ("a", 0.6)),
            id="a token that always wins",
        ),
        pytest.param(make_builds(("a", 0.0), ("b", 0.0)), id="only losses"),
    ],
)
def test_logit_reports_nulls_without_unique_finite_solution(spark, builds):
    model = fit_logit(TrainingSet.of(make_df(spark, "glyph_builds", builds)))
    assert {tuple(row[1:]) for row in model.summary().collect()} == {
        (*[None] * 6, False)
    }
    assert collect_sorted_rows(
        model.goodness(), "n_obs", "log_likelihood", "pseudo_r2"
    ) == [(len(builds), None, None)]


def test_logit_with_thousands_of_tokens(spark):
    # Tokens come in pairs whose rates fit exactly, so every pair has the same known 2x2 information matrix.
    samples = [(f"a{i}", 0.5) for i in range(2050)] + [
        (f"a{i},b{i}", 0.8) for i in range(2050)
    ]
    model = fit_logit(
        TrainingSet.of(make_df(spark, "glyph_builds", make_builds(*samples)))
    )
    np.testing.assert_allclose(
        model.coefficients, [0] * 2050 + [math.log(4)] * 2050, atol=1e-9
    )
    np.testing.assert_allclose(
        model.std_errors, [2] * 2050 + [math.sqrt(4 + 1 / 0.16)] * 2050
    )


def test_token_counts_with_vocabulary_too_large_to_inline(spark, odd_data):
    counts_df = tokens.token_counts(
        Tables(spark, odd_data)["glyph_builds"], inline_vocabulary=2
    )
    assert_matches_sql(counts_df, load_sql("token_counts"), odd_data)


def test_builds_csv_round_trip_distinguishes_null_from_empty_lists(
    spark, odd_data, tmp_path
):
    builds_df = Tables(spark, odd_data)["glyph_builds"]
    csv_writer(builds_df).save(f"{tmp_path}/builds")
    assert_same_rows(
        read_builds_csv(spark, f"{tmp_path}/builds"),
        collect_sorted_rows(builds_df, "build_id", "glyph_ids", "win_rate"),
    )


def test_extra_csv_columns_are_used_as_features(spark, tmp_path):
    lines = [
        "build_id,level,glyph_ids,ability_id,character_id,class_id,win_rate",
        "99,,a,1,1,1,0.5",
    ]
    for i in range(60):
        level, token = i % 5, "ab"[i % 2]
        lines.append(
            f"{i},{level},{token},1,1,1,{1 / (1 + math.exp(-0.5 * level + (token == 'a')))}"
        )
    (tmp_path / "builds.csv").write_text("\n".join(lines))
    study = Study.run(read_builds_csv(spark, f"{tmp_path}/builds.csv"), SMALL_FOREST)
    coefficients_df = study.logit.summary().select("feature", "coefficient")
    assert_same_rows(coefficients_df, [("ga", -1.0), ("gb", 0.0), ("level", 0.5)])
    assert dict(collect_sorted_rows(study.forest.importances()))["level"] > 0.5
    assert study.logit.goodness().first().n_skipped == 1


def test_csv_accepts_arbitrary_id_and_feature_column_names(spark, tmp_path):
    lines = [
        ',build_id,"Usable, `really`.",note,glyph_ids,win_rate',
        "97,1,NaN,x,a,0.5",
        "98,n/a,1,x,a,0.5",
    ]
    for i in range(60):
        lines.append(
            f"{i},{i % 5},{i % 3},no number,a,{1 / (1 + math.exp(1 - 0.5 * (i % 5) + i % 3))}"
        )
    (tmp_path / "builds.csv").write_text("\n".join(lines))
    study = Study.run(
        read_builds_csv(spark, f"{tmp_path}/builds.csv", left_out=["note"]),
        SMALL_FOREST,
    )
    overview = {
        (section, name): value
        for section, name, value, *_ in study.overview().collect()
    }
    coefficients = {
        name: value
        for (section, name), value in overview.items()
        if section == "coefficient"
    }
    assert coefficients == pytest.approx(
        {"ga": -1, "build_id": 0.5, "Usable, `really`.": -1}
    )
    assert (overview["fit", "n_obs"], overview["fit", "n_features"], len(overview)) == (
        60,
        3,
        3 + 4 + 5,
    )
    with pytest.raises(ValueError, match="needs glyph_ids and win_rate"):
        read_builds_csv(spark, f"{tmp_path}/builds.csv", left_out=["win_rate"])


def test_logit_rejects_feature_count_exceeding_driver_memory_limit(spark):
    builds_df = spark.range(9000).selectExpr(
        "id AS build_id", "string(id) AS glyph_ids", "0.5D AS win_rate"
    )
    with pytest.raises(
        ValueError, match=f"solving for 9000 features .* {4 * 2**30} are allowed"
    ):
        fit_logit(TrainingSet.of(builds_df))


def test_folds_are_contiguous_and_forest_generalises(spark):
    builds = filter_valid_builds(
        read_source_rows(data_folder("sf0.01"), "glyph_builds")
    )
    scores = sorted(
        queries.win_rate_cross_validation(spark, data_folder("sf0.01")).collect()
    )
    for fold_number, (score, fold) in enumerate(
        zip(scores, np.array_split(builds, 5), strict=True), 1
    ):
        assert score[:5] == (
            fold_number,
            len(builds) - len(fold),
            len(fold),
            fold[0]["build_id"],
            fold[-1]["build_id"],
        )
        assert score.test_mean == pytest.approx(
            np.mean([build["win_rate"] for build in fold])
        )
        assert 0.6 < score.r2 <= 1


def test_cross_validation_with_very_few_builds(spark):
    def run_cross_validation(num_builds):
        builds_df = make_df(
            spark,
            "glyph_builds",
            make_builds(*[("a", i / 10) for i in range(num_builds)]),
        )
        return sorted(cross_validate(TrainingSet.of(builds_df), SMALL_FOREST).collect())

    assert run_cross_validation(4) == []
    assert [(fold.n_test, fold.r2 is None) for fold in run_cross_validation(6)] == [
        (2, False)
    ] + [(1, True)] * 4


def test_forest_predictions_are_deterministic_bounded_and_invariant_to_token_order(
    spark, odd_data
):
    builds_df = Tables(spark, odd_data)["glyph_builds"]
    predictions, repartitioned_predictions = (
        collect_sorted_rows(fit_forest(TrainingSet.of(df), SMALL_FOREST).predict(df))
        for df in (builds_df, builds_df.repartition(5))
    )
    assert predictions == repartitioned_predictions
    glyphs_by_build = {
        row.build_id: row.glyph_ids
        for row in builds_df.where("glyph_ids IS NOT NULL").collect()
    }
    assert {build_id for build_id, _, _ in predictions} == set(glyphs_by_build) and all(
        0 <= prediction <= 1 for _, _, prediction in predictions
    )
    token_prediction_pairs = {
        (tuple(sorted(glyphs_by_build[build_id].split(","))), prediction)
        for build_id, _, prediction in predictions
    }
    assert len(token_prediction_pairs) == len(dict(token_prediction_pairs))


def test_forest_fits_heavily_duplicated_builds(spark, tmp_path):
    builds = make_builds(*[("a", 0.9), ("b", 0.7)] * 2000)
    predictions = queries.win_rate_forest(
        spark, write_tables(tmp_path, glyph_builds=builds)
    ).collect()
    assert (
        max(
            abs(row.prediction - builds[row.build_id]["win_rate"])
            for row in predictions
        )
        < 0.01
    )


def test_forest_explains_most_variance_and_handles_skewed_token_lists(spark, tmp_path):
    builds = filter_valid_builds(
        read_source_rows(data_folder("sf0.01"), "glyph_builds")
    )
    predictions = dict(
        collect_sorted_rows(
            queries.win_rate_forest(spark, data_folder("sf0.01")),
            "build_id",
            "prediction",
        )
    )
    residuals = [build["win_rate"] - predictions[build["build_id"]] for build in builds]
    assert (
        1
        - np.mean(np.square(residuals))
        / np.var([build["win_rate"] for build in builds])
        >= 0.5
    )

    duplicate_builds = [
        {**builds[0], "build_id": -i, "win_rate": 0.9} for i in range(1, len(builds))
    ]
    skewed_predictions_df = queries.win_rate_forest(
        spark, write_tables(tmp_path, glyph_builds=builds + duplicate_builds)
    )
    assert skewed_predictions_df.where(
        "build_id = -1"
    ).first().prediction == pytest.approx(0.9, abs=0.02)


def test_predictive_token_dominates_feature_importance(spark, tmp_path):
    builds = make_builds(
        *[(f"{i % 3},{i % 5}" + ",ace" * (i % 2), 0.2 + i % 2 / 2) for i in range(60)]
    )
    importances = dict(
        collect_sorted_rows(
            queries.win_rate_token_importance(
                spark, write_tables(tmp_path, glyph_builds=builds)
            )
        )
    )
    assert (
        len(importances) == 6
        and importances["gace"] > 0.99
        and sum(importances.values()) == pytest.approx(1)
    )


def test_review_classifier_is_accurate_on_holdout_set(spark):
    holdout_rows = (
        queries.review_category_model(spark, data_folder("sf0.01"))
        .where("hand_category IS NOT NULL")
        .collect()
    )
    assert (
        len(holdout_rows) > 20
        and np.mean(
            [row.predicted_category == row.hand_category for row in holdout_rows]
        )
        >= 0.8
    )


def test_review_classifier_excludes_holdout_from_training_and_ignores_case(spark):
    # Synthetic reviews.
    corpus = [
        (1, 0, "курьер опоздал", "delivery"),
        (1, 1, "экран завис", "app"),
        (1, 2, "снова завис", "unseen"),
    ]
    schema = (
        "file_id bigint, pos int, review string, category string, subcategory string"
    )
    texts = [(1, "КУРЬЕР"), (2, "снова завис"), (3, " "), (4, None)]
    reviews_df = create_small_df(spark, texts, "review_id bigint, review string")

    def collect_predictions(corpus_rows):
        return collect_sorted_rows(
            predict_categories(
                reviews_df,
                create_small_df(spark, [(*row, None) for row in corpus_rows], schema),
            )
        )

    assert collect_predictions(corpus) == [(1, "delivery", None), (2, "app", "unseen")]
    assert collect_predictions(corpus[2:]) == [(1, None, None), (2, None, "unseen")]


def test_review_classifier_distinguishes_thousands_of_categories(spark):
    # One synthetic word per category.
    words = ["".join("абвгдежзик"[int(digit)] for digit in str(i)) for i in range(3000)]
    corpus = [(1, i, f"отзыв {word}", f"c{i}", None) for i, word in enumerate(words)]
    corpus = create_small_df(
        spark,
        corpus,
        "file_id bigint, pos int, review string, category string, subcategory string",
    )
    reviews = [(i, f"{words[i]}, такой отзыв") for i in range(0, 3000, 100)]
    reviews = create_small_df(
        spark, [*reviews, (-1, "unheard of")], "review_id bigint, review string"
    )
    expected = [(-1, "c0", None), *((i, f"c{i}", None) for i in range(0, 3000, 100))]
    assert_same_rows(predict_categories(reviews, corpus), expected)


def test_next_week_order_model_auc_beats_random_baseline(spark):
    predictions_pdf = queries.next_week_order_model(
        spark, data_folder("sf0.1")
    ).toPandas()
    positive_scores, negative_scores = (
        predictions_pdf.probability[predictions_pdf.ordered == label].to_numpy()
        for label in (1, 0)
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert np.mean(positive_scores[:, None] > negative_scores[None, :]) >= 0.62


def test_order_forecast_does_not_leak_data_after_cutoff(spark, data):
    mart_df = mart_view(Tables(spark, data))
    cutoff = queries.FORECAST_CUTOFF
    forecast_df = predict_next_week(visits_in_mart(mart_df), cutoff)
    history_only_forecast_df = predict_next_week(
        visits_in_mart(mart_df.where(F.col("event_date") <= cutoff)), cutoff
    )
    assert collect_sorted_rows(forecast_df.drop("ordered")) == collect_sorted_rows(
        history_only_forecast_df.drop("ordered")
    )

    rows = collect_sorted_rows(mart_df, "user_id", "event_date", "order_arr")
    visits = {
        (user, day) for user, day, _ in rows if cutoff - timedelta(28) < day <= cutoff
    }
    buyers = {
        user
        for user, day, orders in rows
        if orders and cutoff < day <= cutoff + timedelta(7)
    }
    expected = [
        (user, sum(u == user for u, _ in visits), int(user in buyers))
        for user in dict(visits)
    ]
    assert_same_rows(forecast_df.drop("probability"), expected)
