"""Compare tree training with an exhaustive split search. All builds are synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from basketloom.plans.models import forest as forests
from basketloom.plans.models import trees
from basketloom.plans.models.forest import ForestSettings, cross_validate, fit_forest
from basketloom.plans.models.study import Study
from basketloom.plans.models.tokens import token_frequencies, with_token_counts
from basketloom.plans.models.training import TrainingSet
from basketloom.sources.tables import create_small_df
from tests.support import assert_same_rows, largest_shuffle_read, collect_sorted_rows

SCHEMA = "build_id bigint, glyph_ids string, win_rate double"


def reference_tree_predictions(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return its prediction for each row."""

    def weighted_sse(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column > threshold
        for column in x.T
        for threshold in np.unique(column[weights > 0])[:-1]
    ]
    predictions = np.full(len(y), np.average(y, weights=weights))
    if depth and splits:
        best_split = min(
            splits, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize("pass_cells", [trees.PASS_CELLS, 100])
def test_forest_matches_reference_trees_on_same_bootstrap_samples(
    spark, monkeypatch, pass_cells
):
    monkeypatch.setattr(trees, "PASS_CELLS", pass_cells)
    rng = np.random.default_rng(1)
    x = rng.poisson(0.7, (600, 4)).astype(float)
    y = rng.random(600)
    seeds = rng.integers(-(2**63), 2**63, 600)
    rows = [
        (
            key,
            1,
            int(seeds[key]),
            float(y[key]),
            np.flatnonzero(counts).tolist(),
            counts[counts > 0].tolist(),
        )
        for key, counts in enumerate(x)
    ]
    schema = "key int, fold int, draw bigint, win_rate double, indices array<int>, values array<double>"
    rows = create_small_df(spark, rows, schema).repartition(2)
    forest = trees.grow_trees(
        rows,
        trees.SplitCandidates.of(rows, 4, has_numbers=False),
        samples=3,
        held_out=[0],
        depth=3,
    )
    predictions_df = trees.with_predictions(
        rows.selectExpr("key", "0 AS fold", "indices", "values"), forest
    )
    expected = np.mean(
        [
            reference_tree_predictions(x, y, trees._bootstrap_weights(seeds, sample), 3)
            for sample in range(3)
        ],
        axis=0,
    )
    np.testing.assert_allclose(
        [row.prediction for row in sorted(predictions_df.collect())],
        expected,
        atol=1e-8,
    )


def test_bootstrap_samples_are_poisson_and_independent():
    first, second = (
        trees._bootstrap_weights(np.arange(200_000), sample) for sample in (0, 1)
    )
    assert (first.mean(), first.var(), np.mean(first == 0)) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01


def test_any_token_count_can_be_a_split_threshold(spark):
    counts = [*range(1, 121)] * 20
    builds_df = create_small_df(
        spark,
        [(key, ",".join("a" * n), float(n > 119)) for key, n in enumerate(counts)],
        SCHEMA,
    )
    predictions_df = fit_forest(
        TrainingSet.of(builds_df), ForestSettings(trees=3, depth=1)
    ).predict(builds_df)
    assert collect_sorted_rows(
        predictions_df, "build_id", "prediction"
    ) == collect_sorted_rows(builds_df, "build_id", "win_rate")


def test_cross_validation_shares_passes_across_folds_without_leakage(
    spark, monkeypatch
):
    original_add_level, passes = trees._add_level, []
    monkeypatch.setattr(
        trees, "_add_level", lambda *args: passes.append(original_add_level(*args))
    )
    # Only fold 1 has the token 'own' or any wins, so a forest trained on the other folds must predict 0 for it.
    rows = [
        (key, "own", 1.0) if key < 10 else (key, "ab"[key % 2], 0.0)
        for key in range(100)
    ]
    scores_df = cross_validate(
        TrainingSet.of(create_small_df(spark, rows, SCHEMA)),
        ForestSettings(trees=4, depth=2),
    )
    assert dict(collect_sorted_rows(scores_df, "fold", "r2")) == {
        1: pytest.approx(-1),
        2: None,
        3: None,
        4: None,
        5: None,
    }
    assert len(passes) == 2


def test_numeric_features_split_at_rare_values_and_within_narrow_ranges(spark):
    builds_df = spark.range(3200, numPartitions=2).selectExpr(
        "id AS build_id",
        "'a' AS glyph_ids",
        "1e12 + id AS time",
        "-double(id % 100 = 0) AS rare",
        "int(id >= 1600) / 2 + int(id % 100 = 0) / 4 AS win_rate",
    )
    forest = fit_forest(
        TrainingSet.of(builds_df, ["time", "rare"]), ForestSettings(trees=4, depth=2)
    )
    assert {
        tuple(level.features[0] for level in tree.levels) for tree in forest.model
    } == {(1, 2)}
    assert collect_sorted_rows(
        forest.predict(builds_df), "build_id", "prediction"
    ) == collect_sorted_rows(builds_df, "build_id", "win_rate")


def make_synthetic_batch(size: int) -> pa.RecordBatch:
    rng = np.random.default_rng(2)
    x = rng.poisson(0.7, (size, 4)).astype(float)
    columns = {
        "fold": rng.integers(1, 4, size),
        "draw": rng.integers(-(2**63), 2**63, size),
        "win_rate": rng.random(size),
        "indices": [np.flatnonzero(counts) for counts in x],
        "values": [counts[counts > 0] for counts in x],
    }
    return pa.RecordBatch.from_pydict(columns)


def make_tree_level(*splits: tuple[int, float]) -> trees.TreeLevel:
    features, thresholds = map(np.array, zip(*splits))
    child_counts = 1 + np.isfinite(thresholds)
    return trees.TreeLevel(
        features,
        thresholds,
        child_counts.cumsum() - child_counts,
        np.ones(len(splits)),
        np.zeros(child_counts.sum()),
    )


@pytest.mark.parametrize("size, run_entries", [(600, 2**16), (600, 50), (1, 2**16)])
def test_shared_splits_produce_same_histograms_without_per_tree_traversal(
    monkeypatch, size, run_entries
):
    candidates = trees.SplitCandidates(
        np.arange(4).repeat(3),
        np.tile([0.0, 1.0, 2.0], 4),
        np.full(12, -1),
        np.full(12, True),
    )
    tree_structures = [
        [make_tree_level((0, 0.0)), make_tree_level((1, 0.0), (1, 0.0))],
        [make_tree_level((1, 0.0)), make_tree_level((0, 0.0), (0, 0.0))],
        [make_tree_level((2, 1.0)), make_tree_level((0, np.inf), (2, 2.0))],
    ]
    forest = [
        trees.Tree(sample, fold, tree_structures[sample * fold % 3])
        for sample in range(12)
        for fold in (1, 2, 3)
    ]
    batches = [make_synthetic_batch(size)] * 2
    expected = [
        next(trees._histograms(iter(batches), candidates, [tree])).drop_columns("tree")
        for tree in forest
    ]

    monkeypatch.setattr(
        trees._FeatureBlock,
        "nodes",
        lambda *_: pytest.fail("the rows were sent down a single tree"),
    )
    monkeypatch.setattr(trees, "RUN_ENTRIES", run_entries, raising=False)
    assert [
        histogram.drop_columns("tree")
        for histogram in trees._histograms(iter(batches), candidates, forest)
    ] == expected


def test_quantiles_are_exact_without_full_sort(spark):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "1 AS fold",
        "id AS draw",
        "array(0) AS indices",
        "array(double(floor(sqrt(id)))) AS values",
    )
    with largest_shuffle_read(spark) as peak_read:
        candidates = trees.SplitCandidates.of(df, 0, has_numbers=True)
    values = np.floor(np.sqrt(np.arange(20_000)))
    probabilities = np.arange(1, trees.QUANTILES + 1) / trees.QUANTILES
    expected = (
        np.quantile(sample, probabilities, method="inverted_cdf")
        for sample in (values, np.unique(values))
    )
    assert candidates.thresholds.tolist() == np.union1d(*expected).tolist()
    assert peak_read.rows < 1_000


def test_study_matches_standalone_training_using_shared_passes(spark, monkeypatch):
    builds_df = spark.range(400, numPartitions=2).selectExpr(
        "id AS build_id",
        "if(id % 3 = 0, 'a', 'b,b') AS glyph_ids",
        "sin(id) + id / 400 AS drift",
        "(sin(id) + 1) / 4 + int(id % 3 = 0) / 8 AS win_rate",
    )
    settings = ForestSettings(trees=4, depth=2)
    training_set = TrainingSet.of(builds_df, ["drift"])
    forest = fit_forest(training_set, settings)
    scores_df = cross_validate(training_set, settings)

    original_add_level, passes = trees._add_level, []
    monkeypatch.setattr(
        trees, "_add_level", lambda *args: passes.append(original_add_level(*args))
    )
    study = Study.run(builds_df, settings)
    np.testing.assert_equal(
        [tree.levels for tree in study.forest.model],
        [tree.levels for tree in forest.model],
    )
    assert_same_rows(study.folds, collect_sorted_rows(scores_df))
    assert len(passes) == 2


@pytest.mark.parametrize("samples", [1, 12])
def test_histograms_aggregate_only_rows_above_split_threshold(samples):
    candidates = trees.SplitCandidates(
        np.arange(4), np.zeros(4), np.full(4, -1), np.full(4, True)
    )
    forest = [
        trees.Tree(
            sample,
            1,
            [make_tree_level((0, 0.0)), make_tree_level((0, np.inf), (2, 0.0))],
        )
        for sample in range(samples)
    ]
    for histogram in trees._histograms(
        iter([make_synthetic_batch(600)]), candidates, forest
    ):
        assert set(histogram["cells"].flatten().to_numpy() // 5) == {2}


def test_fold_assignment_uses_only_build_ids_for_large_input(spark):
    builds_df = spark.range(100_003, numPartitions=3).selectExpr(
        "nullif(id * 7 % 100003, 0) AS build_id", "'a' AS glyph_ids", "0.5D AS win_rate"
    )
    folds_df = forests._with_folds(TrainingSet.of(builds_df), 5)
    assert folds_df.inputFiles() == []
    expected_df = builds_df.selectExpr("build_id", "ntile(5) OVER (ORDER BY build_id)")
    assert (
        folds_df.count() == 100_003
        and expected_df.exceptAll(folds_df.select("build_id", "fold")).isEmpty()
    )


def test_folds_stay_balanced_with_duplicate_build_ids(spark):
    builds_df = spark.range(100_003).selectExpr(
        "nullif(id % 3, 0) AS build_id", "'a' AS glyph_ids", "0.5D AS win_rate"
    )
    fold_sizes_df = (
        forests._with_folds(TrainingSet.of(builds_df), 5).groupBy("fold").count()
    )
    assert collect_sorted_rows(fold_sizes_df) == [
        (1, 20_001),
        (2, 20_001),
        (3, 20_001),
        (4, 20_000),
        (5, 20_000),
    ]


def test_vectorized_token_counts_match_row_wise_counts(spark):
    glyph_lists = ["", ",", "b,a,b,", " a,я,10,2", "a"]
    builds_df = create_small_df(
        spark, [(key, text, 0.5) for key, text in enumerate(glyph_lists)], SCHEMA
    )
    builds_df = builds_df.union(
        spark.sql(
            "VALUES (5, string(x'612cff'), 0.5), (6, 'new,a', NULL), (7, 'new', NULL)"
        )
    )
    builds_df = builds_df.selectExpr(
        "*", "double(build_id) AS x", "-1.5D AS y"
    ).coalesce(2)
    training_set = TrainingSet.of(builds_df, ["x", "y"])
    assert training_set.tokens == sorted(
        token_frequencies(training_set.builds).collect()
    )

    input_df = builds_df.selectExpr("build_id", "glyph_ids", "array(x, y) AS numbers")
    vocab_size = len(training_set.tokens)
    expected = [
        (
            key,
            [*counts.indices.tolist(), vocab_size, vocab_size + 1],
            [*counts.values.tolist(), *numeric_features],
        )
        for key, numeric_features, counts in with_token_counts(
            input_df, training_set.tokens
        ).collect()
    ]
    assert_same_rows(training_set.with_features(input_df), expected)
