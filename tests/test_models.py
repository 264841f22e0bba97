"""Evaluate the models on held-out actions against simple baselines computed without Spark."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from spendreach.functions.dates import TESTING_PERIOD, TRAINING_PERIOD
from spendreach.models import classifier, expansion, recommender
from spendreach.models.segments import SHARES
from spendreach.plans import predictions
from spendreach.plans.inputs_sql import ACTIONS, HAS_PAIR, PAIR, parse_date_sql
from spendreach.schema import (
    AMOUNT,
    CATEGORY,
    REPORTED_ACTIONS,
    FLAGS,
    LABEL,
    NAICS,
    PSC,
    DATE_SIGNED,
    SIZE,
    build_schema,
)
from spendreach.sources.tables import Extract, create_local_dataframe
from tests.datasets import generate_edge_case_tables
from tests.support import (
    make_action,
    assert_rows_equal,
    connect_duckdb,
    read_output_table,
    write_tables,
)


def query_actions(input_dir, query):
    return connect_duckdb(input_dir).execute(f"WITH {ACTIONS} {query}").fetchall()


def fetch_sales(input_dir, split):
    query = f"SELECT contract_name, {PAIR} FROM {split} WHERE contract_name <> '' AND {HAS_PAIR}"
    return [
        (contract, tuple(pair)) for contract, *pair in query_actions(input_dir, query)
    ]


def area_under_roc(labels, scores):
    labels = np.array(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (
        (ranks[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_classifier_beats_category_baseline(spark, sample_dir, output_dir):
    def load_labelled_actions(split):
        query = (
            f"SELECT {CATEGORY}, {SIZE} = 'S' FROM {split} WHERE {SIZE} IN ('S', 'O')"
        )
        return pd.DataFrame(
            query_actions(sample_dir, query), columns=["category", "is_small"]
        )

    training = load_labelled_actions("training")
    testing = load_labelled_actions("testing")
    baseline_scores = testing.category.map(training.groupby("category").is_small.mean())
    baseline_auc = area_under_roc(
        testing.is_small, baseline_scores.fillna(training.is_small.mean())
    )

    scores_df = predictions.small_business_classifier(
        spark, sample_dir, output_dir=output_dir
    )
    model_auc = area_under_roc(
        *zip(*scores_df.dropna().select("is_small", "score").collect())
    )
    assert model_auc > baseline_auc + 0.05
    metrics_df = read_output_table(spark, output_dir, "small_business_model_quality")
    assert_rows_equal(metrics_df, [(len(testing), float(model_auc))])

    saved_model = PipelineModel.load(f"{output_dir}/small_business_model")
    rescored_df = classifier.score(
        saved_model,
        Extract(spark, sample_dir, REPORTED_ACTIONS).signed_in(TESTING_PERIOD),
    )
    assert_rows_equal(rescored_df.select(scores_df.columns), scores_df)


@pytest.mark.parametrize("sizes", [[], ["S"], ["O", "O"]])
def test_classifier_handles_empty_or_single_class_training_data(spark, tmp_path, sizes):
    actions = [make_action(0, "2015-01-05", **{SIZE: size}) for size in sizes]
    actions.append(make_action(1, "2016-01-05", pair=(None, "new"), dollars=None))
    input_dir = write_tables(tmp_path, contract_actions=actions)
    (row,) = predictions.small_business_classifier(spark, input_dir).collect()
    assert row.is_small is None and 0 < row.score < 1


def most_common_label(labels):
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label))


def test_recommender_beats_product_code_baseline(spark, sample_dir, output_dir):
    training = fetch_sales(sample_dir, "training")
    testing = fetch_sales(sample_dir, "testing")
    contracts_by_psc = defaultdict(list)
    for contract, (psc, _) in training:
        contracts_by_psc[psc].append(contract)
    mode_by_psc = {
        psc: most_common_label(labels) for psc, labels in contracts_by_psc.items()
    }
    overall_mode = most_common_label(contract for contract, _ in training)
    baseline_accuracy = np.mean(
        [
            mode_by_psc.get(pair[0], overall_mode) == contract
            for contract, pair in testing
        ]
    )

    result = predictions.vehicle_recommender(spark, sample_dir, output_dir=output_dir)
    recommendations = {
        (psc, naics): contract for psc, naics, contract, _ in result.collect()
    }
    accuracy = float(
        np.mean([recommendations[pair] == contract for contract, pair in testing])
    )
    assert accuracy > baseline_accuracy
    assert set(recommendations.values()) <= {contract for contract, _ in training}
    assert_rows_equal(
        read_output_table(spark, output_dir, "vehicle_rules_quality"),
        [(len(testing), accuracy)],
    )

    open_market_sql = f"""SELECT {PAIR}, coalesce(sum({AMOUNT}) FILTER (contract_name IS NULL), 0)
        FROM testing WHERE {HAS_PAIR} GROUP BY ALL"""
    assert_rows_equal(
        result.drop(recommender.SUGGESTED), query_actions(sample_dir, open_market_sql)
    )


def test_saved_rules_fall_back_from_pair_to_product_to_overall(
    spark, tmp_path, output_dir
):
    sales = [("pair", "P_1")] * 5 + [("product", "P_2")] * 9 + [("overall", "Q_1")] * 20
    actions = [make_action(0, "2015-01-05", contract, pair) for contract, pair in sales]
    input_dir = write_tables(tmp_path / "input", contract_actions=actions)
    predictions.vehicle_recommender(spark, input_dir, output_dir=output_dir)
    expected = [("P", "1", "pair"), ("P", "new", "product"), ("new", "1", "overall")]
    pairs_df = create_local_dataframe(
        spark, [row[:2] for row in expected], build_schema([PSC, NAICS])
    )
    assert_rows_equal(
        recommender.suggest(
            read_output_table(spark, output_dir, "vehicle_rules"), pairs_df
        ),
        expected,
    )


def test_each_rule_selects_highest_probability_vehicle(spark, sample_dir):
    sales = fetch_sales(sample_dir, "training")
    counts_by_group = defaultdict(Counter)
    for contract, (psc, naics) in sales:
        for group in ((None, None), (psc, None), (psc, naics)):
            counts_by_group[group][contract] += 1

    def estimate_probability(contract, psc, naics):
        counts = counts_by_group[psc, naics]
        if psc is None:
            return counts[contract] / len(sales)
        prior = estimate_probability(contract, psc if naics else None, None)
        return (counts[contract] + 20 * prior) / (counts.total() + 20)

    actions = Extract(spark, sample_dir).signed_in(TRAINING_PERIOD)
    rules = recommender.train(actions, prior_actions=20).collect()
    assert len(rules) == len(counts_by_group)
    for *group, suggested, rule_prob in rules:
        max_prob = max(
            estimate_probability(contract, *group)
            for contract in counts_by_group[None, None]
        )
        assert (estimate_probability(suggested, *group), rule_prob) == pytest.approx(
            (max_prob, max_prob)
        )


def test_recommendation_is_null_without_training_actions(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, contract_actions=[make_action(0, "2016-01-05", "A", "P_1")]
    )
    assert_rows_equal(
        predictions.vehicle_recommender(spark, input_dir), [("P", "1", None, 0)]
    )


def test_forecast_beats_prior_year_and_constant_baselines(
    spark, sample_dir, output_dir
):
    result = predictions.pair_spend_forecast(spark, sample_dir, output_dir=output_dir)
    amounts = np.array(result.drop(PSC, NAICS).collect(), float)
    assert np.isfinite(amounts).all() and (amounts[:, 2] >= 0).all()
    prior_year, actual, forecast = np.log1p(np.maximum(amounts, 0)).T
    estimates = (forecast, prior_year, actual.mean())
    errors = [
        float(np.sqrt(np.mean((estimate - actual) ** 2))) for estimate in estimates
    ]
    assert errors[0] < 0.9 * min(errors[1:])
    assert_rows_equal(
        read_output_table(spark, output_dir, "forecast_quality"),
        [(len(amounts), *errors)],
    )

    sums_sql = ", ".join(
        f"coalesce(sum({AMOUNT}) FILTER (fiscal_year = {y}), 0)" for y in (2015, 2016)
    )
    history_sql = f"""SELECT {PAIR}, {sums_sql} FROM actions WHERE {HAS_PAIR}
        GROUP BY ALL HAVING bool_or(fiscal_year BETWEEN 2012 AND 2015)"""
    assert_rows_equal(result.drop("forecast"), query_actions(sample_dir, history_sql))


@pytest.mark.parametrize(
    "days", [["2015-01-05"], ["2013-01-05"], ["2013-01-05", "2015-01-05"]]
)
def test_forecast_handles_single_pair(spark, tmp_path, days):
    input_dir = write_tables(
        tmp_path, contract_actions=[make_action(0, day, dollars=9) for day in days]
    )
    (row,) = predictions.pair_spend_forecast(spark, input_dir).collect()
    assert 0 <= row.forecast < 100


@pytest.mark.parametrize("again", ["P_1", "P_2"])
def test_forecast_is_bounded_with_two_near_identical_pairs(spark, tmp_path, again):
    sales = [
        (2013, "P_1", 50),
        (2013, "P_1", 50),
        (2013, "P_2", 101),
        (2015, again, 900),
    ]
    actions = [
        make_action(0, f"{year}-01-05", None, pair, amount)
        for year, pair, amount in sales
    ]
    input_dir = write_tables(tmp_path, contract_actions=actions)
    forecasts = [
        row.forecast
        for row in predictions.pair_spend_forecast(spark, input_dir).collect()
    ]
    assert 0 <= min(forecasts) and max(forecasts) < 10_000


def test_clustering_converges_to_compact_segments(spark, sample_dir, output_dir):
    result = predictions.pair_supplier_mix_clusters(
        spark, sample_dir, output_dir=output_dir
    )
    result_pdf = result.toPandas()
    points = result_pdf[list(SHARES)].to_numpy()
    centroids = result_pdf.groupby("segment")[list(SHARES)].mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result_pdf)), result_pdf.segment]
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.99
    assert result_pdf.groupby(list(SHARES)).segment.nunique().max() == 1
    sizes_df = read_output_table(spark, output_dir, "supplier_mix_segments").select(
        "segment", "pairs"
    )
    assert dict(sizes_df.collect()) == result_pdf.segment.value_counts().to_dict()

    predicates = [f"{SIZE} = 'S'", *(f"{flag} = 'YES'" for flag in FLAGS[1:])]
    shares_sql = ", ".join(
        f"count(*) FILTER ({predicate}) / count(*)" for predicate in predicates
    )
    expected = query_actions(
        sample_dir,
        f"SELECT {PAIR}, {shares_sql} FROM testing WHERE {HAS_PAIR} GROUP BY ALL",
    )
    assert_rows_equal(result.drop("segment"), expected)


@pytest.mark.parametrize("sizes", ["SS", "SSO"])
def test_segment_count_is_capped_at_distinct_supplier_mixes(spark, tmp_path, sizes):
    actions = [
        make_action(0, "2016-01-05", pair=f"P_{n}", **{SIZE: s})
        for n, s in enumerate(sizes)
    ]
    input_dir = write_tables(tmp_path, contract_actions=actions)
    result = predictions.pair_supplier_mix_clusters(spark, input_dir)
    segments = [row.segment for row in result.collect()]
    assert len(segments) == len(sizes) and set(segments) == set(range(len(set(sizes))))


def test_similar_mixes_get_separate_segments_when_mix_count_equals_k(spark, tmp_path):
    sizes = {
        f"P_{num_other}": "S" + "O" * num_other
        for num_other in (0, 1, 30, 31, 600, 601)
    }
    actions = [
        make_action(0, "2016-01-05", pair=pair, **{SIZE: size})
        for pair in sizes
        for size in sizes[pair]
    ]
    input_dir = write_tables(tmp_path, contract_actions=actions)
    result = predictions.pair_supplier_mix_clusters(spark, input_dir)
    assert sorted(row.segment for row in result.collect()) == list(range(6))


def reference_recommendations(input_dir, weight_fn):
    footprints = defaultdict(set)
    for contract, pair in fetch_sales(input_dir, "training"):
        footprints[contract].add(pair)
    for contract, pairs in footprints.items():
        scores = Counter()
        for other in footprints.values():
            scores.update(
                dict.fromkeys(
                    other - pairs, weight_fn(len(pairs & other) / len(pairs | other))
                )
            )
        top_pairs = sorted(scores, key=lambda pair: (-scores[pair], pair))[:10]
        yield from (
            (contract, rank, *pair) for rank, pair in enumerate(top_pairs, start=1)
        )


def by_similarity(similarity):
    return int(similarity * similarity * 10**9) + 1


def test_text_classifier_is_comparable_to_best_keyword_baseline(
    spark, large_sample_dir
):
    result = predictions.categorize_legacy_actions(spark, large_sample_dir).toArrow()
    connection = connect_duckdb(large_sample_dir)
    connection.register("found", result)
    accuracy, baseline_accuracy = connection.execute(
        f"""
        WITH labelled AS (
            SELECT *, coalesce({parse_date_sql("signeddate")} < DATE '2015-10-01', false) AS is_early
            FROM found JOIN legacy_actions USING (row_index) WHERE code_category IS NOT NULL),
        words AS (
            SELECT DISTINCT row_index, code_category, is_early,
                unnest(regexp_extract_all(lower(cd_descofcontreq), '[a-z]+')) AS word
            FROM labelled),
        shares AS (
            SELECT word, code_category AS guess, sum(count(*)) OVER (PARTITION BY word) AS seen,
                count(*) / seen AS share
            FROM words WHERE is_early GROUP BY word, guess QUALIFY seen >= 10),
        guesses AS (
            SELECT row_index, first(guess ORDER BY share DESC, guess) AS guess
            FROM words JOIN shares USING (word) GROUP BY row_index)
        SELECT avg(CAST(text_category = code_category AS INT)), avg(CAST(code_category = coalesce(
            guess, (SELECT mode(code_category) FROM labelled WHERE is_early)) AS INT))
        FROM labelled LEFT JOIN guesses USING (row_index) WHERE NOT is_early"""
    ).fetchone()
    assert accuracy > 0.98 * baseline_accuracy


def test_expansion_beats_popularity_baseline(spark, sample_dir, output_dir):
    held_out_sales = set(fetch_sales(sample_dir, "testing"))

    def count_hits(recommendations):
        return sum(
            (contract, tuple(pair)) in held_out_sales
            for contract, _, *pair in recommendations
        )

    result = predictions.footprint_expansion(
        spark, sample_dir, output_dir=output_dir
    ).collect()
    assert_rows_equal(result, reference_recommendations(sample_dir, by_similarity))
    baseline_hits = count_hits(
        reference_recommendations(sample_dir, lambda similarity: 1)
    )
    assert count_hits(result) > baseline_hits
    assert_rows_equal(
        read_output_table(spark, output_dir, "expansion_quality"),
        [(count_hits(result), baseline_hits)],
    )


def test_expansion_is_exact_across_blocks_and_includes_isolated_vehicles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(expansion, "VEHICLES_PER_BLOCK", 2)
    monkeypatch.setattr(expansion, "VOTES_PER_SLICE", 20)
    actions = generate_edge_case_tables(seed=3)["contract_actions"]
    actions.append(make_action(0, "2015-01-05", "lone", "own_1"))
    input_dir = write_tables(tmp_path, contract_actions=actions)
    expected = reference_recommendations(input_dir, by_similarity)
    assert_rows_equal(predictions.footprint_expansion(spark, input_dir), expected)


@pytest.mark.parametrize(
    ("job", "answer", "outputs"),
    [
        (predictions.small_business_classifier, SIZE, ["action_id", "score"]),
        (predictions.vehicle_recommender, LABEL, [PSC, NAICS, recommender.SUGGESTED]),
        (predictions.pair_spend_forecast, AMOUNT, [PSC, NAICS, "forecast"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, job, answer, outputs
):
    actions = generate_edge_case_tables(seed=4)["contract_actions"]
    masked_actions = [
        (
            {**row, answer: None}
            if (row[DATE_SIGNED] or date.max) >= TESTING_PERIOD.start
            else row
        )
        for row in actions
    ]
    unmasked_df = job(
        spark, write_tables(tmp_path / "informed", contract_actions=actions)
    )
    masked_df = job(
        spark, write_tables(tmp_path / "blind", contract_actions=masked_actions)
    )
    assert_rows_equal(unmasked_df.select(outputs), masked_df.select(outputs))


@pytest.mark.parametrize(
    "job",
    [
        predictions.small_business_classifier,
        predictions.vehicle_recommender,
        predictions.pair_spend_forecast,
        predictions.pair_supplier_mix_clusters,
        predictions.footprint_expansion,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
