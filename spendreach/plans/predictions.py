"""Jobs that train a model, generate predictions and evaluate them on held-out actions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendreach.functions.dates import (
    TESTING_PERIOD,
    TRAINING_PERIOD,
    Period,
    parse_dates,
)
from spendreach.functions.money import total
from spendreach.models import (
    categories,
    classifier,
    expansion,
    forecast,
    recommender,
    segments,
)
from spendreach.models.categories import CODE_CATEGORY, TEXT_CATEGORY
from spendreach.operators.footprints import (
    build_contract_footprints,
    aggregate_by_pair_and_vehicle,
)
from spendreach.plans.inputs import load_footprints_and_market
from spendreach.schema import (
    ACTION_ID,
    ACTION_RECORDS,
    ACTIONS,
    CONTRACT,
    LEGACY_ACTIONS,
    LEGACY_PSC,
    LEGACY_DATE_SIGNED,
    PAIR,
    PSC,
    ROW_INDEX,
)
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import (
    Extract,
    claim_output_path,
    resolve_output_dir,
    read_table,
    write_metrics,
    write_table,
)


def small_business_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each testing-period action is awarded to a small business.

    Also scores actions of unknown business size. Saves the Spark ML pipeline ``small_business_model``,
    and writes ``small_business_scores`` and the ROC AUC as ``small_business_model_quality``.
    """
    extract = Extract(spark, data_dir, ACTION_RECORDS)
    target_dir = resolve_output_dir(spark, output_dir)
    model = classifier.train(extract.signed_in(training))
    model.write().overwrite().save(
        claim_output_path(spark, f"{target_dir}/small_business_model")
    )
    predictions = classifier.score(model, extract.signed_in(testing))
    scores = predictions.select(ACTION_ID, "is_small", "score")
    scores = write_table(scores, target_dir, "small_business_scores")
    write_metrics(
        classifier.area_under_roc(scores), target_dir, "small_business_model_quality"
    )
    return scores


def vehicle_recommender(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a recommended vehicle and the open-market spend for each testing-period PSC/NAICS pair.

    Writes the model as ``vehicle_rules`` and its accuracy as ``vehicle_rules_quality``.
    """
    extract = Extract(spark, data_dir)
    rules = write_table(
        recommender.train(extract.signed_in(training)), output_dir, "vehicle_rules"
    )
    test_totals = materialize(
        aggregate_by_pair_and_vehicle(
            extract.signed_in(testing), actions=F.count("*"), dollars=total()
        )
    )
    open_market_spend = total("dollars", F.col(CONTRACT).isNull()).alias(
        "open_obligations"
    )
    suggestions = recommender.suggest(
        rules, test_totals.groupBy(*PAIR).agg(open_market_spend)
    )
    write_metrics(
        recommender.accuracy(suggestions, test_totals),
        output_dir,
        "vehicle_rules_quality",
    )
    return suggestions.select(*PAIR, recommender.SUGGESTED, "open_obligations")


def pair_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2012,
    last_year: int = 2015,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each PSC/NAICS pair's market spend in the fiscal year after ``last_year``.

    Writes the RMSE of the model and of two naive baselines as ``forecast_quality``.
    """
    actions = Extract(spark, data_dir).signed_in(
        Period.fiscal(first_year, last_year + 1)
    )
    history = forecast.build_pair_history(actions, first_year, last_year)
    forecasts = forecast.forecast_spend(history)
    write_metrics(forecast.compute_rmse(forecasts), output_dir, "forecast_quality")
    return forecasts


def pair_supplier_mix_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = TESTING_PERIOD,
    segment_count: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster PSC/NAICS pairs by supplier mix to find markets suited to each set-aside.

    Writes each segment's size and mean shares as ``supplier_mix_segments``.
    """
    supplier_mix = segments.compute_supplier_mix(
        Extract(spark, data_dir).signed_in(period)
    )
    segmented_pairs = segments.segment_pairs(supplier_mix, segment_count)
    write_metrics(
        segments.summarise_segments(segmented_pairs),
        output_dir,
        "supplier_mix_segments",
    )
    return segmented_pairs


def footprint_expansion(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    testing: Period = TESTING_PERIOD,
    places: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend new PSC/NAICS pairs for each vehicle, based on what similar vehicles sell.

    Writes testing-period hit counts for the model and a popularity baseline as ``expansion_quality``.
    """
    footprints, market = load_footprints_and_market(spark, data_dir, training, testing)
    suggestions = materialize(expansion.suggest_pairs(materialize(footprints), places))
    write_metrics(
        expansion.hits(suggestions, build_contract_footprints(market)),
        output_dir,
        "expansion_quality",
    )
    return suggestions.filter(F.col("method") == expansion.MODEL).drop("method")


def categorize_legacy_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = TESTING_PERIOD.start,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign legacy actions a spend category by PSC, falling back to classifying the description.

    Writes ``categorized_actions``. The model is trained on actions signed before ``learn_before``.
    Its accuracy on the remaining actions with a PSC category is written as ``category_model_quality``.
    """
    records = read_table(spark, data_dir, LEGACY_ACTIONS).withColumn(
        PSC, F.col(LEGACY_PSC)
    )
    labeled_records = categories.with_code_category(
        records, read_table(spark, data_dir, ACTIONS)
    ).drop(PSC)
    is_training = F.coalesce(
        parse_dates(LEGACY_DATE_SIGNED) < learn_before, F.lit(False)
    )
    predictions = categories.with_text_category(
        labeled_records,
        labeled_records.dropna(subset=CODE_CATEGORY).filter(is_training),
    )
    categorized_actions = predictions.withColumn(
        "category", F.coalesce(CODE_CATEGORY, TEXT_CATEGORY)
    )
    stored_actions = write_table(categorized_actions, output_dir, "categorized_actions")
    test_actions = stored_actions.dropna(subset=CODE_CATEGORY).filter(~is_training)
    write_metrics(
        categories.compute_accuracy(test_actions), output_dir, "category_model_quality"
    )
    return stored_actions.select(ROW_INDEX, CODE_CATEGORY, TEXT_CATEGORY, "category")
