"""Forecast next fiscal year's market spend for each pair.

The baseline is a pair's run rate: its historical obligations, scaled to last year's market-wide
action count. This works for frequent pairs, but a rare pair may not be bought again. A regression
on log dollars learns a correction that shrinks as a pair's action count grows. It is trained to
predict the last known year from the earlier years, and then applied to the full history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendreach.functions.dates import Period
from spendreach.functions.keys import has_pair
from spendreach.functions.money import sum_counts, total
from spendreach.functions.text import as_column
from spendreach.schema import AMOUNT, PAIR
from spendreach.sources.scratch import materialize
from spendreach.sources.tables import create_local_dataframe

_FEATURES = ["rarity", "rare_run_rate"]


def log_dollars(amount: Column | str) -> Column:
    """Return ``ln(1 + amount)``, with negative amounts clipped to 0."""
    return F.log1p(F.greatest(as_column(amount).cast("double"), F.lit(0.0)))


def build_pair_history(
    actions: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Aggregate each pair's totals for the earlier fiscal years, the last year and the next year.

    Only pairs with actions between ``first_year`` and ``last_year`` are included.
    """
    in_earlier_years = Period.fiscal(first_year, last_year - 1).contains()
    in_last_year = Period.fiscal(last_year).contains()
    in_next_year = Period.fiscal(last_year + 1).contains()
    history = (
        actions.filter(has_pair())
        .groupBy(*PAIR)
        .agg(
            F.count_if(in_earlier_years).alias("earlier_count"),
            F.count_if(in_last_year).alias("last_count"),
            total(AMOUNT, in_earlier_years).alias("earlier_obligations"),
            total(AMOUNT, in_last_year).alias("last_obligations"),
            total(AMOUNT, in_next_year).alias("actual_obligations"),
        )
    )
    return materialize(history.filter(F.col("earlier_count") + F.col("last_count") > 0))


def _with_run_rate(
    history: DataFrame, action_count: Column, amount: Column, scale: float
) -> DataFrame:
    run_rate = log_dollars(amount * scale)
    rarity = 1 / (1 + action_count * scale)
    features = dict(zip(_FEATURES, (rarity, rarity * run_rate)))
    return history.filter(action_count > 0).withColumns(
        {"run_rate": run_rate, **features}
    )


def _fit(training: DataFrame) -> PipelineModel:
    residual = log_dollars("last_obligations") - F.col("run_rate")
    training = training.select(*_FEATURES, residual.alias("label"))
    # Two synthetic zero-residual rows regularize the fit when training rows are few or collinear.
    prior = create_local_dataframe(
        training.sparkSession, [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0)], training.schema
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = LinearRegression(solver="normal", fitIntercept=False)
    return Pipeline(stages=[assembler, regression]).fit(training.union(prior))


def forecast_spend(history: DataFrame) -> DataFrame:
    """Return a ``forecast`` in dollars for each pair from :func:`build_pair_history`."""
    count = F.col("earlier_count")
    amount = F.col("earlier_obligations")
    num_earlier, num_last = history.agg(
        sum_counts(count), sum_counts("last_count")
    ).first()
    model = _fit(_with_run_rate(history, count, amount, num_last / max(num_earlier, 1)))

    count = count + F.col("last_count")
    amount = amount + F.col("last_obligations")
    scored = model.transform(
        _with_run_rate(
            history, count, amount, num_last / max(num_earlier + num_last, 1)
        )
    )
    forecast = F.expm1(F.greatest(F.col("run_rate") + F.col("prediction"), F.lit(0.0)))
    return scored.select(
        *PAIR, "last_obligations", "actual_obligations", forecast.alias("forecast")
    )


def compute_rmse(forecasts: DataFrame) -> DataFrame:
    """Compute RMSE in log dollars for the model and the last-year and best-constant baselines."""
    actual = log_dollars("actual_obligations")

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((log_dollars(prediction_col) - actual) ** 2))

    return forecasts.agg(
        F.count("*").alias("pairs"),
        rmse("forecast").alias("model_error"),
        rmse("last_obligations").alias("last_year_error"),
        F.stddev_pop(actual).alias("best_constant_error"),
    )
