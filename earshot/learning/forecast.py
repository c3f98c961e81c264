"""Forecast each listener's daily play counts for the coming week.

Weekly seasonality is modelled as an exponentially weighted mean of plays per weekday. Weekdays with
few observations are shrunk toward the listener's overall daily mean. The decay and shrinkage
strength are tuned by backtesting on the weeks before the forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from earshot.functions.dates import extract_date
from earshot.functions.sql import alias_columns
from earshot.operators.marts import LISTENER_KEY
from earshot.operators.sessions import filter_timed_plays


class ForecastWeights(NamedTuple):
    """Forecast hyperparameters.

    Each week has ``decay`` times the weight of the next. For each weekday, the overall mean acts as
    a prior worth ``mean_weeks`` observations. A new listener's history is padded with zero plays
    to a length of ``min_weeks``.
    """

    decay: float
    mean_weeks: float
    min_weeks: float


# Grid search values for each ForecastWeights field.
_PARAM_GRID = ((0.5, 0.75, 0.9), (0, 2, 8, 32), (1, 4))


def daily_counts(plays: DataFrame, start: date) -> DataFrame:
    """Count each listener's ``plays`` per UTC ``day``, expressed as an offset from ``start``."""
    day_offset = f"datediff({extract_date('played_at')}, DATE '{start.isoformat()}')"
    return (
        filter_timed_plays(plays)
        .groupBy(*LISTENER_KEY, *alias_columns(day=day_offset))
        .agg(*alias_columns(plays="count(*)"))
    )


def fit_weights(daily_plays: DataFrame, backtest_weeks: int = 3) -> ForecastWeights:
    """Select the weights with the lowest squared error over the ``backtest_weeks`` before day 0."""
    history = daily_plays.filter("day < 0").selectExpr(
        "*", f"explode(sequence(1, {backtest_weeks})) AS trial"
    )
    shifted = history.selectExpr(
        *LISTENER_KEY, "trial", "day + 7 * trial AS day", "plays"
    )
    best_weights = (
        _compute_forecasts(shifted, [*LISTENER_KEY, "trial"], _PARAM_GRID)
        .groupBy(*ForecastWeights._fields)
        .agg(
            *alias_columns(
                error="round(sum(pow(actual_plays - predicted_plays, 2)), 3)"
            )
        )
        .orderBy("error", *ForecastWeights._fields)
        .drop("error")
        .first()
    )
    return ForecastWeights(*(best_weights or map(min, _PARAM_GRID)))


def forecast_week(
    daily_plays: DataFrame, start: date, weights: ForecastWeights
) -> DataFrame:
    """Forecast plays for the seven days from ``start``, using the earlier :func:`daily_counts`.

    Each row also includes the day's actual plays recorded so far and the plays a week earlier.
    """
    return _compute_forecasts(
        daily_plays, LISTENER_KEY, [[weight] for weight in weights]
    ).selectExpr(
        *LISTENER_KEY,
        f"DATE '{start.isoformat()}' + day AS play_date",
        "predicted_plays",
        "actual_plays",
        "last_week_plays",
    )


def _compute_forecasts(
    daily_plays: DataFrame, keys: Sequence[str], param_grid: Sequence[Sequence]
) -> DataFrame:
    """Forecast days 0-6 for each weight combination and each key with a play before day 0."""
    decay_expr, *other_weight_exprs = (
        f"explode(array({', '.join(f'{value}D' for value in values)})) AS {name}"
        for name, values in zip(ForecastWeights._fields, param_grid)
    )
    weighted_plays = "plays * pow(decay, (-1 - day) DIV 7)"
    aggregates = {
        "first_day": "min(day)",
        "past": f"sum(if(day < 0, {weighted_plays}, 0))",
    }
    effective_weeks = (
        "((1 - pow(decay, greatest((6 - first_day) DIV 7, min_weeks))) / (1 - decay))"
    )
    stack_rows = []
    for day in range(7):
        aggregates[f"past_{day}"] = (
            f"sum(if(day < 0 AND pmod(day, 7) = {day}, {weighted_plays}, 0))"
        )
        aggregates[f"actual_{day}"] = f"sum(if(day = {day}, plays, 0))"
        aggregates[f"last_{day}"] = f"sum(if(day = {day - 7}, plays, 0))"
        predicted = f"(past_{day} + mean_weeks * past / seen / 7) / (seen + mean_weeks)"
        stack_rows.append(f"{day}, {predicted}, actual_{day}, last_{day}")
    columns = "day, predicted_plays, actual_plays, last_week_plays"
    return (
        daily_plays.selectExpr("*", decay_expr)
        .groupBy(*keys, "decay")
        .agg(*alias_columns(**aggregates))
        .filter("first_day < 0")
        .selectExpr("*", *other_weight_exprs)
        .selectExpr("*", f"{effective_weeks} AS seen")
        .selectExpr(
            *keys,
            *ForecastWeights._fields,
            f"stack(7, {', '.join(stack_rows)}) AS ({columns})",
        )
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the sum of squared errors for the forecast and the last-week and zero baselines."""
    predictions = {
        "error": "predicted_plays",
        "last_week_error": "last_week_plays",
        "zero_error": "0",
    }
    errors = {
        name: f"sum(pow(actual_plays - {prediction}, 2))"
        for name, prediction in predictions.items()
    }
    return forecasts.agg(*alias_columns(listener_days="count(*)", **errors))
