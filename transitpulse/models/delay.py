"""Predict departure delays from timetable features alone.

The prediction is the overall median delay plus additive effects for the line, the hour of day and the stop order.
Each effect is the difference between that level's median and the overall median, shrunk towards zero for levels with
few calls. Medians are used because some estimates are off by a whole day, and exact medians keep training
deterministic. Unseen or missing levels have no effect.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.clock import hour_of_day
from transitpulse.functions.text import null_if_empty
from transitpulse.operators.lookup import join_lookup
from transitpulse.operators.percentiles import summarize
from transitpulse.plans.calls import (
    CALL_KEY,
    DEPARTURE_TIMES,
    delay_s,
    get_final_reports,
    has_delay,
)
from transitpulse.workspace import materialize

SHRINKAGE_PRIOR_CALLS = 20
_OVERALL = "overall"


@dataclass(frozen=True)
class DelayModel:
    """An additive model: the overall median delay plus a table of the `effect` for each `factor` and `level`."""

    baseline_s: float
    effects: DataFrame

    @classmethod
    def fit(cls, calls: DataFrame) -> "DelayModel":
        """Fit the model on calls with a `delay`, computing the medians for all factors in one pass."""
        factors = {_OVERALL: F.lit(""), **_feature_columns()}
        features = calls.select(
            "delay", *[level.alias(name) for name, level in factors.items()]
        )
        unpivoted = features.unpivot("delay", list(factors), "factor", "level").filter(
            F.col("level").isNotNull()
        )
        medians = materialize(
            summarize(unpivoted, ["factor", "level"], "delay", {"median": 0.5})
        )
        overall = medians.filter(F.col("factor") == _OVERALL).first()
        baseline_s = overall["median"] if overall else 0.0
        weight = F.col("value_count") / (F.col("value_count") + SHRINKAGE_PRIOR_CALLS)
        effect = (F.col("median") - baseline_s) * weight
        return cls(
            baseline_s, medians.select("factor", "level", effect.alias("effect"))
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add `baseline_delay_s` and `predicted_delay_s`."""
        predictions = calls.withColumns(
            dict.fromkeys(
                ["baseline_delay_s", "predicted_delay_s"], F.lit(self.baseline_s)
            )
        )
        for name, level in _feature_columns().items():
            effects = self.effects.filter(F.col("factor") == name).select(
                "level", "effect"
            )
            predictions = (
                join_lookup(predictions.withColumn("level", level), effects, ["level"])
                .withColumn(
                    "predicted_delay_s",
                    F.col("predicted_delay_s") + F.coalesce("effect", F.lit(0.0)),
                )
                .drop("level", "effect")
            )
        return predictions


def backtest(reports: DataFrame, split_at: datetime) -> DataFrame:
    """Train on calls scheduled before `split_at` and return predicted and actual delays for the rest."""
    final_reports = get_final_reports(reports, "line_ref", *DEPARTURE_TIMES).filter(
        has_delay()
    )
    calls = materialize(
        final_reports.select(
            *CALL_KEY, "line_ref", "aimed_departure", delay_s().alias("delay")
        )
    )
    is_train = F.col("aimed_departure") < F.lit(split_at)
    predictions = DelayModel.fit(calls.filter(is_train)).predict(
        calls.filter(~is_train)
    )
    return predictions.select(
        *CALL_KEY,
        F.col("delay").alias("actual_delay_s"),
        "baseline_delay_s",
        "predicted_delay_s"
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "line": null_if_empty("line_ref"),
        "hour": hour_of_day("aimed_departure").cast("string"),
        "place": F.col("stop_order").cast("string"),
    }
