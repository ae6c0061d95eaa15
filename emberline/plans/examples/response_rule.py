"""Example logistic model of client response with manually set weights, for use with ``CustomModel``."""

import json

import numpy as np
import pandas as pd


class ExplainedResponseRule:
    def __init__(self, parameters_json: bytes) -> None:
        self.weights = json.loads(parameters_json)

    def _terms(self, features: pd.DataFrame) -> dict[str, np.ndarray]:
        return {
            "duration_term": self.weights["duration"]
            * features["duration"].to_numpy(float, na_value=0.0),
            "previous_term": self.weights["previous"]
            * features["previous"].to_numpy(float, na_value=0.0),
            "poutcome_term": self.weights["earlier_success"]
            * (features["poutcome"].to_numpy() == "success"),
        }

    def _log_odds(self, features: pd.DataFrame) -> np.ndarray:
        return sum(self._terms(features).values(), self.weights["intercept"])

    def explain(self, features: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(self._terms(features))

    def probabilities(self, features: pd.DataFrame) -> pd.DataFrame:
        negated_class_logits = np.outer(self._log_odds(features), [1, -1])
        return pd.DataFrame(
            np.exp(-np.logaddexp(0, negated_class_logits)),
            columns=["prob_no", "prob_yes"],
        )

    def predict(self, features: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"prediction_label": np.where(self._log_odds(features) > 0, "yes", "no")}
        )


class ResponseRule(ExplainedResponseRule):
    def predict(self, features: pd.DataFrame) -> pd.DataFrame:
        log_odds = self._log_odds(features)
        labels = np.where(log_odds > 0, "yes", "no")
        scores = 1 / (1 + np.exp(-np.abs(log_odds)))
        return pd.DataFrame({"prediction_label": labels, "prediction_score": scores})
