"""Linear and logistic regression. Models are fitted with MLlib and scored as SQL expressions, so scoring uses codegen."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import stddev_pop

from emberline.functions.sql_text import quote_name, sql_literal
from emberline.ml.mllib import to_mllib_examples, repartition_for_training
from emberline.ml.model import ScoringModel, get_input_schema
from emberline.ml.preparation import PreparationModel
from emberline.ml.steps import Flags, OneHot
from emberline.operators.profiling import infer_column_roles


@dataclass(frozen=True)
class LinearModel(ScoringModel):
    """A linear model with an ``intercept``, numeric ``weights`` and ``category_weights`` for each categorical column.

    Scoring adds ``prediction``. If ``probabilities`` names two columns, the model is logistic and instead adds the
    positive and negative class probabilities under those names. A missing numeric value yields null, as does an unseen
    category unless ``unknown_weight`` is set.
    """

    inputs: Mapping[str, str]
    intercept: float
    weights: Mapping[str, float]
    category_weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    probabilities: Sequence[str] = ()
    unknown_weight: float | None = None

    @property
    def outputs(self) -> dict[str, str]:
        return dict.fromkeys(self.probabilities or ["prediction"], "double")

    def _expressions(self, inputs: Mapping[str, str]) -> dict[str, str]:
        terms = [sql_literal(self.intercept)]
        terms += [
            f"{sql_literal(weight)} * {inputs[name]}"
            for name, weight in self.weights.items()
        ]
        fallback = (
            "NULL" if self.unknown_weight is None else sql_literal(self.unknown_weight)
        )
        for name, weights in self.category_weights.items():
            cases = " ".join(
                f"WHEN {sql_literal(value)} THEN {sql_literal(w)}"
                for value, w in weights.items()
            )
            terms.append(f"CASE {inputs[name]} {cases} ELSE {fallback} END")
        all_finite = " AND ".join(
            [
                "true",
                *(
                    f"abs(double({inputs[name]})) < double('inf')"
                    for name in self.weights
                ),
            ]
        )
        linear_predictor = f"if({all_finite}, {' + '.join(terms)}, NULL)"
        if not self.probabilities:
            return {"prediction": linear_predictor}
        positive_prob = f"1 / (1 + exp(-{linear_predictor}))"
        return dict(zip(self.probabilities, [positive_prob, f"1 - {positive_prob}"]))

    def _score(self, df: DataFrame) -> DataFrame:
        expressions = self._expressions(
            {name: quote_name(name) for name in self.inputs}
        )
        return df.withColumns(
            {name: F.expr(expr) for name, expr in expressions.items()}
        )

    def _sql(self, spark: SparkSession, inputs: Mapping[str, str]) -> str:
        struct_fields = ", ".join(
            f"{sql_literal(output)}, {expr}"
            for output, expr in self._expressions(inputs).items()
        )
        return f"named_struct({struct_fields})"

    def _save(self, folder: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def _load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> LinearModel:
        return cls(**state)


def fit_elastic_net(
    df: DataFrame, inputs: Sequence[str], label: str, alpha: float, l1_ratio: float
) -> LinearModel:
    """Minimise half the mean squared error plus ``alpha * (l1_ratio * |w| + (1 - l1_ratio) * w^2 / 2)``."""
    examples = repartition_for_training(
        to_mllib_examples(df, PreparationModel(), inputs, label)
    )
    # MLlib divides the L2 penalty by the label's standard deviation, so scale it up to compensate.
    l1_penalty = alpha * l1_ratio
    l2_penalty = alpha * (1 - l1_ratio) * examples.agg(stddev_pop("label")).first()[0]
    fitted = LinearRegression(
        regParam=l1_penalty + l2_penalty,
        elasticNetParam=l1_penalty / (l1_penalty + l2_penalty) if l1_penalty else 0.0,
        standardization=False,
        maxIter=1000,
        tol=1e-12,
    ).fit(examples)
    weights = dict(zip(inputs, fitted.coefficients.toArray().tolist()))
    return LinearModel(get_input_schema(df, inputs), fitted.intercept, weights)


class Coefficient(NamedTuple):
    term: str
    estimate: float
    std_error: float | None


def fit_logistic(
    df: DataFrame, inputs: Sequence[str], label: str, probabilities: Sequence[str]
) -> tuple[LinearModel, list[Coefficient]]:
    """Fit an unregularised logistic regression on complete rows with a 0/1 label; return the model and coefficients.

    Categorical columns are dummy-encoded as ``column=value``, with the smallest value as the reference level. Standard
    errors are ``None`` when the terms are collinear.
    """
    roles = infer_column_roles(df.select(*inputs))
    categories = (
        OneHot(roles.categorical).fit(df).categories if roles.categorical else {}
    )
    indicators = Flags({name: values[1:] for name, values in categories.items()})
    examples = repartition_for_training(
        to_mllib_examples(
            df, PreparationModel.of([indicators]), [*roles.numeric, *categories], label
        )
    )
    fitted = GeneralizedLinearRegression(family="binomial", maxIter=50, tol=1e-8).fit(
        examples
    )

    terms = [
        *roles.numeric,
        *(
            f"{name}={value}"
            for name, values in categories.items()
            for value in values[1:]
        ),
    ]
    estimates = dict(zip(terms, fitted.coefficients.toArray().tolist()))
    try:
        std_errors = fitted.summary.coefficientStandardErrors
    except UnsupportedOperationException:
        std_errors = [None] * (len(terms) + 1)
    model = LinearModel(
        get_input_schema(df, inputs),
        fitted.intercept,
        {name: estimates[name] for name in roles.numeric},
        {
            name: {v: estimates.get(f"{name}={v}", 0.0) for v in values}
            for name, values in categories.items()
        },
        probabilities,
    )
    return model, list(
        map(
            Coefficient,
            [*terms, "intercept"],
            [*estimates.values(), fitted.intercept],
            std_errors,
        )
    )
