"""Training, persistence and scoring of linear models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.functions.names import quote_identifier
from tidymart.operators.distributions import cumulative_value_counts
from tidymart.sources.files import require_replaceable

_ESTIMATORS = {"gaussian": LinearRegression, "binomial": LogisticRegression}


@dataclass(frozen=True)
class LinearModel:
    """An L2-regularized linear (``gaussian``) or logistic (``binomial``) regression that predicts ``label``.

    Each numeric feature has one coefficient. String features are one-hot encoded, with null as its own category.
    Null numeric values and unseen categories contribute zero. Training stops when the improvement falls below
    ``tolerance`` and raises an error if it has not converged within ``max_iterations``.
    """

    family: str
    features: Sequence[str]
    penalty: float = 0.001
    tolerance: float = 1e-4
    max_iterations: int = 1000

    def _encoding(self, train_df: DataFrame) -> list:
        """Build the pipeline stages that encode the feature columns into the ``features`` vector."""
        string_cols = [
            name for name in self.features if dict(train_df.dtypes)[name] == "string"
        ]
        numeric_cols = [name for name in self.features if name not in string_cols]
        fill_exprs = [
            f"concat_ws(':', '=', {quote_identifier(name)}) AS {quote_identifier(name + '_filled')}"
            for name in string_cols
        ]
        fill_exprs += [
            f"coalesce(nanvl(double({quote_identifier(name)}), 0), 0) AS {quote_identifier(name + '_slots')}"
            for name in numeric_cols
        ]
        stages = [
            SQLTransformer(statement=f"SELECT *, {', '.join(fill_exprs)} FROM __THIS__")
        ]
        if string_cols:
            filled_cols, index_cols, encoded_cols = (
                [f"{name}_{suffix}" for name in string_cols]
                for suffix in ("filled", "index", "slots")
            )
            stages.append(
                StringIndexer(
                    inputCols=filled_cols, outputCols=index_cols, handleInvalid="keep"
                )
            )
            stages.append(OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols))
        return [
            *stages,
            VectorAssembler(
                inputCols=[f"{name}_slots" for name in self.features],
                outputCol="features",
            ),
        ]

    def fit(self, train_df: DataFrame, path: str, default: float | None = None) -> None:
        """Fit the model on all rows of ``train_df`` and save it to ``path``.

        If all rows have the same label, the model always predicts it. If there are no rows, it predicts ``default``.
        """
        require_replaceable(train_df.sparkSession, path)
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            constant = default if min_label is None else min_label
            prediction = (
                f"CAST({'NULL' if constant is None else repr(constant)} AS DOUBLE)"
            )
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, {prediction} AS prediction FROM __THIS__"
                )
            ]
        else:
            params = {
                "regParam": self.penalty,
                "maxIter": self.max_iterations,
                "tol": self.tolerance,
            }
            stages = [*self._encoding(train_df), _ESTIMATORS[self.family](**params)]
        model = Pipeline(stages=stages).fit(train_df)
        if (
            min_label != max_label
            and model.stages[-1].summary.totalIterations >= self.max_iterations
        ):
            raise ArithmeticError(
                f"The model has not converged after {self.max_iterations} iterations"
            )
        model.write().overwrite().save(path)


def predict(df: DataFrame, path: str) -> DataFrame:
    """Add a ``prediction`` from the model saved at ``path``. For a logistic model, it is the probability of label 1."""
    scored_df = PipelineModel.load(path).transform(df)
    prediction = (
        vector_to_array("probability")[1]
        if "probability" in scored_df.columns
        else F.col("prediction")
    )
    return scored_df.select(*df.columns, prediction.alias("prediction"))


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute ``n_rows`` and the exact ``area_under_roc`` for a boolean label (null unless both classes occur)."""
    scores = df.select(
        F.lit(score_col).alias("score"), F.col(score_col).alias("value"), label_col
    )
    cumulative_counts = cumulative_value_counts(
        scores,
        ["score"],
        {"hits": F.count_if(label_col), "misses": F.count_if(~F.col(label_col))},
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(hits + misses), 0) AS n_rows",
        "try_divide(sum(hits * (misses_before + misses / 2)), double(sum(hits)) * sum(misses)) AS area_under_roc",
    )
