"""Predict an item's price from its description alone, using ridge regression on hashed terms.

Each text field yields one term for its full value, which identifies products seen in training, and
one term per word, which generalizes to unseen products. Feature hashing keeps the model size fixed.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricewright.functions.text import lower_sql, strip_sql
from pricewright.models.evaluation import compare_models
from pricewright.models.features import TARGET
from pricewright.models.layout import repartition_deterministically
from pricewright.sources.versioned import VersionedFolder
from pricewright.sources.workspace import stored, stored_briefly

DESCRIPTION_COLUMNS = (
    "item_name",
    "categories",
    "brand",
    "item_condition",
    "availability",
)
N_TERMS = 2**18
PRIOR_ROWS = 1.0


def fit_description_model(
    train_df: DataFrame, n_terms: int = N_TERMS, prior_rows: float = PRIOR_ROWS
) -> PipelineModel:
    """Fit an MLlib pipeline that adds a non-negative `prediction` from raw `DESCRIPTION_COLUMNS`.

    `prior_rows` sets the regularization strength: each term's weight is shrunk as if that many
    extra rows had shown it to have no effect. If `train_df` is empty, every prediction is 0.
    """
    encoding_stages = _build_encoding_stages(n_terms)
    with _encoded(train_df, encoding_stages) as encoded_df:
        return PipelineModel([*encoding_stages, *_fit_encoded(encoded_df, prior_rows)])


def train_description_model(split_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training set and return `is_test`, the price and `prediction` for every row.

    Publishes a new version in `model_dir` with the `pipeline`, `predictions` and `accuracy`.
    """

    def write_version(path: str) -> dict:
        encoding_stages = _build_encoding_stages(N_TERMS)
        with _encoded(split_df, encoding_stages, "is_test") as encoded_df:
            model_stages = _fit_encoded(encoded_df.filter("NOT is_test"), PRIOR_ROWS)
            PipelineModel([*encoding_stages, *model_stages]).save(f"{path}/pipeline")
            predictions = PipelineModel(model_stages).transform(
                encoded_df.withColumn("terms", lit(None))
            )
            saved_predictions = stored(predictions, f"{path}/predictions")
        eval_df = saved_predictions.withColumnRenamed("prediction", "pred_description")
        compare_models(eval_df, ("description",)).write.parquet(f"{path}/accuracy")
        return {"texts": DESCRIPTION_COLUMNS}

    version = VersionedFolder(split_df.sparkSession, model_dir).publish(write_version)
    return split_df.sparkSession.read.parquet(f"{version.path}/predictions")


def _build_encoding_stages(n_terms: int) -> list[Transformer]:
    """Build the stateless stages that extract `terms` and hash them into `features`."""
    terms_sql = ", ".join(map(_terms_sql, DESCRIPTION_COLUMNS))
    return [
        SQLTransformer(
            statement=f"SELECT *, concat({terms_sql}) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_terms, binary=True
        ),
    ]


def _encoded(
    df: DataFrame, encoding_stages: list[Transformer], *extra_cols: str
) -> AbstractContextManager[DataFrame]:
    """Temporarily materialize `features` so that fitting does not tokenize the text repeatedly."""
    encoded_df = PipelineModel(encoding_stages).transform(df)
    return stored_briefly(
        df.sparkSession, encoded_df.select("row_id", *extra_cols, TARGET, "features")
    )


def _fit_encoded(train_df: DataFrame, prior_rows: float) -> list[Transformer]:
    """Fit and return the stages that replace `terms` and `features` with `prediction`."""
    n_rows = train_df.count()
    if n_rows == 0:
        zero_prediction_sql = (
            "SELECT * EXCEPT (terms, features), 0D AS prediction FROM __THIS__"
        )
        return [SQLTransformer(statement=zero_prediction_sql)]
    regression = LinearRegression(
        labelCol=TARGET,
        predictionCol="estimate",
        solver="l-bfgs",
        standardization=False,
        # MLlib divides the penalty by the target's standard deviation.
        regParam=prior_rows / n_rows * _target_stddev(train_df),
        maxIter=60,
    ).fit(repartition_deterministically(train_df, n_rows))
    clip_stage = SQLTransformer(
        statement="SELECT * EXCEPT (terms, features, estimate), "
        "greatest(estimate, 0) AS prediction FROM __THIS__"
    )
    return [regression, clip_stage]


def _terms_sql(column: str) -> str:
    text = lower_sql(strip_sql(f"coalesce({column}, '')"))
    words = rf"regexp_extract_all({text}, r'[\pL\pM\pN]+', 0)"
    return (
        f"transform(array_append({words}, '=' || {text}), term -> '{column} ' || term)"
    )


def _target_stddev(train_df: DataFrame) -> float:
    """Return the target's standard deviation, rounded to drop partitioning-dependent digits."""
    return float(f"{train_df.selectExpr(f'stddev_pop({TARGET})').first()[0]:.6g}")
