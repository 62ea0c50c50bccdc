"""Train, save and apply a binary classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daylake.operators.checkpoint import Checkpoints


def train_classifier(
    examples_df: DataFrame, encoder: Transformer, model_dir: str, penalty: float
) -> None:
    """Fit a logistic regression and save it with its feature `encoder` to the new directory `model_dir`.

    `examples_df` must have the encoder's input columns, a boolean `label` and a `weight`. One
    zero-valued placeholder per class is added. These have negligible effect on real data but keep
    the fit defined when a new feed has only one class or no examples.
    """
    spark = examples_df.sparkSession
    zero_features = [
        lit(0).cast(field.dataType).alias(field.name)
        for field in examples_df.drop("label", "weight").schema
    ]
    placeholders_df = spark.range(0, 2, 1, 1).select(
        *zero_features, (col("id") == 1).alias("label"), lit(1).alias("weight")
    )
    checkpoints = Checkpoints(spark)
    labelled_df = examples_df.unionByName(placeholders_df).withColumn(
        "label", col("label").cast("double")
    )
    # Sort to fix the order of floating-point sums, so the same examples produce the same model.
    training_df = checkpoints.save(
        labelled_df.sortWithinPartitions(*labelled_df.columns)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=50, tol=1e-4, family="binomial"
    )
    Pipeline(stages=[encoder, regression]).fit(training_df).save(model_dir)
    checkpoints.release()


def predict_probability(df: DataFrame, model_dir: str, output_column: str) -> DataFrame:
    """Add the positive-class probability predicted by the model saved in `model_dir`."""
    scored_df = PipelineModel.load(model_dir).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_column)
    )
