"""Learn a device category for agents the rules leave Unknown.

Agents the rules do classify are the training set: each string is split into lower-case
word tokens, hashed into a sparse term-frequency vector and fed to a multinomial naive
Bayes model, all as a Spark ML pipeline, so training and scoring are distributed jobs
over the distinct agents (never the raw events).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uascope.functions.parse import classify_device, spread_for_parsing
from uascope.schema import UNKNOWN
from uascope.session import ensure_checkpoint_dir

NUM_FEATURES = 1 << 18


def category_pipeline(smoothing: float = 0.5) -> Pipeline:
    tokens = RegexTokenizer(
        inputCol="user_agent", outputCol="__tokens", pattern="[^A-Za-z0-9]+", toLowercase=True
    )
    tf = HashingTF(inputCol="__tokens", outputCol="__features", numFeatures=NUM_FEATURES)
    label = StringIndexer(inputCol="device_category", outputCol="__label", handleInvalid="keep")
    model = NaiveBayes(
        featuresCol="__features",
        labelCol="__label",
        predictionCol="__prediction",
        probabilityCol="__probability",
        rawPredictionCol="__raw",
        smoothing=smoothing,
        modelType="multinomial",
    )
    return Pipeline(stages=[tokens, tf, label, model])


def labelled_agents(agents: DataFrame) -> DataFrame:
    """Distinct agents with the rules' category (``user_agent`` column in, two columns out).

    The labelled set is checkpointed to the shared folder: model fitting passes over it
    several times, and each pass then reads the stored labels instead of parsing again.
    """
    ensure_checkpoint_dir(agents.sparkSession)
    labelled = classify_device(spread_for_parsing(agents.select("user_agent").distinct()), "user_agent")
    return labelled.checkpoint(eager=True)


def train_category_model(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on agents whose rule category is known."""
    return category_pipeline().fit(labelled.where(F.col("device_category") != UNKNOWN))


def predict_categories(model: PipelineModel, agents: DataFrame) -> DataFrame:
    """Predicted category and its probability for each agent."""
    labels = model.stages[2].labels
    scored = model.transform(agents)
    to_name = IndexToString(inputCol="__prediction", outputCol="predicted_category", labels=labels)
    named = to_name.transform(scored)
    return named.select(
        "user_agent",
        "predicted_category",
        vector_to_array(F.col("__probability")).alias("__p"),
    ).select(
        "user_agent",
        "predicted_category",
        F.array_max("__p").alias("probability"),
    )


def learn_category_for_unknown(agents: DataFrame) -> DataFrame:
    """Predict a category for every agent the rules leave Unknown, learning from the rest."""
    labelled = labelled_agents(agents)
    model = train_category_model(labelled)
    unknown = labelled.where(F.col("device_category") == UNKNOWN).select("user_agent")
    return predict_categories(model, unknown)
