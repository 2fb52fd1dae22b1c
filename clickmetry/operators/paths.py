"""A linear purchase model on which module paths a user clicked."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmetry.operators.behavior import path_counts

PENALTY = 0.01  # times the sum of the squared weights, added to the mean log loss
ANY_PATH = ""  # every user has it, so that there is an input where nobody clicked; its weight is 0


def with_paths(users: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add to ``users`` the full module paths that each clicked, once each, as ``paths``."""
    clicked = path_counts(clicks).groupBy("usrid").agg(F.collect_list(F.concat_ws("-", "l1", "l2", "l3")).alias("paths"))
    any_path = F.array(F.lit(ANY_PATH))
    return users.join(clicked, "usrid", "left").withColumn("paths", F.coalesce(F.concat(any_path, "paths"), any_path))


def fit_path_model(rows: DataFrame, penalty: float = PENALTY) -> PipelineModel:
    """Logistic regression of ``flag`` on ``paths``, one 0/1 input for each path of ``rows``, which must not be empty.

    The driver holds one weight for each path, as many as the site has. If all flags are equal, so are all probabilities.
    """
    known = rows.select(F.explode("paths").alias("path")).distinct().count()
    inputs = CountVectorizer(inputCol="paths", outputCol="clicked", binary=True, vocabSize=known).fit(rows)
    # The solver's penalty is half of ``regParam`` times the squares; the intercept has none.
    solver = LogisticRegression(featuresCol="clicked", labelCol="flag", family="binomial", standardization=False,
                                regParam=2 * penalty, tol=1e-10, maxIter=1000)
    return PipelineModel([inputs, solver.fit(inputs.transform(rows))])


def path_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``path, weight`` for each path of the model."""
    inputs, linear = model.stages
    rows = [(p, float(w)) for p, w in zip(inputs.vocabulary, linear.coefficients.toArray()) if p != ANY_PATH]
    return spark.createDataFrame(rows, "path string, weight double")


def score_paths(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the purchase probability ``rst`` in place of ``paths``; paths that the model does not know are ignored."""
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(rows).select(*[c for c in rows.columns if c != "paths"], chance.alias("rst"))
