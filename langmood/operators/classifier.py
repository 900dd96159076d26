"""A learned sentence classifier and the import hook that uses it.

The classifier is a Spark ML pipeline: the library's tokenizer, tokens
marked when they follow a negator, feature hashing and a multinomial
logistic regression with a light L1 penalty (on labelled sentences word
bigrams and a stronger L2 penalty both scored lower on held-out data). It trains on the labelled ``train``
sentences only and is saved so that the import can score with it.

``with_sentence_classes`` scores the sentences of comments with any fitted
Spark ML model that reads a ``sentence`` column and writes ``prediction``:
sentences are exploded with their position, scored in one distributed
``transform`` and folded back per comment in order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langmood.functions.text import TOKEN_PATTERN, split_sentences
from langmood.vocabulary import NEGATORS

NUM_CLASSES = 5


def _negation_marking() -> SQLTransformer:
    negators = ", ".join("'" + n.replace("'", "\\'") + "'" for n in NEGATORS)
    return SQLTransformer(
        statement=(
            "SELECT *, transform(tokens, (t, i) -> CASE WHEN i > 0 AND "
            f"element_at(tokens, i) IN ({negators}) THEN concat('neg_', t) ELSE t END) AS marked "
            "FROM __THIS__"
        )
    )


def sentence_pipeline(num_features: int = 1 << 14, reg: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="sentence", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
            _negation_marking(),
            HashingTF(inputCol="marked", outputCol="features", numFeatures=num_features),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                family="multinomial",
                regParam=reg,
                elasticNetParam=1.0,
                maxIter=50,
            ),
        ]
    )


def train_sentence_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on the ``train`` split only; ``test`` labels are never read."""
    train = labelled.where(F.col("split") == "train").select(
        "sentence", F.col("label").cast("double").alias("label")
    )
    return sentence_pipeline().fit(train)


def predict_classes(model: Transformer, sentences: DataFrame, key: str = "sentence_id") -> DataFrame:
    return model.transform(sentences.select(key, "sentence")).select(
        key, F.col("prediction").cast("int").alias("predicted_class")
    )


def with_sentence_classes(comments: DataFrame, model: Transformer) -> DataFrame:
    """``comments`` with ``sentence_classes`` by ``model`` instead of ``body``.

    The other columns travel with each sentence and are folded back by one
    grouping, so the input is read once and classes stay with their comment.
    Comments without a sentence are dropped; those that name a keyword have one.
    """
    others = [c for c in comments.columns if c != "body"]
    rows = comments.select(F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("_comment"), "body")
    sentences = rows.select("_row", "_comment", F.posexplode(split_sentences("body")).alias("position", "sentence"))
    scored = F.struct("position", F.col("prediction").cast("int").alias("class"))
    folded = model.transform(sentences).groupBy("_row").agg(
        F.first("_comment").alias("_comment"), F.array_sort(F.collect_list(scored))["class"].alias("sentence_classes")
    )
    return folded.select("_comment.*", "sentence_classes")
