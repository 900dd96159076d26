"""Tell mentions of languages from ordinary words that are spelled the same.

A logistic regression learns from the words around a token whether a language
is meant there. It is trained where that is certain: names that are no
ordinary word (``python``, ``c++``) and, for the others, the community that is
about the language; against ordinary words of the same comments. What it has
learned about the places where languages stand then decides on ``go``, ``r``
and the like everywhere else.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langmood.functions.text import tokenize
from langmood.operators.sentences import KEY, distinct_bodies
from langmood.sources.staging import staged

#: Language names that are ordinary English words or letters, and the community about each.
AMBIGUOUS = {
    "assembly": "assembly", "c": "c_programming", "go": "golang", "julia": "julia", "r": "rlanguage", "ruby": "ruby",
    "rust": "rust", "scheme": "scheme", "scratch": "scratch", "swift": "swift",
}
#: Words looked at on each side.
REACH = 2
#: About how many labelled places the model is fitted to, chosen by their hash.
TRAINING_ROWS = 200_000
_FEATURES = 1 << 16


def _tokens(raw: DataFrame) -> DataFrame:
    return distinct_bodies(raw, "subreddit").select(*KEY, F.lower("subreddit").alias("subreddit"), tokenize("body").alias("tokens"))


def _places(words: DataFrame, wanted: Callable[[Column, Column], Column]) -> DataFrame:
    """Tokens with their neighbours, each marked with its distance.

    ``wanted`` tells by token and position which ones. Neighbours are only
    put together for these, since they are few of all tokens.
    """

    def near(at: Column) -> Column:
        steps = [k for k in range(-REACH, REACH + 1) if k]
        return F.array(*[F.concat(F.lit(f"{k} "), F.coalesce(F.when(at + k >= 0, F.get("tokens", at + k)), F.lit(""))) for k in steps])

    all_places = F.transform("tokens", lambda token, at: F.struct(at.alias("position"), token.alias("name")))
    chosen = F.filter(all_places, lambda place: wanted(place["name"], place["position"]))
    at = F.transform(chosen, lambda place: F.struct(place["position"].alias("position"), place["name"].alias("name"), near(place["position"]).alias("context")))
    return words.select(*KEY, "subreddit", F.inline(at))


def labelled_places(raw: DataFrame, terms, ambiguous: Mapping[str, str] = AMBIGUOUS, rows: int = TRAINING_ROWS) -> DataFrame:
    """Places where it is certain whether a language is meant: ``label`` 1 or 0.

    There are about as many of one kind as of the other. ``held_out`` marks a
    fifth, by comment, that the model does not see.
    """
    home = F.lit(False)
    for name, community in ambiguous.items():
        home = home | ((F.col("name") == name) & (F.col("subreddit") == community))
    certain = F.col("name").isin([t for t in terms if t not in ambiguous]) | home
    words = staged(_tokens(raw), "tokens")
    label = lambda places: places.where(certain | (F.col("name").rlike(r"\A\p{L}+\z") & ~F.col("name").isin(list(terms)))).withColumn("label", certain.cast("double"))
    counts = {r["label"]: r["count"] for r in label(words.select("subreddit", F.explode("tokens").alias("name"))).groupBy("label").count().collect()}
    least = min(counts.get(0.0, 0), counts.get(1.0, 0), rows // 2)
    shares = [least / max(counts.get(kind, 0), 1) for kind in (0.0, 1.0)]
    draw = lambda position: F.pmod(F.xxhash64(*KEY, position), F.lit(1_000_000))
    # languages are rare, so a larger share of them is taken
    names = [*terms, *ambiguous]
    places = label(_places(words, lambda name, position: draw(position) < F.when(name.isin(names), max(shares)).otherwise(shares[0]) * 1_000_000))
    chosen = draw(F.col("position")) < F.when(F.col("label") == 1, shares[1]).otherwise(shares[0]) * 1_000_000
    return places.where(chosen).withColumn("held_out", F.pmod(F.xxhash64("comment_id"), F.lit(5)) == 0)


def fit_model(labelled: DataFrame) -> PipelineModel:
    """Fit the places that are not held out."""
    stages = [HashingTF(inputCol="context", outputCol="features", numFeatures=_FEATURES, binary=True), LogisticRegression(regParam=0.001, maxIter=30)]
    return Pipeline(stages=stages).fit(labelled.where(~F.col("held_out")))


def accuracy(model: PipelineModel, labelled: DataFrame) -> float:
    """Share of the held-out places that the model gets right."""
    return model.transform(labelled.where("held_out")).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def judge_ambiguous(raw: DataFrame, model: PipelineModel, ambiguous: Mapping[str, str] = AMBIGUOUS) -> DataFrame:
    """Each place of an ambiguous name, with the probability that the language is meant."""
    from pyspark.ml.functions import vector_to_array

    found = model.transform(_places(_tokens(raw), lambda name, _: name.isin(list(ambiguous))))
    probability = F.get(vector_to_array("probability"), F.lit(1))
    return found.select(*KEY, F.col("position").cast("int").alias("position"), "name", probability.alias("probability"), (F.col("prediction") == 1).alias("is_language"))
