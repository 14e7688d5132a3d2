"""Intent classifier trained on hand-labelled requests.

Keyword rules miss "put A next to B" and misclassify "show me how A differs from B". A naive Bayes
model over unigrams and bigrams learns such phrasings in one pass and tolerates some label noise.
Features are hashed, so the model's size does not grow with the log.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitide.functions.calendar import start_of_day
from equitide.functions.numeric import percent
from equitide.language.requests import INTENT_WORDS, request_texts, with_routes
from equitide.sources.store import Table, Transaction

PREDICTIONS = Table("presentation.request_intents")
ACCURACY = Table("control.intent_model_accuracy")

INTENTS = tuple(INTENT_WORDS)
FEATURE_COUNT = 1 << 15
SMOOTHING = 0.1


def _filter_labelled(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("intent_label").isin(*INTENTS))


def _with_features(requests: DataFrame) -> DataFrame:
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+|\d+"), 0)
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", F.get("words", i - 1), word)
    )
    terms = requests.withColumn("words", words).withColumn(
        "terms", F.concat("words", bigrams)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(terms)


@dataclass(frozen=True)
class IntentModel:
    """Classifier over the ``intents`` seen in training. Uses keyword rules if there are none."""

    intents: list[str]
    bayes: NaiveBayesModel | None

    @classmethod
    def train(cls, requests: DataFrame) -> IntentModel:
        """Fit the model on the text of requests that have a valid ``intent_label``."""
        examples = _filter_labelled(requests)
        intents = sorted(examples.agg(F.collect_set("intent_label")).first()[0])
        if not intents:
            return cls(intents, None)
        label = F.array_position(F.lit(intents), F.col("intent_label")) - 1
        features = _with_features(examples).select(
            "features", label.cast("double").alias("label")
        )
        return cls(intents, NaiveBayes(smoothing=SMOOTHING).fit(features))

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add the ``predicted_intent`` and ``confidence`` columns."""
        if self.bayes is None:
            scored = with_routes(requests)
            intent = F.coalesce("intent", F.lit(INTENTS[0]))
            confidence = F.lit(1 / len(INTENTS))
        else:
            scored = self.bayes.transform(_with_features(requests))
            intent = F.get(F.lit(self.intents), F.col("prediction").cast("int"))
            confidence = F.array_max(vector_to_array(F.col("probability")))
        return scored.select(
            *requests.columns,
            intent.alias("predicted_intent"),
            confidence.alias("confidence"),
        )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single-row summary of prediction accuracy on labelled requests."""
    correct = F.count_if(F.col("predicted_intent") == F.col("intent_label"))
    return _filter_labelled(predictions).agg(
        F.count("*").alias("labelled"),
        correct.alias("correct"),
        percent(correct, F.count("*")).alias("accuracy_pct"),
    )


def classify_requests(
    run: Transaction, query_log: DataFrame, holdout_start: date
) -> None:
    """Train on requests before ``holdout_start``, classify the rest and report the accuracy."""
    requests = request_texts(query_log)
    is_training = F.col("query_timestamp") < start_of_day(holdout_start)
    model = IntentModel.train(requests.filter(is_training))
    holdout = requests.filter(~is_training).select("query_id", "text", "intent_label")
    run.replace(PREDICTIONS, model.predict(holdout).drop("text"))
    run.report(ACCURACY, accuracy(run.read(PREDICTIONS)))
