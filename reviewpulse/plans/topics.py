"""Themes of detractor reviews, learnt from their words, and how each grows or shrinks by month."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.session import computed_once
from reviewpulse.sources.store import ReviewStore

MODEL = "complaint_topics_model"
VOCABULARY = 1 << 16
"""Most frequent words that the model tells apart, which bounds it."""
TERMS = 10


def complaints(reviews: DataFrame) -> DataFrame:
    """Detractor reviews with a text and a date."""
    return reviews.where((F.col("derived_rating") <= 2) & F.col("translated_review").isNotNull()
                         & F.col("review_date").isNotNull()).select(
        "review_id", "translated_review", F.date_format("review_date", "yyyy-MM").alias("month"))


def fit_topics(texts: DataFrame, k: int) -> PipelineModel:
    """Words, their counts and ``k`` topics (latent Dirichlet allocation), as one model for new reviews too."""
    split = RegexTokenizer(inputCol="translated_review", outputCol="words", pattern=r"[^\p{L}']+")
    words = split.transform(texts)
    counter = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=VOCABULARY).fit(words)
    # Every iteration draws from all texts, which are split and counted once for all of them.
    counts = computed_once(counter.transform(words).select("counts"))
    lda = LDA(k=k, featuresCol="counts", topicDistributionCol="mix", optimizer="online", maxIter=40, subsamplingRate=0.2,
              learningOffset=10.0, seed=7)
    return PipelineModel(stages=[split, counter, lda.fit(counts)])


def _word_chances(model: PipelineModel, train: DataFrame) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Chance of each word (row) in each topic, in all training texts, and the words."""
    words = model.stages[1].vocabulary
    in_topic = model.stages[2].topicsMatrix().toArray()
    known = train.sparkSession.createDataFrame([(w,) for w in words], "word string")
    counts = dict(model.stages[0].transform(train).select(F.explode("words").alias("word"))
                  .groupBy("word").count().join(known, "word").collect())  # VOCABULARY rows at most
    overall = np.array([counts[w] for w in words], float)
    return in_topic / in_topic.sum(axis=0), overall / overall.sum(), words


def complaint_topics(store: ReviewStore, reviews: DataFrame, k: int = 10) -> DataFrame:
    """One row per topic and month with complaints: its typical words, its reviews, and how well the model fits.

    Reviews whose id is divisible by 5 are kept from the fit.  ``heldout_loss`` is the mean
    negative log-probability of their words given each review's mix of topics, and
    ``baseline_loss`` that under the training words' overall frequencies.  The fitted model is stored.
    """
    spark = reviews.sparkSession
    texts = computed_once(complaints(reviews))
    tested = F.pmod("review_id", F.lit(5)) == 0
    model = fit_topics(texts.where(~tested), k)
    model.save(store.location(MODEL))

    in_topic, overall, words = _word_chances(model, texts.where(~tested))
    # Typical are words that a topic has often and others have seldom.
    typical = np.argsort(-in_topic * np.log(in_topic / overall[:, None]), axis=0, kind="stable")[:TERMS]
    terms = spark.createDataFrame([(t, [words[w] for w in typical[:, t]]) for t in range(k)], "topic int, terms array<string>")
    chances = spark.createDataFrame(list(zip(words, in_topic.tolist(), overall.tolist())),
                                    "word string, in_topic array<double>, overall double")

    mix = vector_to_array("mix")
    told = computed_once(model.transform(texts).select(
        "month", tested.alias("tested"), F.when(tested, F.col("words")).alias("words"), mix.alias("mix"),
        (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic")))
    chance = F.aggregate(F.zip_with("mix", "in_topic", lambda m, p: m * p), F.lit(0.0), lambda a, b: a + b)
    losses = (told.where("tested").select("mix", F.explode("words").alias("word")).join(chances, "word")
              .agg(F.avg(-F.log(chance)).alias("heldout_loss"), F.avg(-F.log("overall")).alias("baseline_loss")))

    months = told.groupBy("month").agg(F.count(F.lit(1)).alias("month_reviews"))
    counted = told.groupBy("topic", "month").agg(F.count(F.lit(1)).alias("n"))
    share = 100.0 * F.col("reviews") / F.col("month_reviews")
    grid = (months.crossJoin(F.broadcast(terms)).join(counted, ["topic", "month"], "left")  # k rows per calendar month
            .withColumn("reviews", F.coalesce("n", F.lit(0).cast("long"))).withColumn("share", share))
    before = F.lag("share").over(Window.partitionBy("topic").orderBy("month"))
    return grid.withColumn("change", F.col("share") - before).crossJoin(F.broadcast(losses)).select(
        "topic", "month", "terms", "reviews", "month_reviews", "share", "change", "heldout_loss", "baseline_loss")
