"""Exploratory reports whose output is a judgement rather than a fixed figure:
app trajectory clusters and a next-quarter NPS drop forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from reviewpulse.functions import numbers, periods, scoring
from reviewpulse.operators.tally import nps_score, tally
from reviewpulse.plans.sql_common import RATED_CTE, with_ctes
from reviewpulse.session import computed_once


def app_trajectory_clusters(reviews: DataFrame, k: int = 4, segments: int = 12, min_months: int = 6,
                            seed: int = 11) -> DataFrame:
    """Group apps by the shape of their monthly NPS over their own lifetime.

    Each app's active span (first to last reviewed month) is cut into
    ``segments`` equal parts; the pooled NPS of each part, centred on the
    app's own mean, forms a shape vector that k-means clusters.  Apps with
    fewer than ``min_months`` reviewed months have no shape and are left out.
    Per app the work is bounded by its months, never by its reviews.
    """
    dated = reviews.where(F.col("review_date").isNotNull() & F.col("app_name").isNotNull())
    monthly = tally(dated.withColumn("mi", periods.month_index("review_date")), ["app_name", "mi"])
    span = monthly.groupBy("app_name").agg(F.min("mi").alias("lo"), F.max("mi").alias("hi"),
                                            F.count(F.lit(1)).alias("months"))
    m = monthly.join(span.where(F.col("months") >= min_months), "app_name")
    seg = F.least(F.floor((F.col("mi") - F.col("lo")) * segments / (F.col("hi") - F.col("lo") + 1)),
                  F.lit(segments - 1)).cast("int")
    parts = (m.withColumn("seg", seg).groupBy("app_name", "seg")
             .agg(F.sum("reviews").alias("n"), F.sum("promoters").alias("p"), F.sum("detractors").alias("d")))
    parts = parts.withColumn("s", 100.0 * (F.col("p") - F.col("d")) / F.col("n"))
    wide = parts.groupBy("app_name").pivot("seg", list(range(segments))).agg(F.first("s"))
    cols = [str(i) for i in range(segments)]
    # Segments without reviews take the app's mean, so they add no shape.
    mean = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols) / \
        sum(F.col(c).isNotNull().cast("int") for c in cols)
    wide = wide.withColumn("_mean", mean)
    shape = wide.select("app_name", "_mean", *[(F.coalesce(F.col(c), F.col("_mean")) - F.col("_mean")).alias(f"s{c}")
                                              for c in cols])
    features = VectorAssembler(inputCols=[f"s{c}" for c in cols], outputCol="features").transform(shape)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    first_half = sum(F.col(f"s{c}") for c in cols[: segments // 2]) / (segments // 2)
    second_half = sum(F.col(f"s{c}") for c in cols[segments // 2:]) / (segments - segments // 2)
    return clustered.join(span, "app_name").select(
        "app_name", "cluster", "months",
        F.round("_mean", 1).alias("mean_nps"),
        F.round(second_half - first_half, 1).alias("late_minus_early"))


def nps_drop_forecast(reviews: DataFrame, releases: DataFrame, apps: DataFrame,
                      min_reviews: int = 20, drop_points: float = 5.0) -> DataFrame:
    """Probability that each app's NPS falls by ``drop_points`` or more next quarter.

    Features per app and quarter come from reviews (volume, NPS, its change,
    detractor share, mean polarity), releases (count in the quarter) and the
    catalog (store rating, free or paid).  The label is whether the next
    reviewed quarter of the same app scored ``drop_points`` lower.  Training
    uses every app-quarter whose next quarter is known; the latest quarter of
    each app is scored.  Windows are partitioned by app over quarter rows.
    """
    q = (reviews.where(F.col("review_date").isNotNull() & F.col("app_name").isNotNull())
         .withColumn("qi", periods.quarter_index("review_date")))
    t = tally(q, ["app_name", "qi"]).where(F.col("reviews") >= min_reviews)
    t = t.select("app_name", "qi", "reviews", nps_score().alias("nps"),
                 (F.col("detractors") / F.col("reviews")).alias("detractor_share"),
                 F.coalesce((F.col("polarity_sum") / F.col("polarity_n")).cast("double"), F.lit(0.0)).alias("polarity"))
    # A release may be logged twice.
    rel = (releases.select("app_name", "release_date", "version_name").distinct()
           .select("app_name", periods.quarter_index("release_date").alias("qi"))
           .groupBy("app_name", "qi").agg(F.count(F.lit(1)).alias("releases")))
    w = Window.partitionBy("app_name").orderBy("qi")
    feats = (t.join(rel, ["app_name", "qi"], "left").fillna({"releases": 0})
             .withColumn("prev_nps", F.lag("nps").over(w))
             .withColumn("change", F.coalesce(F.col("nps") - F.col("prev_nps"), F.lit(0.0)))
             .withColumn("next_nps", F.when(F.lead("qi").over(w) == F.col("qi") + 1, F.lead("nps").over(w)))
             .withColumn("is_latest", F.lead("qi").over(w).isNull()))
    listing = apps.select("app_name", F.when(F.isnan("rating") | (F.col("rating") > 5), None)
                          .otherwise(F.col("rating")).alias("store_rating"),
                          (F.col("type") == "Paid").cast("double").alias("paid"))
    # Written out, so that the passes of both fits read quarters and not reviews.
    feats = computed_once(feats.join(listing, "app_name", "left")
                          .fillna({"store_rating": 0.0, "paid": 0.0})
                          .withColumn("log_reviews", F.log1p("reviews")))
    inputs = ["log_reviews", "nps", "change", "detractor_share", "polarity", "releases", "store_rating", "paid"]
    labelled = feats.where(F.col("next_nps").isNotNull()).withColumn(
        "label", ((F.col("nps") - F.col("next_nps")) >= drop_points).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=50, regParam=0.01)])
    latest = feats.where("is_latest")
    quarter = F.concat((F.floor(F.col("qi") / 4)).cast("string"), F.lit("-Q"),
                       (F.col("qi") % 4 + 1).cast("string")).alias("quarter")
    # Out-of-time holdout: the latest fifth of labelled quarters is scored
    # by a model trained on the quarters before it.
    cutoff = labelled.agg(F.percentile_approx("qi", 0.8)).scalar()
    train = labelled.where(F.col("qi") < cutoff) if cutoff is not None else labelled.limit(0)
    test = labelled.where(F.col("qi") >= cutoff) if cutoff is not None else labelled.limit(0)
    if train.isEmpty():
        # Too little history to learn from: the latest quarters, unscored.
        return latest.select("app_name", quarter, F.col("nps").alias("nps_score"),
                             F.lit(None).cast("double").alias("drop_probability"),
                             F.lit(None).cast("boolean").alias("predicted_drop"),
                             F.lit(None).cast("double").alias("holdout_auc"))
    model = pipeline.fit(train)
    auc = None
    if not test.isEmpty() and test.select("label").distinct().count() == 2:
        auc = round(BinaryClassificationEvaluator().evaluate(model.transform(test)), 4)
    model = pipeline.fit(labelled)  # the forecast learns from the held-out quarters too
    p = vector_to_array("probability")[1]
    return model.transform(latest).select(
        "app_name", quarter, F.col("nps").alias("nps_score"), F.round(p, 4).alias("drop_probability"),
        (p >= 0.5).alias("predicted_drop"), F.lit(auc).cast("double").alias("holdout_auc"))
