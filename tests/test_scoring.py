from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from cardflow.plans.feed import SCORING_CUT_MS, fraud_scorer_train
from cardflow.sources import tables


def test_scores_cover_later_rows_and_rank_fraud_first(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = fraud_scorer_train(spark, base).cache()
    feed = tables.feed(spark, base)
    later = feed.filter(F.col("ts_ms") >= SCORING_CUT_MS)
    assert scores.count() == later.count() == scores.select("seq").distinct().count()
    assert scores.join(later, "seq", "left_anti").count() == 0
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    labels = tables.chargebacks(spark, base).select("seq").distinct().withColumn("label", F.lit(1.0))
    labelled = scores.join(labels, "seq", "left").fillna(0.0, ["label"])
    assert labelled.agg(F.sum("label")).first()[0] >= 50
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    assert auc >= 0.85
