"""Model-selection jobs: the accuracy gate per training run and model win counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.readings import threshold_label
from innkeep.sources.tables import read_table

ACCURATE_ABOVE = 8


def best_score_gate(spark: SparkSession, data_dir: str, threshold: int = ACCURATE_ABOVE) -> DataFrame:
    """Per run: the best accuracy and 'accurate' when it is above the threshold."""
    scores = read_table(spark, data_dir, "model_scores")
    best = scores.groupBy("run_id").agg(F.max("accuracy").alias("best_accuracy"))
    return best.withColumn("decision", threshold_label("best_accuracy", threshold, "accurate", "inaccurate"))


def model_win_counts(spark: SparkSession, data_dir: str, threshold: int = ACCURATE_ABOVE) -> DataFrame:
    """Per model: runs entered, runs won (ties shared) and wins of runs above the threshold."""
    scores = read_table(spark, data_dir, "model_scores")
    per_model = scores.groupBy("run_id", "model").agg(F.max("accuracy").alias("own_best"))
    best = F.max("own_best").over(Window.partitionBy("run_id"))
    tagged = per_model.withColumn("best", best)
    won = F.col("own_best") == F.col("best")
    return tagged.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(won).alias("wins"),
        F.count_if(won & (F.col("best") > threshold)).alias("accurate_wins"))


BEST_SCORE_GATE_SQL = """
SELECT run_id, max(accuracy) AS best_accuracy,
       CASE WHEN max(accuracy) > 8 THEN 'accurate' WHEN max(accuracy) <= 8 THEN 'inaccurate' END AS decision
FROM model_scores GROUP BY run_id
"""

MODEL_WIN_COUNTS_SQL = """
WITH m AS (SELECT run_id, model, max(accuracy) AS own FROM model_scores GROUP BY ALL),
     b AS (SELECT run_id, max(accuracy) AS best FROM model_scores GROUP BY ALL)
SELECT model, count(*) AS runs, count(*) FILTER (WHERE own = best) AS wins,
       count(*) FILTER (WHERE own = best AND best > 8) AS accurate_wins
FROM m JOIN b USING (run_id) GROUP BY model
"""
