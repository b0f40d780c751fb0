"""Majority voting, pairwise agreement and top-N ranking for predictions from multiple models.

The input has one row per customer (``key``) and ``model_name``, e.g. from ``get_latest_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.encoding import indicator


def compute_majority_vote(predictions_df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, models, votes, mean_score, prediction)``, predicting 1 on a strict majority."""
    return (
        predictions_df.groupBy(key)
        .agg(
            F.count("*").alias("models"),
            F.count_if(F.col("prediction") == 1).alias("votes"),
            F.avg("score").alias("mean_score"),
        )
        .withColumn("prediction", indicator(2 * F.col("votes") > F.col("models")))
    )


def compute_pairwise_agreement(predictions_df: DataFrame, key: str) -> DataFrame:
    """Build a 2x2 contingency table of predictions for each model pair over their shared customers.

    Customers are first counted by their combination of model predictions (``ballot``), so pairs
    are exploded once per distinct combination rather than once per customer.
    """
    combination_counts_df = (
        predictions_df.groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "prediction"))).alias(
                "ballot"
            )
        )
        .groupBy("ballot")
        .agg(F.count("*").alias("customers"))
    )
    remaining_predictions = F.slice("ballot", F.col("place") + 2, F.size("ballot"))

    def count_customers(prediction_a: int, prediction_b: int) -> Column:
        matches = (F.col("a.prediction") == prediction_a) & (
            F.col("b.prediction") == prediction_b
        )
        return F.sum(F.when(matches, F.col("customers")).otherwise(0))

    return (
        combination_counts_df.select("*", F.posexplode("ballot").alias("place", "a"))
        .select("customers", "a", F.explode(remaining_predictions).alias("b"))
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            count_customers(1, 1).alias("both_1"),
            count_customers(1, 0).alias("only_a"),
            count_customers(0, 1).alias("only_b"),
            count_customers(0, 0).alias("both_0"),
            (
                (count_customers(1, 1) + count_customers(0, 0)) / F.sum("customers")
            ).alias("agreement"),
        )
    )


def get_top_scores(
    scores_df: DataFrame, group_cols: Sequence[str], key: str, top_n: int
) -> DataFrame:
    """Return each group's ``top_n`` highest scores as ``(*group_cols, place, key, score)``.

    Ties are broken by ascending key. Spark rewrites the row number filter as a per-task limit
    before the shuffle, for ``top_n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("score"), key)
    )
    return scores_df.select(*group_cols, rank.alias("place"), key, "score").filter(
        F.col("place") <= top_n
    )
