"""A win/loss model for strategy trades, trained on bars before each entry.

Each trade of a valid strategy (from the sweep) gets features that use only
bars before its entry:

* ``ret_hour``: return of the entry open over the open 60 bars earlier,
  joined on ``seq - 60``;
* ``range_hour``: high minus low of the previous 64-bar block, relative to
  the entry open, joined on the block id;
* the trade's own arguments: side, take-profit and stop-loss distances,
  each also relative to that range, and the entry hour.

Closed trades are labelled won or lost. The model is a Spark ML logistic
regression trained on the earlier 80% of closed trades by entry time and
evaluated on the later 20% (area under ROC and accuracy); the open trades are
then scored with their probability of winning. Every step is a join or an
ML stage over distributed data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.operators.entries import SERIES
from barlab.operators.touch import seq_block

FEATURES = ["is_buy", "tp", "sl", "tp_rel", "sl_rel", "ret_hour", "range_hour", "hour"]
SERIES_COLS = list(SERIES)


def trade_features(resolved: DataFrame, bars: DataFrame, strategies: DataFrame) -> DataFrame:
    """Features from bars before entry, plus ``label`` (1 won, 0 lost, NULL open)."""
    before = bars.select(*SERIES_COLS, (F.col("seq") + 60).alias("entry_seq"), F.col("open").alias("_open_before"))
    block = bars.groupBy(*SERIES_COLS, seq_block(F.col("seq"), 64).alias("_blk")).agg(
        (F.max("high") - F.min("low")).alias("_range")
    )
    prior = block.select(*SERIES_COLS, (F.col("_blk") + 1).alias("_blk"), "_range")
    args = strategies.select("strategy_id", F.col("take_profit").alias("tp"), F.col("stop_loss").alias("sl"))
    t = (
        resolved.withColumn("_blk", seq_block(F.col("entry_seq"), 64))
        .join(before, [*SERIES_COLS, "entry_seq"], "left")
        .join(prior, [*SERIES_COLS, "_blk"], "left")
        .join(args, "strategy_id", "left")
    )
    open_price = F.col("open_price").cast("double")
    rng = F.coalesce(F.col("_range").cast("double"), F.lit(0.0))
    return t.select(
        "strategy_id", *SERIES_COLS, "entry_seq", "entry_time",
        (F.col("type") == "buy").cast("double").alias("is_buy"),
        F.col("tp").cast("double").alias("tp"),
        F.col("sl").cast("double").alias("sl"),
        (F.col("tp") / (rng + 0.01)).alias("tp_rel"),
        (F.col("sl") / (rng + 0.01)).alias("sl_rel"),
        F.coalesce(open_price / F.col("_open_before").cast("double") - 1, F.lit(0.0)).alias("ret_hour"),
        (rng / open_price).alias("range_hour"),
        F.hour("entry_time").cast("double").alias("hour"),
        F.when(F.col("exit_seq").isNull(), F.lit(None)).otherwise((F.col("utility_pips") > 0).cast("double")).alias("label"),
    )


def train_and_score(features: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, dict]:
    """Fit on the earlier closed trades, evaluate on the later ones, score the open ones.

    Returns the scored open trades (``p_win``) and the held-out metrics. The
    split point is one approximate quantile of entry time.
    """
    closed = features.where(F.col("label").isNotNull())
    micros = F.unix_micros(F.col("entry_time").cast("timestamp"))
    cut = closed.select(micros.alias("m")).approxQuantile("m", [1.0 - holdout], 0.001)
    if not cut:
        raise ValueError("no closed trades to learn from")
    is_train = micros <= F.lit(int(cut[0]))
    train, test = closed.where(is_train), closed.where(~is_train)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    evaluated = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(evaluated)
    acc_row = evaluated.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("base_rate"),
        F.count(F.lit(1)).alias("test_rows"),
    ).first()
    metrics = {
        "auc": float(auc),
        "accuracy": float(acc_row["accuracy"] or 0.0),
        "base_rate": float(acc_row["base_rate"] or 0.0),
        "test_rows": int(acc_row["test_rows"]),
        "train_rows": int(train.count()),
    }
    opened = features.where(F.col("label").isNull())
    scored = model.transform(opened).select(
        "strategy_id", *SERIES_COLS, "entry_seq", "entry_time",
        vector_to_array("probability")[1].alias("p_win"),
    )
    return scored, metrics
