"""Next-close direction forecast: will a symbol's next close be higher?

Features are computed per symbol with windows over its trading-day history
(at most one row per date, so each window partition is bounded by the
calendar): the last 1-, 5- and 20-day returns, 10-day volatility of daily
returns and the close's position in its 20-day range. The label is whether the next quoted close
is above today's. A logistic regression is fitted with Spark ML on the days
before a cutoff and scored on the days from the cutoff on, so the reported
accuracy is measured on held-out, later data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickfold.functions.dates import as_date

FEATURES = ["ret_1", "ret_5", "ret_20", "vol_10", "range_pos_20"]


def direction_features(quotes: DataFrame) -> DataFrame:
    """``symbol, trade_date, close``, the feature columns and ``label``
    (1.0 when the next close is higher, 0.0 when not, null on the last day).
    Features are null where the history is too short for them."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    last10 = w.rowsBetween(-9, Window.currentRow)
    last20 = w.rowsBetween(-19, Window.currentRow)
    base = quotes.select(
        "symbol",
        "trade_date",
        "close",
        F.lag("close", 1).over(w).alias("c1"),
        F.lag("close", 5).over(w).alias("c5"),
        F.lag("close", 20).over(w).alias("c20"),
        F.lead("close", 1).over(w).alias("next_close"),
        F.min("close").over(last20).alias("lo20"),
        F.max("close").over(last20).alias("hi20"),
    )
    daily = base.withColumn("ret_1", F.col("close") / F.col("c1") - 1.0)
    spread = F.col("hi20") - F.col("lo20")
    return (
        daily.withColumn("vol_10", F.stddev_samp("ret_1").over(last10))
        .select(
            "symbol",
            "trade_date",
            "close",
            "ret_1",
            (F.col("close") / F.col("c5") - 1.0).alias("ret_5"),
            (F.col("close") / F.col("c20") - 1.0).alias("ret_20"),
            "vol_10",
            F.when(spread > 0, (F.col("close") - F.col("lo20")) / spread).otherwise(F.lit(0.5)).alias("range_pos_20"),
            F.when(F.col("next_close").isNotNull(), (F.col("next_close") > F.col("close")).cast("double")).alias(
                "label"
            ),
        )
    )


def close_direction_forecast(quotes: DataFrame, cutoff, max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Fit on days before ``cutoff``, predict days from ``cutoff`` on.

    Returns ``symbol, trade_date, close, prob_up, predicted_up, actual_up``
    (``actual_up`` is null on a symbol's last day). Days without a full
    20-day look-back are returned too, with a null prediction.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    day = F.lit(as_date(cutoff))
    feats = direction_features(quotes)
    full = F.col("ret_20").isNotNull() & F.col("vol_10").isNotNull()
    train = feats.where((F.col("trade_date") < day) & F.col("label").isNotNull() & full)
    test = feats.where(F.col("trade_date") >= day)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="error"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test.where(full)).select(
        "symbol",
        "trade_date",
        "close",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("actual_up"),
    )
    unknown = test.where(~full).select(
        "symbol", "trade_date", "close", F.lit(None).cast("double").alias("prob_up"),
        F.lit(None).cast("boolean").alias("predicted_up"), (F.col("label") == 1.0).alias("actual_up"),
    )
    return scored.unionByName(unknown)


def forecast_accuracy(predictions: DataFrame) -> DataFrame:
    """Held-out accuracy, and the accuracy of always predicting the more
    frequent outcome of the same days, over predicted rows with a known
    outcome."""
    known = predictions.where("actual_up is not null and predicted_up is not null")
    return known.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col("actual_up").cast("double")), 1.0 - F.avg(F.col("actual_up").cast("double"))).alias(
            "majority_accuracy"
        ),
    )
