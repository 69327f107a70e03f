"""particula: hourly particulate forecasting on Spark.

Turns landed air-quality readings into outlier-trimmed, sensor-averaged hourly
series per zone, joins them to hourly weather, builds lag, trailing-mean,
calendar and cyclical features, and trains, saves, applies and scores a
random-forest model on a chronological holdout. Every step is a Spark
DataFrame plan or a pyspark.ml stage, so the same code runs on a laptop and on
a cluster.
"""

__version__ = "0.1.0"
