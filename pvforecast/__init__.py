"""Fleet-scale solar generation forecasting on Spark.

Weather forecasts are flattened into a versioned archive, meter readings are
rolled up to hourly actuals, the two are joined into training and scoring sets,
a bagged boosted-tree model is fitted with Spark ML, and predictions are capped
and gap-filled into stored forecast rows. Every step is a DataFrame operator.
"""

__version__ = "0.1.0"
