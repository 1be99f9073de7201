"""monthcast: monthly store x product demand forecasting on Spark.

The library turns a raw monthly sales feed into a keyed panel, audits it,
derives causal time-series features, trains one global gradient-boosted
model per forecast horizon with Spark MLlib, forecasts several months ahead
and scores forecasts against naive baselines.  Every step is a DataFrame
transformation, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
