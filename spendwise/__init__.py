"""spendwise: retail GMV and marketing-spend analytics on Apache Spark.

The package cleans raw order-line exports, adds payday and sale-day
features, shares each month's marketing budget among product
sub-categories in proportion to their gross merchandise value (GMV),
encodes categorical columns, trains a random forest that predicts the GMV
of an order line, and scores requests in batches or as a stream.

Everything is expressed with DataFrame, MLlib and Structured Streaming
APIs so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
