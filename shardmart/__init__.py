"""shardmart: a Spark-native retail warehouse and mart engine.

It turns sharded, denormalised pet-shop sale rows into a snowflake schema,
audits warehouse constraints, and builds the product, customer, time, seller
and product-quality marts with their reports.  Every step is a DataFrame plan
made of Spark's built-in operators, so it scales out with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
