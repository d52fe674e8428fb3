"""revsight: review analytics on Spark.

Builds product and product-month feature tables with a sales-drop risk label
from raw review exports, profiles review tables, trains and scores risk and
sentiment classifiers with preprocessing fitted on training rows only, and
monitors data drift and model quality between two snapshots.

Everything is expressed with Spark DataFrames, Spark SQL functions and
``pyspark.ml`` stages, so the same code runs on a laptop and on a cluster.
"""

from revsight.session import build_session, prepare_session, work_path

__all__ = ["build_session", "prepare_session", "work_path"]
