"""amlwatch: anti-money-laundering transaction monitoring on Apache Spark.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
the whole job: detection rules, customer risk scores, compliance reports,
exposure and trend figures, data-quality checks, drift monitoring and
streaming alert feeds over the customers, transactions and alerts tables.
"""

__version__ = "0.1.0"
