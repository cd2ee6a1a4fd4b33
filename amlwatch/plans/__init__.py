"""Jobs over a folder of tables: read the inputs, run the operators, write results.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, where
``tables_dir`` holds ``customers.parquet``, ``txns.parquet`` and
``alerts.parquet``.
"""
