"""Named queries over a folder of tables.

Each function takes ``(spark, folder)``, where ``folder`` holds one
``<table>.parquet`` per input table, reads what it needs and returns the
result DataFrame with the query's published columns. Parameters that a
query needs beyond its tables take the defaults in ``common``. Beside each
query, where its result can be stated in SQL, a ``*_SQL`` constant states it
for DuckDB over views named after the tables; the tests compare the two.
"""
