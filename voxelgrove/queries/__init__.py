"""Built-in queries over a data folder containing the tables defined in `sources.tables`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write files also accept an `output`
path, which defaults to a new folder under `spark.checkpoint.dir`. Where the result can be specified
exactly, a `<NAME>_SQL` constant next to the function holds the equivalent DuckDB SQL.
"""
