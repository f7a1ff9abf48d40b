"""Every job and report, exposed as a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is read-only, and is either a warehouse or a directory of `<name>.parquet` input tables. Jobs that write
use a temporary warehouse and return the output read back from it. Streaming jobs read their input table in
micro-batches.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
