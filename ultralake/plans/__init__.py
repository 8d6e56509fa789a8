"""Job definitions. Each reads its tables from a source, runs operators and returns a DataFrame.

A job is a function of `(spark, source)`, where `source` is a folder of `<table>.parquet` exports
or a `Warehouse`; jobs that read landing files take a `LandingFolder` instead of a `Warehouse`.
Jobs that write tables also take the `location` of the target warehouse. If it is omitted, they
create a new warehouse in the session's checkpoint directory.
"""
