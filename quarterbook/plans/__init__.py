"""Jobs and reports. Each takes a Spark session and a data folder and returns a DataFrame.

Jobs that write data take an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. The accompanying `.sql` files are reference implementations in DuckDB SQL,
and the tests compare their results with Spark's.
"""
