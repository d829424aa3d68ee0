"""Job entry points. Each takes a SparkSession and the input table folder and returns a DataFrame.

Jobs that also write tables or files take an `output_dir`, which defaults to a new folder under
`spark.checkpoint.dir`.
"""
