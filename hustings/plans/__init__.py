"""Ready-to-run jobs.

Each takes a SparkSession and a data folder (see `hustings.sources.tables`) and returns a DataFrame.
Study parameters are keyword arguments, with defaults in `hustings.plans.study`.
Jobs that write data take an `output` folder, which defaults to a scratch folder.

Each module has a matching `<module>_sql.py` with DuckDB reference queries for the tests.
"""
