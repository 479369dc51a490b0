"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains the datasets in `schemas.DATASET_SCHEMAS`, each as `<name>.parquet`. A
query that runs a job uses new tables and directories in scratch space and returns the job's output.
"""
