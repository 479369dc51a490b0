"""PySpark pipelines that build retail sales tables from invoice exports and files."""

__version__ = "0.1.0"
