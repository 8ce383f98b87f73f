"""PySpark jobs for news corpora and the tables, graphs and streams around them."""

__version__ = "0.1.0"
