"""Veragauge: evaluate the quality of model-generated data with Spark.

``functions`` provides column expressions, ``operators`` and ``learning`` provide DataFrame
transformations, ``sources`` reads and writes tables, ``jobs`` and ``streaming`` update warehouse
tables, and ``plans`` applies these components to a directory of input tables.
"""

__version__ = "0.2.0"
