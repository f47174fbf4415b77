"""PySpark library for ingesting, auditing and analysing student activity on a learning portal."""

__version__ = "0.1.0"
