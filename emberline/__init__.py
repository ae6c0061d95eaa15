"""PySpark analytics and machine learning jobs, from raw file ingestion to prediction monitoring."""

__version__ = "0.1.0"
