"""Restaurant order and kitchen workload analytics on Apache Spark."""

__version__ = "0.1.0"
