"""Activity analytics and churn prediction for a music service, built on PySpark."""

__version__ = "0.1.0"
