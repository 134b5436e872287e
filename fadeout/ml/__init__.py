"""Churn models on Spark MLlib: encoding, training, tuning, evaluation and explanation."""
