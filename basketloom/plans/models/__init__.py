"""Spark MLlib models: the win-rate study, a review classifier and an order forecast."""
