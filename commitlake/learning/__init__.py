"""Machine learning and heuristic models. Features are Spark aggregates, and models are trained with Spark ML."""
