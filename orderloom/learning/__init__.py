"""Machine learning models. Spark jobs train each on data from before a cutoff and score with the saved model."""
