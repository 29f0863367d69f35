"""Machine learning models: training, saving, loading and inference."""
