"""Statistical and machine learning models: sketches, regression, prediction and clustering."""
