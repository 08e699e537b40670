"""Machine learning models. Rows are tagged as training or held out for unbiased evaluation."""
