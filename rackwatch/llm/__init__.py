"""Text operators for preparing language-model training data, each a DataFrame function."""
