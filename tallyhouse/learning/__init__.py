"""Machine learning models trained on the processed sales lines and evaluated on holdout periods."""
