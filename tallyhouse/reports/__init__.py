"""Sales reports built on the processed sales lines."""
