"""ML models for funds and investors. Features, training and scoring all run on the cluster."""
