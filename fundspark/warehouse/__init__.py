"""Build, validate, publish, update and report on the star schema."""
