"""Models of the star schema and the analytics built on it. Each function takes
and returns DataFrames and triggers no Spark action."""
