"""Statistical models that are fitted on Spark and persisted for later use."""
