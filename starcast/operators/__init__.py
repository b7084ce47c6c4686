"""DataFrame-to-DataFrame building blocks: features, models, evaluation and search."""
