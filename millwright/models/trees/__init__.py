"""Random forests and boosted trees, trained on statistics aggregated across partitions."""
