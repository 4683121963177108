"""Query patterns shared by the operators: checkpoints, skew joins, global ordering, pair search."""
