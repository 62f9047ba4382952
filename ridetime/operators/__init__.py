"""DataFrame-in, DataFrame-out operators of the travel-time pipeline."""
