"""DataFrame-in, DataFrame-out operators of the transfer study."""
