"""DataFrame transformations. Most take `by`, the grouping columns."""
