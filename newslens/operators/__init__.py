"""DataFrame-to-DataFrame transformations. Operators do not take input or output paths."""
