"""Table-agnostic DataFrame transformations that take column names as arguments."""
