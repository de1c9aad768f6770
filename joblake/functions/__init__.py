"""Functions: declared record models and the column expressions built from them."""
