"""Sources: input tables and the decoding of landed API responses."""
