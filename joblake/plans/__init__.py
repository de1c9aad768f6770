"""Plans: named end-to-end jobs over a folder of input tables."""
