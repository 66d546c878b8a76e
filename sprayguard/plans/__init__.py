"""End-to-end jobs: each reads the input tables of a folder and returns a result DataFrame."""
