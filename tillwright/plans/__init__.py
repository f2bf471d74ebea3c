"""Table-level jobs: each reads the lake tables under a root folder and returns a DataFrame."""
