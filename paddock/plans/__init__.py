"""The warehouse's jobs: each takes (spark, input folder) and returns a DataFrame."""
