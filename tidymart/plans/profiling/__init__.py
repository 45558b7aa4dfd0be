"""Raw table profiling: columns, missing values, duplicates, timestamps, distributions and approximate statistics."""
