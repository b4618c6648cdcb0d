"""Customer-value operators: DataFrames in, DataFrames out."""
