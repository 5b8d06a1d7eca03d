"""Functions from DataFrames to DataFrames. They neither start a session nor touch storage."""
