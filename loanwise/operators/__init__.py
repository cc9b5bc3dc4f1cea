"""DataFrame operators of the loan job: each takes and returns lazy DataFrames."""
