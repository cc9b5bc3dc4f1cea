"""Compositions of the operators: the batch job and the named queries."""
