"""Compositions of the operators: the full refresh, the incremental run, and the jobs built on them."""
