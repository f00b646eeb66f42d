"""Compositions of operators into runs: the batch lakehouse job and incremental loading."""
