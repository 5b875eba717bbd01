"""DataFrame operators: reports, checks, changes, insert evaluation and ordering."""
