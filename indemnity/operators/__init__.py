"""DataFrame-to-DataFrame operators: conform, validate, heal, marts and reports."""
