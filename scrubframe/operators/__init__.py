"""DataFrame operators: redaction, keys, sampling, screening, queries and reports."""
