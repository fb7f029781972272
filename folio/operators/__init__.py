"""DataFrame-to-DataFrame operators: dump parsing, normalisation, integrity, reports."""
