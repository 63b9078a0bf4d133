"""Row-level operators: normalisation of raw rows, cleaning rules, analysis scope."""
