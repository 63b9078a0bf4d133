"""Query plans: trip table construction, analyses, benchmarks, evidence report."""
