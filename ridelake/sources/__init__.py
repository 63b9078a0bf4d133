"""Readers of the landed raw data: the landing log, raw trip rows, zone lookup."""
