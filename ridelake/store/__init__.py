"""The loaded trip table, zone dimension and load manifest, and the jobs that load them."""
