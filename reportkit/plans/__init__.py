"""Reports and data-quality jobs composed from the operators.

Every job function takes ``(spark, source_dir)`` first and reads the source tables
from that folder (or the catalog); the remaining keyword arguments fix the period or
run date and default to the standing report configuration.
"""
