"""Schedulable jobs. Each takes input DataFrames and the paths of any outputs it writes."""
