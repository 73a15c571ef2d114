"""Batch jobs that read input paths and write to an output directory.

Each job writes only to named subdirectories of its output directory and returns its main result
as saved.
"""
