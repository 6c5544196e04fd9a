"""Batch jobs that apply operators to their inputs and write the results to a tracking store or an output folder.

Every job validates its parameters before writing and is safe to rerun after a failed or successful run.
"""
