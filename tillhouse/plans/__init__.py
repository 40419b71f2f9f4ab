"""Batch jobs that chain operators, write the results to the warehouse and log their progress."""
