"""End-to-end jobs that read tables, apply operators, write the results and log their runs.

Every job can be rerun after a failure and produces the same result as an uninterrupted run.
"""
