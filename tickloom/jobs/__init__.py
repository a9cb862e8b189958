"""Jobs that take DataFrames as input and write to a store, a broker or a folder.

A job's `load` argument names one unit of work, such as a date. Jobs are idempotent: rerunning with the same
name completes an interrupted run without creating duplicates.
"""
