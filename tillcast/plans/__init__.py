"""Batch jobs.

Every job takes a session and a `source` location (see `tillcast.sources.tables`) and returns its result
as a DataFrame. Jobs that write files also take an `output` folder, which defaults to a new folder
in the session's workspace. Where a result can be defined exactly, a `.sql` file named after the job
and stored next to it provides a reference implementation (see `tillcast.plans.crosscheck`).
"""
