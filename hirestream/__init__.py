"""hirestream: job-posting ingest and reporting as Spark DataFrame operators.

Captured responses of job sources (an applicant-tracking system, a job
board, a search-result card page), of a company register and of liveness
checks are turned into clean keyed tables of postings and employers:
extraction, merging and first-wins deduplication, normalisation, tagging,
employer resolution, keyed upserts, expiry sweeps and data-quality reports,
for many employers at once, in batch or as a stream.
"""

__version__ = "0.1.0"
