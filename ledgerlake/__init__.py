"""ledgerlake: Spark jobs that turn report-shaped accounting and treasury
workbooks into typed dimension and fact tables.

The package is organised by what each layer does:

* ``sources``    - reading the decoded sheet archive, landed files and workbooks
* ``functions``  - Column-level helpers (codes, names, dates, rates, casts)
* ``operators``  - DataFrame operators over the sheet grid and over tables
* ``plans``      - feed declarations, the table jobs and the batch lifecycle
* ``streaming``  - picking up landed workbooks with Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
