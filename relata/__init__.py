"""relata: spreadsheet-style statistical reports to a queryable star schema on Spark.

Delivered report files (bronze) are decoded, framed and cleaned into typed wide rows (silver),
reshaped into a location / metric / fact star (gold), and queried for rankings, group totals
and chart tables. Every step is a DataFrame transformation, so one job serves one small report
or millions of them.
"""

__version__ = "0.1.0"
