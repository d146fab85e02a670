"""starloom: a retail star-schema warehouse built from PySpark DataFrame jobs.

Raw extracts are typed and trimmed into staging tables, lookups keep type-2
history, history versions become enriched dimensions, order lines and returns
become facts, and one-row KPI marts, usage reports, lineage analytics and data
tests are computed over them.  Every job is a DataFrame-to-DataFrame function;
storage and the clock are passed in.
"""

__version__ = "0.1.0"
