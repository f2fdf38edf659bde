"""regnest: Spark jobs that turn business-register extracts into research tables.

Nested company records become panel tables, published filings become one flat
row each, XBRL annual reports become long facts and company-by-tag accounts,
and Danish names and codes get English equivalents.  Every job is a
DataFrame → DataFrame function, so it runs the same on a laptop and a cluster.
"""

__version__ = "0.1.0"
