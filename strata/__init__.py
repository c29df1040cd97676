"""strata: a layered (bronze / silver / gold) sales warehouse built on Spark DataFrames.

CRM and ERP extracts land unchanged in bronze; silver cleans, deduplicates and keeps
type 2 history of customers and their countries; gold publishes a star schema and the
reports built on it. Every step is a DataFrame transformation made of Spark's
built-in expressions, so Catalyst can push filters down, prune columns and plan
shuffles for the whole job.
"""

__version__ = "0.1.0"
