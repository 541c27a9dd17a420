"""Entry points for all analyses, each callable as ``query(spark, folder)``.

Queries that depend on dates, windows or the seed take ``Settings`` as a third argument.

Given a folder with the five raw tables, a query cleans the data it needs on the fly. Queries that
read only cleaned data (all except ``profiling``, ``cleaning``, ``jobs`` and ``streams``) also
accept the root of a persisted Silver layer. Prefer that when running several queries on large data.
"""
