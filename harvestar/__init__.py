"""harvestar: load agricultural census dumps, food price indexes and daily oil prices
into a star schema with Spark, and publish reports over it.

Subpackages:

- ``sources``: table, CSV, workbook and JDBC readers and writers, and the table store.
- ``functions``: column expressions that clean and parse publisher text.
- ``operators``: reusable DataFrame operators (keyed writes, id assignment, reshaping, star joins).
- ``plans``: the load jobs, views and reports, one module per subject.
- ``streaming``: Structured Streaming versions of the load jobs.
"""

__version__ = "0.1.0"
