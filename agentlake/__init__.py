"""agentlake: Spark jobs for the data around a tool-calling data assistant.

The package answers workforce and customer-service questions over business
tables, and turns the assistant's own records (messages, memory notes, chat
requests, model calls, tool catalogs, captured tool-server responses, skill
documents and task plans) into tables that a data team can query at scale.

Layout:

* ``sources``   -- declared schemas, table loaders, catalog views, stores, ingest.
* ``functions`` -- shared column expressions (Python-compatible strip, JSON checks).
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- one job per named query: load tables, apply operators.
* ``streaming`` -- Structured Streaming versions of the stateful jobs.
"""

__version__ = "0.1.0"
