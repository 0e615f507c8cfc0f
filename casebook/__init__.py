"""casebook: a Spark engine for a registry of NGOs and the funding cases they post.

The registry holds two tables, ``ongs`` (registered organisations) and
``incidents`` (their funding cases), plus append-only logs of the HTTP
requests a web front end receives (sign-ups, case posts, deletes, logins,
feed reads and profile reads).  Every job here answers or applies a whole
log of such requests at once with DataFrame operations, so the same code
serves a few thousand rows in a test and billions of rows on a cluster.

Layout:

* ``casebook.functions`` - column expressions (parsing, money, ids, rules).
* ``casebook.sources``   - table scans, JSON landing, exports and JDBC.
* ``casebook.operators`` - reusable DataFrame operators (joins, numbering,
  constraints, reads and writes of the registry).
* ``casebook.plans``     - the end-to-end jobs, one function per job.
* ``casebook.streaming`` - the same jobs over logs read as streams.
"""

__version__ = "0.1.0"
