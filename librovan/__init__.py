"""librovan: catalogue and circulation analytics for a mobile library, on Spark.

The library cleans three flat staging extracts (catalogue, bus stops, loans)
into fifteen typed tables, audits their declared keys and rules, answers
catalogue and circulation reports, decides loan, reservation and return
requests in bulk, and keeps derived values (read counts, post screening,
copy withdrawal stamps) current in batch or streaming form.  Everything is
expressed with DataFrame operations so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
