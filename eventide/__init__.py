"""Event analytics on Spark.

Validates and encodes ingested JSON events, decodes the keyed record log, lands
bronze events, keeps per-minute counts (final and running), answers activity
metrics over those counts, and checks, audits and backfills its own output.

Everything is expressed as DataFrame transformations so that the same code runs
on a laptop and on a large cluster; the few jobs that write tables take their
target locations as arguments.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
