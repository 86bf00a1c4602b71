"""larkspur: warehouse, feature and stream jobs for a live-streaming shop, written on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions (``operators``, ``functions``),
readers and writers (``sources``), end-to-end jobs over the shop's tables (``plans``) and
Structured Streaming jobs (``streaming``). Every job reads its tables from a folder given as an
argument and leaves the physical plan to Catalyst and adaptive execution.
"""

from larkspur.workspace import build_session, read_table, work_dir

__all__ = ["build_session", "read_table", "work_dir"]
