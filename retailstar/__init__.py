"""A near-real-time retail sales warehouse on Spark.

Landed point-of-sale lines are validated, enriched with the product master
record in force when they landed and with the customer master, and loaded
into a star of three dimensions (product, customer, time) and a sales fact.
Bad lines are quarantined with a reason.  Loads are replay-safe, run as a
batch or as a Structured Streaming job, and the star feeds a set of reports
and integrity checks.
"""

from retailstar.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
