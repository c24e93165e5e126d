"""Spark jobs for a home sample collection laboratory's back office.

Bookings, collection tasks, field tracking, incentives, reports, payments and invoices are
kept as whole tables and streams; every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
