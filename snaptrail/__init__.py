"""snaptrail: snapshot change analytics on Spark.

A register (any keyed table) is landed as periodic full snapshots.  snaptrail
catalogues the landed files, cleans them into typed snapshots, classifies every
record of consecutive snapshots as added, removed or modified, enriches the
changes from a lookup table, keeps idempotent change ledgers and answers the
reporting queries a monitoring dashboard needs.  Every step is a lazy
DataFrame plan, so Catalyst and AQE choose the physical strategy.
"""

from snaptrail.spec import REGISTER, RegisterSpec

__all__ = ["REGISTER", "RegisterSpec"]
