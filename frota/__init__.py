"""frota: Spark jobs for vehicle prices, theft risk and insurance quotes.

The package turns landed price-service responses, theft-ranking pages and CSV
snapshots into bronze, silver and gold tables, reconciles vehicle names across
sources with a blocked fuzzy join, and publishes a per-vehicle view of price,
risk and insurance cost. Every operator is a function from DataFrames to a
DataFrame; ``frota.jobs`` wires them to the stored tables.
"""

__all__ = ["session", "tables", "jobs"]
