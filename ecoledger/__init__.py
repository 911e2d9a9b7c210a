"""ecoledger: multi-site sustainability reporting on Spark.

Reconciles competing energy, water, waste, revenue, output and headcount
feeds, allocates shared consumption, computes scope 1 and scope 2
emissions, and publishes monthly and year-to-month indicators at every
level of an organisation.  Also covers feed data-quality boards,
air-compressor efficiency analytics and per-plant electricity baselines.

Every job is a DataFrame-to-DataFrame function; ``ecoledger.jobs`` wires
them to a folder of Parquet input tables.
"""

__version__ = "0.1.0"
