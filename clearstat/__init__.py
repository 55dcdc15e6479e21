"""clearstat: Spark jobs that turn incident-report batches into homicide clearance analytics.

The library reads normalised incident-report tables (incidents, offenses, victims, offenders,
arrestees, bridges, agency-years and batch code tables), settles the code tables, builds the
homicide cohort and its unresolved label, audits data quality, splits incidents into folds,
and trains, calibrates, explains and applies tree-ensemble models, all as DataFrame plans.
"""

__all__ = ["session", "tables"]
