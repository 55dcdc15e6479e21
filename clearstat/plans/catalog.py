"""Catalog of the named queries: name -> function of (spark, folder)."""

from __future__ import annotations

import inspect

from . import (agency_features, boosted, cases, comparisons, documented, fixed_score, history, lookup_reports, modeling, outcomes, people, quality, rollups,
               scenarios, scoring, splits, warehouse)

# Functions of (spark, folder) that build inputs shared by several queries, not queries.
BUILDING_BLOCKS = {"homicide_incidents", "labelled_incidents", "incident_rows", "model_rows", "scored_incidents"}

MODULES = (outcomes, cases, people, documented, lookup_reports, quality, rollups, agency_features, scenarios, fixed_score,
           splits, warehouse, modeling, boosted, history, comparisons, scoring)


def queries() -> dict:
    """Every public query function defined in the plan modules (taking spark and a folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in BUILDING_BLOCKS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))
