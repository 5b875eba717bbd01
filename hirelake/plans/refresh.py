"""Brings a store up to date from all its inputs, and finds hires that entered it twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.reports import star_join
from hirelake.plans.loading import apply_batches
from hirelake.plans.migration import migrate_csv
from hirelake.store import Store

ENTRY = ("name", "hire_datetime", "department", "job")


def named_hires(store: Store) -> DataFrame:
    """The stored hires with the names of their department and job."""
    tables = store.read_all()
    return star_join(tables["hired_employees"], tables["departments"], tables["jobs"])


def refresh_store(store: Store, drops: dict[str, DataFrame], batches: DataFrame,
                  reject_root: str) -> DataFrame:
    """Load the CSV drops, then apply the insert log; returns the hires then stored.

    If the load aborts, the batches are applied to the store as it was. Repeating the call adds
    nothing: the drops' ids are stored by then and the batches are listed as applied.
    """
    migrate_csv(store, drops, reject_root)
    apply_batches(store, batches)
    return named_hires(store)


def double_entries(hires: DataFrame) -> DataFrame:
    """Hires whose name, time, department and job a hire with a lower id has: id, first_id.

    Entries are counted before the join, so one entered very often costs a row per task there.
    """
    repeated = hires.groupBy(*ENTRY).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return hires.join(repeated, list(ENTRY)).where("id > first_id").select(
        "id", "first_id", "name", "hire_datetime")
