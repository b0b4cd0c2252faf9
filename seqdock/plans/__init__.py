"""Jobs with side effects on a store: registration, processing runs, end-to-end intake."""

from seqdock.plans.intake import run_intake
from seqdock.plans.registration import (
    ensure_registry,
    intake_counts,
    intake_instrument_files,
    intake_with_sheets,
    pending_after_delivery,
    register_all_sheets,
    register_clean_lines,
    register_new_samples,
    register_samples,
    registry_after_delivery,
    snapshot_stage,
)
from seqdock.plans.upkeep import refresh_registry, repair_registry_paths

__all__ = [
    "ensure_registry",
    "intake_counts",
    "intake_instrument_files",
    "intake_with_sheets",
    "pending_after_delivery",
    "refresh_registry",
    "register_all_sheets",
    "register_clean_lines",
    "register_new_samples",
    "register_samples",
    "registry_after_delivery",
    "repair_registry_paths",
    "run_intake",
    "snapshot_stage",
]
