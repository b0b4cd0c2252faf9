"""DataFrame operators of the intake service: pairing, registry, processing, reports, checks."""

from seqdock.operators.attempts import (
    attempts_per_sample,
    chronic_failures,
    duplicate_attempts,
    failure_reasons,
    null_flag_samples,
    orphan_outcomes,
    resume_after_stop,
    retry_queue,
    unmarked_successes,
)
from seqdock.operators.balancing import balance_load
from seqdock.operators.checks import (
    case_collisions,
    duplicate_listings,
    manifest_conflicts,
    manifest_line_errors,
    registered_files_missing,
    registry_path_drift,
    rewritten_files,
    unlisted_files,
    unsheeted_samples,
)
from seqdock.operators.components import connected_components
from seqdock.operators.pairing import (
    ambiguous_samples,
    discover_samples,
    incomplete_samples,
    mate_arrival_gaps,
    mate_groups,
    pair_reads,
)
from seqdock.operators.ranking import global_row_number, global_running_sum
from seqdock.operators.registry import (
    conform_samples,
    key_violations,
    mark_processed,
    new_samples,
    pending_samples,
    processed_samples,
    registry_view,
    require_unique_keys,
)
from seqdock.operators.reports import (
    approx_daily_distinct_samples,
    backlog_age,
    daily_arrivals,
    daily_successes,
    distinct_attempts,
    genome_size_quantiles,
    run_durations,
    run_folder_summary,
    run_summary,
    run_totals,
    species_size_outliers,
    status_by_species,
    status_counts,
    time_to_first_success,
    turnaround_by_species,
)

from seqdock.operators.timelines import (
    backlog_history,
    failure_outages,
    peak_parallel_attempts,
    sheet_delivery_lag,
)
from seqdock.operators.tracing import archivable_read_files, renamed_samples, stale_samples, trace_samples

__all__ = [name for name in dir() if not name.startswith("_")]
