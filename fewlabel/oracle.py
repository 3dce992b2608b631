"""Reference SQL of the jobs whose result SQL can state, by job name.

The statements live in :mod:`fewlabel.jobs.reference_sql`; each runs on
DuckDB over the input tables registered as views under their own names.
"""

from __future__ import annotations

from fewlabel.jobs import reference_sql as R

ORACLE_SQL: dict[str, str] = {
    "ingest_crop_samples": R.INGESTED_SAMPLES_SQL,
    "read_samples": R.RAW_SAMPLES_SQL,
    "filter_classes": R.WANTED_CATEGORY_ROWS_SQL,
    "drop_columns": R.REMAINING_COLUMNS_SQL,
    "drop_incomplete": R.COMPLETE_ROWS_SQL,
    "cast_features": R.FLOAT_FEATURES_SQL,
    "feature_completeness": R.FEATURE_COMPLETENESS_SQL,
    "assemble_features": R.ASSEMBLED_FEATURES_SQL,
    "project_features": R.PROJECTED_FEATURES_SQL,
    "target_rows": R.TARGET_ROWS_SQL,
    "other_domain_pool": R.OTHER_DOMAIN_POOL_SQL,
    "single_domain_pool": R.SINGLE_DOMAIN_POOL_SQL,
    "domain_class_counts": R.DOMAIN_CLASS_COUNTS_SQL,
    "select_by_ids": R.SELECTED_BY_IDS_SQL,
    "remove_acquired": R.POOL_WITHOUT_ACQUIRED_SQL,
    "split_capacity": R.SPLIT_CAPACITY_SQL,
    "quarantine_report": R.QUARANTINE_REPORT_SQL,
    "score_edi": R.EDI_SQL,
    "score_erp_confidence": R.ERP_CONFIDENCE_SQL,
    "score_erp_uncertainty": R.ERP_UNCERTAINTY_SQL,
    "score_entropy": R.ENTROPY_SQL,
    "top_uncertain": R.TOP_UNCERTAIN_SQL,
    "custom_uncertainty": R.MARGIN_TOP_SQL,
    "uncertainty_by_run_step": R.UNCERTAINTY_BY_RUN_STEP_SQL,
    "accuracy": R.ACCURACY_SQL,
    "macro_f1": R.MACRO_F1_SQL,
    "metrics_by_run_step": R.METRICS_BY_RUN_STEP_SQL,
    "compare_run_settings": R.SETTINGS_CURVES_SQL,
    "custom_metrics": R.CUSTOM_METRICS_SQL,
    "curve_summary": R.CURVE_SUMMARY_SQL,
    "audit_experiment_files": R.EXPERIMENT_FILES_SQL,
}
