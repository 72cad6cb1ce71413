"""Every query of the package by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trialworks.plans import (adherence, adverse_effects, analysis, audits, cleaning, comments, effects, incremental,
                              medication, models, pipeline, responders, summaries)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "score_submissions": cleaning.score_submissions,
    "resolve_arm_assignments": cleaning.resolve_arm_assignments,
    "clean_assessments": cleaning.clean_assessments,
    "most_severe_submission_with_ties": cleaning.most_severe_submission_with_ties,
    "pre_post_change": cleaning.pre_post_change,
    "quarantine_invalid_submissions": cleaning.quarantine_invalid_submissions,
    "cleaning_funnel_counts": cleaning.cleaning_funnel_counts,
    "subjects_without_baseline": cleaning.subjects_without_baseline,
    "assessments_long": cleaning.assessments_long,
    "assessment_wide_by_wave": cleaning.assessment_wide_by_wave,
    "pre_post_wide": cleaning.pre_post_wide,
    "retention_by_wave": cleaning.retention_by_wave,
    "endpoint_wave_counts": cleaning.endpoint_wave_counts,
    "treatment_effects": effects.treatment_effects,
    "fdr_adjusted_test_family": effects.fdr_adjusted_test_family,
    "welch_pairwise_arms": effects.welch_pairwise_arms,
    "rank_sum_vs_control": effects.rank_sum_vs_control,
    "kruskal_wallis_change": effects.kruskal_wallis_change,
    "mean_score_rank_tests": summaries.mean_score_rank_tests,
    "baseline_score_balance": effects.baseline_score_balance,
    "normality_screen": effects.normality_screen,
    "normality_of_change": effects.normality_of_change,
    "outcome_summary": summaries.outcome_summary,
    "outcome_summary_by_wave": summaries.outcome_summary_by_wave,
    "approx_outcome_quartiles": summaries.approx_outcome_quartiles,
    "outcome_boxplot_stats": summaries.outcome_boxplot_stats,
    "outcome_violin_density": summaries.outcome_violin_density,
    "change_ridge_density": summaries.change_ridge_density,
    "violin_density_binned": summaries.violin_density_binned,
    "usage_by_wave": adherence.usage_by_wave,
    "usage_record_conflicts": adherence.usage_record_conflicts,
    "app_adherence": adherence.app_adherence,
    "usage_summary": adherence.usage_summary,
    "attendance_adherence": adherence.attendance_adherence,
    "absence_distribution": adherence.absence_distribution,
    "attendance_by_session_count": adherence.attendance_by_session_count,
    "adverse_effect_answers_long": adverse_effects.adverse_effect_answers_long,
    "adverse_effect_frequency": adverse_effects.adverse_effect_frequency,
    "adverse_effect_intensity": adverse_effects.adverse_effect_intensity,
    "adverse_effect_prevalence": adverse_effects.adverse_effect_prevalence,
    "adverse_effect_consistency": adverse_effects.adverse_effect_consistency,
    "harmonize_intake_forms": medication.harmonize_intake_forms,
    "medication_use": medication.medication_use,
    "medication_use_by_arm": medication.medication_use_by_arm,
    "repeat_submission_report": audits.repeat_submission_report,
    "late_arrival_report": audits.late_arrival_report,
    "approx_distinct_subjects_per_file": audits.approx_distinct_subjects_per_file,
    "email_normalization_audit": audits.email_normalization_audit,
    "subject_linkage_report": audits.subject_linkage_report,
    "clean_column_names": audits.clean_column_names,
    "refresh_assessments_incremental": incremental.refresh_assessments_incremental,
    "repeated_measures_effects": models.repeated_measures_effects,
    "attrition_predictors": models.attrition_predictors,
    "adherence_adjusted_effects": adherence.adherence_adjusted_effects,
    "analysis_dataset": analysis.analysis_dataset,
    "summary_table": analysis.summary_table,
    "scale_reliability": analysis.scale_reliability,
    "reliable_change": responders.reliable_change,
    "time_to_response": responders.time_to_response,
    "subgroup_effects": responders.subgroup_effects,
    "mistyped_email_pairs": audits.mistyped_email_pairs,
    "adverse_comment_words": comments.adverse_comment_words,
    "treatment_effects_end_to_end": pipeline.treatment_effects_end_to_end,
}
