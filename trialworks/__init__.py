"""trialworks: Spark jobs for randomized-trial questionnaire data.

The package turns raw questionnaire exports, arm assignments, demographics,
app usage, attendance and intake forms into cleaned assessments, change
scores, between-arm tests and report tables. Every job is a DataFrame plan:
Spark partitions, shuffles and aggregates the subject-level rows; Python only
evaluates closed-form probabilities on the handful of result rows.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
