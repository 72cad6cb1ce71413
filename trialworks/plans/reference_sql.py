"""Reference SQL (DuckDB dialect) for the queries whose result can be stated exactly.

Each constant is one complete statement over the raw tables registered as
views under their own names. They restate the definitions independently of
the Spark plans, through window functions and plain joins where the Spark
plans use aggregates over structs and salted joins, and the tests compare the
two. Shared pieces (e-mail normalization, scoring, arm resolution, cleaning,
change table) are assembled from the helpers below.
"""

from __future__ import annotations

# Unicode white space: ASCII white space, next line, no-break space and the
# other space separators.
_WS = "[\\s\\x0B\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"


def _email(col: str) -> str:
    return f"nullif(lower(trim(regexp_replace({col}, '{_WS}', ' ', 'g'))), '')"


def _scale(prefix: str, count: int, low: int, high: int, offset: int) -> str:
    items = [f"{prefix}_{i:02d}" for i in range(1, count + 1)]
    valid = " AND ".join(f"{c} BETWEEN {low} AND {high}" for c in items)
    total = " + ".join(f"({c} - {offset})" for c in items)
    return f"CAST(CASE WHEN {valid} THEN {total} END AS INTEGER)"


PHQ = _scale("phq", 9, 1, 4, 1)
GAD = _scale("gad", 7, 1, 4, 1)
UCLA = _scale("ucla", 3, 1, 3, 0)
ITEMS = [f"phq_{i:02d}" for i in range(1, 10)] + [f"gad_{i:02d}" for i in range(1, 8)] + \
    [f"ucla_{i:02d}" for i in range(1, 4)]

ARMS_CTE = f"""
arm_rows AS (
  SELECT {_email('email')} AS email,
         CASE "group" WHEN 'gcbt' THEN 'GCBT' WHEN 'app' THEN 'App' WHEN 'waiting_list' THEN 'WL' END AS arm
  FROM arm_assignments),
arms AS (
  SELECT email, CASE WHEN min(arm) = max(arm) THEN min(arm) END AS arm, count(*) AS n_rows
  FROM arm_rows WHERE email IS NOT NULL GROUP BY email)"""

CLEAN_CTE = ARMS_CTE + f""",
scored AS (
  SELECT q.submission_id, {_email('q.email')} AS email, m.wave, {PHQ} AS phq, {GAD} AS gad, {UCLA} AS ucla
  FROM questionnaire_responses q JOIN wave_manifest m ON q.source_file = m.source_file),
complete AS (
  SELECT * FROM scored WHERE email IS NOT NULL AND phq IS NOT NULL AND gad IS NOT NULL AND ucla IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY email, wave ORDER BY phq DESC, gad DESC, submission_id) AS rn
  FROM complete),
best AS (
  SELECT r.email, r.wave, a.arm, r.submission_id, r.phq, r.gad, r.ucla
  FROM ranked r JOIN arms a ON r.email = a.email WHERE r.rn = 1 AND a.arm IS NOT NULL),
clean AS (
  SELECT * FROM best WHERE email IN (SELECT email FROM best GROUP BY email HAVING count(*) >= 2))"""

CHANGE_CTE = CLEAN_CTE + f""",
ends AS (SELECT email, max(arm) AS arm, max(wave) AS last_wave, count(*) AS n_waves, min(wave) AS first_wave
         FROM clean GROUP BY email),
births AS (SELECT DISTINCT {_email('email')} AS email FROM demographics WHERE ano_de_nascimento IS NOT NULL),
subjects AS (
  SELECT e.email, e.arm, e.last_wave,
         b.phq AS pre_phq, b.gad AS pre_gad, b.ucla AS pre_ucla,
         l.phq AS post_phq, l.gad AS post_gad, l.ucla AS post_ucla
  FROM ends e
  JOIN clean b ON b.email = e.email AND b.wave = 0
  JOIN clean l ON l.email = e.email AND l.wave = e.last_wave
  WHERE e.email IN (SELECT email FROM births WHERE email IS NOT NULL)),
change AS (
  SELECT email, arm, 'PHQ-9' AS outcome, pre_phq AS pre, post_phq AS post, post_phq - pre_phq AS delta,
         last_wave FROM subjects
  UNION ALL
  SELECT email, arm, 'GAD-7', pre_gad, post_gad, post_gad - pre_gad, last_wave FROM subjects
  UNION ALL
  SELECT email, arm, 'UCLA-3', pre_ucla, post_ucla, post_ucla - pre_ucla, last_wave FROM subjects)"""

SCORE_SUBMISSIONS_SQL = f"""
WITH s AS (
  SELECT DISTINCT submission_id, source_file, {_email('email')} AS email, {PHQ} AS phq, {GAD} AS gad,
         {UCLA} AS ucla
  FROM questionnaire_responses)
SELECT s.submission_id, s.email, m.wave, s.phq, s.gad, s.ucla
FROM s LEFT JOIN wave_manifest m ON s.source_file = m.source_file"""

RESOLVE_ARM_ASSIGNMENTS_SQL = f"WITH {ARMS_CTE} SELECT email, arm, n_rows FROM arms"

CLEAN_ASSESSMENTS_SQL = f"WITH {CLEAN_CTE} SELECT email, wave, arm, submission_id, phq, gad, ucla FROM clean"

PRE_POST_CHANGE_SQL = f"""WITH {CHANGE_CTE}
SELECT email, arm, outcome, CAST(pre AS INTEGER) AS pre, CAST(post AS INTEGER) AS post,
       CAST(delta AS INTEGER) AS delta, CAST(last_wave AS INTEGER) AS last_wave FROM change"""

MOST_SEVERE_WITH_TIES_SQL = f"""WITH {ARMS_CTE},
scored AS (
  SELECT DISTINCT q.submission_id, {_email('q.email')} AS email, m.wave, {PHQ} AS phq, {GAD} AS gad,
         {UCLA} AS ucla
  FROM questionnaire_responses q JOIN wave_manifest m ON q.source_file = m.source_file),
complete AS (
  SELECT s.*, a.arm FROM scored s JOIN arms a ON s.email = a.email
  WHERE a.arm IS NOT NULL AND s.phq IS NOT NULL AND s.gad IS NOT NULL AND s.ucla IS NOT NULL),
ranked AS (SELECT *, rank() OVER (PARTITION BY email, wave ORDER BY phq DESC, gad DESC) AS rk FROM complete)
SELECT submission_id, email, wave, arm, phq, gad, ucla FROM ranked WHERE rk = 1"""

QUARANTINE_SQL = f"""WITH {ARMS_CTE},
s AS (
  SELECT DISTINCT q.submission_id, {_email('q.email')} AS email, q.source_file,
    {' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in ITEMS)} AS n_missing,
    {' + '.join(f'CAST({c} IS NOT NULL AND NOT ({c} BETWEEN 1 AND {3 if c.startswith("ucla") else 4}) AS INTEGER)'
                for c in ITEMS)} AS n_range
  FROM questionnaire_responses q),
j AS (
  SELECT s.*, a.arm, m.source_file IS NOT NULL AS known
  FROM s LEFT JOIN arms a ON s.email = a.email LEFT JOIN wave_manifest m ON s.source_file = m.source_file)
SELECT submission_id, 'no_email' AS reason, 0 AS n_items FROM j WHERE email IS NULL
UNION ALL SELECT submission_id, 'unknown_file', 0 FROM j WHERE NOT known
UNION ALL SELECT submission_id, 'missing_item', n_missing FROM j WHERE n_missing > 0
UNION ALL SELECT submission_id, 'out_of_range', n_range FROM j WHERE n_range > 0
UNION ALL SELECT submission_id, 'no_arm', 0 FROM j WHERE arm IS NULL"""

CLEANING_FUNNEL_SQL = f"""WITH {CHANGE_CTE},
d AS (SELECT DISTINCT submission_id, email, phq, gad, ucla FROM scored)
SELECT 'submissions' AS stage, 1 AS stage_order,
       (SELECT count(DISTINCT submission_id) FROM questionnaire_responses) AS n_rows
UNION ALL SELECT 'complete_with_arm', 2, (SELECT count(*) FROM d JOIN arms a ON d.email = a.email
  WHERE a.arm IS NOT NULL AND d.phq IS NOT NULL AND d.gad IS NOT NULL AND d.ucla IS NOT NULL)
UNION ALL SELECT 'top_per_wave', 3, (SELECT count(*) FROM best)
UNION ALL SELECT 'two_or_more_waves', 4, (SELECT count(*) FROM clean)
UNION ALL SELECT 'endpoints', 5, (SELECT 2 * count(*) FROM ends e WHERE EXISTS
  (SELECT 1 FROM clean c WHERE c.email = e.email AND c.wave = 0))
UNION ALL SELECT 'pre_post', 6, (SELECT count(*) FROM change)"""

SUBJECTS_WITHOUT_BASELINE_SQL = f"""WITH {CHANGE_CTE}
SELECT e.email, e.arm, CAST(e.n_waves AS INTEGER) AS n_waves, CAST(e.first_wave AS INTEGER) AS first_wave,
       CASE WHEN NOT EXISTS (SELECT 1 FROM clean c WHERE c.email = e.email AND c.wave = 0) THEN 'no_baseline'
            ELSE 'no_birth_year' END AS reason
FROM ends e WHERE e.email NOT IN (SELECT email FROM subjects)"""

ASSESSMENTS_LONG_SQL = f"""WITH {CLEAN_CTE}
SELECT email, arm, wave, 'PHQ-9' AS outcome, phq AS score FROM clean
UNION ALL SELECT email, arm, wave, 'GAD-7', gad FROM clean
UNION ALL SELECT email, arm, wave, 'UCLA-3', ucla FROM clean"""

ASSESSMENT_WIDE_SQL = f"""WITH {CLEAN_CTE}
SELECT email, max(arm) AS arm,
  {', '.join(f'max(CASE WHEN wave = {w} THEN {s} END) AS {s}_w{w}' for s in ('phq', 'gad', 'ucla') for w in range(4))}
FROM clean GROUP BY email"""

PRE_POST_WIDE_SQL = f"""WITH {CHANGE_CTE}
SELECT email, max(arm) AS arm, CAST(max(last_wave) AS INTEGER) AS last_wave,
  {', '.join(f"max(CASE WHEN outcome = '{o}' THEN {p} END) AS {k}_{p}"
             for o, k in (('PHQ-9', 'phq9'), ('GAD-7', 'gad7'), ('UCLA-3', 'ucla3'))
             for p in ('pre', 'post', 'delta'))}
FROM change GROUP BY email"""

RETENTION_SQL = f"""WITH {CLEAN_CTE},
randomized AS (SELECT arm, count(*) AS n_randomized FROM arms WHERE arm IS NOT NULL GROUP BY arm),
waves AS (SELECT DISTINCT wave FROM wave_manifest),
assessed AS (
  SELECT a.arm, c.wave, count(DISTINCT c.email) AS n_assessed
  FROM complete c JOIN arms a ON c.email = a.email WHERE a.arm IS NOT NULL GROUP BY a.arm, c.wave)
SELECT r.arm, w.wave, r.n_randomized, coalesce(s.n_assessed, 0) AS n_assessed,
       coalesce(s.n_assessed, 0) / r.n_randomized AS share
FROM randomized r CROSS JOIN waves w LEFT JOIN assessed s ON s.arm = r.arm AND s.wave = w.wave"""

ENDPOINT_WAVE_COUNTS_SQL = f"""WITH {CHANGE_CTE},
c AS (SELECT arm, last_wave, count(*) AS n FROM subjects GROUP BY arm, last_wave)
SELECT arm, CAST(last_wave AS INTEGER) AS last_wave, n, n / sum(n) OVER (PARTITION BY arm) AS share FROM c"""

_INTERACTIONS = " + ".join(f"coalesce({c}, 0)" for c in
                           ("n_of_logins", "n_of_sessions", "n_of_exercises", "n_of_journal_entries"))

USAGE_CTE = f"""
usage_rows AS (
  SELECT {_email('email')} AS email, wave, CAST({_INTERACTIONS} AS BIGINT) AS interactions FROM app_usage),
usage AS (
  SELECT email,
    max(CASE WHEN wave = 1 THEN interactions END) AS w1,
    max(CASE WHEN wave = 2 THEN interactions END) AS w2,
    max(CASE WHEN wave = 3 THEN interactions END) AS w3
  FROM usage_rows WHERE email IS NOT NULL GROUP BY email)"""

USAGE_BY_WAVE_SQL = f"""WITH {USAGE_CTE}
SELECT email, w1, w2, w3, (w1 > 0) AND (w2 > 0) AND (w3 > 0) AS adhered FROM usage"""

USAGE_RECORD_CONFLICTS_SQL = f"""WITH {USAGE_CTE}
SELECT email, wave, count(*) AS n_records, max(interactions) AS max_interactions,
       CAST(sum(interactions) AS BIGINT) AS sum_interactions, count(DISTINCT interactions) AS n_distinct_values
FROM usage_rows WHERE email IS NOT NULL GROUP BY email, wave HAVING count(*) >= 2"""

APP_ADHERENCE_SQL = f"""WITH {CHANGE_CTE}, {USAGE_CTE},
cohort AS (SELECT DISTINCT email FROM change WHERE arm = 'App')
SELECT (u.w1 > 0) AND (u.w2 > 0) AND (u.w3 > 0) AS adhered, count(*) AS n
FROM cohort c LEFT JOIN usage u ON c.email = u.email GROUP BY 1"""

USAGE_SUMMARY_SQL = f"""WITH {CHANGE_CTE}, {USAGE_CTE},
s AS (SELECT u.w1, u.w2, u.w3, u.w1 + u.w2 + u.w3 AS total
      FROM (SELECT DISTINCT email FROM change WHERE arm = 'App') c JOIN usage u ON c.email = u.email
      WHERE (u.w1 > 0) AND (u.w2 > 0) AND (u.w3 > 0))
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count({m}) AS n, avg({m}) AS mean, stddev_samp({m}) AS sd, "
    f"CAST(min({m}) AS BIGINT) AS min, CAST(max({m}) AS BIGINT) AS max FROM s"
    for m in ("w1", "w2", "w3", "total"))

ATTENDANCE_ADHERENCE_SQL = f"""WITH {CHANGE_CTE},
absences AS (
  SELECT {_email('email')} AS email, min(CASE WHEN faltas <> 99 THEN faltas END) AS faltas
  FROM session_absences GROUP BY 1),
c AS (
  SELECT a.faltas < 5 AS met_criteria, count(*) AS n
  FROM (SELECT DISTINCT email FROM change WHERE arm = 'GCBT') g LEFT JOIN absences a ON g.email = a.email
  GROUP BY 1)
SELECT met_criteria, n, n / sum(n) OVER () AS perc FROM c"""

ATTENDANCE_BY_SESSION_COUNT_SQL = f"""WITH {CHANGE_CTE},
absences AS (
  SELECT {_email('email')} AS email, min(CASE WHEN faltas <> 99 THEN faltas END) AS faltas
  FROM session_absences GROUP BY 1),
therapy_thresholds AS (
  SELECT a.faltas, unnest(range(0, 13)) AS k
  FROM (SELECT DISTINCT email FROM change WHERE arm = 'GCBT') g LEFT JOIN absences a ON g.email = a.email)
SELECT CAST(k AS INTEGER) AS max_absences, count_if(faltas <= k) AS n_met, count_if(faltas > k) AS n_not_met,
       count_if(faltas IS NULL) AS n_unknown, count(*) AS n_subjects, count_if(faltas <= k) / count(*) AS perc_met
FROM therapy_thresholds GROUP BY k"""

ABSENCE_DISTRIBUTION_SQL = """
WITH c AS (SELECT CAST(nullif(faltas, 99) AS INTEGER) AS faltas, count(*) AS n FROM session_absences GROUP BY 1)
SELECT faltas, n, n / sum(n) OVER () AS share FROM c"""

_NEQ = [(f"neq_{i:02d}", f"neq_{i:02d}b", i) for i in range(1, 21)]
_INTENSITY = ("I was not affected", "Slightly", "Moderately", "Very", "Extremely")

NEQ_CTE = CHANGE_CTE + f""",
cohort AS (SELECT DISTINCT email, arm FROM change WHERE arm IN ('GCBT', 'App')),
subs AS (
  SELECT DISTINCT q.submission_id, {_email('q.email')} AS email, q.source_file,
         {', '.join(f'{a}, {b}' for a, b, _ in _NEQ)}
  FROM questionnaire_responses q),
treated AS (
  SELECT s.*, c.arm, m.week FROM subs s
  JOIN wave_manifest m ON s.source_file = m.source_file AND m.wave BETWEEN 1 AND 3
  JOIN cohort c ON s.email = c.email),
items AS (
  {' UNION ALL '.join(f'SELECT submission_id, email, arm, week, {i} AS item, {a} AS a, {b} AS b FROM treated'
                      for a, b, i in _NEQ)})"""

_ANSWER = "CASE a WHEN 1 THEN 'No' WHEN 2 THEN 'Yes' END"
_LEVEL = "CASE b " + " ".join(f"WHEN {k} THEN '{lab}'" for k, lab in enumerate(_INTENSITY, 1)) + " END"

ADVERSE_EFFECT_ANSWERS_LONG_SQL = f"""WITH {NEQ_CTE}
SELECT submission_id, email, arm, week, item, {_ANSWER} AS answer, {_LEVEL} AS intensity FROM items"""

ADVERSE_EFFECT_FREQUENCY_SQL = f"""WITH {NEQ_CTE},
g AS (SELECT arm, week, item, count(*) FILTER (WHERE a = 2) AS n_yes,
             count(*) FILTER (WHERE a IN (1, 2)) AS n_answered, count(*) AS n_sub
      FROM items GROUP BY arm, week, item)
SELECT arm, week, item, n_yes, n_answered, n_sub - n_answered AS n_missing,
       CASE WHEN n_answered > 0 THEN 100.0 * n_yes / n_answered END AS pct FROM g"""

ADVERSE_EFFECT_INTENSITY_SQL = f"""WITH {NEQ_CTE},
g AS (SELECT arm, week, item, count(*) AS n_sub,
             {', '.join(f'count(*) FILTER (WHERE b = {k}) AS l{k}' for k in range(1, 6))}
      FROM items GROUP BY arm, week, item),
d AS (SELECT *, l1 + l2 + l3 + l4 + l5 AS denominator FROM g)
""" + "\nUNION ALL\n".join(
    f"SELECT arm, week, item, '{lab}' AS level, {k} AS level_order, l{k} AS n, denominator, "
    f"CASE WHEN denominator > 0 THEN 100.0 * l{k} / denominator END AS pct FROM d"
    for k, lab in enumerate(_INTENSITY, 1)) + """
UNION ALL
SELECT arm, week, item, NULL, NULL, n_sub - denominator, denominator, NULL FROM d WHERE n_sub - denominator > 0"""

ADVERSE_EFFECT_PREVALENCE_SQL = f"""WITH {NEQ_CTE},
g AS (SELECT arm, week, item, count(*) FILTER (WHERE a = 2) AS n, count(*) AS denominator
      FROM items GROUP BY arm, week, item)
SELECT arm, week, item, n, denominator, n / denominator AS share FROM g WHERE n > 0"""

ADVERSE_EFFECT_CONSISTENCY_SQL = f"""
WITH subs AS (SELECT DISTINCT submission_id, source_file, {', '.join(f'{a}, {b}' for a, b, _ in _NEQ)}
              FROM questionnaire_responses),
items AS ({' UNION ALL '.join(f'SELECT source_file, {i} AS item, {a} AS a, {b} AS b FROM subs'
                               for a, b, i in _NEQ)}),
g AS (
  SELECT source_file, item,
    count(*) FILTER (WHERE a = 1 AND b IS NOT NULL) AS n_intensity_after_no,
    count(*) FILTER (WHERE a = 2 AND b IS NULL) AS n_yes_without_intensity,
    count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS n_intensity_without_answer,
    count(*) FILTER (WHERE (a IS NOT NULL AND a NOT IN (1, 2)) OR (b IS NOT NULL AND NOT (b BETWEEN 1 AND 5)))
      AS n_bad_code
  FROM items GROUP BY source_file, item)
SELECT * FROM g
WHERE n_intensity_after_no + n_yes_without_intensity + n_intensity_without_answer + n_bad_code > 0"""

INTAKE_CTE = f"""
forms AS (
  SELECT form_id, form_version, {_email('data_email_participante')} AS email,
    CAST(CASE WHEN form_version IN (1, 2) THEN data_usa_medicacao
              WHEN form_version IN (3, 4) THEN data_phq9_usa_medicacao END AS INTEGER) AS med,
    CAST(CASE WHEN form_version IN (1, 2) THEN data_iniciou_trat
              WHEN form_version IN (3, 4) THEN data_phq9_iniciou_trat END AS INTEGER) AS trat
  FROM intake_forms),
med_max AS (SELECT email, max(med) AS med FROM forms WHERE email IS NOT NULL GROUP BY email)"""

HARMONIZE_INTAKE_FORMS_SQL = f"WITH {INTAKE_CTE} SELECT form_id, form_version, email, med, trat FROM forms"

MEDICATION_USE_SQL = f"""WITH {CHANGE_CTE}, {INTAKE_CTE},
c AS (SELECT m.med, count(*) AS n FROM (SELECT DISTINCT email FROM change) s
      LEFT JOIN med_max m ON s.email = m.email GROUP BY 1)
SELECT med, n, n / sum(n) OVER () AS pct FROM c"""

MEDICATION_USE_BY_ARM_SQL = f"""WITH {CHANGE_CTE}, {INTAKE_CTE},
c AS (SELECT s.arm, m.med, count(*) AS n FROM (SELECT DISTINCT email, arm FROM change) s
      LEFT JOIN med_max m ON s.email = m.email GROUP BY 1, 2)
SELECT arm, med, n, n / sum(n) OVER (PARTITION BY arm) AS pct FROM c"""

_VARIABLES = ("cor", "sexo", "orientacao_sexual", "estado_civil", "filhos", "renda_merged",
              "grau_de_escolaridade", "trabalho")

DEMOGRAPHICS_CTE = CHANGE_CTE + f""",
demo AS (
  SELECT {_email('email')} AS email, ano_de_nascimento, {', '.join(_VARIABLES)} FROM demographics),
agreed AS (
  SELECT email,
    {', '.join(f'CASE WHEN min({v}) = max({v}) THEN min({v}) END AS {v}'
               for v in ('ano_de_nascimento',) + _VARIABLES)}
  FROM demo WHERE email IS NOT NULL GROUP BY email),
people AS (
  SELECT s.email, s.arm, {', '.join(f'g.{v}' for v in ('ano_de_nascimento',) + _VARIABLES)}
  FROM (SELECT DISTINCT email, arm FROM change) s LEFT JOIN agreed g ON s.email = g.email)"""

AGE_SUMMARY_BY_ARM_SQL = f"""WITH {DEMOGRAPHICS_CTE},
a AS (SELECT arm, 2022 - ano_de_nascimento AS age FROM people)
SELECT arm, count(*) AS n_subjects, count(*) FILTER (WHERE age IS NULL) AS n_missing,
       quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3
FROM a GROUP BY arm"""

DEMOGRAPHIC_LEVEL_COUNTS_SQL = f"""WITH {DEMOGRAPHICS_CTE},
long AS ({' UNION ALL '.join(f"SELECT arm, '{v}' AS variable, CAST({v} AS VARCHAR) AS level FROM people"
                             for v in _VARIABLES)}),
counts AS (SELECT variable, arm, level, count(*) AS n FROM long GROUP BY ALL),
levels AS (SELECT DISTINCT variable, level FROM counts WHERE level IS NOT NULL),
arms_present AS (SELECT DISTINCT arm FROM people),
den AS (SELECT variable, arm, sum(n) AS denominator FROM counts WHERE level IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT l.variable, a.arm, l.level, coalesce(c.n, 0) AS n
  FROM levels l CROSS JOIN arms_present a
  LEFT JOIN counts c ON c.variable = l.variable AND c.arm = a.arm AND c.level = l.level)
SELECT g.variable, g.arm, g.level, g.n, CAST(coalesce(d.denominator, 0) AS BIGINT) AS denominator,
       CASE WHEN coalesce(d.denominator, 0) > 0 THEN 100.0 * g.n / d.denominator END AS pct
FROM grid g LEFT JOIN den d ON d.variable = g.variable AND d.arm = g.arm
UNION ALL
SELECT c.variable, c.arm, NULL, c.n, CAST(coalesce(d.denominator, 0) AS BIGINT), NULL
FROM counts c LEFT JOIN den d ON d.variable = c.variable AND d.arm = c.arm WHERE c.level IS NULL"""

_PRE_POST_VALUES = """values AS (SELECT outcome, 'pre' AS time, arm, pre AS value FROM change
  UNION ALL SELECT outcome, 'post', arm, post FROM change)"""

OUTCOME_SUMMARY_SQL = f"""WITH {CHANGE_CTE}, {_PRE_POST_VALUES}
SELECT outcome, time, arm, count(value) AS n, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
FROM values GROUP BY ALL"""

OUTCOME_SUMMARY_BY_WAVE_SQL = f"""WITH {CLEAN_CTE},
long AS (SELECT 'PHQ-9' AS outcome, wave, arm, phq AS score FROM clean
  UNION ALL SELECT 'GAD-7', wave, arm, gad FROM clean UNION ALL SELECT 'UCLA-3', wave, arm, ucla FROM clean)
SELECT outcome, wave, arm, count(score) AS n, quantile_cont(score, 0.5) AS median,
       quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3
FROM long GROUP BY ALL"""

OUTCOME_BOXPLOT_STATS_SQL = f"""WITH {CHANGE_CTE}, {_PRE_POST_VALUES},
v AS (SELECT * FROM values WHERE value BETWEEN 0 AND 30),
q AS (SELECT outcome, time, arm, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY ALL),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT min(value) FROM v WHERE v.outcome = q.outcome AND v.time = q.time AND v.arm = q.arm
                                      AND v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
        (SELECT max(value) FROM v WHERE v.outcome = q.outcome AND v.time = q.time AND v.arm = q.arm
                                      AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q)
SELECT outcome, time, arm, n, q1, median, q3, CAST(whisker_low AS DOUBLE) AS whisker_low,
       CAST(whisker_high AS DOUBLE) AS whisker_high,
       (SELECT count(*) FROM v WHERE v.outcome = w.outcome AND v.time = w.time AND v.arm = w.arm
          AND (v.value < w.whisker_low OR v.value > w.whisker_high)) AS n_outliers
FROM w"""

REPEAT_SUBMISSION_REPORT_SQL = f"""
WITH raw AS (SELECT source_file, count(*) AS n_rows FROM questionnaire_responses GROUP BY 1),
s AS (SELECT DISTINCT submission_id, source_file, {_email('email')} AS email FROM questionnaire_responses),
f AS (SELECT source_file, count(*) AS n_submissions, count(email) AS n_with_email,
             count(DISTINCT email) AS n_subjects FROM s GROUP BY 1)
SELECT r.source_file, r.n_rows, r.n_rows - f.n_submissions AS n_exact_copies, f.n_submissions, f.n_with_email,
       f.n_subjects, f.n_with_email - f.n_subjects AS n_repeat
FROM raw r JOIN f ON r.source_file = f.source_file"""

LATE_ARRIVAL_REPORT_SQL = """
WITH s AS (SELECT DISTINCT submission_id, source_file, submitted_at, received_at FROM questionnaire_responses),
d AS (SELECT *, epoch_us(received_at) / 1e6 - epoch_us(submitted_at) / 1e6 AS delay FROM s)
SELECT source_file, count(*) AS n_submissions, count(*) FILTER (WHERE submitted_at IS NULL) AS n_no_time,
       count(*) FILTER (WHERE delay > 7 * 86400) AS n_late, max(delay) / 86400 AS max_delay_days
FROM d GROUP BY 1"""

_EMAIL_SOURCES = (("questionnaire_responses", "email"), ("arm_assignments", "email"), ("demographics", "email"),
                  ("app_usage", "email"), ("session_absences", "email"),
                  ("intake_forms", "data_email_participante"))

EMAIL_ROWS_CTE = "email_rows AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, {c} AS raw, {_email(c)} AS email FROM {t}" for t, c in _EMAIL_SOURCES) + ")"

EMAIL_NORMALIZATION_AUDIT_SQL = f"""WITH {EMAIL_ROWS_CTE}
SELECT source_table, email, count(DISTINCT raw) AS n_spellings, count(*) AS n_rows
FROM email_rows WHERE email IS NOT NULL GROUP BY ALL"""

SUBJECT_LINKAGE_REPORT_SQL = f"""WITH {EMAIL_ROWS_CTE}, {ARMS_CTE},
f AS (SELECT email, {', '.join(f"bool_or(source_table = '{t}') AS {flag}" for (t, _), flag in zip(
    _EMAIL_SOURCES, ('in_questionnaire', 'in_arms', 'in_demographics', 'in_usage', 'in_absences', 'in_intake')))}
      FROM email_rows WHERE email IS NOT NULL GROUP BY email)
SELECT f.*, a.arm,
  CAST(in_questionnaire AS INTEGER) + CAST(in_arms AS INTEGER) + CAST(in_demographics AS INTEGER)
  + CAST(in_usage AS INTEGER) + CAST(in_absences AS INTEGER) + CAST(in_intake AS INTEGER) AS n_sources
FROM f LEFT JOIN arms a ON f.email = a.email"""

CLEAN_COLUMN_NAMES_SQL = """
WITH h AS (SELECT DISTINCT source_file, position, raw_header FROM sheet_headers),
b AS (
  SELECT *,
    regexp_replace(regexp_replace(lower(regexp_replace(
      replace(replace(regexp_replace(strip_accents(raw_header), '["''`‘’“”]', '', 'g'), '%', ' percent '),
              '#', ' number '),
      '([a-z0-9])([A-Z])', '\\1_\\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS base0
  FROM h),
c AS (SELECT *, CASE WHEN base0 = '' THEN 'x' WHEN regexp_matches(base0, '^[0-9]') THEN 'x' || base0
                     ELSE base0 END AS base FROM b),
k AS (SELECT *, row_number() OVER (PARTITION BY source_file, base ORDER BY position) AS k FROM c)
SELECT source_file, position, raw_header,
       CASE WHEN k = 1 THEN base ELSE base || '_' || CAST(k AS VARCHAR) END AS clean_name FROM k"""

REFERENCE_SQL = {
    "score_submissions": SCORE_SUBMISSIONS_SQL,
    "resolve_arm_assignments": RESOLVE_ARM_ASSIGNMENTS_SQL,
    "clean_assessments": CLEAN_ASSESSMENTS_SQL,
    "most_severe_submission_with_ties": MOST_SEVERE_WITH_TIES_SQL,
    "pre_post_change": PRE_POST_CHANGE_SQL,
    "quarantine_invalid_submissions": QUARANTINE_SQL,
    "cleaning_funnel_counts": CLEANING_FUNNEL_SQL,
    "subjects_without_baseline": SUBJECTS_WITHOUT_BASELINE_SQL,
    "assessments_long": ASSESSMENTS_LONG_SQL,
    "assessment_wide_by_wave": ASSESSMENT_WIDE_SQL,
    "pre_post_wide": PRE_POST_WIDE_SQL,
    "retention_by_wave": RETENTION_SQL,
    "endpoint_wave_counts": ENDPOINT_WAVE_COUNTS_SQL,
    "usage_by_wave": USAGE_BY_WAVE_SQL,
    "usage_record_conflicts": USAGE_RECORD_CONFLICTS_SQL,
    "app_adherence": APP_ADHERENCE_SQL,
    "usage_summary": USAGE_SUMMARY_SQL,
    "attendance_adherence": ATTENDANCE_ADHERENCE_SQL,
    "attendance_by_session_count": ATTENDANCE_BY_SESSION_COUNT_SQL,
    "absence_distribution": ABSENCE_DISTRIBUTION_SQL,
    "adverse_effect_answers_long": ADVERSE_EFFECT_ANSWERS_LONG_SQL,
    "adverse_effect_frequency": ADVERSE_EFFECT_FREQUENCY_SQL,
    "adverse_effect_intensity": ADVERSE_EFFECT_INTENSITY_SQL,
    "adverse_effect_prevalence": ADVERSE_EFFECT_PREVALENCE_SQL,
    "adverse_effect_consistency": ADVERSE_EFFECT_CONSISTENCY_SQL,
    "harmonize_intake_forms": HARMONIZE_INTAKE_FORMS_SQL,
    "medication_use": MEDICATION_USE_SQL,
    "medication_use_by_arm": MEDICATION_USE_BY_ARM_SQL,
    "outcome_summary": OUTCOME_SUMMARY_SQL,
    "outcome_summary_by_wave": OUTCOME_SUMMARY_BY_WAVE_SQL,
    "outcome_boxplot_stats": OUTCOME_BOXPLOT_STATS_SQL,
    "repeat_submission_report": REPEAT_SUBMISSION_REPORT_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "email_normalization_audit": EMAIL_NORMALIZATION_AUDIT_SQL,
    "subject_linkage_report": SUBJECT_LINKAGE_REPORT_SQL,
    "clean_column_names": CLEAN_COLUMN_NAMES_SQL,
}
