"""Hand-made trial tables covering the cleaning rules: ties, missing waves, padded e-mails,
incomplete last waves, subjects without arm, baseline or birth year. All e-mails are made up."""

import datetime as dt
import os

import pytest

from trialworks.plans import adherence, cleaning, effects

MANIFEST = [("w1_t0.xlsx", "T0", 0, 0, False), ("w1_t0_wl.xlsx", "T0_WL", 0, 0, True),
            ("w2_t1.xlsx", "T1", 1, 4, False), ("w3_t2.xlsx", "T2", 2, 8, False),
            ("w4_t3.xlsx", "T3", 3, 12, False), ("w4_t3_wl.xlsx", "T3_WL", 3, 12, True)]
FILES = {label: f for f, label, *_ in MANIFEST}

# subject: (arm code, birth year, [(label, phq, gad, ucla), ...] in submission order)
SUBJECTS = {
    "a": ("gcbt", 1990, [("T0", 20, 15, 8), ("T1", 15, 12, 7), ("T3", 8, 6, 5)]),
    "b": ("app", 1985, [("T0", 14, 9, 6), ("T0", 14, 11, 5), ("T0", 12, 20, 9), ("T2", 10, 10, 5)]),
    "c": ("waiting_list", 1979, [("T0_WL", 12, 10, 6), ("T3_WL", 13, 10, 7)]),
    "d": ("app", 1991, [("T0", 9, 9, 4)]),
    "e": ("gcbt", 1993, [("T1", 11, 8, 5), ("T2", 9, 7, 5)]),
    "f": (None, 1988, [("T0", 15, 10, 6), ("T3", 10, 8, 5)]),
    "g": ("waiting_list", None, [("T0_WL", 16, 12, 7), ("T3_WL", 15, 12, 7)]),
    "h": ("app", 1970, [("T0", 18, 14, 7), ("T1", 16, 13, 7), ("T3", None, 5, 4)]),
    "i": ("gcbt", 2000, [("T0", 10, 8, 4), ("T0", 10, 8, 6), ("T3", 5, 4, 3)]),
}
EXPECTED_DELTAS = {"a": (-12, -9, -3), "b": (-4, -1, 0), "c": (1, 0, 1), "h": (-2, -1, 0), "i": (-5, -4, -1)}


def answers(total, count, low):
    """Item answers (from ``low``) that add up to ``total`` points above ``low`` per item."""
    if total is None:
        return [None] + [low] * (count - 1)
    out = []
    for _ in range(count):
        step = min(low + 2 if low == 1 and count == 3 else low + 3, low + total) - low
        step = min(step, 2 if count == 3 else 3)
        out.append(low + step)
        total -= step
    assert total == 0
    return out


@pytest.fixture(scope="module")
def trial_dir(spark, smallest, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trial"))
    schema = spark.read.parquet(os.path.join(smallest, "questionnaire_responses.parquet")).schema
    rows, sid = [], 0
    when = dt.datetime(2023, 5, 1)
    for subject, (_, _, subs) in SUBJECTS.items():
        for label, phq, gad, ucla in subs:
            sid += 1
            email = f"{subject}@example.org"
            if subject == "a" and label == "T0":
                email = f"  {subject.upper()}@EXAMPLE.ORG "
            values = {"submission_id": sid, "source_file": FILES[label], "submitted_at": when, "received_at": when,
                      "email": email}
            phq_items = answers(phq, 9, 1)
            gad_items = answers(gad, 7, 1)
            ucla_items = answers(None if ucla is None else ucla - 3, 3, 1)
            values.update({f"phq_{k:02d}": v for k, v in enumerate(phq_items, 1)})
            values.update({f"gad_{k:02d}": v for k, v in enumerate(gad_items, 1)})
            values.update({f"ucla_{k:02d}": v for k, v in enumerate(ucla_items, 1)})
            rows.append(tuple(values.get(f.name) for f in schema.fields))
    rows.append(rows[0])  # an exact re-export copy
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/questionnaire_responses.parquet")
    spark.createDataFrame(MANIFEST, "source_file string, label string, wave int, week int, waiting_list_form boolean") \
        .write.parquet(f"{folder}/wave_manifest.parquet")
    arms = [(f"{s}@example.org", code, when) for s, (code, _, _) in SUBJECTS.items() if code]
    spark.createDataFrame(arms, "email string, `group` string, assigned_at timestamp_ntz") \
        .write.parquet(f"{folder}/arm_assignments.parquet")
    demo_schema = spark.read.parquet(os.path.join(smallest, "demographics.parquet")).schema
    demo = [tuple({"email": f"{s}@example.org", "ano_de_nascimento": year}.get(f.name) for f in demo_schema.fields)
            for s, (_, year, _) in SUBJECTS.items()]
    spark.createDataFrame(demo, demo_schema).write.parquet(f"{folder}/demographics.parquet")
    absences = [("a@example.org", 0), ("i@example.org", 99)]
    spark.createDataFrame(absences, "email string, faltas int").write.parquet(f"{folder}/session_absences.parquet")
    return folder


def test_change_scores(spark, trial_dir):
    rows = cleaning.pre_post_change(spark, trial_dir).collect()
    assert len(rows) == 15
    by_subject = {}
    for r in rows:
        by_subject.setdefault(r.email.split("@")[0], {})[r.outcome] = r.delta
    got = {s: (d["PHQ-9"], d["GAD-7"], d["UCLA-3"]) for s, d in by_subject.items()}
    assert got == EXPECTED_DELTAS
    last = {r.email.split("@")[0]: r.last_wave for r in rows}
    assert last["b"] == 2 and last["h"] == 1


def test_ties_and_dropped_subjects(spark, trial_dir):
    ties = cleaning.most_severe_submission_with_ties(spark, trial_dir).collect()
    i_baseline = [r for r in ties if r.email == "i@example.org" and r.wave == 0]
    assert len(i_baseline) == 2
    kept = [r for r in cleaning.clean_assessments(spark, trial_dir).collect() if r.email == "i@example.org"]
    assert {(r.wave, r.ucla) for r in kept} == {(0, 4), (3, 3)}
    dropped = {r.email.split("@")[0]: r.reason for r in cleaning.subjects_without_baseline(spark, trial_dir).collect()}
    assert dropped == {"e": "no_baseline", "g": "no_birth_year"}


def test_funnel_counts(spark, trial_dir):
    funnel = {r.stage: r.n_rows for r in cleaning.cleaning_funnel_counts(spark, trial_dir).collect()}
    assert funnel["submissions"] == 22
    assert funnel["pre_post"] == 15
    assert funnel["endpoints"] == 12


def test_attendance_with_unknown_and_missing(spark, trial_dir):
    got = {r.met_criteria: (r.n, r.perc) for r in adherence.attendance_adherence(spark, trial_dir).collect()}
    assert got == {True: (1, 0.5), None: (1, 0.5)}


def test_attendance_thresholds_agree_with_the_rule(spark, smallest):
    from trialworks.plans import adherence
    by_k = {r.max_absences: r for r in adherence.attendance_by_session_count(spark, smallest).collect()}
    assert sorted(by_k) == list(range(13))
    rule = {r.met_criteria: r.n for r in adherence.attendance_adherence(spark, smallest).collect()}
    four = by_k[adherence.MAX_ABSENCES]
    assert (four.n_met, four.n_not_met, four.n_unknown) == (rule.get(True, 0), rule.get(False, 0), rule.get(None, 0))
    met = [by_k[k].n_met for k in range(13)]
    assert met == sorted(met)
    assert all(r.n_met + r.n_not_met + r.n_unknown == r.n_subjects for r in by_k.values())


def test_one_value_samples_keep_their_rank_sums_in_the_family(spark):
    """The effect table leaves a sample without variance untested; the family of all tests takes the rank-sum rows unchanged."""
    change = spark.createDataFrame([("o", "WL", 1), ("o", "WL", 3), ("o", "WL", 4), ("o", "App", 2)], "outcome string, arm string, delta int")
    want = effects.rank_sum_rows(change, "WL").first()
    kept = effects.rank_sum_effects(change, "WL", require_variance=False).first()
    assert want["p"] is not None and (kept["statistic"], kept["p"]) == (want["w"], want["p"])
    assert effects.rank_sum_effects(change, "WL").first()["p"] is None
