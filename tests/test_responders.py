"""Response, subgroup, slip and comment reports against direct computations. Rows are made up for the tests or read from the smallest tables."""

import itertools
import math
import os
import random
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from trialworks.functions.distributions import f_upper, t_upper
from trialworks.plans import analysis, audits, cleaning, comments, responders
from trialworks.plans.medication import highest_medication
from trialworks.plans.study import StudyInputs


def test_reliable_change_matches_subject_rows(spark, smallest):
    got = responders.reliable_change(spark, smallest).toPandas()
    change = cleaning.change_table(spark, smallest).toPandas()
    alpha = analysis.scale_reliability(spark, smallest).where("wave = 0").toPandas().groupby("outcome").alpha.first()
    assert len(got) == len(change.groupby(["outcome", "arm"]))
    for r in got.itertuples():
        own = change[change.outcome == r.outcome]
        limit = 1.96 * own.pre.std() * math.sqrt(2 * (1 - alpha[r.outcome]))
        arm, control = (own[own.arm == a].delta for a in (r.arm, "WL"))
        assert r.threshold == pytest.approx(limit)
        assert (r.n, r.n_improved, r.n_worse, r.n_unchanged) == (len(arm), (arm < -limit).sum(), (arm > limit).sum(), (arm.abs() <= limit).sum())
        if r.arm == "WL":
            assert math.isnan(r.difference) and math.isnan(r.ci_low)
        else:
            q, q0 = (arm < -limit).mean(), (control < -limit).mean()
            margin = 1.96 * math.sqrt(q * (1 - q) / len(arm) + q0 * (1 - q0) / len(control))
            assert [r.difference, r.ci_low, r.ci_high] == pytest.approx([q - q0, q - q0 - margin, q - q0 + margin])


def direct_comparison(own: list[tuple[int, bool]], control: list[tuple[int, bool]]):
    """Median time and log-rank z by going through the response times one by one."""
    product, median = 1.0, None
    for u in sorted({t for t, hit in own if hit}):
        product *= 1 - sum(t == u and hit for t, hit in own) / sum(t >= u for t, _ in own)
        if median is None and product <= 0.5 + 1e-9:
            median = u / responders.DAY
    more = variance = 0.0
    for u in {t for t, hit in own + control if hit}:
        m, d = sum(t >= u for t, _ in own + control), sum(t == u and hit for t, hit in own + control)
        f = sum(t >= u for t, _ in own) / m
        more += sum(t == u and hit for t, hit in own) - d * f
        variance += d * f * (1 - f) * (m - d) / (m - 1) if m > 1 else 0
    return median, more / math.sqrt(variance) if variance > 0 else None


def test_response_times_are_compared_as_counted_by_hand(spark):
    pick = random.Random(1)
    rows = [("o", arm, pick.randint(1, 30) * responders.DAY // 7, pick.random() < 0.6) for arm in ("a", "b", "WL") for _ in range(60)]
    rows += [("o", "never", 5, False), ("o", "all", 9, True), ("lone", "a", 3, True), ("lone", "a", 4, False)]
    got = responders.compare_times(spark.createDataFrame(rows, "outcome string, arm string, time long, responded boolean"), "WL").collect()
    assert {(r.outcome, r.arm) for r in got} == {r[:2] for r in rows} and len(got) == 6
    for r in got:
        own, control = ([x[2:] for x in rows if x[:2] == (r.outcome, arm)] for arm in (r.arm, "WL"))
        median, z = direct_comparison(own, control)
        assert (r.n, r.n_responded) == (len(own), sum(hit for _, hit in own))
        assert r.median_days == (median if median is None else pytest.approx(median))
        if r.arm == "WL" or z is None:
            assert r.z is None and r.p is None
        else:
            assert [r.z, r.p] == pytest.approx([z, math.erfc(abs(z) / math.sqrt(2))], abs=1e-6)


def test_time_to_response_takes_each_subjects_dated_visits(spark, smallest):
    got = responders.time_to_response(spark, smallest).toPandas().set_index(["outcome", "arm"])
    raw = pd.read_parquet(os.path.join(smallest, "questionnaire_responses.parquet"), columns=["submission_id", "submitted_at"]).drop_duplicates("submission_id")
    visits = cleaning.assessments_table(spark, smallest).toPandas().merge(raw, on="submission_id").dropna(subset=["submitted_at"])
    for outcome, score in (("PHQ-9", "phq"), ("GAD-7", "gad")):
        n, hits = {}, {}
        for (_, arm), own in visits.groupby(["email", "arm"]):
            base = own[(own.wave == 0) & (own[score] > 0)]
            later = own[own.submitted_at > base.submitted_at.iloc[0]] if len(base) else base
            if len(later):
                n[arm] = n.get(arm, 0) + 1
                hits[arm] = hits.get(arm, 0) + int((later[score] <= base[score].iloc[0] / 2).any())
        assert {a: got.loc[outcome, a].n for a in n} == n and {a: got.loc[outcome, a].n_responded for a in n} == hits


def test_subgroup_effects_match_subject_rows(spark, smallest):
    got = responders.subgroup_effects(spark, smallest).toPandas()
    people = analysis.analysis_dataset(spark, smallest).toPandas()
    used = highest_medication(StudyInputs(spark, smallest)).toPandas().dropna().set_index("email").med.astype(int).astype(str)
    people["medication"] = people.email.map(used)
    assert set(got.variable) == {"skin_color", "sex", "sexual_orientation", "marital_status", "has_children", "income", "education", "working", "medication"}
    for (outcome, arm, variable), rows in got.groupby(["outcome", "arm", "variable"]):
        s = {"PHQ-9": "phq9", "GAD-7": "gad7", "UCLA-3": "ucla3"}[outcome]
        change = people[f"{s}_post"] - people[f"{s}_pre"]
        pairs = {lv: (change[(people.arm == arm) & (people[variable] == lv)], change[(people.arm == "WL") & (people[variable] == lv)]) for lv in people[variable].dropna().unique()}
        pairs = {lv: p for lv, p in pairs.items() if len(p[0]) and len(p[1])}
        assert sorted(pairs) == sorted(rows.level)
        n, k = sum(len(x) + len(y) for x, y in pairs.values()), len(pairs)
        s2 = sum(((v - v.mean()) ** 2).sum() for p in pairs.values() for v in p) / (n - 2 * k) if n > 2 * k else math.nan
        w = {lv: 1 / (1 / len(x) + 1 / len(y)) for lv, (x, y) in pairs.items()}
        effect = {lv: x.mean() - y.mean() for lv, (x, y) in pairs.items()}
        centre = sum(w[lv] * effect[lv] for lv in w) / sum(w.values())
        for r in rows.itertuples():
            assert [r.n_arm, r.n_control] == [len(v) for v in pairs[r.level]]
            assert [r.effect, r.std_error] == pytest.approx([effect[r.level], math.sqrt(s2 / w[r.level])], nan_ok=True)
            ratio = sum(w[lv] * (effect[lv] - centre) ** 2 for lv in w) / ((k - 1) * s2) if k > 1 and s2 > 0 else math.nan
            assert r.p_interaction == pytest.approx(f_upper(ratio, k - 1, n - 2 * k), nan_ok=True, abs=1e-9)
    tests = got.drop_duplicates(["outcome", "arm", "variable"])
    for _, own in tests.dropna(subset=["p_interaction"]).groupby("outcome"):
        p = own.p_interaction.to_numpy()
        assert own.p_adj.to_numpy() == pytest.approx([min(1, min(len(p) * q / (p <= q).sum() for q in p[p >= x])) for x in p])


def test_f_tail_agrees_with_closed_forms():
    assert f_upper(3.0, 2, 10) == pytest.approx((1 + 2 * 3.0 / 10) ** -5)
    assert f_upper(2.5 ** 2, 1, 7) == pytest.approx(2 * t_upper(2.5, 7))
    assert f_upper(0.0, 3, 5) == 1 and math.isnan(f_upper(1.0, 0, 5))


def test_times_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [("PHQ-9", arm, 1000 * i + j, i % 3 > 0) for j, arm in enumerate(("App", "GCBT", "WL")) for i in range(1, 41)]
    schema = "outcome string, arm string, time long, responded boolean"
    assert len(responders.compare_times(spark.createDataFrame(rows, schema).mapInPandas(count, schema), "WL").collect()) == 3
    assert seen.value == len(rows)


def one_slip(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    off = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])


def test_slips_match_a_comparison_of_all_pairs(spark):
    pick = random.Random(2)
    texts = sorted({"".join(pick.choices("abé🙂", k=pick.randint(1, 5))) for _ in range(400)})
    found = audits.slip_pairs(spark.createDataFrame([(t, 1) for t in texts], "text string, extra int"), "text").select("a.text", "b.text").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == {(a, b) for a, b in itertools.combinations(texts, 2) if one_slip(a, b)}


def test_slips_are_found_from_one_mark_a_character(spark):
    marks = audits.deletion_marks(spark.createDataFrame([("abbc", "x" * 99), ("é🙂", "y" * 99)], "text string, extra string"), "text")
    assert sorted(r.at for r in marks.collect()) == [0, 0, 1, 1, 2, 3, 4]
    assert {t for _, t in marks.dtypes} == {"bigint", "int"}


def test_mistyped_emails_carry_arms_and_shared_sources(spark, smallest):
    got = audits.mistyped_email_pairs(spark, smallest).toPandas()
    linked = audits.subject_linkage_report(spark, smallest).toPandas().set_index("email")
    emails = sorted(linked.index)
    assert {(a, b) for a, b in zip(got.email_a, got.email_b)} == {(a, b) for i, a in enumerate(emails) for b in emails[i + 1:] if abs(len(a) - len(b)) < 2 and one_slip(a, b)}
    flags = [c for c in linked if c.startswith("in_")]
    for r in got.itertuples():
        a, b = linked.loc[r.email_a], linked.loc[r.email_b]
        assert (r.arm_a, r.arm_b, r.n_shared_sources) == (a.arm, b.arm, (a[flags].astype(bool) & b[flags].astype(bool)).sum())


def test_comment_words_match_a_count_in_plain_python(spark, smallest):
    got = comments.adverse_comment_words(spark, smallest).toPandas()
    raw = pd.read_parquet(os.path.join(smallest, "questionnaire_responses.parquet"), columns=["submission_id", "source_file", "email", "neq_21"])
    manifest = pd.read_parquet(os.path.join(smallest, "wave_manifest.parquet")).set_index("source_file").wave
    arms = cleaning.resolve_arm_assignments(spark, smallest).toPandas().dropna(subset=["arm"]).set_index("email").arm
    raw = raw.drop_duplicates("submission_id").dropna(subset=["email", "neq_21"])
    raw["arm"] = raw.email.map(lambda e: arms.get(" ".join(e.lower().split())))
    raw["words"] = raw.neq_21.map(lambda t: {w.lower() for w in re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", t))})
    raw = raw[raw.arm.notna() & (raw.source_file.map(manifest) > 0) & (raw.words.map(len) > 0)]
    counts = {arm: own.words.explode().value_counts() for arm, own in raw.groupby("arm")}
    sizes = raw.arm.value_counts()
    assert len(got) and len(got) == sum(len(set(counts[a].index) | set(counts["WL"].index)) for a in ("GCBT", "App"))
    for r in got.itertuples():
        n, n0 = counts[r.arm].get(r.word, 0), counts["WL"].get(r.word, 0)
        assert (r.n_arm, r.arm_comments, r.n_control, r.control_comments) == (n, sizes[r.arm], n0, sizes["WL"])
        a, b, c, d = n + 0.5, sizes[r.arm] - n + 0.5, n0 + 0.5, sizes["WL"] - n0 + 0.5
        assert [r.log_odds_ratio, r.z] == pytest.approx([np.log(a * d / b / c), np.log(a * d / b / c) / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)])
