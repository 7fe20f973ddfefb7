"""Account history against plain-Python statements of the rules, over tables with odd rows."""

from collections import Counter, defaultdict

import pytest

from churnlens.plans import jobs
from churnlens.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def states(inputs):
    """Per customer: statuses and the churn date that counts."""
    rows = defaultdict(list)
    for r in inputs.subscriptions.collect():
        rows[r["customer_id"]].append(r)
    out = {}
    for k, v in rows.items():
        churned = all(r["status"] == "Churned" for r in v)
        dates = [r["churn_date"] for r in v if r["churn_date"]]
        out[k] = churned, any(r["status"] == "Active" for r in v), max(dates) if churned and dates else None
    return out


def test_cohorts(spark, odd_dir, inputs, states):
    cohorts = defaultdict(list)
    for r in inputs.customers.collect():
        if r["setup_date"]:
            end = states.get(r["customer_id"], (0, 0, None))[2]
            start = r["setup_date"]
            age = max(0, (end.year - start.year) * 12 + end.month - start.month) if end else None
            cohorts[start.replace(day=1)].append((age, r["mrr"] or 0))
    want = set()
    for month, accounts in cohorts.items():
        for age in {0} | {a for a, _ in accounts if a is not None}:
            gone = [m for a, m in accounts if a == age]
            kept = [m for a, m in accounts if a is None or a > age]
            want.add((month, age, len(gone), sum(gone), len(kept), sum(kept)))
    got = [tuple(r) for r in jobs.cohort_retention(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_risk_spells(spark, odd_dir):
    by_customer = defaultdict(list)
    for r in jobs.snapshot_risk_matrix(spark, odd_dir).collect():
        by_customer[r["customer_id"]].append((r["as_of"], r["risk_category"]))
    want = set()
    for customer, rows in by_customer.items():
        spells = []
        for at, risk in sorted(rows, key=lambda x: x[0]):
            if spells and spells[-1][1] == risk:
                spells[-1][2] += 1
            else:
                spells.append([at, risk, 1])
        ends = [s[0] for s in spells[1:]] + [None]
        want |= {(customer, s[0], end, s[1], s[2]) for s, end in zip(spells, ends)}
    got = [tuple(r) for r in jobs.risk_history(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_warning_lead_time(spark, odd_dir, inputs, states):
    scored = defaultdict(list)
    for r in jobs.score_tickets_v1(spark, odd_dir).collect():
        scored[r["customer_id"]].append((r["received_at"], r["ticket_id"], r["sentiment_score"]))
    got = {r["customer_id"]: r for r in jobs.warning_lead_time(spark, odd_dir).collect()}
    customers = inputs.customers.collect()
    assert len(got) == len(customers)
    for c in customers:
        first, total = None, 0
        for n, (at, _, score) in enumerate(sorted(scored[c["customer_id"]], key=lambda r: r[:2]), 1):
            total += round(score * 10_000)
            if round(50 - total / n / 200 + 1e-9, 1) > 60 and first is None:
                first = at
        first = first if (c["mrr"] or 0) > 500 else None
        end = states.get(c["customer_id"], (0, 0, None))[2]
        row = got[c["customer_id"]]
        assert (row["first_alert_at"], row["churn_date"]) == (first, end)
        assert row["lead_days"] == ((end - first.date()).days if first and end else None)


def test_churn_keywords(spark, odd_dir, inputs, states):
    known = {r["customer_id"] for r in inputs.customers.collect()}
    group = {k: churned for k, (churned, active, _) in states.items() if k in known and (churned or active)}
    stops = {r["word"] for r in inputs.stop_words.collect()}
    writers, users = set(), set()
    for r in inputs.tickets.collect():
        if r["customer_id"] in group:
            writers.add(r["customer_id"])
            for word in (r["ticket_text"] or "").lower().split():
                letters = [k for k, ch in enumerate(word) if ch.isalnum()]
                if letters and letters[-1] > letters[0]:
                    users.add((word[letters[0] : letters[-1] + 1], r["customer_id"]))
    sizes = Counter(group[c] for c in writers)
    counts = Counter((token, group[c]) for token, c in users if token not in stops)
    got = {r["token"]: r for r in jobs.churn_keywords(spark, odd_dir).collect()}
    assert got.keys() == {token for token, _ in counts}
    for token, row in got.items():
        churned, active = counts[token, True], counts[token, False]
        assert (row["churned_accounts"], row["active_accounts"]) == (churned, active)
        lift = churned / sizes[True] / (active / sizes[False]) if active and sizes[True] else None
        assert row["lift"] == (None if lift is None else pytest.approx(lift))
