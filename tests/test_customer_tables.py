"""Customer tables and ticket reports against plain-Python statements of the same rules."""

from collections import Counter, defaultdict

import brute_scorer as B
import pytest

from churnlens.functions.text import NEGATIVE_PHRASES, NEUTRAL_PHRASES
from churnlens.operators import alerts, customers, reports, sentiment, tickets
from churnlens.plans.inputs import Inputs


def r1(x):
    return None if x is None else B.round_half_away(x, 1)


def mean(values, digits):
    """Exact mean of decimals with ``digits`` places; None without values."""
    known = [round(v * 10**digits) for v in values if v is not None]
    return sum(known) / (len(known) * 10**digits) if known else None


def counted(rows):
    return Counter(tuple(r) for r in rows)


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def scored(spark, inputs):
    df = tickets.score_tickets(inputs.tickets, inputs.lexicon, "v1")
    return spark.createDataFrame(df.collect(), df.schema)


@pytest.fixture(scope="module")
def synced(spark, inputs, scored):
    df = tickets.sync_reviewed_scores(scored, inputs.reviews)
    return spark.createDataFrame(df.collect(), df.schema)


@pytest.fixture(scope="module")
def base(spark, inputs, synced):
    df = customers.account_base(inputs.customers, inputs.subscriptions, inputs.usage, synced)
    return spark.createDataFrame(df.collect(), df.schema)


@pytest.fixture(scope="module")
def facts(inputs, synced):
    """One dict per account and distinct subscription row, with its means."""
    months, texts, statuses = defaultdict(dict), defaultdict(list), defaultdict(set)
    for r in inputs.usage.collect():
        months[r.customer_id][r.log_month] = r
    for r in synced.collect():
        texts[r.customer_id].append(r.sentiment_score)
    for r in inputs.subscriptions.collect():
        statuses[r.customer_id].add(tuple(r))
    at = inputs.subscriptions.columns.index("status")
    out = []
    for c in inputs.customers.collect():
        used = [months[c.customer_id][m] for m in sorted(months[c.customer_id])]
        logins = [r.login_count for r in used]
        momentum = None
        if len(logins) > 1 and logins[-1] is not None and logins[-2]:
            momentum = r1((float(logins[-1]) - logins[-2]) / logins[-2] * 100.0)
        for row in statuses[c.customer_id] or {None}:
            out.append({
                "id": c.customer_id, "name": c.company_name, "segment": c.segment, "mrr": c.mrr,
                "status": row and row[at], "logins": mean(logins, 0),
                "engagement": mean([r.feature_engagement_score for r in used], 2),
                "sentiment": mean(texts[c.customer_id], 4), "tickets": len(texts[c.customer_id]) or None,
                "momentum": momentum,
            })
    return out


def mrr_class(mrr):
    return "High MRR" if (mrr or 0) >= 5000 else "Medium MRR" if (mrr or 0) >= 1500 else "Low MRR"


def raw_probability(a):
    return None if a["sentiment"] is None else (-a["sentiment"] + 1.0) / 2.0 * 100.0


def profile_health(engagement, probability):
    return None if engagement is None or probability is None else r1(engagement * 0.7 + (100.0 - probability) / 10.0 * 0.3)


def matrix_risk(a):
    p, valuable = r1(raw_probability(a)) or 0.0, mrr_class(a["mrr"]) != "Low MRR"
    if a["status"] == "Churned":
        return None
    if p >= 75:
        return "High Risk" if valuable else "Medium Risk"
    return "Medium Risk" if p >= 50 and valuable else "Low Risk"


def master_columns(a):
    return tuple(a[k] for k in ("id", "name", "segment", "mrr", "status", "logins", "engagement", "sentiment", "tickets"))


def test_first_master_table(base, facts):
    def risk(a):
        held = (a["sentiment"] is not None and a["sentiment"] < 0) + (a["logins"] is not None and a["logins"] < 5)
        return ["Low Risk", "Medium Risk", "High Risk"][held]

    assert counted(customers.master_table_v1(base).collect()) == Counter((*master_columns(a), risk(a)) for a in facts)


def test_edited_master_table(base, facts):
    def risk_and_health(a):
        s, n, e = a["sentiment"], a["logins"], a["engagement"]
        high = s is not None and s <= -0.5 or n is not None and n < 2
        medium = s is not None and s < 0 or n is not None and n < 5
        health = None if s is None or e is None else r1(e * 0.7 + s * 3.0)
        return "High Risk" if high else "Medium Risk" if medium else "Low Risk", health

    assert counted(customers.master_table_v2(base).collect()) == Counter((*master_columns(a), *risk_and_health(a)) for a in facts)


def expected_profile(a):
    p, e = r1(raw_probability(a)), r1(a["engagement"])
    return (
        a["id"], a["name"], a["segment"], a["mrr"], a["status"], p, mrr_class(a["mrr"]), e, a["momentum"],
        profile_health(e, p), matrix_risk(a),
    )


def test_feature_profiles(base, facts):
    assert counted(customers.feature_profiles(base).collect()) == Counter(map(expected_profile, facts))


def test_exported_master_table(base, facts):
    want = Counter(
        (
            a["id"], a["name"], a["segment"], a["mrr"], mrr_class(a["mrr"]), a["status"], r1(a["logins"]), r1(a["engagement"]),
            r1(a["sentiment"]), r1(raw_probability(a)), profile_health(a["engagement"], raw_probability(a)), matrix_risk(a),
        )
        for a in facts
    )
    assert counted(customers.master_export(base).collect()) == want


def test_sentiment_summary(synced):
    scores = defaultdict(list)
    for r in synced.collect():
        scores[r.customer_id].append(r.sentiment_score)
    want = Counter((c, mean(s, 4), len(s)) for c, s in scores.items())
    assert counted(customers.sentiment_summary(synced).collect()) == want


def test_alert_candidates_and_revenue(base, facts):
    profiles = customers.feature_profiles(base)
    likely = [a for a in facts if (r1(raw_probability(a)) or 0.0) > 60]
    want = Counter((a["id"], a["name"], a["mrr"], r1(raw_probability(a)), a["momentum"]) for a in likely)
    assert want and counted(alerts.alert_candidates(profiles).collect()) == want

    groups = defaultdict(dict)
    for a in facts:
        groups[a["segment"], "Churned" if a["status"] == "Churned" else matrix_risk(a)][a["id"]] = a["mrr"]
    want = {}
    for group, accounts in groups.items():
        known = [m for m in accounts.values() if m is not None]
        want[group] = (len(accounts), sum(known) if known else None)
    assert {(r.segment, r.risk_group): (r.customers, r.total_mrr) for r in reports.revenue_at_risk(profiles).collect()} == want


def test_scores_with_phrase_rules(inputs):
    lexicon = {r.token: (r.kind, r.valence) for r in sentiment.lexicon_override(inputs.lexicon, sentiment.PRESET_V2).collect()}
    rows = tickets.score_tickets(inputs.tickets, inputs.lexicon, "v2").collect()
    assert rows
    for r in rows:
        text = (r.ticket_text or "").lower()
        score = B.score(r.ticket_text, lexicon)
        if any(p in text for p in NEGATIVE_PHRASES):
            score = min(score, -0.6)
        elif any(p in text for p in NEUTRAL_PHRASES):
            score = 0.0
        label = "Positive" if score >= 0.3 else "Negative" if score <= -0.1 else "Neutral"
        assert (r.sentiment_score, r.sentiment_label, r.priority) == (score, label, "High" if label == "Negative" else "Low")


def test_ticket_keywords(inputs, scored):
    stops = {r.word for r in inputs.stop_words.collect()}
    counts = defaultdict(Counter)
    for r in scored.collect():
        counts[r.sentiment_label].update(set(B.tokens((r.ticket_text or "").lower())) - stops)
    want = set()
    for label, tokens in counts.items():
        top = sorted(tokens.items(), key=lambda x: (-x[1], x[0].encode()))[:20]
        want |= {(label, token, n, k) for k, (token, n) in enumerate(top, 1)}
    assert {tuple(r) for r in reports.ticket_keywords(scored, inputs.stop_words).collect()} == want


def test_summaries_by_category_and_month(scored, synced):
    groups = defaultdict(list)
    for r in scored.collect():
        groups[r.ticket_category, r.sentiment_label].append(r)
    want = Counter((*g, len(x), mean([r.sentiment_score for r in x], 4), sum(r.priority == "High" for r in x)) for g, x in groups.items())
    assert counted(reports.category_sentiment_summary(scored).collect()) == want

    months = defaultdict(list)
    for r in synced.collect():
        months[r.customer_id, r.created_at.replace(day=1)].append(r.sentiment_score)
    want = Counter((*g, len(x), mean(x, 4)) for g, x in months.items())
    assert counted(reports.monthly_sentiment_trend(synced).collect()) == want


def test_dedup_audit(inputs):
    rows = defaultdict(list)
    for r in inputs.tickets.collect():
        rows[r.customer_id].append(r)
    want = set()
    for customer, x in rows.items():
        kept = len({r.ticket_text for r in x})
        want.add((customer, len(x), len(x) - len({r.ticket_id for r in x}), kept, len(x) - kept))
    assert {tuple(r) for r in reports.ticket_dedup_audit(inputs.tickets).collect()} == want
