"""Alert grounds, silent churn, the backtest of risk rules, sentiment history and repeated delivery, against plain-Python statements."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from churnlens.operators import sentiment_history
from churnlens.operators.assessment import login_declines
from churnlens.operators.outbox import Outbox
from churnlens.plans import jobs
from churnlens.plans.inputs import Inputs
from churnlens.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def states(inputs):
    """Statuses of each customer's subscription rows."""
    rows = defaultdict(list)
    for r in inputs.subscriptions.collect():
        rows[r.customer_id].append(r.status)
    return rows


def test_alert_reasons(spark, odd_dir):
    alerts = {tuple(r) for r in jobs.risk_alerts(spark, odd_dir).collect()}
    rows = defaultdict(list)
    for r in jobs.sync_reviewed_scores(spark, odd_dir).collect():
        rows[r.customer_id].append(r)
    want = set()
    for alert in alerts:
        mine = rows[alert[0]]
        worst = min(mine, key=lambda r: (r.sentiment_score, -r.received_at.timestamp(), -r.ticket_id))
        want.add((*alert, len(mine), sum(r.sentiment_score < -0.1 for r in mine), worst.ticket_id, worst.ticket_text, worst.sentiment_score))
    got = [tuple(r) for r in jobs.alert_reasons(spark, odd_dir).collect()]
    assert got and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize(
    ("logins", "row"),
    [([100, 80, 60], (2, 100, 60)), ([50, 0, 0], (2, 50, 0)), ([100, 80, 90], None), ([10, None, 5], None), ([7], None), ([9, 90, 45], (1, 90, 45))],
)
def test_login_declines(spark, logins, row):
    usage = [(1, month, n, 1.0) for month, n in enumerate(logins)] * 2  # made-up months, each stored twice
    got = login_declines(spark.createDataFrame(usage, "customer_id long, log_month long, login_count long, feature_engagement_score double")).collect()
    assert [tuple(r)[1:] for r in got] == ([row] if row else [])


def test_silent_churn(spark, odd_dir, inputs, states):
    months = defaultdict(list)
    for r in sorted(jobs.monthly_login_momentum(spark, odd_dir).collect(), key=lambda r: r.log_month):
        months[r.customer_id].append(r)
    alerted = {r.customer_id for r in jobs.risk_alerts(spark, odd_dir).collect()}
    want = set()
    for c in inputs.customers.collect():
        run = []
        for r in reversed(months[c.customer_id]):
            if not (r.login_momentum is not None and r.login_momentum <= -15 or r.login_count == 0 == r.prev_logins):
                break
            run.append(r)
        lost = states[c.customer_id] and all(s == "Churned" for s in states[c.customer_id])
        if len(run) >= 2 and (run[-1].prev_logins or 0) > 0 and (c.mrr or 0) > 500 and not lost and c.customer_id not in alerted:
            want.add((c.customer_id, c.company_name, c.mrr, len(run), run[-1].prev_logins, run[0].login_count))
    got = [tuple(r) for r in jobs.silent_churn(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_backtest_of_risk_rules(spark, odd_dir, inputs, states):
    probability = {r.customer_id: r.churn_probability for r in jobs.churn_probability(spark, odd_dir).collect()}
    category = {
        rule: {r.customer_id: r.risk_category for r in job(spark, odd_dir).collect()}
        for rule, job in (("joint", jobs.risk_joint), ("threshold", jobs.risk_threshold))
    }
    want = {(rule, risk): [0, 0, 0] for rule in ("joint", "threshold", "matrix") for risk in ("High Risk", "Medium Risk", "Low Risk")}
    for c in inputs.customers.collect():
        statuses, p, mrr = states[c.customer_id], probability.get(c.customer_id), c.mrr or 0
        churned = bool(statuses) and all(s == "Churned" for s in statuses)
        if churned or "Active" in statuses:
            level = 0 if p is None else (p >= 75) + (p >= 50)
            matrix = ["Low Risk", "Medium Risk", "High Risk"][level if mrr >= 1500 else max(level - 1, 0)]
            for rule, risk in (("joint", category["joint"][c.customer_id]), ("threshold", category["threshold"][c.customer_id]), ("matrix", matrix)):
                cell = want[rule, risk]
                cell[0] += 1
                cell[1] += churned
                cell[2] += mrr * churned
    got = {(r.rule, r.risk_category): r for r in jobs.risk_rule_backtest(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for cell, (accounts, lost, mrr) in want.items():
        assert tuple(got[cell])[2:] == (accounts, lost, mrr, lost / accounts if accounts else None)
    empty = jobs.assessment.risk_rule_backtest(inputs.customers.limit(0), inputs.subscriptions, inputs.usage, jobs.sync_reviewed_scores(spark, odd_dir))
    assert [r.accounts for r in empty.collect()] == [0] * 9


def known_by(i, day):
    """The summary from the tickets and reviews up to the end of ``day``, computed in full."""
    tickets = i.tickets.where(sentiment_history.utc_day("received_at") <= day)
    reviews = i.reviews.where(sentiment_history.utc_day("reviewed_at") <= day)
    return sorted_rows(jobs.customers.sentiment_summary(jobs.tickets.synced_tickets(tickets, i.lexicon, reviews)))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0] is not None, r[0]))


def review_days(i):
    days = [r[0] for r in i.reviews.select(sentiment_history.utc_day("reviewed_at")).distinct().collect()]
    return sorted(days)


def test_sentiment_as_known(spark, odd_dir, inputs):
    rows = sorted(map(tuple, jobs.sentiment_as_known(spark, odd_dir).collect()), key=lambda r: r[1])
    days = review_days(inputs)
    for day in (days[len(days) // 3], days[2 * len(days) // 3], date(9999, 1, 1)):
        latest = {customer: (mean, volume) for customer, known_on, mean, volume in rows if known_on <= day}
        assert sorted(((k, *v) for k, v in latest.items()), key=lambda r: (r[0] is not None, r[0])) == known_by(inputs, day)
    before = {}
    for customer, _, *figures in rows:
        assert before.get(customer) != figures
        before[customer] = figures


def test_totals_carried_on_equal_a_full_run(spark, inputs):
    warehouse, days = Warehouse.for_run(spark), review_days(inputs)
    update = lambda day: sentiment_history.update_totals(warehouse, inputs.tickets, inputs.lexicon, inputs.reviews, day)
    for day in (days[len(days) // 2], days[-2], days[-2], days[-1]):
        assert sorted_rows(update(day)) == known_by(inputs, day)
    # An update that stopped before it was marked as done is run again.
    changes = warehouse.table("sentiment_changes")
    again = sentiment_history.sentiment_changes(inputs.tickets, inputs.lexicon, inputs.reviews, days[-2], days[-1]).withColumn("total", F.lit(False))
    assert changes.count() == again.count()
    table = sentiment_history.KeyedTable(warehouse, sentiment_history.TOTALS_TABLE, "customer_id")
    before = sorted_rows(table.rows())
    assert sorted_rows(table.merge(again, sentiment_history._add_up)) == before


def test_outbox_posts_until_confirmed(spark):
    # Made-up alerts; customer 3 has two equal ones.
    payloads = spark.createDataFrame([(k, f'{{"mrr": {k}}}') for k in (1, 2, 3, 3, 4, 5)], "customer_id long, payload string")
    outbox = Outbox(Warehouse.for_run(spark), "march", portion=2)
    fails = lambda customer, payload, key: ("failed", 503) if customer % 2 else ("sent", 200)
    sent = lambda customer, payload, key: ("sent", 200)
    assert outbox.outcomes(payloads).where("posts = 0 AND last_status IS NULL").count() == 5
    assert [outbox.deliver(payloads, s) for s in (fails, sent, sent)] == [5, 3, 0]
    got = {tuple(r) for r in outbox.outcomes(payloads).collect()}
    assert got == {(k, 2, 503, 200) if k % 2 else (k, 1, 200, 200) for k in range(1, 6)}
    assert outbox.posts().select("customer_id", "key").distinct().count() == 5
    assert Outbox(outbox.warehouse, "april").deliver(payloads, sent) == 5


def test_outbox_goes_on_after_a_stop(spark):
    payloads = spark.createDataFrame([(k, "{}") for k in range(40)], "customer_id long, payload string")
    outbox = Outbox(Warehouse.for_run(spark), "march", portion=5)

    def stops(customer, payload, key):
        if customer == 17:
            raise RuntimeError("stopped")
        return "sent", 200

    with pytest.raises(Exception, match="stopped"):
        outbox.deliver(payloads, stops)
    done = outbox.posts().count()
    assert done < 40 and outbox.deliver(payloads, lambda *alert: ("sent", 200)) == 40 - done
    assert outbox.outcomes(payloads).where("posts = 1 AND last_status = 200").count() == 40
