"""Tests for model accuracy on held-out tickets, data leakage, and scoring with reloaded models."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from desklake.defaults import HISTORY_END
from desklake.models import breach_risk, forecast, queries, routing, themes
from desklake.models.registry import MODELS_TABLE, load_model
from desklake.operators.fact import ticket_fact
from desklake.sources import inputs
from desklake.statements import expand_subqueries
from tests.builders import at, policy, ticket, ticket_feed
from tests.support import assert_rows, get_data_dir, rows, run_sql

NEW_TICKETS = "FROM {{live_tickets}} WHERE created_at >= '2020-01-01'"


def query_rows(sql, data_dir):
    return rows(run_sql(expand_subqueries(sql), data_dir))


def make_past_ticket(ticket_id, **fields):
    return ticket(
        ticket_id,
        ticket_id,
        "2019-05-02",
        created_at="2019-05-01",
        status="solved",
        **fields,
    )


def make_new_ticket(ticket_id, **fields):
    return ticket(ticket_id, ticket_id, "2020-02-01", created_at="2020-02-01", **fields)


def test_breach_risk_meets_holdout_auc_and_matches_after_reload(spark, warehouse):
    data_dir = get_data_dir("sf0.1")
    scores = queries.sla_breach_risk(spark, data_dir, warehouse.root)
    positives, negatives = (
        np.array(rows(scores.filter(cond), "risk"))
        for cond in ("breached", "NOT breached")
    )
    auc = np.mean((positives > negatives.T) + (positives == negatives.T) / 2)
    assert auc >= 0.75
    assert warehouse.read(MODELS_TABLE).first().value == pytest.approx(auc, abs=0.01)

    tickets = breach_risk.extract_initial_features(
        inputs.ticket_feed(spark, data_dir)
    ).join(scores, "ticket_id", "left_semi")
    reloaded_scores = breach_risk.score(
        load_model(warehouse, breach_risk.NAME), tickets
    )
    assert_rows(
        reloaded_scores.select("ticket_id", "risk"), rows(scores, "ticket_id", "risk")
    )


def test_breach_risk_assigns_probability_to_every_edge_case_ticket(spark, awkward_data):
    scores = queries.sla_breach_risk(spark, awkward_data)
    expected = query_rows(
        f"SELECT id, reply > reply_target {NEW_TICKETS}", awkward_data
    )
    assert rows(scores, "ticket_id", "breached") == expected
    assert all(0 <= risk <= 1 for (risk,) in rows(scores, "risk"))


def test_breach_risk_features_use_only_first_ticket_version(spark):
    initial = {"created_at": "2020-02-01", "priority": "low", "group_id": 1}
    escalated = ticket(
        1,
        2,
        "2020-02-02",
        created_at="2020-02-01",
        priority="urgent",
        group_id=2,
        reply=999,
    )
    feed = ticket_feed(
        spark,
        escalated,
        ticket(2, 1, "2020-02-01", **initial),
        ticket(3, 2, "2020-02-01", **initial),
    )
    (_, baseline_features), (_, escalated_features) = rows(
        breach_risk.extract_initial_features(feed)
    )
    assert baseline_features == escalated_features


@pytest.mark.parametrize("past_tickets, risk, group", [(0, 0.5, None), (3, 1.0, 4)])
def test_models_handle_empty_and_single_class_training_data(
    spark, warehouse, past_tickets, risk, group
):
    train = [make_past_ticket(n, group_id=4, reply=999) for n in range(past_tickets)]
    feed = ticket_feed(spark, *train, make_new_ticket(9))
    assert rows(
        breach_risk.train_and_score(warehouse, feed, policy(spark), HISTORY_END)
    ) == [(9, None, risk)]
    assert rows(routing.train_and_route(warehouse, ticket_fact(feed), HISTORY_END)) == [
        (9, None, group)
    ]


def test_routing_meets_holdout_accuracy_and_matches_after_reload(spark, warehouse):
    data_dir = get_data_dir("sf0.1")
    routed_df = queries.group_routing_model(spark, data_dir, warehouse.root)
    is_correct = [
        actual == predicted
        for _, actual, predicted in rows(routed_df)
        if actual is not None
    ]
    assert np.mean(is_correct) >= 0.7
    assert warehouse.read(MODELS_TABLE).first().value == pytest.approx(
        np.mean(is_correct)
    )

    tickets = ticket_fact(inputs.ticket_feed(spark, data_dir)).join(
        routed_df, "ticket_id", "left_semi"
    )
    rerouted_df = routing.predict_group(
        load_model(warehouse, routing.NAME), routing.with_terms(tickets)
    )
    assert rows(rerouted_df, "ticket_id", "predicted_group_id") == rows(
        routed_df, "ticket_id", "predicted_group_id"
    )


def test_routing_assigns_known_group_to_every_edge_case_ticket(spark, awkward_data):
    routed_df = queries.group_routing_model(spark, awkward_data)
    expected = query_rows(
        f"SELECT id, if(is_resolved, group_id, NULL) {NEW_TICKETS}", awkward_data
    )
    assert rows(routed_df, "ticket_id", "actual_group_id") == expected
    labels_sql = "SELECT group_id FROM {{live_tickets}} WHERE is_resolved AND created_at < '2020-01-01'"
    training_labels = query_rows(labels_sql, awkward_data)
    assert set(rows(routed_df, "predicted_group_id")) <= set(training_labels) - {
        (None,)
    }


def test_routing_does_not_truncate_long_text(spark, warehouse):
    texts = {1: "printer", 2: "пароль", 3: "接続"}
    train = [
        make_past_ticket(n, group_id=n, description=text) for n, text in texts.items()
    ]
    holdout = [
        make_new_ticket(10 + n, description="filler " * 20_000 + text)
        for n, text in texts.items()
    ]
    routed_df = routing.train_and_route(
        warehouse, ticket_fact(ticket_feed(spark, *train, *holdout)), HISTORY_END
    )
    assert rows(routed_df) == [(11, None, 1), (12, None, 2), (13, None, 3)]


def test_forecast_outperforms_recent_mean_baseline(spark):
    data_dir = get_data_dir("sf0.1")
    recent_filter = "created_at >= DATE '2020-02-01' - 84 AND created_at < '2020-02-01'"
    sql = (
        "SELECT channel, count(*) / 84 FROM {{live_tickets}} WHERE "
        + recent_filter
        + " GROUP BY channel"
    )
    means = dict(query_rows(sql, data_dir))
    forecast_rows = rows(queries.demand_forecast(spark, data_dir))
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast_rows)
    assert error <= 0.9 * sum(
        abs(actual - means.get(channel, 0)) for channel, _, actual, _ in forecast_rows
    )


def test_forecast_covers_every_day_and_ignores_future_data(spark, awkward_data):
    start = date(2020, 2, 1)
    fact = ticket_fact(inputs.ticket_feed(spark, awkward_data))
    forecast_df = forecast.demand_forecast(fact, start)
    sql = """SELECT channel, DATE '2020-02-01' + n::INTEGER, count(*) FILTER (created_at::DATE - DATE '2020-02-01' = n)
             FROM {{live_tickets}}, range(28) AS days (n) GROUP BY channel, n HAVING min(created_at) < '2020-02-01'"""
    assert rows(forecast_df, "channel", "report_date", "actual") == query_rows(
        sql, awkward_data
    )
    assert all(0 <= value < 1000 for (value,) in rows(forecast_df, "forecast"))
    history_only_df = forecast.demand_forecast(
        fact.filter(to_date("created_at") < lit(start)), start
    )
    assert_rows(history_only_df.drop("actual"), rows(forecast_df.drop("actual")))


def test_themes_detect_untagged_outage(spark, warehouse):
    rng = random.Random(4)
    subjects = [f"{a}{b} {b}{a}x" for a in "pqrst" for b in "uvwxy"]

    def make_ticket(ticket_id, month, subject, tags):
        created_at = at("2019-01-15") + timedelta(days=30 * month)
        text_fields = {"subject": subject, "description": "Hello team, please help"}
        return ticket(
            ticket_id,
            ticket_id,
            "2020-01-01",
            created_at=created_at,
            tags=tags,
            **text_fields,
        )

    baseline = [
        make_ticket(n, n % 6, rng.choice(subjects), ["general"]) for n in range(600)
    ]
    outage = [
        make_ticket(1000 + n, 3, "Badge reader offline", ["doors"] if n < 10 else None)
        for n in range(300)
    ]
    feed = ticket_feed(spark, *baseline, *outage, ticket(5000, 5000, "2020-01-01"))
    volume = themes.discover_themes(warehouse, ticket_fact(feed))

    outage_rows = rows(volume.filter("theme LIKE '%badge%'").drop("theme_id"))
    assert outage_rows == [
        ("badge offline reader", date(2019, 4, 1), "doors", 300, 290, 0.75)
    ]
    assert rows(volume.filter("month_start IS NULL"), "theme", "tickets") == [(None, 1)]
    assert volume.filter("theme LIKE '%hello%'").isEmpty()
    assert volume.agg(F.sum("tickets")).first()[0] == 901
    unseen_df = spark.sql(
        "SELECT 1 AS ticket_id, 'My badge is offline' AS subject, string(NULL) AS description"
    )
    themes_df = warehouse.read(themes.THEMES_TABLE)
    assert (
        themes.assign_themes(themes_df, themes.extract_ticket_terms(unseen_df))
        .join(themes_df, "theme_id")
        .first()
        .theme
        == "badge offline reader"
    )


def test_themes_detect_small_outages_among_many_more_frequent_terms(spark, warehouse):
    common_terms_sql = "array_join(transform(sequence(1, 30), n -> 'w' || pmod(xxhash64(id, n, {}), 5200)), ' ')"
    subject_sql = f"IF(id < 100, 'badge reader offline', IF(id < 200, '0x80070005', {common_terms_sql.format(1)}))"
    fact = spark.range(12_000).selectExpr(
        "id AS ticket_id",
        "TIMESTAMP_NTZ '2019-05-05' AS created_at",
        "array('general') AS tags",
        f"{subject_sql} AS subject",
        f"IF(id < 100, NULL, {common_terms_sql.format(2)}) AS description",
    )
    volume = dict(
        rows(themes.discover_themes(warehouse, fact, themes=10), "theme", "tickets")
    )
    assert volume["badge offline reader"] == volume["0x80070005"] == 100
    assert len(volume) == 11


def test_unsupervised_themes_align_with_ticket_groups(spark, warehouse):
    data_dir = get_data_dir("sf0.1")
    queries.root_cause_themes(spark, data_dir, warehouse.root)
    fact = ticket_fact(inputs.ticket_feed(spark, data_dir))
    assignments = (
        warehouse.read(themes.NAME).dropna(subset="theme_id").join(fact, "ticket_id")
    )
    top_group_counts = (
        assignments.groupBy("theme_id", "group_id")
        .count()
        .groupBy("theme_id")
        .max("count")
    )
    assert (
        sum(count for _, count in rows(top_group_counts)) / assignments.count() >= 0.7
    )
    assert assignments.count() >= 0.8 * fact.count()


def test_tickets_without_recurring_terms_have_no_theme(spark, warehouse):
    fact = ticket_fact(ticket_feed(spark, ticket(1, 1, "2020-01-01", subject="unique")))
    assert rows(themes.discover_themes(warehouse, fact), "theme", "tickets") == [
        (None, 1)
    ]
