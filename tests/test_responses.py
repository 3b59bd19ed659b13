"""Reply validation on small replies written here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerlens import schemas
from ledgerlens.operators import responses as ops
from tests.helpers import one

NOW = dt.datetime(2026, 1, 1)


def replies(spark, *items):
    """Rows of model replies: (response_id, task, raw_json[, meeting_id, batch_id])."""
    rows = []
    for it in items:
        rid, task, raw = it[:3]
        meeting = it[3] if len(it) > 3 else None
        batch = it[4] if len(it) > 4 else None
        rows.append((rid, "k" + rid, task, "p", "m", meeting, batch, NOW, 1, raw))
    return spark.createDataFrame(rows, schemas.MODEL_RESPONSES)


def test_insights_keep_first_four_usable(spark):
    good = [{"headline": f"h{i}", "detail": f"d{i}"} for i in range(5)]
    raw = json.dumps({"insights": ["stray", {"headline": "no detail"}] + good})
    out = ops.extract_insights(replies(spark, ("r1", "stock_insights", raw))).orderBy("pos").collect()
    assert [(r.pos, r.headline) for r in out] == [(1, "h0"), (2, "h1"), (3, "h2"), (4, "h3")]


def test_minutes_value_keeps_one(spark):
    raw = json.dumps({"insights": [{"headline": "a", "detail": "b"}, {"headline": "c", "detail": "d"}]})
    assert ops.extract_insights(replies(spark, ("r1", "minutes_value", raw))).count() == 1


@pytest.mark.parametrize("raw,reason", [("{}", "no_usable_items"), ("not json", "not_json"),
                                        ("null", "not_json"), ('```json\n{"insights": []}\n```', "not_json"),
                                        ('{"insights": "abc"}', "no_usable_items")])
def test_unusable_insights_are_rejected(spark, raw, reason):
    df = replies(spark, ("r1", "business_insights", raw))
    assert ops.extract_insights(df).count() == 0
    assert one(ops.insight_rejects(df)).reason == reason


def test_blank_looking_values_count_and_falsy_ones_do_not(spark):
    raw = json.dumps({"insights": [{"headline": " ", "detail": "**x**"}, {"headline": 0, "detail": "d"},
                                   {"headline": True, "detail": []}, {"headline": 5, "detail": "`code`"}]})
    out = ops.extract_insights(replies(spark, ("r1", "business_insights", raw))).orderBy("pos").collect()
    assert [(r.headline, r.detail) for r in out] == [("", "x"), ("5", "code")]


@pytest.mark.parametrize("headline,detail,tone", [("Strong sales", "but a loss", "caution"),
                                                  ("Profit", "was -$1,980.7", "neutral"),
                                                  ("Sales", "flat against plan", "positive"),
                                                  ("Top-5 list", "steady", "caution")])
def test_insight_tone(spark, headline, detail, tone):
    cards = spark.createDataFrame([("r", 1, headline, detail)], "response_id string, pos int, headline string, detail string")
    assert one(ops.insight_tone(cards)).tone == tone


def test_action_items(spark):
    raw = json.dumps({"summary": "s", "minutes": [], "action_items": [
        {"owner": " ", "task": "**Fix** it", "priority": " hIGH "},
        {"owner": None, "task": "x", "priority": "urgent"},
        {"task": "**"}, "call vendor", {"owner": "Ana", "task": "y", "priority": "low"}]})
    items = ops.extract_action_items(replies(spark, ("r1", "meeting_minutes", raw, 7))).orderBy("pos").collect()
    assert [(r.pos, r.owner, r.task, r.priority) for r in items] == [
        (1, "Unassigned", "Fix it", "High"), (2, "Unassigned", "x", "Medium"), (3, "Ana", "y", "Low")]
    stats = one(ops.meeting_stats(replies(spark, ("r1", "meeting_minutes", raw, 7))))
    assert (stats.action_items, stats.high_items, stats.owners, stats.discussion_points) == (3, 1, 1, 0)


def test_minutes_blank_point_survives_as_empty_and_all_empty_is_rejected(spark):
    raw = json.dumps({"summary": None, "minutes": [" ", "**", "a"], "action_items": "not a list"})
    m = one(ops.extract_minutes(replies(spark, ("r1", "meeting_minutes", raw, 1))))
    assert (m.summary, m.minutes) == ("", ["", "a"])
    empty = json.dumps({"summary": "**", "minutes": [], "action_items": []})
    assert ops.extract_minutes(replies(spark, ("r2", "meeting_minutes", empty, 1))).count() == 0


def test_sentiment(spark):
    raw = json.dumps({"headlines": [{"headline": "a", "company": "X", "sentiment": "POSITIVE"},
                                    {"headline": "b", "company": "Y", "sentiment": "mixed"},
                                    {"headline": "c", "company": " ", "sentiment": "Negative"},
                                    {"headline": "d", "company": "Z"}]})
    out = ops.extract_sentiment(replies(spark, ("r1", "news_sentiment", raw, None, 3))).orderBy("pos").collect()
    assert [(r.pos, r.company, r.sentiment) for r in out] == [(1, "X", "Positive"), (2, "Y", "Neutral"),
                                                               (3, "Z", "Neutral")]


def test_digest(spark):
    raw = json.dumps({"bullets": [" ", "**", "a", "b", "c", "d", "e"]})
    out = ops.extract_digest(replies(spark, ("r1", "news_digest", raw, None, 3))).orderBy("pos").collect()
    assert [r.bullet for r in out] == ["", "a", "b", "c", "d"]


def test_repeated_reply_counts_once(spark):
    raw = json.dumps({"bullets": ["a"]})
    df = replies(spark, ("r1", "news_digest", raw), ("r1", "news_digest", raw))
    assert ops.extract_digest(df).count() == 1
    assert one(ops.reply_status(df)).status == "ok"
