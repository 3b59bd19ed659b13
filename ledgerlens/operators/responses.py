"""Validation of stored model replies into clean tables.

Each extractor reads distinct replies of its tasks, parses the JSON once, keeps the usable
items in order, cleans their text (trim, then delete backticks, asterisks and underscores) and
numbers them. Unusable replies go to a rejects table with a reason instead of failing the job:
``not_json`` when the text is not a JSON object, ``no_usable_items`` when nothing is kept.
Replies are read once in Python, which keeps their numbers and repeated keys; the rest runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import json as J
from ledgerlens.functions.text import clean_text, trim_ws

INSIGHT_TASKS = ("business_insights", "stock_insights", "prediction_insights", "minutes_value")
MINUTES_TASK = "meeting_minutes"
SENTIMENT_TASK = "news_sentiment"
DIGEST_TASK = "news_digest"
ALL_TASKS = INSIGHT_TASKS + (MINUTES_TASK, SENTIMENT_TASK, DIGEST_TASK)

MAX_INSIGHTS = 4
MAX_BULLETS = 5
PRIORITIES = ("High", "Medium", "Low")
SENTIMENTS = ("Positive", "Negative", "Neutral")
UNASSIGNED = "Unassigned"

# Word lists for the tone of an insight card, matched as plain substrings of the lower-cased
# headline and detail. Caution wins over positive; anything else is neutral.
CAUTION_WORDS = ("unprofitable", "losing", "loss", "audit", "investigat", "review the", "declin",
                 "risk", "warn", "weak", "underperform", "concern", "high volatility", "did not",
                 "didn't", "gone quiet")
POSITIVE_WORDS = ("leader", "leads", "top ", "strong", "grow", "increas", "outperform", "gain",
                  "promote", "double down", "uptrend", "beat", "high-margin", "high margin",
                  "calm")


def with_exact_json(responses: DataFrame) -> DataFrame:
    """Add the readable form of each reply. Jobs with several outputs store it, so that no reply is read twice."""
    return responses.withColumn("exact_json", J.exact("raw_json"))


def distinct_replies(responses: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """One row per response ID of the given tasks, with the parsed reply ``v``.

    Rows sharing a response ID are copies, so any one represents them.
    """
    kept = responses.filter(F.col("task").isin(list(tasks))).dropDuplicates(["response_id"])
    if "exact_json" not in kept.columns:
        kept = with_exact_json(kept)
    return kept.withColumn("v", J.parse(F.col("exact_json")))


def _canonical(value: Column, choices: Sequence[str], default: str) -> Column:
    """The trimmed value matched without regard to case to one of ``choices``."""
    t = F.lower(trim_ws(J.text(value)))
    out = F.lit(default)
    for c in reversed(choices):
        out = F.when(t == c.lower(), F.lit(c)).otherwise(out)
    return out


def _numbered(df: DataFrame, keys: Sequence[str], arr: str, fields: Sequence[str]) -> DataFrame:
    """One row per array element, pos 1.. in array order."""
    ex = df.select(*keys, F.posexplode(arr).alias("p", "item"))
    return ex.select(*keys, (F.col("p") + 1).cast("int").alias("pos"),
                     *[F.col(f"item.{f}").alias(f) for f in fields])


def _rejects(df: DataFrame, kept_count: Column) -> DataFrame:
    reason = F.when(~J.is_object(F.col("v")), F.lit("not_json")) \
        .when(kept_count == 0, F.lit("no_usable_items"))
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("response_id", "task", "raw_json", "reason")


# ---------------------------------------------------------------- insights

def _insight_cards(v: Column, task: Column) -> Column:
    items = J.elements(v, "insights")
    usable = F.filter(items, lambda e: J.is_object(e) & J.truthy(J.field(e, "headline"))
                      & J.truthy(J.field(e, "detail")))
    cards = F.transform(usable, lambda e: F.struct(
        clean_text(J.text(J.field(e, "headline"))).alias("headline"),
        clean_text(J.text(J.field(e, "detail"))).alias("detail")))
    limit = F.when(task == "minutes_value", F.lit(1)).otherwise(F.lit(MAX_INSIGHTS))
    return F.when(J.is_object(v), F.slice(cards, 1, limit))


def insight_replies(responses: DataFrame) -> DataFrame:
    """Distinct insight replies with their usable cards (``cards``, possibly empty)."""
    r = distinct_replies(responses, INSIGHT_TASKS)
    return r.withColumn("cards", F.coalesce(_insight_cards(F.col("v"), F.col("task")),
                                            F.array().cast("array<struct<headline:string,detail:string>>")))


def extract_insights(responses: DataFrame) -> DataFrame:
    """At most four cards per reply (one for minutes_value): response_id, task, pos, headline,
    detail."""
    return _numbered(insight_replies(responses), ["response_id", "task"], "cards", ["headline", "detail"])


def insight_rejects(responses: DataFrame) -> DataFrame:
    r = insight_replies(responses)
    return _rejects(r, F.size("cards"))


def insight_tone(cards: DataFrame) -> DataFrame:
    """caution / positive / neutral per card from its wording (plain substring tests)."""
    t = F.lower(F.concat_ws(" ", F.col("headline"), F.col("detail")))

    def any_of(words: Sequence[str]) -> Column:
        out = F.lit(False)
        for w in words:
            out = out | t.contains(w)
        return out

    tone = F.when(t.rlike("-[0-9]") | any_of(CAUTION_WORDS), "caution") \
        .when(any_of(POSITIVE_WORDS), "positive").otherwise("neutral")
    return cards.select("response_id", "pos", tone.alias("tone"))


# ---------------------------------------------------------------- minutes

_ITEM = "struct<owner:string,task:string,priority:string>"


def _action_items(v: Column) -> Column:
    items = F.filter(J.elements(v, "action_items"), J.is_object)
    shaped = F.transform(items, lambda e: F.struct(
        F.coalesce(F.nullif(clean_text(J.text(J.field(e, "owner"))), F.lit("")),
                   F.lit(UNASSIGNED)).alias("owner"),
        F.coalesce(clean_text(J.text(J.field(e, "task"))), F.lit("")).alias("task"),
        _canonical(J.field(e, "priority"), PRIORITIES, "Medium").alias("priority")))
    return F.filter(shaped, lambda x: x["task"] != "")


def minutes_replies(responses: DataFrame) -> DataFrame:
    """Distinct minutes replies with cleaned summary, discussion points and action items, and
    whether the reply is usable (``ok``)."""
    r = distinct_replies(responses, [MINUTES_TASK])
    v = F.col("v")
    points = F.filter(J.elements(v, "minutes"),
                      lambda e: F.coalesce(trim_ws(J.text(e)) != "", F.lit(False)))
    out = r.select(
        "*",
        F.coalesce(clean_text(J.text(J.field(v, "summary"))), F.lit("")).alias("summary"),
        F.transform(points, lambda e: clean_text(J.text(e))).alias("minutes"),
        _action_items(v).alias("action_items"),
    )
    usable = J.is_object(v) & ((F.col("summary") != "") | (F.size("minutes") > 0)
                               | (F.size("action_items") > 0))
    return out.withColumn("ok", usable)


def extract_minutes(responses: DataFrame) -> DataFrame:
    return minutes_replies(responses).filter("ok") \
        .select("response_id", "meeting_id", "summary", "minutes")


def minutes_rejects(responses: DataFrame) -> DataFrame:
    r = minutes_replies(responses)
    return _rejects(r, F.when(F.col("ok"), F.lit(1)).otherwise(F.lit(0)))


def extract_action_items(responses: DataFrame) -> DataFrame:
    """Owner, task and priority rows of every parseable minutes reply, pos 1.. in order."""
    r = minutes_replies(responses).filter(J.is_object(F.col("v")))
    return _numbered(r, ["response_id", "meeting_id"], "action_items", ["owner", "task", "priority"])


def meeting_stats(responses: DataFrame) -> DataFrame:
    """Per usable minutes reply: action items, High items, distinct named owners, points."""
    r = minutes_replies(responses).filter("ok")
    owners = F.array_distinct(F.filter(F.transform("action_items", lambda x: x["owner"]),
                                       lambda o: o != UNASSIGNED))
    return r.select(
        "response_id", "meeting_id",
        F.size("action_items").cast("int").alias("action_items"),
        F.size(F.filter("action_items", lambda x: x["priority"] == "High")).cast("int").alias("high_items"),
        F.size(owners).cast("int").alias("owners"),
        F.size("minutes").cast("int").alias("discussion_points"),
    )


# ---------------------------------------------------------------- news

def sentiment_replies(responses: DataFrame) -> DataFrame:
    r = distinct_replies(responses, [SENTIMENT_TASK])
    items = F.filter(J.elements(F.col("v"), "headlines"), J.is_object)
    shaped = F.transform(items, lambda e: F.struct(
        F.coalesce(clean_text(J.text(J.field(e, "company"))), F.lit("")).alias("company"),
        F.coalesce(clean_text(J.text(J.field(e, "headline"))), F.lit("")).alias("headline"),
        _canonical(J.field(e, "sentiment"), SENTIMENTS, "Neutral").alias("sentiment")))
    rows = F.filter(shaped, lambda x: (x["company"] != "") & (x["headline"] != ""))
    return r.withColumn("rows", F.when(J.is_object(F.col("v")), rows)
                        .otherwise(F.array().cast("array<struct<company:string,headline:string,sentiment:string>>")))


def extract_sentiment(responses: DataFrame) -> DataFrame:
    return _numbered(sentiment_replies(responses), ["response_id", "batch_id"], "rows",
                     ["company", "headline", "sentiment"])


def sentiment_rejects(responses: DataFrame) -> DataFrame:
    return _rejects(sentiment_replies(responses), F.size("rows"))


def sentiment_scoreboard(sentiment: DataFrame) -> DataFrame:
    """Each reply's sentiment rows ranked by company, then headline, then position."""
    w = Window.partitionBy("response_id").orderBy("company", "headline", "pos")
    return sentiment.select("response_id", F.row_number().over(w).cast("int").alias("rank"),
                            "company", "headline", "sentiment")


def digest_replies(responses: DataFrame) -> DataFrame:
    r = distinct_replies(responses, [DIGEST_TASK])
    kept = F.filter(J.elements(F.col("v"), "bullets"),
                    lambda e: F.coalesce(trim_ws(J.text(e)) != "", F.lit(False)))
    bullets = F.slice(F.transform(kept, lambda e: clean_text(J.text(e))), 1, MAX_BULLETS)
    return r.withColumn("bullets", F.when(J.is_object(F.col("v")), bullets)
                        .otherwise(F.array().cast("array<string>")))


def extract_digest(responses: DataFrame) -> DataFrame:
    r = digest_replies(responses)
    ex = r.select("response_id", "batch_id", F.posexplode("bullets").alias("p", "bullet"))
    return ex.select("response_id", "batch_id", (F.col("p") + 1).cast("int").alias("pos"), "bullet")


def digest_rejects(responses: DataFrame) -> DataFrame:
    return _rejects(digest_replies(responses), F.size("bullets"))


# ---------------------------------------------------------------- all tasks

def reply_status(responses: DataFrame) -> DataFrame:
    """Per distinct response ID of any known task: ok or rejected, with the reason."""
    ins = insight_replies(responses).select("response_id", "task", "v", F.size("cards").alias("n"))
    mins = minutes_replies(responses).select(
        "response_id", "task", "v", F.when(F.col("ok"), 1).otherwise(0).alias("n"))
    sen = sentiment_replies(responses).select("response_id", "task", "v", F.size("rows").alias("n"))
    dig = digest_replies(responses).select("response_id", "task", "v", F.size("bullets").alias("n"))
    allr = ins.unionByName(mins).unionByName(sen).unionByName(dig)
    reason = F.when(~J.is_object(F.col("v")), F.lit("not_json")) \
        .when(F.col("n") == 0, F.lit("no_usable_items"))
    return allr.select("response_id", "task",
                       F.when(reason.isNull(), "ok").otherwise("rejected").alias("status"),
                       reason.alias("reason"))


def latest_usable(replies: DataFrame, entity: str) -> DataFrame:
    """Per entity, the usable reply with the latest ``received_at`` (ties: largest ID)."""
    best = F.max(F.struct("received_at", "response_id")).alias("b")
    return replies.groupBy(entity).agg(best) \
        .select(entity, F.col("b.response_id").alias("response_id"))
