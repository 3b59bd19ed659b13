"""Jobs over stored model replies and the inputs they answer: validated insights, minutes,
action items, sentiment rows and digests, their reports, and the clean headline table.

Extractor jobs also write the replies they reject, with a reason, below the storage root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import responses as ops
from ledgerlens.plans import sql_common as q
from ledgerlens.sources import headlines as heads


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.read_table(spark, data_dir, "model_responses")


def _write_rejects(spark: SparkSession, rejects: DataFrame, job: str, out_dir: str | None) -> None:
    out = out_dir or config.new_run_dir(spark, job)
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")


def extract_insights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean insight cards of every usable insight reply; unusable replies go to rejects."""
    r = _responses(spark, data_dir)
    _write_rejects(spark, ops.insight_rejects(r), "extract_insights", out_dir)
    return ops.extract_insights(r)


def insight_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """caution / positive / neutral for every insight card."""
    return ops.insight_tone(ops.extract_insights(_responses(spark, data_dir)))


def extract_minutes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean summary and discussion points of every usable minutes reply."""
    r = _responses(spark, data_dir)
    _write_rejects(spark, ops.minutes_rejects(r), "extract_minutes", out_dir)
    return ops.extract_minutes(r)


def extract_action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner, task and priority of each action item in parseable minutes replies."""
    return ops.extract_action_items(_responses(spark, data_dir))


def meeting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of action items, High items, owners and discussion points per minutes reply."""
    return ops.meeting_stats(_responses(spark, data_dir))


def extract_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Company, headline and sentiment rows of every usable sentiment reply."""
    r = _responses(spark, data_dir)
    _write_rejects(spark, ops.sentiment_rejects(r), "extract_sentiment", out_dir)
    return ops.extract_sentiment(r)


def sentiment_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reply's sentiment rows ordered by company, then headline."""
    return ops.sentiment_scoreboard(ops.extract_sentiment(_responses(spark, data_dir)))


def extract_digest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to five clean bullets of every usable digest reply."""
    r = _responses(spark, data_dir)
    _write_rejects(spark, ops.digest_rejects(r), "extract_digest", out_dir)
    return ops.extract_digest(r)


def ingest_headlines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw headlines into the clean headline table and return it.

    Each run writes a table of its own, so re-running over the same input gives the same table.
    """
    out = out_dir or config.new_run_dir(spark, "ingest_headlines")
    raw = config.read_table(spark, data_dir, "headlines")
    return config.write_table(heads.clean_headlines(raw), f"{out}/headlines")


def meeting_minutes_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per meeting with notes: blank notes, the stats of its latest usable minutes reply, or
    missing. Writes the report and the action items of the chosen replies."""
    out = out_dir or config.new_run_dir(spark, "meeting_minutes_report")
    notes = heads.distinct_notes(config.read_table(spark, data_dir, "meeting_notes"))
    responses = _responses(spark, data_dir).filter(F.col("task") == ops.MINUTES_TASK)
    responses = config.write_table(ops.with_exact_json(responses), f"{out}/replies")
    replies = ops.minutes_replies(responses).filter("ok")
    chosen = ops.latest_usable(replies.filter(F.col("meeting_id").isNotNull()), "meeting_id")
    stats = ops.meeting_stats(responses).drop("meeting_id")
    picked = chosen.join(stats, "response_id")
    report = notes.select("meeting_id", "blank").join(picked, "meeting_id", "left")
    status = F.when(F.col("blank"), "blank_notes") \
        .when(F.col("response_id").isNotNull(), "ok").otherwise("missing")
    ok = status == "ok"
    result = report.select(
        "meeting_id", status.alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in
          ("response_id", "action_items", "high_items", "owners", "discussion_points")])
    stored = config.write_table(result, f"{out}/report")
    items = ops.extract_action_items(responses)
    items.join(stored.filter("status = 'ok'").select("response_id"), "response_id", "left_semi") \
        .write.parquet(f"{out}/action_items")
    return stored


def news_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per headline batch: clean headline count and sentiment counts from its latest usable
    sentiment reply, or missing."""
    clean = heads.clean_headlines(config.read_table(spark, data_dir, "headlines"))
    batches = clean.groupBy("batch_id").agg(F.count(F.lit(1)).cast("int").alias("headlines"))
    replies = ops.sentiment_replies(_responses(spark, data_dir)) \
        .filter((F.size("rows") > 0) & F.col("batch_id").isNotNull())
    chosen = ops.latest_usable(replies, "batch_id")
    def count_of(label: str):
        return F.size(F.filter("rows", lambda x: x["sentiment"] == label)).cast("int").alias(label.lower())

    counts = replies.select("response_id", *[count_of(s) for s in ops.SENTIMENTS])
    picked = chosen.join(counts, "response_id")
    rep = batches.join(picked, "batch_id", "left")
    return rep.select("batch_id", "headlines",
                      F.when(F.col("response_id").isNotNull(), "ok").otherwise("missing").alias("status"),
                      "response_id", "positive", "negative", "neutral")


# ---------------------------------------------------------------- equivalent SQL



def _clean(x: str) -> str:
    return q.clean_markdown(x)


def _truthy(x: str) -> str:
    return f"""coalesce(CASE json_type({x})
      WHEN 'VARCHAR' THEN json_extract_string({x}, '$') <> ''
      WHEN 'BOOLEAN' THEN CAST(json_extract_string({x}, '$') AS BOOLEAN)
      WHEN 'BIGINT' THEN CAST(json_extract_string({x}, '$') AS DOUBLE) <> 0
      WHEN 'UBIGINT' THEN CAST(json_extract_string({x}, '$') AS DOUBLE) <> 0
      WHEN 'DOUBLE' THEN CAST(json_extract_string({x}, '$') AS DOUBLE) <> 0
      WHEN 'ARRAY' THEN json_array_length({x}) > 0
      WHEN 'OBJECT' THEN json_extract_string({x}, '$') <> '{{}}'
      ELSE false END, false)"""


def _replies(tasks: tuple[str, ...], name: str = "rep") -> str:
    task_list = ", ".join(f"'{t}'" for t in tasks)
    return f"""{name} AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN CAST(raw_json AS JSON) END AS j
  FROM (SELECT DISTINCT ON (response_id) * FROM model_responses WHERE task IN ({task_list})))"""


def _unnest(src: str, member: str, keys: str = "response_id") -> str:
    return f"""SELECT {keys}, unnest(arr) AS e, unnest(range(1, len(arr) + 1)) AS idx
  FROM (SELECT {keys}, CASE WHEN json_type(j, '$.{member}') = 'ARRAY'
                            THEN json_extract(j, '$.{member}[*]') ELSE [] END AS arr FROM {src})"""


_CARDS = f"""cards AS (
  SELECT response_id, task, CAST(row_number() OVER (PARTITION BY response_id ORDER BY idx) AS INTEGER) AS pos,
         {_clean("json_extract_string(e, '$.headline')")} AS headline,
         {_clean("json_extract_string(e, '$.detail')")} AS detail
  FROM ({_unnest('rep', 'insights', 'response_id, task')})
  WHERE json_type(e) = 'OBJECT' AND {_truthy("json_extract(e, '$.headline')")}
    AND {_truthy("json_extract(e, '$.detail')")})"""

EXTRACT_INSIGHTS_SQL = "WITH " + _replies(ops.INSIGHT_TASKS) + ",\n" + _CARDS + """
SELECT response_id, task, pos, headline, detail FROM cards
WHERE pos <= CASE WHEN task = 'minutes_value' THEN 1 ELSE 4 END
"""


def _any(t: str, words: tuple[str, ...]) -> str:
    return " OR ".join("contains(" + t + ", '" + w.replace("'", "''") + "')" for w in words)


INSIGHT_TONE_SQL = "SELECT response_id, pos, CASE WHEN regexp_matches(t, '-[0-9]') OR " + \
    _any("t", ops.CAUTION_WORDS) + " THEN 'caution' WHEN " + _any("t", ops.POSITIVE_WORDS) + \
    " THEN 'positive' ELSE 'neutral' END AS tone FROM (SELECT response_id, pos, " \
    "lower(headline || ' ' || detail) AS t FROM (" + EXTRACT_INSIGHTS_SQL + "))"


def _canonical_sql(x: str, choices: tuple[str, ...], default: str) -> str:
    whens = " ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in choices)
    return f"CASE lower({q.trim_ws(x)}) {whens} ELSE '{default}' END"


_MINUTES_CTES = _replies((ops.MINUTES_TASK,)) + f""",
points AS (
  SELECT response_id, list({_clean("json_extract_string(e, '$')")} ORDER BY idx) AS minutes
  FROM ({_unnest('rep', 'minutes')})
  WHERE {q.trim_ws("json_extract_string(e, '$')")} <> '' GROUP BY 1),
items AS (
  SELECT response_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY idx) AS INTEGER) AS pos,
         coalesce(nullif({_clean("json_extract_string(e, '$.owner')")}, ''), 'Unassigned') AS owner,
         {_clean("json_extract_string(e, '$.task')")} AS task,
         {_canonical_sql("json_extract_string(e, '$.priority')", ops.PRIORITIES, 'Medium')} AS priority
  FROM ({_unnest('rep', 'action_items')})
  WHERE json_type(e) = 'OBJECT' AND coalesce({_clean("json_extract_string(e, '$.task')")}, '') <> ''),
item_stats AS (
  SELECT response_id, count(*) AS n_items, count(*) FILTER (WHERE priority = 'High') AS n_high,
         count(DISTINCT owner) FILTER (WHERE owner <> 'Unassigned') AS n_owners
  FROM items GROUP BY 1),
minutes AS (
  SELECT r.response_id, r.meeting_id, r.received_at,
         coalesce({_clean("json_extract_string(r.j, '$.summary')")}, '') AS summary,
         coalesce(p.minutes, []) AS minutes, coalesce(s.n_items, 0) AS n_items,
         coalesce(s.n_high, 0) AS n_high, coalesce(s.n_owners, 0) AS n_owners
  FROM rep r LEFT JOIN points p USING (response_id) LEFT JOIN item_stats s USING (response_id)
  WHERE r.j IS NOT NULL),
usable AS (SELECT * FROM minutes WHERE summary <> '' OR len(minutes) > 0 OR n_items > 0)"""

EXTRACT_MINUTES_SQL = "WITH " + _MINUTES_CTES + \
    "\nSELECT response_id, meeting_id, summary, minutes FROM usable"

EXTRACT_ACTION_ITEMS_SQL = "WITH " + _MINUTES_CTES + """
SELECT i.response_id, r.meeting_id, i.pos, i.owner, i.task, i.priority
FROM items i JOIN rep r USING (response_id)
"""

_STATS = """SELECT response_id, meeting_id, CAST(n_items AS INTEGER) AS action_items,
       CAST(n_high AS INTEGER) AS high_items, CAST(n_owners AS INTEGER) AS owners,
       CAST(len(minutes) AS INTEGER) AS discussion_points FROM usable"""

MEETING_STATS_SQL = "WITH " + _MINUTES_CTES + "\n" + _STATS

MEETING_MINUTES_REPORT_SQL = "WITH " + _MINUTES_CTES + f""",
stats AS ({_STATS}),
chosen AS (
  SELECT meeting_id, arg_max(response_id, (received_at, response_id)) AS response_id
  FROM usable WHERE meeting_id IS NOT NULL GROUP BY 1),
notes AS (
  SELECT meeting_id, bool_and({q.trim_ws('notes')} = '') AS blank FROM meeting_notes GROUP BY 1)
SELECT n.meeting_id,
       CASE WHEN n.blank THEN 'blank_notes' WHEN c.response_id IS NOT NULL THEN 'ok' ELSE 'missing' END AS status,
       CASE WHEN NOT n.blank THEN c.response_id END AS response_id,
       CASE WHEN NOT n.blank THEN s.action_items END AS action_items,
       CASE WHEN NOT n.blank THEN s.high_items END AS high_items,
       CASE WHEN NOT n.blank THEN s.owners END AS owners,
       CASE WHEN NOT n.blank THEN s.discussion_points END AS discussion_points
FROM notes n LEFT JOIN chosen c USING (meeting_id) LEFT JOIN stats s ON s.response_id = c.response_id
"""

_SENTIMENT_CTES = _replies((ops.SENTIMENT_TASK,)) + f""",
srows AS (
  SELECT response_id, batch_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY idx) AS INTEGER) AS pos,
         company, headline, sentiment FROM (
    SELECT response_id, batch_id, idx,
           coalesce({_clean("json_extract_string(e, '$.company')")}, '') AS company,
           coalesce({_clean("json_extract_string(e, '$.headline')")}, '') AS headline,
           {_canonical_sql("json_extract_string(e, '$.sentiment')", ops.SENTIMENTS, 'Neutral')} AS sentiment
    FROM ({_unnest('rep', 'headlines', 'response_id, batch_id')}) WHERE json_type(e) = 'OBJECT')
  WHERE company <> '' AND headline <> '')"""

EXTRACT_SENTIMENT_SQL = "WITH " + _SENTIMENT_CTES + \
    "\nSELECT response_id, batch_id, pos, company, headline, sentiment FROM srows"

SENTIMENT_SCOREBOARD_SQL = "WITH " + _SENTIMENT_CTES + """
SELECT response_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY company, headline, pos) AS INTEGER)
         AS rank, company, headline, sentiment FROM srows
"""

EXTRACT_DIGEST_SQL = "WITH " + _replies((ops.DIGEST_TASK,)) + f"""
SELECT response_id, batch_id, pos, bullet FROM (
  SELECT response_id, batch_id, CAST(row_number() OVER (PARTITION BY response_id ORDER BY idx) AS INTEGER) AS pos,
         {_clean("json_extract_string(e, '$')")} AS bullet
  FROM ({_unnest('rep', 'bullets', 'response_id, batch_id')})
  WHERE {q.trim_ws("json_extract_string(e, '$')")} <> '')
WHERE pos <= {ops.MAX_BULLETS}
"""

CLEAN_HEADLINES_CTE = f"""clean_headlines AS (
  SELECT headline_id, batch_id, pos, company, headline, source, published_at, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY headline_id ORDER BY batch_id NULLS FIRST, pos NULLS FIRST,
             company NULLS FIRST, headline NULLS FIRST, source NULLS FIRST, published_at NULLS FIRST,
             ingested_at NULLS FIRST) AS copy_no
    FROM (SELECT headline_id, batch_id, pos, {q.trim_or_null('company')} AS company,
                 {q.trim_ws('headline')} AS headline, source, published_at, ingested_at FROM headlines)
    WHERE headline <> '')
  WHERE copy_no = 1)"""

INGEST_HEADLINES_SQL = "WITH " + CLEAN_HEADLINES_CTE + "\nSELECT * FROM clean_headlines"

NEWS_SENTIMENT_REPORT_SQL = "WITH " + _SENTIMENT_CTES + ",\n" + CLEAN_HEADLINES_CTE + """,
batches AS (SELECT batch_id, CAST(count(*) AS INTEGER) AS headlines FROM clean_headlines GROUP BY 1),
usable AS (SELECT DISTINCT r.response_id, r.batch_id, r.received_at FROM rep r JOIN srows s USING (response_id)
           WHERE r.batch_id IS NOT NULL),
chosen AS (SELECT batch_id, arg_max(response_id, (received_at, response_id)) AS response_id FROM usable GROUP BY 1),
counts AS (SELECT response_id,
             CAST(count(*) FILTER (WHERE sentiment = 'Positive') AS INTEGER) AS positive,
             CAST(count(*) FILTER (WHERE sentiment = 'Negative') AS INTEGER) AS negative,
             CAST(count(*) FILTER (WHERE sentiment = 'Neutral') AS INTEGER) AS neutral
           FROM srows GROUP BY 1)
SELECT b.batch_id, b.headlines, CASE WHEN c.response_id IS NOT NULL THEN 'ok' ELSE 'missing' END AS status,
       c.response_id, n.positive, n.negative, n.neutral
FROM batches b LEFT JOIN chosen c USING (batch_id) LEFT JOIN counts n ON n.response_id = c.response_id
"""

STREAM_RESPONSE_VALIDATION_SQL = f"""
SELECT r.response_id, r.task,
       CASE WHEN ok.response_id IS NOT NULL THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN ok.response_id IS NOT NULL THEN NULL
            WHEN NOT coalesce(CASE WHEN json_valid(r.raw_json) THEN json_type(r.raw_json) = 'OBJECT' END, false)
              THEN 'not_json'
            ELSE 'no_usable_items' END AS reason
FROM (SELECT DISTINCT ON (response_id) * FROM model_responses
      WHERE task IN ({", ".join(f"'{t}'" for t in ops.ALL_TASKS)})) r
LEFT JOIN (SELECT DISTINCT response_id FROM ({EXTRACT_INSIGHTS_SQL})
           UNION SELECT response_id FROM ({EXTRACT_MINUTES_SQL})
           UNION SELECT DISTINCT response_id FROM ({EXTRACT_SENTIMENT_SQL})
           UNION SELECT DISTINCT response_id FROM ({EXTRACT_DIGEST_SQL})) ok USING (response_id)
"""
