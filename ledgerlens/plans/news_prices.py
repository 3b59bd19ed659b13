"""News and prices together: do prices move after good or bad news?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions.dates import local_date
from ledgerlens.functions.text import clean_text
from ledgerlens.operators import prices as ops
from ledgerlens.operators import responses as resp
from ledgerlens.plans import prices as price_jobs
from ledgerlens.plans import sql_common as q
from ledgerlens.plans.responses import CLEAN_HEADLINES_CTE, _SENTIMENT_CTES
from ledgerlens.sources import headlines as heads


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next trading day's moves after positive, negative and neutral news, against usual days.

    The news is each headline batch's latest usable sentiment reply, dated by the batch's last headline in
    the exchange's own time zone. A batch counts once per ticker and sentiment. A company name
    shared by several tickers concerns them all.
    """
    times = heads.clean_headlines(config.read_table(spark, data_dir, "headlines")) \
        .groupBy("batch_id").agg(F.max("published_at").alias("news_time"))
    replies = resp.sentiment_replies(config.read_table(spark, data_dir, "model_responses")) \
        .filter((F.size("rows") > 0) & F.col("batch_id").isNotNull())
    latest = replies.groupBy("batch_id").agg(F.max_by("rows", F.struct("received_at", "response_id")).alias("rows"))
    opinions = latest.select("batch_id", F.inline("rows")).select("batch_id", "company", "sentiment").distinct()
    tickers = config.read_table(spark, data_dir, "tickers").select(
        "ticker", "exchange_tz", clean_text(F.col("company")).alias("company"))
    news = opinions.join(times, "batch_id").join(tickers, "company").select(
        "batch_id", "ticker", "sentiment", local_date(F.col("news_time"), F.col("exchange_tz")).alias("day")).distinct()

    returns = ops.daily_returns(price_jobs._prices(spark, data_dir)).select("ticker", "trade_date", "daily_return")
    moves = news.join(ops.next_returns(returns, news.select("ticker", "day").distinct()), ["ticker", "day"])
    both = moves.select("sentiment", F.col("next_return").alias("move")).unionByName(
        returns.select(F.lit("any").alias("sentiment"), F.col("daily_return").alias("move"))).filter("move IS NOT NULL")

    def summary(kind: str) -> list:
        move = F.when(F.col("sentiment") == kind, F.col("move"))
        return [F.count(move).alias("moves"), (F.avg(move) * 100).alias("mean_return_pct"),
                F.avg((move > 0).cast("double")).alias("up_share")]

    one = both.agg(*[F.struct(F.lit(s).alias("sentiment"), *summary(s)).alias(s) for s in resp.SENTIMENTS],
                   summary("any")[2].alias("usual_up_share"))
    return one.select(F.inline(F.array(*resp.SENTIMENTS)), "usual_up_share")


NEWS_PRICE_REACTION_SQL = price_jobs.with_prices(
    "returns AS (SELECT ticker, trade_date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1"
    " AS move FROM prices)",
    _SENTIMENT_CTES, CLEAN_HEADLINES_CTE,
    "times AS (SELECT batch_id, max(published_at) AS news_time FROM clean_headlines GROUP BY 1)",
    """latest AS (SELECT batch_id, arg_max(response_id, (received_at, response_id)) AS response_id
  FROM rep WHERE response_id IN (SELECT response_id FROM srows) GROUP BY 1)""",
    f"""news AS (
  SELECT DISTINCT l.batch_id, t.ticker, s.sentiment, CAST(timezone(t.exchange_tz, news_time) AS DATE) AS day
  FROM latest l JOIN times USING (batch_id) JOIN srows s USING (response_id)
  JOIN tickers t ON {q.clean_markdown('t.company')} = s.company)""",
    """moves AS (
  SELECT sentiment, (SELECT arg_min({'m': r.move}, r.trade_date) FROM returns r
                     WHERE r.ticker = n.ticker AND r.trade_date > n.day).m AS move FROM news n)""") + """
SELECT s.sentiment, count(move) AS moves, avg(move) * 100 AS mean_return_pct,
  avg(CAST(move > 0 AS INTEGER)) AS up_share,
  (SELECT avg(CAST(move > 0 AS INTEGER)) FROM returns) AS usual_up_share
FROM (VALUES ('Positive'), ('Negative'), ('Neutral')) s(sentiment) LEFT JOIN moves USING (sentiment)
GROUP BY s.sentiment
"""
