"""Daily performance metrics per post."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    lit,
    nvl,
    struct,
    when,
)

from feedlens.functions.metrics import action_counts, ctr, is_like, is_view, totals
from feedlens.functions.text import UNDEFINED, format_two_decimals
from feedlens.functions.times import event_date
from feedlens.lineage import materialize
from feedlens.operators.ordering import magnitude_block, with_running_aggregate
from feedlens.sources.schemas import FEED_MEASURES


def post_days(feed: DataFrame) -> DataFrame:
    """Compute views, likes, CTR, exact distinct viewers, cumulative reach and rank per day and post.

    Viewers are partitioned by post and user, so a popular post does not cause data skew.
    """
    has_viewed = col("views") > 0
    first_view_date = F.min(when(has_viewed, col("event_date")))
    daily_df = materialize(
        feed.filter(col("post_id").isNotNull() & (is_view() | is_like()))
        .groupBy("post_id", "user_id", event_date())
        .agg(*action_counts())
        .withColumn(
            "first_view", first_view_date.over(Window.partitionBy("post_id", "user_id"))
        )
        .groupBy("event_date", "post_id")
        .agg(
            *totals(*FEED_MEASURES),
            ctr(F.sum("likes"), F.sum("views")).alias("ctr"),
            count_if(has_viewed).alias("viewers"),
            count_if(col("event_date") == col("first_view")).alias("new_viewers"),
        )
        .withColumn(
            "reach",
            F.sum("new_viewers").over(
                Window.partitionBy("post_id").orderBy("event_date")
            ),
        )
    )
    block = struct(-col("views"), -col("likes"), magnitude_block(col("post_id") * 1.0))
    counts = {"posts": lit(1)}
    ranked_df = with_running_aggregate(
        daily_df, F.sum, counts, by=["event_date"], order=["post_id"], block=block
    )
    return ranked_df.select(
        *daily_df.columns, (col("posts_before") + 1).alias("position")
    )


def format_top_posts(daily_df: DataFrame, top_n: int) -> DataFrame:
    """Build a message ``text`` listing the ``top_n`` posts for each ``day``."""
    ctr_text = nvl(format_two_decimals("ctr"), lit(UNDEFINED))
    format_args = "position", "post_id", "views", "likes", ctr_text, "reach"
    line = format_string(
        "%d. Post %d: %d views, %d likes, CTR %s, reach %d", *format_args
    )
    lines = array_sort(collect_list(struct("position", line.alias("line"))))["line"]
    title = concat(lit("Leading posts on "), col("day").cast("string"))
    return (
        daily_df.filter(col("position") <= top_n)
        .groupBy(col("event_date").alias("day"))
        .agg(lines.alias("lines"))
        .select("day", concat_ws("\n", title, "lines").alias("text"))
    )
