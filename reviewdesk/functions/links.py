"""URL expressions that link report rows to question and end-user pages."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from reviewdesk.policy import LinkPrefixes


def question_url(question_id_col: str, prefixes: LinkPrefixes) -> Column:
    """Build the URL of the question's page."""
    return concat(lit(prefixes.question_prefix), question_id_col)


def user_link(prefixes: LinkPrefixes) -> Column:
    """Build the user's URL for their channel: null without an id, ``-`` for an unknown channel."""
    link = lit("-")
    for channel, prefix in prefixes.channel_prefixes:
        matches_channel = col("user_type_external") == channel
        link = when(matches_channel, concat(lit(prefix), "user_id_external")).otherwise(
            link
        )
    return link
