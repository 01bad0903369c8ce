"""Campaign metrics maintained from the stream of email service responses."""

from functools import partial

from pyspark.sql import DataFrame

from footfall.sources.email_feed import (
    TYPED_SUMMARY,
    latest_summaries,
    read_summaries,
    unless_older,
)
from footfall.streaming.follower import StreamingTableJob


class CampaignSummaries(StreamingTableJob):
    """Upserts the latest fetched summary per campaign, ignoring older ones that arrive late."""

    name = "live_campaign_summaries"
    source = "email_responses"
    reads = ("response_id", "kind", "campaign_id", "fetched_at", "body")
    schema = TYPED_SUMMARY
    keys = ("campaign_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return read_summaries(stream)

    def apply(self, batch: DataFrame) -> None:
        self.table.merge(
            latest_summaries(batch), partial(unless_older, key="campaign_id")
        )
