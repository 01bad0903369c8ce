"""Banner and cart tables maintained from the hit stream."""

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import is_one_of
from footfall.operators.hits import IS_PURCHASE, VISITOR_KEY
from footfall.operators.joins import join_skewed
from footfall.operators.payloads import expand_json_payload
from footfall.operators.selection import Selection
from footfall.operators.sequences import asof_join
from footfall.plans.run import AD_HOC_RUN, Run
from footfall.session import cached, staged
from footfall.sinks.layouts import partition_by_month
from footfall.sources.catalog import Catalog
from footfall.sources.tables import DataDir
from footfall.streaming.follower import StreamingTableJob, expand_dates

_IS_BANNER_CLICK = "hit_type = 'promo_click'"


class BannerPurchases(StreamingTableJob):
    """Attributes each purchase to the visitor's last banner click in the preceding 30 minutes.

    A click that arrives after its purchase still counts, and replaces an older match.
    """

    name = "live_banner_purchases"
    reads = (
        *VISITOR_KEY,
        "hit_id",
        "ts",
        "hit_type",
        "transaction_id",
        "revenue",
        "promo_id",
    )
    schema = """
        purchase_hit_id bigint, view_name string, user_id bigint, transaction_id bigint,
        revenue decimal(18,2), click_hit_id bigint, click_ts timestamp_ntz, promo_id string,
        date date
    """
    keys = ("purchase_hit_id",)
    within = dt.timedelta(minutes=30)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream).filter(f"{IS_PURCHASE} OR {_IS_BANNER_CLICK}")

    def apply(self, batch: DataFrame) -> None:
        # A click just before midnight can match purchases on the next day.
        days = expand_dates(self.remember(batch), after=1)
        log_df = self.recall(batch.schema, expand_dates(days, before=1))
        hits = join_skewed(
            log_df, batch.select(*VISITOR_KEY).distinct(), VISITOR_KEY, "left_semi"
        )
        self.table.replace(self._matches(hits.filter(is_one_of("date", days)), hits))

    def erase(self, erasures: DataFrame) -> Iterator[tuple[str, int]]:
        yield from super().erase(erasures)
        if self.table.exists():
            visitors = Selection(erasures.select("user_id"))
            yield self.table.path, self.table.erase(visitors)
            remaining_hits = self.log.lookup(visitors)
            self.table.replace(self._matches(remaining_hits, remaining_hits))

    def _matches(self, affected_hits: DataFrame, hits: DataFrame) -> DataFrame:
        """As-of join the purchases in `affected_hits` to the banner clicks in `hits`."""
        purchases = affected_hits.filter(IS_PURCHASE)
        return asof_join(
            purchases.select(
                "hit_id", *VISITOR_KEY, "date", "ts", "transaction_id", "revenue"
            ),
            hits.filter(_IS_BANNER_CLICK).select(
                *VISITOR_KEY, "ts", "hit_id", "promo_id"
            ),
            self.within,
        ).selectExpr(
            "hit_id AS purchase_hit_id",
            *VISITOR_KEY,
            "transaction_id",
            "revenue",
            "match.hit_id AS click_hit_id",
            "match.ts AS click_ts",
            "match.promo_id",
            "date",
        )


class FreshCartAdds(StreamingTableJob):
    """Counts grocery add-to-cart events and distinct carts per UTC hour and root supply category."""

    name = "live_fresh_cart_adds"
    reads = ("hit_id", "ts", "payload")
    schema = "hour_start timestamp_ntz, supply_cat string, adds bigint, carts bigint"
    layout = partition_by_month("hour_start")

    def __init__(
        self, spark: SparkSession, data_dir: DataDir, run: Run = AD_HOC_RUN
    ) -> None:
        super().__init__(spark, run)
        self._data_dir = data_dir

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_expr = "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start"
        cart_adds = expand_json_payload(stream)
        return cart_adds.selectExpr(
            "hit_id", "variant_id", "cart_id", hour_expr, "date(ts) AS date"
        )

    def apply(self, batch: DataFrame) -> None:
        # Reload the catalog for each batch so that new products are picked up immediately.
        grocery_variants = Catalog(self.spark, self._data_dir).fresh_variants(
            main_tree_only=True
        )
        with cached(
            join_skewed(batch, grocery_variants, ["variant_id"]).drop("variant_id")
        ) as cart_adds:
            log_df = self.recall(cart_adds.schema, self.remember(cart_adds))
            affected_hours = staged(cart_adds.select("hour_start").distinct(), "hours")
        hourly_counts = (
            log_df.join(affected_hours, "hour_start", "left_semi")
            .distinct()
            .groupBy("hour_start", "supply_cat")
            .agg(F.count("*").alias("adds"), F.count_distinct("cart_id").alias("carts"))
        )
        self.table.replace_slices(hourly_counts, ["hour_start"])
