"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.jobs.audience import (
    active_users,
    estimates,
    growth,
    identity,
    jalali_months,
    periods,
    presence,
    profiles,
)
from footfall.jobs.content import help_centre, pages, search, url_filters
from footfall.jobs.landed import inspection, loads
from footfall.jobs.marketing import apps
from footfall.jobs.merchandising import banners, carousels, cart_adds, products
from footfall.jobs.shop import carts, categories, fresh_pages, orders
from footfall.jobs.traffic import attribution, ingest, requests, saved_reports, visits
from footfall.models import forecast, purchase, recommendations, segments
from footfall.streaming.daily_loads import (
    days_of_first_visits,
    days_of_periods,
    days_of_user_windows,
    own_days,
)
from footfall.streaming.mailings import CampaignSummaries
from footfall.streaming.merchandising import BannerPurchases, FreshCartAdds

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Daily loads that the hit stream can update, mapped to the dates a new hit can affect in each.
AFFECTED_DATES_BY_LOAD = {
    "active_users_by_device": days_of_user_windows,
    "active_users_total": days_of_user_windows,
    "period_users": days_of_periods,
    "approx_active_users": own_days,
    "page_type_views": own_days,
    "landing_page_views": own_days,
    "category_views": own_days,
    "url_filter_usage": own_days,
    "site_search_daily": own_days,
    "faq_events": own_days,
    "faq_page_views": own_days,
    "banner_performance": own_days,
    "carousel_performance_daily": own_days,
    "trend_list_sales": own_days,
    "cart_add_attribution": own_days,
    "fresh_page_users": days_of_first_visits,
    "fresh_source_users": days_of_first_visits,
    "checkout_goals_daily": saved_reports.CHECKOUT_GOALS.reach,
}

STREAMS = {
    stream_cls.name: stream_cls
    for stream_cls in (
        BannerPurchases,
        FreshCartAdds,
        CampaignSummaries,
    )
}
