"""DDL schemas for all input tables."""

SCHEMAS = {
    "hits": """
        hit_id bigint, ts timestamp_ntz, received_at timestamp_ntz, view_name string,
        user_id bigint, hit_type string, page_path string, content_group string, source string,
        medium string, campaign string, keyword string, ad_content string, device string,
        os string, event_category string, event_action string, event_label string,
        promo_id string, promo_name string, promo_creative string, promo_position string,
        list_name string, product_id bigint, transaction_id bigint, revenue decimal(18,2),
        goal_ids array<int>, search_term string, payload string
    """,
    "report_pages": """
        page_id bigint, report_name string, view_name string, report_date date,
        fetched_at timestamp_ntz, page_no int, body string
    """,
    "attribution_lines": """
        line_id bigint, app string, sandbox boolean, feed string, landed_at timestamp_ntz,
        csv_line string
    """,
    "email_responses": """
        response_id bigint, kind string, campaign_id string, fetched_at timestamp_ntz, body string
    """,
    "report_periods": """
        id bigint, app_type string, report_date date,
        current_month_start date, current_month_end date,
        last_month_start date, last_month_end date,
        last_year_start date, last_year_end date,
        cm_users bigint, lm_users bigint, ly_users bigint, cd_users bigint
    """,
    "categories": "id bigint, kind string, code string, supply_category_id bigint, title_en string",
    "category_tree": "category_id bigint, parent_id bigint, root_id bigint, main int",
    "products": "id bigint, category_id bigint, variant_ids array<bigint>",
    "shop_orders": """
        id bigint, user_id bigint, status string, source string, created_at timestamp_ntz,
        delivery_jalali string, warehouse_ids array<bigint>
    """,
    "payments": "order_id bigint, user_id bigint, status string, created_at timestamp_ntz",
    "carts": """
        id bigint, user_id bigint, status string, source string, created_at timestamp_ntz,
        variant_ids array<bigint>,
        shipments array<struct<warehouse_id bigint, active int, created_at timestamp_ntz>>
    """,
    "user_addresses": "user_id bigint, city_id bigint",
    "visitor_reviews": "review_id bigint, user_id bigint, review_set string, verdict string",
}
