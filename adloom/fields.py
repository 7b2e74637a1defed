"""Reporting API field lists and the table schemas derived from them."""

from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# API field names for a campaign insight.
INSIGHT_FIELDS = tuple("""
    account_currency account_id account_name action_values actions ad_click_actions ad_id
    ad_impression_actions ad_name adset_id adset_name attribution_setting auction_bid
    auction_competitiveness auction_max_competitor_bid buying_type campaign_id campaign_name
    canvas_avg_view_percent canvas_avg_view_time catalog_segment_actions catalog_segment_value
    catalog_segment_value_mobile_purchase_roas catalog_segment_value_omni_purchase_roas
    catalog_segment_value_website_purchase_roas clicks conversion_values conversions
    converted_product_quantity converted_product_value cost_per_15_sec_video_view
    cost_per_2_sec_continuous_video_view cost_per_action_type cost_per_ad_click cost_per_conversion
    cost_per_dda_countby_convs cost_per_inline_link_click cost_per_inline_post_engagement
    cost_per_one_thousand_ad_impression cost_per_outbound_click cost_per_thruplay
    cost_per_unique_action_type cost_per_unique_click cost_per_unique_conversion
    cost_per_unique_inline_link_click cost_per_unique_outbound_click cpc cpm cpp created_time ctr
    date_start date_stop dda_countby_convs dda_results frequency full_view_impressions
    full_view_reach impressions inline_link_click_ctr inline_link_clicks inline_post_engagement
    instagram_upcoming_event_reminders_set instant_experience_clicks_to_open
    instant_experience_clicks_to_start instant_experience_outbound_clicks interactive_component_tap
    marketing_messages_delivery_rate mobile_app_purchase_roas objective optimization_goal
    outbound_clicks outbound_clicks_ctr place_page_name purchase_roas
    qualifying_question_qualify_answer_rate reach social_spend spend updated_time
    video_30_sec_watched_actions video_avg_time_watched_actions
    video_continuous_2_sec_watched_actions video_p100_watched_actions video_p25_watched_actions
    video_p50_watched_actions video_p75_watched_actions video_p95_watched_actions
    video_play_actions video_play_curve_actions video_play_retention_0_to_15s_actions
    video_play_retention_20_to_60s_actions video_play_retention_graph_actions
    video_time_watched_actions website_ctr website_purchase_roas
    """.split())

# API field names for an ad account.
ACCOUNT_FIELDS = tuple("""
    account_id account_status age agency_client_declaration amount_spent attribution_spec balance
    business business_city business_country_code business_name business_state business_street
    business_street2 business_zip can_create_brand_lift_study capabilities created_time currency
    custom_audience_info default_dsa_beneficiary default_dsa_payor disable_reason end_advertiser
    end_advertiser_name existing_customers extended_credit_invoice_group failed_delivery_checks
    fb_entity funding_source has_migrated_permissions id io_number
    is_attribution_spec_system_default is_direct_deals_enabled
    is_in_3ds_authorization_enabled_market is_notifications_enabled is_personal is_prepay_account
    is_tax_id_required line_numbers media_agency min_campaign_group_spend_cap min_daily_budget name
    offsite_pixels_tos_accepted owner partner rf_spec spend_cap tax_id tax_id_status tax_id_type
    timezone_id timezone_name timezone_offset_hours_utc tos_accepted user_tasks user_tos_accepted
    """.split())

# API field names for a campaign.
CAMPAIGN_FIELDS = tuple("""
    id account_id adlabels bid_strategy boosted_object_id brand_lift_studies budget_rebalance_flag
    budget_remaining buying_type campaign_group_active_time can_create_brand_lift_study
    can_use_spend_cap configured_status created_time daily_budget effective_status
    has_secondary_skadnetwork_reporting is_budget_schedule_enabled is_skadnetwork_attribution
    issues_info last_budget_toggling_time lifetime_budget name objective pacing_type
    primary_attribution promoted_object smart_promotion_type source_campaign source_campaign_id
    special_ad_categories special_ad_category special_ad_category_country spend_cap start_time
    status stop_time topline_id updated_time
    """.split())

FACT_KEY = ("campaign_id", "date_start", "date_stop")
FIRST_LOADED = "extraction_timestamp"
TIME_FIELDS = ("created_time", "date_start", "date_stop", "updated_time")
MEASURES = ("spend", "impressions", "clicks")


def _build_insight_schema(type_overrides: dict[str, DataType]) -> StructType:
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in INSIGHT_FIELDS
        ]
    )


# Landing schema for insights: every field is a string.
INSIGHT_SCHEMA = _build_insight_schema({})

# Fact table schema: time fields are timestamps, and each row records when it was first loaded.
FACT_SCHEMA = _build_insight_schema(dict.fromkeys(TIME_FIELDS, TimestampType())).add(
    FIRST_LOADED, TimestampType()
)

# Target schema for correction upserts: three time fields are `timestamp_ntz` values in UTC.
MONTHLY_SCHEMA = _build_insight_schema(
    dict.fromkeys(("created_time", "date_start", "date_stop"), TimestampNTZType())
)
