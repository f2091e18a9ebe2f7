"""Registry of all jobs by name, used by the CLI."""

from __future__ import annotations

from shelfline.learning.brands import learned_brand
from shelfline.learning.matches import learned_match
from shelfline.learning.prices import learned_price_model
from shelfline.learning.promotions import promotion_forecast
from shelfline.plans.catalog.audit import audited_run_export
from shelfline.plans.catalog.enrichment import sql_record_enrichment
from shelfline.plans.catalog.exports import (
    fallback_price_shop_export,
    link_card_shop_export,
    multi_shop_export,
    paged_shop_export,
    promo_block_shop_export,
    shop_export,
    unit_label_shop_export,
)
from shelfline.plans.catalog.imports import old_export_import, records_to_csv
from shelfline.plans.catalog.unified import (
    daily_csv_export,
    named_table_export,
    unified_catalog,
)
from shelfline.plans.comparison.baskets import basket_costs
from shelfline.plans.comparison.followers import price_followers
from shelfline.plans.comparison.levels import shop_price_levels
from shelfline.plans.comparison.offers import (
    assortment_gaps,
    cheapest_shop,
    key_match,
    price_gaps,
    price_matrix,
    shop_head_to_head,
    shop_offers,
)
from shelfline.plans.comparison.rivals import promotion_rival_prices
from shelfline.plans.comparison.tiers import price_tiers
from shelfline.plans.comparison.volumes import best_litre_prices, pack_savings
from shelfline.plans.crawl.delays import delivery_delays
from shelfline.plans.crawl.health import (
    crawl_volume_drops,
    pagination_audit,
    selector_health,
)
from shelfline.plans.crawl.pages import page_cards, page_counts
from shelfline.plans.crawl.rejects import rejected_cards
from shelfline.plans.crawl.repair import redesigned_page_cards, selector_repair
from shelfline.plans.crawl.runs import crawl_counts, resolve_sources
from shelfline.plans.crawl.stalls import stall_causes
from shelfline.plans.estimates.overview import (
    approx_listing_counts,
    approx_price_quantiles,
    approx_shelf_share,
)
from shelfline.plans.fields.parsing import (
    card_notes,
    computed_discount,
    normalize_names,
    parse_brand,
    parse_capacity,
    parse_packing,
    parse_prices,
    parse_unit,
    product_codes,
    resolve_urls,
    stated_promotion,
)
from shelfline.plans.fields.terms import best_deals, offer_terms
from shelfline.plans.history.prices import (
    daily_prices,
    price_calendar,
    price_changes,
    shrunk_packs,
)
from shelfline.plans.history.promotions import (
    brand_shop_summary,
    false_discounts,
    promotion_spells,
)
from shelfline.plans.history.shop_trends import listing_churn, price_index
from shelfline.plans.loads.backfill import history_backfill
from shelfline.plans.loads.daily_catalog import resumable_catalog_load
from shelfline.plans.loads.listing_master import listing_upsert
from shelfline.plans.loads.price_versions import price_history_merge
from shelfline.plans.loads.restatement import late_card_restatement
from shelfline.plans.matching.lineage import listing_lineage
from shelfline.plans.matching.nearest import approx_nearest_listing
from shelfline.plans.matching.similar import product_clusters, similar_listings
from shelfline.plans.quality.brand_rules import (
    brand_candidates,
    brand_rule_audit,
    brand_rule_rekey,
)
from shelfline.plans.quality.codes import code_collisions, key_ambiguity
from shelfline.plans.quality.pack_sizes import forced_pack_sizes
from shelfline.plans.quality.values import (
    badge_mismatches,
    parse_coverage,
    price_outliers,
)
from shelfline.streaming.ingest import (
    CardIngest,
    PageIngest,
    stream_card_ingest,
    stream_page_catalog,
)
from shelfline.streaming.monitoring import (
    HourlyCounts,
    MissingShops,
    stream_hourly_counts,
    stream_missing_shops,
)
from shelfline.streaming.prices import (
    CheapestOffers,
    PriceDrops,
    stream_cheapest_offers,
    stream_price_drops,
)
from shelfline.streaming.sessions import CrawlSessions, stream_crawl_sessions

JOBS = {
    job.__name__: job
    for job in (
        multi_shop_export,
        shop_export,
        promo_block_shop_export,
        paged_shop_export,
        fallback_price_shop_export,
        link_card_shop_export,
        unit_label_shop_export,
        unified_catalog,
        daily_csv_export,
        records_to_csv,
        resumable_catalog_load,
        page_cards,
        page_counts,
        resolve_sources,
        crawl_counts,
        rejected_cards,
        old_export_import,
        history_backfill,
        listing_upsert,
        price_history_merge,
        parse_capacity,
        parse_packing,
        parse_unit,
        parse_brand,
        parse_prices,
        stated_promotion,
        computed_discount,
        normalize_names,
        product_codes,
        card_notes,
        resolve_urls,
        shop_offers,
        key_match,
        cheapest_shop,
        price_gaps,
        price_matrix,
        shop_head_to_head,
        best_litre_prices,
        pack_savings,
        assortment_gaps,
        brand_shop_summary,
        daily_prices,
        price_changes,
        listing_churn,
        price_calendar,
        promotion_spells,
        false_discounts,
        price_index,
        price_followers,
        shrunk_packs,
        price_outliers,
        parse_coverage,
        selector_health,
        pagination_audit,
        crawl_volume_drops,
        code_collisions,
        key_ambiguity,
        badge_mismatches,
        brand_rule_audit,
        brand_candidates,
        brand_rule_rekey,
        stream_page_catalog,
        stream_card_ingest,
        stream_hourly_counts,
        stream_cheapest_offers,
        stream_price_drops,
        stream_missing_shops,
        similar_listings,
        product_clusters,
        listing_lineage,
        shop_price_levels,
        approx_nearest_listing,
        approx_listing_counts,
        approx_price_quantiles,
        approx_shelf_share,
        learned_brand,
        learned_match,
        learned_price_model,
        price_tiers,
        promotion_forecast,
        selector_repair,
        offer_terms,
        basket_costs,
        forced_pack_sizes,
        delivery_delays,
        stall_causes,
        audited_run_export,
        named_table_export,
        redesigned_page_cards,
        best_deals,
        stream_crawl_sessions,
        late_card_restatement,
        promotion_rival_prices,
        sql_record_enrichment,
    )
}

# Streaming job classes, for running against a landing directory instead of replaying stored tables.
STREAMS = {
    "stream_page_catalog": PageIngest,
    "stream_card_ingest": CardIngest,
    "stream_hourly_counts": HourlyCounts,
    "stream_cheapest_offers": CheapestOffers,
    "stream_price_drops": PriceDrops,
    "stream_missing_shops": MissingShops,
    "stream_crawl_sessions": CrawlSessions,
}
