"""The library's named queries, as the tests call them."""

from marquee.plans import catalog, charts, jobs, pages, resolution

QUERIES = {
    "chart_snapshots": charts.chart_snapshots,
    "chart_rejects": charts.chart_rejects,
    "clean_chart_lines": charts.clean_chart_lines,
    "previous_snapshot_dates": charts.previous_snapshot_dates,
    "chart_history_backfill": charts.chart_history_backfill,
    "scd2_merge": charts.scd2_merge,
    "current_chart": charts.current_chart,
    "chart_as_of": charts.chart_as_of,
    "history_as_of": charts.history_as_of,
    "scd2_first_load": charts.scd2_first_load,
    "scd2_classify": charts.scd2_classify,
    "rank_movement": charts.rank_movement,
    "chart_churn": charts.chart_churn,
    "weeks_on_chart": charts.weeks_on_chart,
    "title_reach": charts.title_reach,
    "late_captures": charts.late_captures,
    "stale_stores": charts.stale_stores,
    "snapshot_for_date": charts.snapshot_for_date,
    "chart_csv_export": charts.chart_csv_export,
    "history_invariants_audit": charts.history_invariants_audit,
    "conform_titles": catalog.conform_titles,
    "conform_people": catalog.conform_people,
    "conform_principals": catalog.conform_principals,
    "conform_title_ratings": catalog.conform_title_ratings,
    "conform_crew": catalog.conform_crew,
    "conform_title_akas": catalog.conform_title_akas,
    "catalog_ingest": catalog.catalog_ingest,
    "known_for_lookup": catalog.known_for_lookup,
    "namesake_groups": catalog.namesake_groups,
    "lookup_id_by_title": catalog.lookup_id_by_title,
    "catalog_title_candidates": resolution.catalog_title_candidates,
    "audit_keys": catalog.audit_keys,
    "latest_responses": pages.latest_responses,
    "parse_id_search_hits": pages.parse_id_search_hits,
    "parse_movie_details": pages.parse_movie_details,
    "parse_site_search_hits": pages.parse_site_search_hits,
    "resolve_person_url": resolution.resolve_person_url,
    "slug_to_title": resolution.slug_to_title,
    "resolve_title_ids": resolution.resolve_title_ids,
    "search_keys": resolution.search_keys,
    "lookup_catalog_rating": resolution.lookup_catalog_rating,
    "new_synopses": resolution.new_synopses,
    "synopsis_refresh": jobs.synopsis_refresh,
    "crew_lookup": resolution.crew_lookup,
    "cast_lookup": resolution.cast_lookup,
    "genre_share_by_week": resolution.genre_share_by_week,
    "director_chart_counts": resolution.director_chart_counts,
    "audit_foreign_keys": jobs.audit_foreign_keys,
}

# Queries that only build a plan (nothing is written before an action).
PLAN_ONLY = {
    **{k: v for k, v in QUERIES.items()
       if k not in {"chart_snapshots", "clean_chart_lines", "chart_history_backfill", "scd2_merge",
                    "history_as_of", "catalog_title_candidates",
                    "scd2_first_load", "snapshot_for_date", "chart_csv_export", "catalog_ingest",
                    "synopsis_refresh"}},
    "approx_distinct_titles": charts.approx_distinct_titles,
    "approx_top_titles": charts.approx_top_titles,
    "approx_rating_quantiles": catalog.approx_rating_quantiles,
    "extract_listing_links": pages.extract_listing_links,
    "extract_product_details": pages.extract_product_details,
    "extract_review_scores": pages.extract_review_scores,
    "extract_movie_info": pages.extract_movie_info,
    "extract_reviews": pages.extract_reviews,
    "extract_search_hit": pages.extract_search_hit,
    "extract_highest_rated": pages.extract_highest_rated,
    "extract_filmography": pages.extract_filmography,
    "extract_director_credits": pages.extract_director_credits,
    "reviews_with_fallback": pages.reviews_with_fallback,
    "reviewer_activity": pages.reviewer_activity,
    "landed_snapshots": pages.landed_snapshots,
    "fuzzy_title_match": resolution.fuzzy_title_match,
    "resolve_movie_url": resolution.resolve_movie_url,
    "review_urls": resolution.review_urls,
    "match_quality_report": resolution.match_quality_report,
    "current_chart_report": jobs.current_chart_report,
}
