"""Registry of the jobs available from the command line, keyed by name."""

from __future__ import annotations

from joblens.learning import (
    fair_pay,
    forecast,
    matching,
    segments,
    specialty,
    substitutes,
)
from joblens.plans import (
    approximate,
    archive,
    archiving,
    board,
    charts,
    crawl,
    dashboard,
    defaults,
    descriptions,
    duplicates,
    employers,
    ingest,
    listings,
    merge,
    pay,
    pay_models,
    quality,
    refresh,
    retirement,
    rule_audit,
    skill_network,
    skills,
    trends,
)
from joblens.streaming import board as board_streams
from joblens.streaming import fetch_queue
from joblens.streaming import listings as listing_streams
from joblens.streaming import market as market_streams
from joblens.streaming import postings as posting_streams

_JOBS = (
    # Ingestion
    ingest.ingest_feed_rss,
    ingest.ingest_remote_json,
    ingest.ingest_registry_json,
    ingest.ingest_card_pages,
    ingest.ingest_anchor_pages,
    ingest.extract_detail_pages,
    ingest.read_source_files,
    board_streams.ingest_board_incremental,
    board.upsert_by_link,
    board.board_upsert_changes,
    board.board_change_history,
    retirement.retire_board_listings,
    # Crawling
    crawl.extract_posting_ids,
    crawl.new_board_links,
    crawl.crawl_health,
    crawl.extraction_health,
    crawl.detail_page_health,
    crawl.search_term_yield,
    crawl.vacancy_spells,
    crawl.daily_open_vacancies,
    # Merging
    listings.conform_sources,
    listings.validate_listings,
    listings.estimate_salaries,
    listings.monthly_rouble_pay,
    listings.classify_specialty,
    listings.classify_title,
    listings.label_with_default_lookups,
    merge.build_postings,
    merge.merge_csv_files,
    merge.merge_csv_folder,
    merge.best_paid_specialties,
    merge.salary_outliers,
    merge.duplicate_lineage,
    merge.merge_funnel,
    refresh.refresh_market_from_payloads,
    refresh.refresh_postings_after_batches,
    # Dashboard
    archiving.archive_postings,
    archive.load_postings,
    archive.compact_archive,
    dashboard.filter_choices,
    dashboard.market_report,
    dashboard.market_report_filtered,
    dashboard.export_selection_csv,
    dashboard.export_monthly_csv,
    charts.summary_metrics,
    charts.top_locations,
    charts.top_specialties,
    charts.top_skills,
    charts.top_location_medians,
    charts.salary_box_by_location,
    charts.salary_box_by_specialty,
    # Data quality and rules
    quality.source_quality_profile,
    quality.source_overlap,
    quality.unmapped_locations,
    quality.salary_text_disagreements,
    rule_audit.rule_hit_audit,
    rule_audit.specialty_conflicts,
    rule_audit.unclassified_title_words,
    rule_audit.suggest_specialty_rules,
    rule_audit.reclassify_archive,
    defaults.default_keyword_coverage,
    defaults.name_foreign_places,
    duplicates.duplicate_clusters,
    duplicates.near_duplicate_titles,
    # Salaries
    pay.salary_by_group,
    pay.salary_histogram,
    pay.salary_rank_in_market,
    pay.seniority_pay_ladder,
    pay.location_specialization,
    pay.salary_currency_mix,
    pay_models.pay_effects,
    pay_models.specialty_salary_fences,
    duplicates.comparable_postings,
    # Skills, employers and trends
    skills.skill_frequencies,
    skills.top_skills_by_specialty,
    skills.skill_salary_premium,
    descriptions.skills_from_descriptions,
    skill_network.skill_pairs,
    skill_network.skill_bundles,
    skill_network.skill_centrality,
    employers.employer_aliases,
    employers.employer_profiles,
    employers.reposted_vacancies,
    trends.monthly_specialty_trend,
    trends.skill_trends,
    # Sketches
    approximate.approx_salary_box,
    approximate.approx_outlier_cutoff,
    approximate.approx_active_employers,
    approximate.approx_top_skills,
    # Streaming
    board_streams.stream_unseen_ids,
    fetch_queue.stream_fetch_queue,
    board_streams.stream_board_upserts,
    board_streams.stream_latest_board,
    board_streams.stream_detail_fetch_lag,
    listing_streams.stream_source_listings,
    posting_streams.stream_postings_from_payloads,
    posting_streams.stream_pay_alerts,
    market_streams.stream_live_dashboard,
    market_streams.stream_weekly_demand,
    # Machine learning
    specialty.learn_specialty,
    fair_pay.predict_salary_range,
    fair_pay.impute_missing_salaries,
    segments.segment_postings,
    matching.match_reworded_listings,
    substitutes.substitute_skills,
    forecast.forecast_specialty_demand,
)

JOBS = {job.__name__: job for job in _JOBS}
