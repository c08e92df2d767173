"""Compare jobs with their reference SQL in DuckDB on sample, edge-case and empty tables."""

import pytest

from tagstream.plans import (
    analytics,
    counting,
    datasets,
    delivery,
    network,
    publishing,
    steps,
    streams,
    topic,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    analytics.text_tag_mismatches: analytics.TAG_MISMATCHES_SQL,
    analytics.tag_engagement: analytics.TAG_ENGAGEMENT_SQL,
    analytics.top_viral_posts_per_tag: analytics.MOST_VIRAL_SQL,
    analytics.daily_top_tags: analytics.DAILY_TOP_TAGS_SQL,
    analytics.trending_tags: analytics.TRENDING_TAGS_SQL,
    analytics.tag_lifecycle: analytics.TAG_LIFECYCLE_SQL,
    analytics.tag_author_concentration: analytics.AUTHOR_CONCENTRATION_SQL,
    analytics.user_profiles: analytics.USER_PROFILES_SQL,
    analytics.topic_day_rollup: analytics.TOPIC_ROLLUP_SQL,
    counting.stream_hashtag_counts: counting.LAST_SNAPSHOT_SQL,
    counting.stream_counts_after_restart: counting.COUNTS_AT_CUTOVER_SQL,
    counting.stream_counts_from_latest: counting.COUNTS_AFTER_CUTOVER_SQL,
    counting.stream_report_from_commits: counting.REPORT_FROM_COMMITS_SQL,
    counting.stream_group_resume: counting.GROUP_RUNS_SQL,
    datasets.export_posts_with_tag_summary: datasets.TAG_SUMMARY_SQL,
    datasets.load_post_files: datasets.FILE_POSTS_SQL,
    datasets.dataset_summary: datasets.DATASET_SUMMARY_SQL,
    datasets.validate_posts: datasets.RULE_VIOLATIONS_SQL,
    datasets.upsert_posts_from_files: datasets.MERGED_POSTS_SQL,
    delivery.ranked_tag_counts: delivery.RANKED_TAG_COUNTS_SQL,
    delivery.ingest_summary: delivery.INGEST_SUMMARY_SQL,
    delivery.ingest_progress: delivery.INGEST_PROGRESS_SQL,
    delivery.tick_leaderboards: delivery.TICK_LEADERBOARDS_SQL,
    delivery.snapshot_changes: delivery.RANK_CHANGES_SQL,
    delivery.repair_delivery: delivery.REPAIRED_COUNTS_SQL,
    delivery.tick_status: delivery.TICK_STATUS_SQL,
    delivery.reconcile_tag_counts: delivery.RECONCILED_COUNTS_SQL,
    delivery.post_delivery_audit: delivery.DELIVERY_ERRORS_SQL,
    delivery.send_batch_audit: delivery.ATTEMPT_OUTCOMES_SQL,
    delivery.send_run_summary: delivery.RUN_SUMMARIES_SQL,
    delivery.enrichment_audit: delivery.ENRICHMENT_ERRORS_SQL,
    delivery.delivery_latency: delivery.DELIVERY_LATENCY_SQL,
    network.tag_pairs: network.TAG_PAIRS_SQL,
    network.frequent_tag_sets: network.FREQUENT_SETS_SQL,
    network.tag_pagerank: network.TAG_PAGERANK_SQL,
    network.tag_components: network.TAG_COMPONENTS_SQL,
    network.spread_topics: network.NEAREST_TOPICS_SQL,
    publishing.enrich_posts: publishing.ENRICHED_POSTS_SQL,
    publishing.publish_post_files: publishing.PUBLISHED_MESSAGES_SQL,
    publishing.publish_posts_after_restart: publishing.PUBLISHED_BATCHES_SQL,
    publishing.files_to_ranked_counts: publishing.FILE_TAG_COUNTS_SQL,
    steps.message_tag_lists: steps.MESSAGE_TAG_LISTS_SQL,
    steps.tagged_posts: steps.TAGGED_POSTS_SQL,
    steps.tag_occurrences: steps.TAG_OCCURRENCES_SQL,
    steps.dataset_tag_counts: steps.DATASET_TAG_COUNTS_SQL,
    steps.leading_tag_report: steps.TOP_TAG_REPORT_SQL,
    steps.send_positions: steps.SEND_POSITIONS_SQL,
    steps.arrival_times: steps.ARRIVAL_TIMES_SQL,
    streams.stream_archive_messages: streams.ARCHIVE_SUMMARY_SQL,
    streams.stream_dedup_tag_counts: streams.DEDUPED_COUNTS_SQL,
    streams.stream_upsert_tag_table: streams.TAG_TABLE_SQL,
    streams.stream_upsert_latest_posts: streams.LATEST_POSTS_SQL,
    streams.stream_window_tag_counts: streams.WINDOW_COUNTS_SQL,
    streams.stream_sliding_top_tags: streams.SLIDING_TOP_TAGS_SQL,
    streams.stream_user_sessions: streams.USER_SESSIONS_SQL,
    streams.stream_topic_engagement: streams.TOPIC_ENGAGEMENT_SQL,
    streams.stream_tag_milestones: streams.TAG_MILESTONES_SQL,
    streams.stream_batch_receipts: streams.OVERDUE_BATCHES_SQL,
    topic.topic_tag_counts: topic.TOPIC_TAG_COUNTS_SQL,
    topic.decode_messages: topic.DECODED_MESSAGES_SQL,
    topic.validate_messages: topic.REJECTED_MESSAGES_SQL,
    topic.compare_consumer_counts: topic.CONSUMER_COUNTS_SQL,
    topic.consumer_lag: topic.CONSUMER_LAG_SQL,
    topic.partition_balance: topic.PARTITION_LOADS_SQL,
    topic.lost_offset_ranges: topic.OFFSET_GAPS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
