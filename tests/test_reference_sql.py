"""Spark reports against their DuckDB reference SQL over the sample tables."""

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from mailrake.plans import approx, content, graphs, jobs, parsing, steps, threads, timeline, traffic
from mailrake.streaming import jobs as streaming
from mailrake.plans import reference_sql as R

PAIRS = {
    "extract_headers": (parsing.extract_headers, R.EXTRACT_HEADERS_SQL),
    "parse_sent_date": (parsing.parse_sent_date, R.PARSE_SENT_DATE_SQL),
    "quarantine_malformed": (parsing.quarantine_malformed, R.QUARANTINE_MALFORMED_SQL),
    "parse_error_report": (parsing.parse_error_report, R.PARSE_ERROR_REPORT_SQL),
    "dedupe_by_message_id": (parsing.dedupe_by_message_id, R.DEDUPE_BY_MESSAGE_ID_SQL),
    "exact_duplicate_rows": (parsing.exact_duplicate_rows, R.EXACT_DUPLICATE_ROWS_SQL),
    "header_name_frequency": (parsing.header_name_frequency, R.HEADER_NAME_FREQUENCY_SQL),
    "date_quality_report": (parsing.date_quality_report, R.DATE_QUALITY_REPORT_SQL),
    "mailbox_volume": (parsing.mailbox_volume, R.MAILBOX_VOLUME_SQL),
    "folder_breakdown": (parsing.folder_breakdown, R.FOLDER_BREAKDOWN_SQL),
    "content_type_counts": (parsing.content_type_counts, R.CONTENT_TYPE_COUNTS_SQL),
    "encoded_subject_charsets": (parsing.encoded_subject_charsets, R.ENCODED_SUBJECT_CHARSETS_SQL),
    "zone_offset_distribution": (timeline.zone_offset_distribution, R.ZONE_OFFSET_DISTRIBUTION_SQL),
    "clean_csv_job": (jobs.clean_csv_job, R.CLEAN_CSV_JOB_SQL),
    "extract_recipients": (parsing.extract_recipients, R.EXTRACT_RECIPIENTS_SQL),
    "extract_sender": (parsing.extract_sender, R.EXTRACT_SENDER_SQL),
    "sender_volume": (traffic.sender_volume, R.SENDER_VOLUME_SQL),
    "recipient_volume": (traffic.recipient_volume, R.RECIPIENT_VOLUME_SQL),
    "communication_edges": (traffic.communication_edges, R.COMMUNICATION_EDGES_SQL),
    "top_senders": (traffic.top_senders, R.TOP_SENDERS_SQL),
    "reciprocal_pairs": (traffic.reciprocal_pairs, R.RECIPROCAL_PAIRS_SQL),
    "top_correspondent_pairs": (traffic.top_correspondent_pairs, R.TOP_CORRESPONDENT_PAIRS_SQL),
    "self_sent_messages": (traffic.self_sent_messages, R.SELF_SENT_MESSAGES_SQL),
    "sender_domain_volume": (traffic.sender_domain_volume, R.SENDER_DOMAIN_VOLUME_SQL),
    "recipient_domain_volume": (traffic.recipient_domain_volume, R.RECIPIENT_DOMAIN_VOLUME_SQL),
    "daily_volume": (timeline.daily_volume, R.DAILY_VOLUME_SQL),
    "sender_first_last_seen": (timeline.sender_first_last_seen, R.SENDER_FIRST_LAST_SEEN_SQL),
    "monthly_active_senders": (timeline.monthly_active_senders, R.MONTHLY_ACTIVE_SENDERS_SQL),
    "monthly_top_senders": (timeline.monthly_top_senders, R.MONTHLY_TOP_SENDERS_SQL),
    "rolling_sender_counts": (timeline.rolling_sender_counts, R.ROLLING_SENDER_COUNTS_SQL),
    "body_word_counts": (content.body_word_counts, R.BODY_WORD_COUNTS_SQL),
    "body_addresses": (content.body_addresses, R.BODY_ADDRESSES_SQL),
    "weekday_hour_heatmap": (timeline.weekday_hour_heatmap, R.WEEKDAY_HOUR_HEATMAP_SQL),
    "reply_latency": (timeline.reply_latency, R.REPLY_LATENCY_SQL),
    "mailbox_message_overlap": (traffic.mailbox_message_overlap, R.MAILBOX_MESSAGE_OVERLAP_SQL),
    "owner_mail_after_leaving": (traffic.owner_mail_after_leaving, R.OWNER_MAIL_AFTER_LEAVING_SQL),
    "internal_external_split": (traffic.internal_external_split, R.INTERNAL_EXTERNAL_SPLIT_SQL),
    "department_traffic": (traffic.department_traffic, R.DEPARTMENT_TRAFFIC_SQL),
    "address_directory": (traffic.address_directory, R.ADDRESS_DIRECTORY_SQL),
    "display_name_resolution": (traffic.display_name_resolution, R.DISPLAY_NAME_RESOLUTION_SQL),
    "sender_sessions": (timeline.sender_sessions, R.SENDER_SESSIONS_SQL),
    "sender_reply_rate": (threads.sender_reply_rate, R.SENDER_REPLY_RATE_SQL),
    "dump_to_message_table": (jobs.dump_to_message_table, R.DUMP_TO_MESSAGE_TABLE_SQL),
    "thread_reconstruction": (threads.thread_reconstruction, R.THREAD_RECONSTRUCTION_SQL),
    "thread_depth": (threads.thread_depth, R.THREAD_DEPTH_SQL),
    "correspondent_components": (graphs.correspondent_components, R.CORRESPONDENT_COMPONENTS_SQL),
    "assemble_records": (steps.assemble_records, R.ASSEMBLE_RECORDS_SQL),
    "trim_records": (steps.trim_records, R.TRIM_RECORDS_SQL),
    "unwrap_dump": (steps.unwrap_dump, R.UNWRAP_DUMP_SQL),
    "drop_preamble": (steps.drop_preamble, R.DROP_PREAMBLE_SQL),
    "first_line_header": (steps.first_line_header, R.FIRST_LINE_HEADER_SQL),
    "drop_repeated_headers": (steps.drop_repeated_headers, R.DROP_REPEATED_HEADERS_SQL),
    "normalize_empty_fields": (steps.normalize_empty_fields, R.NORMALIZE_EMPTY_FIELDS_SQL),
    "write_csv_append": (steps.write_csv_append, R.WRITE_CSV_APPEND_SQL),
    "validate_dump_files": (jobs.validate_dump_files, R.VALIDATE_DUMP_FILES_SQL),
    "late_file_report": (jobs.late_file_report, R.LATE_FILE_REPORT_SQL),
    "merge_csv_export": (jobs.merge_csv_export, R.MERGE_CSV_EXPORT_SQL),
    "blank_on_error": (steps.blank_on_error, R.BLANK_ON_ERROR_SQL),
    "format_address_list": (steps.format_address_list, R.FORMAT_ADDRESS_LIST_SQL),
    "format_sent_date": (steps.format_sent_date, R.FORMAT_SENT_DATE_SQL),
    "split_csv_fields": (steps.split_csv_fields_step, R.SPLIT_CSV_FIELDS_SQL),
    "stream_dedup_redeliveries": (streaming.stream_dedup_redeliveries, R.STREAM_DEDUP_REDELIVERIES_SQL),
    "stream_sender_counts": (streaming.stream_sender_counts, R.STREAM_SENDER_COUNTS_SQL),
    "stream_new_correspondents": (streaming.stream_new_correspondents, R.STREAM_NEW_CORRESPONDENTS_SQL),
    "stream_dedup_messages": (streaming.stream_dedup_messages, R.STREAM_DEDUP_MESSAGES_SQL),
    "stream_mailbox_arrivals": (streaming.stream_mailbox_arrivals, R.STREAM_MAILBOX_ARRIVALS_SQL),
    "extract_subject": (parsing.extract_subject, R.EXTRACT_SUBJECT_SQL),
    "extract_emails": (parsing.extract_emails, R.EXTRACT_EMAILS_SQL),
    "export_partitioned_by_month": (jobs.export_partitioned_by_month, R.EXPORT_PARTITIONED_BY_MONTH_SQL),
    "subject_prefix_stats": (threads.subject_prefix_stats, R.SUBJECT_PREFIX_STATS_SQL),
    "subject_threads": (threads.subject_threads, R.SUBJECT_THREADS_SQL),
    "subject_search": (content.subject_search, R.SUBJECT_SEARCH_SQL),
    "broadcast_messages": (traffic.broadcast_messages, R.BROADCAST_MESSAGES_SQL),
    "parse_dump_job": (jobs.parse_dump_job, R.PARSE_DUMP_JOB_SQL),
    "incremental_ingest": (streaming.incremental_ingest, R.INCREMENTAL_INGEST_SQL),
    "upsert_message_table": (streaming.upsert_message_table, R.UPSERT_MESSAGE_TABLE_SQL),
    "approx_top_recipients": (approx.approx_top_recipients, R.APPROX_TOP_RECIPIENTS_SQL),
    "redact_bodies": (content.redact_bodies, R.REDACT_BODIES_SQL),
    "near_duplicate_bodies": (content.near_duplicate_bodies, R.NEAR_DUPLICATE_BODIES_SQL),
}


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def spark_col(f):
    if isinstance(f.dataType, TimestampType):
        return F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name)
    if isinstance(f.dataType, DateType):
        return F.col(f.name).cast("string").alias(f.name)
    return F.col(f.name)


def duck_value(x):
    if isinstance(x, datetime.datetime):
        return x.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(x, datetime.date):
        return x.isoformat()
    return x


def spark_rows(df):
    cols = [spark_col(f) for f in df.schema]
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(tables, sql):
    con = duckdb.connect()
    for t in ["mail_messages", "export_lines", "mailbox_owners", "dump_lines", "landing_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    out = []
    for r in rows:
        out.append(tuple(norm(duck_value(x)) for x in r))
    return names, sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    fn, sql = PAIRS[name]
    got = fn(spark, tables)
    names, expected = duck_rows(tables, sql)
    assert got.columns == names
    assert spark_rows(got) == expected
