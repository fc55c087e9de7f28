"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each constant computes one report over the archive tables registered as views under their
own names (``mail_messages``, ``export_lines``, ``mailbox_owners``). They restate the
rules independently of the Spark code: split, unnest and group, with RE2 regular
expressions, so the tests can compare the two.
"""

# Headers of every raw row: rid numbers input rows, so repeated rows stay apart.
HEADERS_CTE_SQL = r"""
src AS (
  SELECT row_number() OVER () AS rid, file, message FROM mail_messages
), norm AS (
  SELECT rid, file, message,
         replace(replace(message, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS t
  FROM src WHERE message IS NOT NULL
), blk AS (
  SELECT rid, file, message,
         CASE WHEN strpos(chr(10) || t, chr(10) || chr(10)) = 0 THEN t
              WHEN strpos(chr(10) || t, chr(10) || chr(10)) = 1 THEN ''
              ELSE substr(t, 1, strpos(chr(10) || t, chr(10) || chr(10)) - 2) END AS block
  FROM norm
), unf AS (
  SELECT rid, file, string_split(regexp_replace(block, chr(10) || '([ \t])', '\1', 'g'), chr(10)) AS ls FROM blk
), lines AS (
  SELECT rid, file, unnest(ls) AS line, generate_subscripts(ls, 1) AS idx FROM unf
), hdr AS (
  SELECT rid, file, idx,
         rtrim(split_part(line, ':', 1), ' ' || chr(9)) AS name,
         regexp_replace(ltrim(substr(line, strpos(line, ':') + 1), ' ' || chr(9)), '\s+$', '') AS value
  FROM lines WHERE strpos(line, ':') > 0
), headers AS (
  SELECT rid, file, CAST(row_number() OVER (PARTITION BY rid ORDER BY idx) AS INTEGER) AS pos,
         name, lower(name) AS lname, value
  FROM hdr WHERE name <> ''
), errors AS (
  SELECT s.rid,
         s.message IS NULL OR EXISTS (
           SELECT 1 FROM headers h
           WHERE h.rid = s.rid AND h.lname IN ('from', 'sender', 'to', 'cc', 'bcc')
             AND NOT regexp_full_match(h.value, '(?s)(?:"(?:[^"\\]|\\.)*"|\([^)]*\)|<[^>]*>|[^"(<])*')
         ) AS parse_error
  FROM src s
), keyed AS (
  SELECT s.rid, s.file, s.message, e.parse_error, split_part(s.file, '/', 1) AS mailbox,
         coalesce(trim((SELECT arg_min(h.value, h.pos) FROM headers h WHERE h.rid = s.rid AND h.lname = 'message-id'),
                       ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                  'file:' || s.file) AS message_key
  FROM src s JOIN errors e USING (rid)
), dates AS (
  SELECT s.rid,
         regexp_extract(trim(regexp_replace(d.value, ' +', ' ', 'g')),
           '(?i)^(?:(?:mon|tue|wed|thu|fri|sat|sun) ?, ?)?(\d{1,2}) (jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) (\d{4}|\d{2}) (\d{2}):(\d{2})(?::(\d{2}))? ([+-]\d{4}|ut|gmt|est|edt|cst|cdt|mst|mdt|pst|pdt)(?: ?\([^)]*\))?$',
           ['d', 'mon', 'y', 'hh', 'mi', 'ss', 'z']) AS p,
         d.value IS NOT NULL AS has_date
  FROM src s LEFT JOIN (SELECT rid, arg_min(value, pos) AS value FROM headers WHERE lname = 'date' GROUP BY rid) d USING (rid)
), offsets AS (
  SELECT rid, has_date, p,
         CASE WHEN p.z SIMILAR TO '[+-][0-9]{4}' THEN
                   CASE WHEN TRY_CAST(substr(p.z, 4, 2) AS INTEGER) < 60 THEN
                        (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                        * (TRY_CAST(substr(p.z, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(p.z, 4, 2) AS INTEGER)) END
              ELSE CASE upper(p.z) WHEN 'UT' THEN 0 WHEN 'GMT' THEN 0 WHEN 'EST' THEN -300 WHEN 'EDT' THEN -240
                        WHEN 'CST' THEN -360 WHEN 'CDT' THEN -300 WHEN 'MST' THEN -420 WHEN 'MDT' THEN -360
                        WHEN 'PST' THEN -480 WHEN 'PDT' THEN -420 END END AS off
  FROM dates
), sent AS (
  SELECT rid, has_date,
         CASE WHEN p.d <> '' AND off IS NOT NULL THEN
           try_strptime(printf('%04d-%02d-%02d %s:%s:%s',
               CASE WHEN length(p.y) = 4 THEN TRY_CAST(p.y AS INTEGER)
                    WHEN TRY_CAST(p.y AS INTEGER) < 50 THEN 2000 + TRY_CAST(p.y AS INTEGER)
                    ELSE 1900 + TRY_CAST(p.y AS INTEGER) END,
               list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(p.mon)),
               TRY_CAST(p.d AS INTEGER), p.hh, p.mi, CASE WHEN p.ss = '' THEN '00' ELSE p.ss END),
             '%Y-%m-%d %H:%M:%S') - to_minutes(off) END AS sent_at,
         off
  FROM offsets
)
"""

EXTRACT_HEADERS_SQL = "WITH " + HEADERS_CTE_SQL + "SELECT file, pos, name, value FROM headers"

PARSE_SENT_DATE_SQL = (
    "WITH " + HEADERS_CTE_SQL
    + "SELECT s.file, t.sent_at, CAST(CASE WHEN t.sent_at IS NOT NULL THEN t.off END AS INTEGER) AS offset_minutes "
    + "FROM src s JOIN sent t USING (rid)"
)

QUARANTINE_MALFORMED_SQL = "WITH " + HEADERS_CTE_SQL + r"""
SELECT k.file,
       CASE WHEN k.message IS NULL THEN 'null_message' ELSE 'unclosed_delimiter' END AS reason,
       CASE WHEN k.message IS NOT NULL THEN (
         SELECT arg_min(h.lname, h.pos) FROM headers h
         WHERE h.rid = k.rid AND h.lname IN ('from', 'sender', 'to', 'cc', 'bcc')
           AND NOT regexp_full_match(h.value, '(?s)(?:"(?:[^"\\]|\\.)*"|\([^)]*\)|<[^>]*>|[^"(<])*')) END AS header
FROM keyed k WHERE k.parse_error
"""

PARSE_ERROR_REPORT_SQL = (
    "SELECT split_part(file, '/', 1) AS mailbox, reason, header, count(*) AS n_rows FROM ("
    + QUARANTINE_MALFORMED_SQL
    + ") q GROUP BY ALL"
)

DEDUPE_BY_MESSAGE_ID_SQL = "WITH " + HEADERS_CTE_SQL + """
SELECT message_key, min(file) AS file, count(*) AS n_rows, count(DISTINCT mailbox) AS n_mailboxes
FROM keyed WHERE NOT parse_error GROUP BY message_key
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT file, count(*) AS copies FROM mail_messages
GROUP BY file, message HAVING count(*) > 1
"""

HEADER_NAME_FREQUENCY_SQL = "WITH " + HEADERS_CTE_SQL + """
, firsts AS (SELECT min(rid) AS rid FROM src GROUP BY file, message)
SELECT lower(name) AS name, count(*) AS n_headers, count(DISTINCT file) AS n_messages,
       count(DISTINCT name) AS n_spellings
FROM headers WHERE rid IN (SELECT rid FROM firsts) GROUP BY lower(name)
"""

DATE_QUALITY_REPORT_SQL = "WITH " + HEADERS_CTE_SQL + """
, firsts AS (SELECT min(rid) AS rid FROM src GROUP BY file, message)
SELECT k.mailbox, count(*) AS n_messages,
       count(*) FILTER (WHERE NOT t.has_date) AS n_missing,
       count(*) FILTER (WHERE t.has_date AND t.sent_at IS NULL) AS n_unparsable,
       count(*) FILTER (WHERE t.sent_at IS NOT NULL) AS n_parsed
FROM keyed k JOIN sent t USING (rid)
WHERE k.rid IN (SELECT rid FROM firsts) AND NOT k.parse_error
GROUP BY k.mailbox
"""

MAILBOX_VOLUME_SQL = "WITH " + HEADERS_CTE_SQL + """
SELECT k.mailbox, count(*) AS n_rows, count(DISTINCT k.file) AS n_files,
       count(DISTINCT k.message_key) FILTER (WHERE NOT k.parse_error) AS n_messages,
       count(DISTINCT k.file) FILTER (WHERE k.parse_error) AS n_errors,
       any_value(o.owner_id) AS owner_id
FROM keyed k LEFT JOIN mailbox_owners o ON o.mailbox = k.mailbox
GROUP BY k.mailbox
"""

FOLDER_BREAKDOWN_SQL = """
WITH f AS (
  SELECT DISTINCT file, split_part(file, '/', 1) AS mailbox,
         CASE WHEN length(file) - length(replace(file, '/', '')) >= 2 THEN split_part(file, '/', 2) ELSE '' END AS folder
  FROM mail_messages
)
SELECT mailbox, folder, count(*) AS n_files,
       count(*) / sum(count(*)) OVER (PARTITION BY mailbox) AS share
FROM f GROUP BY mailbox, folder
"""

# Representative row of each message: the smallest file among rows that parse.
MESSAGES_CTE_SQL = HEADERS_CTE_SQL + """
, reps AS (
  SELECT message_key, min(file) AS file FROM keyed WHERE NOT parse_error GROUP BY message_key
), rep_rows AS (
  SELECT r.message_key, r.file, min(k.rid) AS rid
  FROM reps r JOIN keyed k ON k.message_key = r.message_key AND k.file = r.file AND NOT k.parse_error
  GROUP BY r.message_key, r.file
)
"""

CONTENT_TYPE_COUNTS_SQL = "WITH " + MESSAGES_CTE_SQL + r"""
, ct AS (
  SELECT r.message_key,
         (SELECT arg_min(h.value, h.pos) FROM headers h WHERE h.rid = r.rid AND h.lname = 'content-type') AS v
  FROM rep_rows r
)
SELECT CASE WHEN v IS NOT NULL THEN lower(trim(split_part(v, ';', 1))) END AS media_type,
       CASE WHEN regexp_matches(v, '(?i);\s*charset\s*=')
            THEN lower(regexp_replace(regexp_extract(v, '(?i);\s*charset\s*=\s*("[^"]*"|[^;\s]*)', 1), '^"|"$', '', 'g')) END AS charset,
       count(*) AS n_messages
FROM ct GROUP BY ALL
"""

ENCODED_SUBJECT_CHARSETS_SQL = "WITH " + MESSAGES_CTE_SQL + r"""
, subj AS (
  SELECT r.message_key,
         (SELECT arg_min(h.value, h.pos) FROM headers h WHERE h.rid = r.rid AND h.lname = 'subject') AS v
  FROM rep_rows r
), words AS (
  SELECT message_key, unnest(regexp_extract_all(v, '=\?[^?\s]+\?[BbQq]\?[^?\s]*\?=')) AS w FROM subj
)
SELECT lower(regexp_extract(w, '=\?([^?\s]+)\?', 1)) AS charset,
       upper(regexp_extract(w, '=\?[^?\s]+\?([BbQq])\?', 1)) AS encoding,
       count(*) AS n_words, count(DISTINCT message_key) AS n_messages
FROM words GROUP BY ALL
"""

ZONE_OFFSET_DISTRIBUTION_SQL = "WITH " + MESSAGES_CTE_SQL + """
, d AS (SELECT t.off FROM rep_rows r JOIN sent t USING (rid) WHERE t.sent_at IS NOT NULL)
SELECT CAST(off AS INTEGER) AS offset_minutes, count(*) AS n_messages,
       count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY off
"""

# Cleaned export rows: header lines, empty lines and quoting as the export dialect defines.
CLEAN_CSV_JOB_SQL = r"""
WITH l AS (
  SELECT export_path, line_no, regexp_replace(line, chr(13) || '$', '') AS line FROM export_lines
), h AS (
  SELECT export_path, arg_min(line, line_no) AS header FROM l GROUP BY export_path
), d AS (
  SELECT l.export_path, l.line_no,
         regexp_extract_all(l.line, '(?:^|,)("(?:[^"\\]|\\.)*(?:"[^,]*)?|[^,]*)', 1) AS raw
  FROM l JOIN h USING (export_path)
  WHERE l.line <> h.header AND l.line <> ''
), f AS (
  SELECT export_path, line_no, len(raw) AS n,
         list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
             THEN regexp_replace(regexp_extract(x, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
             ELSE x END) AS v
  FROM d
)
SELECT export_path, line_no,
       CASE WHEN coalesce(v[1], '') IN ('', '""') THEN '' ELSE v[1] END AS from_list,
       CASE WHEN coalesce(v[2], '') IN ('', '""') THEN '' ELSE v[2] END AS to_list,
       CASE WHEN coalesce(v[3], '') IN ('', '""') THEN '' ELSE v[3] END AS cc_list,
       CASE WHEN coalesce(v[4], '') IN ('', '""') THEN '' ELSE v[4] END AS bcc_list,
       CASE WHEN coalesce(v[5], '') IN ('', '""') THEN '' ELSE v[5] END AS subject,
       CASE WHEN coalesce(v[6], '') IN ('', '""') THEN '' ELSE v[6] END AS sent_date,
       n < 6 AS short
FROM f
"""

# Address items of every address header: group syntax removed, split at top-level commas,
# then address, display name and rendering per item.
ADDRESS_PART_SQL = r"""
, addr_values AS (
  SELECT e.rid, h.lname, string_agg(h.value, ',' ORDER BY h.pos) AS joined
  FROM headers h JOIN errors e USING (rid)
  WHERE NOT e.parse_error AND h.lname IN ('from', 'sender', 'to', 'cc', 'bcc')
  GROUP BY e.rid, h.lname
), addr_flat AS (
  SELECT rid, lname,
         regexp_replace(joined, '("(?:[^"\\]|\\.)*"|\([^)]*\)|<[^>]*>)|[^,"(<>:;@]*:|;', '\1', 'g') AS flat
  FROM addr_values
), addr_raw AS (
  SELECT rid, lname,
         regexp_extract_all(flat, '(?:"(?:[^"\\]|\\.)*"|\([^)]*\)|<[^>]*>|[^,"(<])+') AS items
  FROM addr_flat
), addr_items AS (
  SELECT rid, lname, item, row_number() OVER (PARTITION BY rid, lname ORDER BY idx) AS pos
  FROM (
    SELECT rid, lname, regexp_replace(unnest(items), '^\s+|\s+$', '', 'g') AS item, generate_subscripts(items, 1) AS idx
    FROM addr_raw
  ) WHERE item <> ''
), addr_parts AS (
  SELECT rid, lname, pos, item,
         regexp_matches(item, '^(?:"(?:[^"\\]|\\.)*"|\([^)]*\)|[^"(<])*<[^>]*>') AS has_angle,
         regexp_extract(item, '^(?:"(?:[^"\\]|\\.)*"|\([^)]*\)|[^"(<])*<([^>]*)>', 1) AS angle,
         regexp_extract(item, '^((?:"(?:[^"\\]|\\.)*"|\([^)]*\)|[^"(<])*)<', 1) AS display,
         regexp_replace(regexp_extract(item, '^(?:"(?:[^"\\]|\\.)*"|<[^>]*>|[^"(<])*\(([^)]*)\)', 1), '^\s+|\s+$', '', 'g') AS comment
  FROM addr_items
), addr_named AS (
  SELECT rid, lname, pos,
         CASE WHEN has_angle THEN regexp_replace(angle, '^\s+|\s+$', '', 'g')
              ELSE regexp_replace(regexp_replace(item, '\([^)]*\)', '', 'g'), '^\s+|\s+$', '', 'g') END AS address,
         coalesce(nullif(regexp_replace(
                    CASE WHEN regexp_matches(trim_d, '^".*"$')
                         THEN regexp_replace(regexp_extract(trim_d, '^"(.*)"$', 1), '\\(.)', '\1', 'g')
                         ELSE trim_d END, '^\s+|\s+$', '', 'g'), ''),
                  nullif(comment, '')) AS name
  FROM (SELECT *, regexp_replace(CASE WHEN has_angle THEN display ELSE '' END, '^\s+|\s+$', '', 'g') AS trim_d FROM addr_parts)
), addresses AS (
  SELECT rid, lname, pos, name, address,
         CASE WHEN name IS NULL THEN address
              WHEN regexp_matches(name, '[()<>@,;:\\".\[\]]')
                THEN '"' || regexp_replace(name, '(["\\])', '\\\1', 'g') || '" <' || address || '>'
              ELSE name || ' <' || address || '>' END AS rendered
  FROM addr_named
)
"""
ADDRESSES_CTE_SQL = HEADERS_CTE_SQL + ADDRESS_PART_SQL

EXTRACT_RECIPIENTS_SQL = "WITH " + ADDRESSES_CTE_SQL + """
SELECT s.file, CASE a.lname WHEN 'to' THEN 'To' WHEN 'cc' THEN 'CC' ELSE 'BCC' END AS kind,
       CAST(a.pos AS INTEGER) AS pos, a.name, a.address, a.rendered
FROM addresses a JOIN src s USING (rid)
WHERE a.lname IN ('to', 'cc', 'bcc')
"""

EXTRACT_SENDER_SQL = "WITH " + ADDRESSES_CTE_SQL + """
, lists AS (
  SELECT rid, lname, string_agg(rendered, '; ' ORDER BY pos) AS rendered,
         lower(trim(arg_min(address, pos), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS first_address
  FROM addresses WHERE lname IN ('from', 'sender') GROUP BY rid, lname
)
SELECT s.file,
       CASE WHEN e.parse_error THEN '' ELSE coalesce(f.rendered, x.rendered, '') END AS sender,
       CASE WHEN NOT e.parse_error THEN CASE WHEN f.rid IS NOT NULL THEN 'From' WHEN x.rid IS NOT NULL THEN 'Sender' END END AS source,
       CASE WHEN NOT e.parse_error THEN coalesce(f.first_address, x.first_address) END AS sender_address
FROM src s JOIN errors e USING (rid)
LEFT JOIN lists f ON f.rid = s.rid AND f.lname = 'from'
LEFT JOIN lists x ON x.rid = s.rid AND x.lname = 'sender'
"""


# One row per message with its sender address and sent instant, and its recipient rows.
FACTS_CTE_SQL = MESSAGES_CTE_SQL + ADDRESS_PART_SQL + """
, facts AS (
  SELECT r.message_key, r.rid,
         (SELECT lower(trim(arg_min(a.address, a.pos), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))
          FROM addresses a WHERE a.rid = r.rid
            AND a.lname = CASE WHEN EXISTS (SELECT 1 FROM addresses b WHERE b.rid = r.rid AND b.lname = 'from')
                               THEN 'from' ELSE 'sender' END) AS sender,
         t.sent_at
  FROM rep_rows r JOIN sent t USING (rid)
), recips AS (
  SELECT f.message_key, f.sender,
         CASE a.lname WHEN 'to' THEN 'To' WHEN 'cc' THEN 'CC' ELSE 'BCC' END AS kind,
         lower(trim(a.address, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS address
  FROM facts f JOIN addresses a ON a.rid = f.rid AND a.lname IN ('to', 'cc', 'bcc')
)
"""

SENDER_VOLUME_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT f.sender, count(*) AS n_messages,
       sum((SELECT count(*) FROM recips x WHERE x.message_key = f.message_key)) AS n_recipients,
       count(f.sent_at) AS n_dated
FROM facts f WHERE f.sender IS NOT NULL GROUP BY f.sender
"""

RECIPIENT_VOLUME_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT address, kind, count(DISTINCT message_key) AS n_messages FROM recips GROUP BY address, kind
"""

COMMUNICATION_EDGES_SQL = "WITH " + FACTS_CTE_SQL + """
, per AS (
  SELECT message_key, sender, address AS recipient,
         max(CASE WHEN kind = 'To' THEN 1 ELSE 0 END) AS t,
         max(CASE WHEN kind = 'CC' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN kind = 'BCC' THEN 1 ELSE 0 END) AS b
  FROM recips WHERE sender IS NOT NULL GROUP BY ALL
)
SELECT sender, recipient, count(*) AS n_messages, sum(t) AS n_to, sum(c) AS n_cc, sum(b) AS n_bcc
FROM per GROUP BY sender, recipient
"""

TOP_SENDERS_SQL = "SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, sender) AS INTEGER) AS rank, sender, n_messages FROM (" + SENDER_VOLUME_SQL + ") v ORDER BY rank LIMIT 20"

_PAIRS_SQL = """
SELECT least(sender, recipient) AS a, greatest(sender, recipient) AS b,
       sum(CASE WHEN sender < recipient THEN n_messages ELSE 0 END) AS a_to_b,
       sum(CASE WHEN sender > recipient THEN n_messages ELSE 0 END) AS b_to_a
FROM (""" + COMMUNICATION_EDGES_SQL + """) e WHERE sender <> recipient GROUP BY ALL
"""

RECIPROCAL_PAIRS_SQL = "SELECT a, b, a_to_b, b_to_a FROM (" + _PAIRS_SQL + ") p WHERE a_to_b > 0 AND b_to_a > 0"

TOP_CORRESPONDENT_PAIRS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY a_to_b + b_to_a DESC, a, b) AS INTEGER) AS rank, a, b, "
    "a_to_b + b_to_a AS n_messages, a_to_b, b_to_a FROM (" + _PAIRS_SQL + ") p ORDER BY rank LIMIT 20"
)

SELF_SENT_MESSAGES_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT message_key, sender, count(*) AS n_self FROM recips
WHERE sender IS NOT NULL AND address = sender GROUP BY message_key, sender
"""

SENDER_DOMAIN_VOLUME_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT CASE WHEN strpos(sender, '@') > 0 THEN regexp_extract(sender, '@([^@]*)$', 1) ELSE '' END AS domain,
       count(*) AS n_messages, count(DISTINCT sender) AS n_senders
FROM facts WHERE sender IS NOT NULL GROUP BY 1
"""

RECIPIENT_DOMAIN_VOLUME_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT CASE WHEN strpos(address, '@') > 0 THEN regexp_extract(address, '@([^@]*)$', 1) ELSE '' END AS domain,
       count(DISTINCT message_key) AS n_messages, count(DISTINCT address) AS n_addresses
FROM recips GROUP BY 1
"""

DAILY_VOLUME_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT CAST(sent_at AS DATE) AS day, count(*) AS n_messages, count(DISTINCT sender) AS n_senders
FROM facts WHERE sent_at IS NOT NULL GROUP BY 1
"""

SENDER_FIRST_LAST_SEEN_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT sender, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       count(DISTINCT CAST(sent_at AS DATE)) AS n_days, count(*) AS n_messages
FROM facts WHERE sent_at IS NOT NULL AND sender IS NOT NULL GROUP BY sender
"""

MONTHLY_ACTIVE_SENDERS_SQL = "WITH " + FACTS_CTE_SQL + """
, m AS (SELECT sender, strftime(sent_at, '%Y-%m') AS month FROM facts WHERE sent_at IS NOT NULL AND sender IS NOT NULL),
first AS (SELECT sender, min(month) AS first_month FROM m GROUP BY sender)
SELECT m.month, count(DISTINCT m.sender) AS n_active,
       count(DISTINCT CASE WHEN f.first_month = m.month THEN m.sender END) AS n_new, count(*) AS n_messages
FROM m JOIN first f USING (sender) GROUP BY m.month
"""

MONTHLY_TOP_SENDERS_SQL = "WITH " + FACTS_CTE_SQL + """
, c AS (
  SELECT strftime(sent_at, '%Y-%m') AS month, sender, count(*) AS n_messages
  FROM facts WHERE sent_at IS NOT NULL AND sender IS NOT NULL GROUP BY ALL
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n_messages DESC, sender) AS INTEGER) AS rank, sender, n_messages FROM c
)
SELECT month, rank, sender, n_messages FROM r WHERE rank <= 3
"""

ROLLING_SENDER_COUNTS_SQL = "WITH " + FACTS_CTE_SQL + """
, d AS (
  SELECT sender, CAST(sent_at AS DATE) AS day, count(*) AS n_day
  FROM facts WHERE sent_at IS NOT NULL AND sender IS NOT NULL GROUP BY ALL
)
SELECT a.sender, a.day, a.n_day, sum(b.n_day) AS n_7d
FROM d a JOIN d b ON a.sender = b.sender AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.sender, a.day, a.n_day
"""

# Bodies of the messages: text after the first empty line of the representative row.
BODIES_CTE_SQL = FACTS_CTE_SQL + """
, bodies AS (
  SELECT f.message_key,
         CASE WHEN strpos(chr(10) || n.t, chr(10) || chr(10)) > 0
              THEN substr(n.t, strpos(chr(10) || n.t, chr(10) || chr(10)) + 1) END AS body
  FROM facts f JOIN norm n USING (rid)
)
"""

BODY_WORD_COUNTS_SQL = "WITH " + BODIES_CTE_SQL + r"""
, w AS (SELECT message_key, lower(unnest(regexp_extract_all(body, '[\p{L}\p{Nd}]+'))) AS word FROM bodies)
SELECT word, count(*) AS n_occurrences, count(DISTINCT message_key) AS n_messages FROM w GROUP BY word
"""

BODY_ADDRESSES_SQL = "WITH " + BODIES_CTE_SQL + r"""
, m AS (
  SELECT message_key, lower(unnest(regexp_extract_all(body, '[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}'))) AS address
  FROM bodies
)
SELECT message_key, address, count(*) AS n_mentions FROM m GROUP BY ALL
"""

WEEKDAY_HOUR_HEATMAP_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT CAST(isodow(sent_at) AS INTEGER) AS weekday, CAST(hour(sent_at) AS INTEGER) AS hour, count(*) AS n_messages
FROM facts WHERE sent_at IS NOT NULL GROUP BY ALL
"""

REPLY_LATENCY_SQL = "WITH " + FACTS_CTE_SQL + """
, irt AS (
  SELECT f.message_key, f.sender, f.sent_at,
         trim((SELECT arg_min(h.value, h.pos) FROM headers h WHERE h.rid = f.rid AND h.lname = 'in-reply-to')) AS parent_key
  FROM facts f WHERE f.sent_at IS NOT NULL
)
SELECT r.message_key, r.parent_key, CAST(epoch(r.sent_at) - epoch(p.sent_at) AS BIGINT) AS latency_seconds,
       r.sender, p.sender AS parent_sender
FROM irt r JOIN facts p ON p.message_key = r.parent_key AND p.sent_at IS NOT NULL
WHERE r.parent_key <> r.message_key
"""

MAILBOX_MESSAGE_OVERLAP_SQL = "WITH " + HEADERS_CTE_SQL + """
, held AS (SELECT DISTINCT message_key, mailbox FROM keyed WHERE NOT parse_error)
SELECT x.mailbox AS a, y.mailbox AS b, count(*) AS n_shared
FROM held x JOIN held y ON x.message_key = y.message_key AND x.mailbox < y.mailbox
GROUP BY ALL
"""

# Owner of each address: primary addresses and aliases, lower-cased and trimmed.
OWNERS_CTE_SQL = """
, owner_pairs AS (
  SELECT DISTINCT lower(trim(a, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS address,
         owner_id, department, left_at
  FROM (SELECT owner_id, department, timezone('UTC', left_at) AS left_at,
               unnest(list_concat([address], coalesce(aliases, []))) AS a FROM mailbox_owners)
), owner_of AS (
  SELECT address, min(owner_id) AS owner_id, arg_min(department, owner_id) AS department FROM owner_pairs GROUP BY address
)
"""

OWNER_MAIL_AFTER_LEAVING_SQL = "WITH " + FACTS_CTE_SQL + OWNERS_CTE_SQL + """
SELECT DISTINCT f.message_key, o.owner_id, f.sender, f.sent_at, o.left_at
FROM facts f JOIN owner_pairs o ON o.address = f.sender
WHERE f.sent_at IS NOT NULL AND o.left_at IS NOT NULL AND f.sent_at > o.left_at
"""

INTERNAL_EXTERNAL_SPLIT_SQL = "WITH " + FACTS_CTE_SQL + OWNERS_CTE_SQL + """
, kinds AS (
  SELECT f.message_key,
         CASE WHEN f.sender IS NULL THEN 'none'
              WHEN f.sender IN (SELECT address FROM owner_of) THEN 'internal' ELSE 'external' END AS sender_kind,
         (SELECT count(*) FROM recips r WHERE r.message_key = f.message_key AND r.address IN (SELECT address FROM owner_of)) AS n_in,
         (SELECT count(*) FROM recips r WHERE r.message_key = f.message_key AND r.address NOT IN (SELECT address FROM owner_of)) AS n_out
  FROM facts f
)
SELECT sender_kind,
       CASE WHEN n_in > 0 AND n_out > 0 THEN 'mixed' WHEN n_in > 0 THEN 'internal_only'
            WHEN n_out > 0 THEN 'external_only' ELSE 'none' END AS recipient_kind,
       count(*) AS n_messages
FROM kinds GROUP BY ALL
"""

DEPARTMENT_TRAFFIC_SQL = "WITH " + FACTS_CTE_SQL + OWNERS_CTE_SQL + """
, pairs AS (
  SELECT DISTINCT r.message_key, s.department AS from_department, d.department AS to_department
  FROM recips r JOIN owner_pairs s ON s.address = r.sender JOIN owner_pairs d ON d.address = r.address
)
SELECT from_department, to_department, count(*) AS n_messages FROM pairs GROUP BY ALL
"""

ADDRESS_DIRECTORY_SQL = "WITH " + FACTS_CTE_SQL + OWNERS_CTE_SQL + """
, sent_n AS (SELECT sender AS address, count(*) AS n_sent FROM facts WHERE sender IS NOT NULL GROUP BY 1)
, recv_n AS (SELECT address, count(DISTINCT message_key) AS n_received FROM recips GROUP BY 1)
, seen AS (SELECT address FROM sent_n UNION SELECT address FROM recv_n)
, named AS (
  SELECT lower(trim(a.address, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS address, trim(a.name) AS name
  FROM facts f JOIN addresses a ON a.rid = f.rid WHERE a.name IS NOT NULL
)
, names AS (SELECT address, list_sort(list(DISTINCT name)) AS names FROM named GROUP BY address)
SELECT s.address, coalesce(x.n_sent, 0) AS n_sent, coalesce(y.n_received, 0) AS n_received,
       coalesce(n.names, []) AS names, o.owner_id
FROM seen s LEFT JOIN sent_n x USING (address) LEFT JOIN recv_n y USING (address)
LEFT JOIN names n USING (address) LEFT JOIN owner_of o USING (address)
"""

DISPLAY_NAME_RESOLUTION_SQL = "WITH " + FACTS_CTE_SQL + r"""
, uses AS (
  SELECT regexp_replace(regexp_replace(lower(trim(a.name)), '\s+', ' ', 'g'), '^"(.*)"$', '\1') AS name_key,
         lower(trim(a.address, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS address
  FROM facts f JOIN addresses a ON a.rid = f.rid WHERE a.name IS NOT NULL
), per AS (SELECT name_key, address, count(*) AS n_uses FROM uses GROUP BY ALL)
SELECT name_key, arg_min(address, (-n_uses, address)) AS address, max(n_uses) AS n_uses, count(*) AS n_addresses
FROM per GROUP BY name_key
"""

SENDER_SESSIONS_SQL = "WITH " + FACTS_CTE_SQL + """
, m AS (SELECT sender, sent_at FROM facts WHERE sent_at IS NOT NULL AND sender IS NOT NULL)
, flagged AS (
  SELECT sender, sent_at,
         CASE WHEN lag(sent_at) OVER (PARTITION BY sender ORDER BY sent_at) IS NULL
                OR sent_at - lag(sent_at) OVER (PARTITION BY sender ORDER BY sent_at) > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new_session
  FROM m
), numbered AS (
  SELECT sender, sent_at, sum(new_session) OVER (PARTITION BY sender ORDER BY sent_at ROWS UNBOUNDED PRECEDING) AS s
  FROM flagged
)
SELECT sender, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS n_messages
FROM numbered GROUP BY sender, s
"""

PARENTS_PART_SQL = r"""
, refs AS (
  SELECT f.message_key, h.lname, h.pos, unnest(regexp_extract_all(h.value, '<[^<>]*>')) AS ref,
         generate_subscripts(regexp_extract_all(h.value, '<[^<>]*>'), 1) AS k
  FROM facts f JOIN headers h ON h.rid = f.rid AND h.lname IN ('in-reply-to', 'references')
), cands AS (
  SELECT r.* FROM refs r WHERE r.ref <> r.message_key AND r.ref IN (SELECT message_key FROM facts)
), parents AS (
  SELECT message_key,
         coalesce(arg_min(ref, (pos, k)) FILTER (WHERE lname = 'in-reply-to'),
                  arg_max(ref, (pos, k)) FILTER (WHERE lname = 'references')) AS parent_key
  FROM cands GROUP BY message_key
)
"""

SENDER_REPLY_RATE_SQL = "WITH " + FACTS_CTE_SQL + PARENTS_PART_SQL + """
SELECT f.sender, count(*) AS n_messages,
       count(*) FILTER (WHERE f.message_key IN (SELECT parent_key FROM parents)) AS n_answered,
       count(*) FILTER (WHERE f.message_key IN (SELECT parent_key FROM parents)) / count(*) AS reply_rate
FROM facts f WHERE f.sender IS NOT NULL GROUP BY f.sender
"""


DUMP_RECORDS_CTE_SQL = r"""
l AS (
  SELECT dump_path, line_no, regexp_replace(line, chr(13) || '$', '') AS line FROM dump_lines
), m AS (
  SELECT *, sum(CASE WHEN regexp_matches(line, '^"[a-z]+-[a-z]+/') THEN 1 ELSE 0 END)
              OVER (PARTITION BY dump_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS record_no
  FROM l
), r AS (
  SELECT dump_path, record_no,
         regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS record
  FROM m WHERE record_no > 0 GROUP BY dump_path, record_no
)
"""

DUMP_TO_MESSAGE_TABLE_SQL = "WITH " + DUMP_RECORDS_CTE_SQL + r"""
SELECT dump_path, CAST(record_no AS INTEGER) AS record_no,
       replace(regexp_extract(record, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"$', 1), '""', '"') AS file,
       replace(regexp_extract(record, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"$', 2), '""', '"') AS message
FROM r WHERE regexp_full_match(record, '"(?:[^"]|"")*","(?:[^"]|"")*"')
"""

THREAD_RECONSTRUCTION_SQL = "WITH RECURSIVE " + MESSAGES_CTE_SQL + r"""
, links AS (
  SELECT DISTINCT r.message_key AS a, unnest(regexp_extract_all(h.value, '<[^<>]*>')) AS b
  FROM rep_rows r JOIN headers h ON h.rid = r.rid AND h.lname IN ('in-reply-to', 'references')
), edges AS (
  SELECT a, b FROM links WHERE a <> b AND b IN (SELECT message_key FROM reps)
  UNION SELECT b, a FROM links WHERE a <> b AND b IN (SELECT message_key FROM reps)
), reach(node, other) AS (
  SELECT message_key, message_key FROM reps
  UNION SELECT e.b, r.other FROM reach r JOIN edges e ON e.a = r.node
), comp AS (SELECT node, min(other) AS thread_id FROM reach GROUP BY node)
SELECT node AS message_key, thread_id, count(*) OVER (PARTITION BY thread_id) AS thread_size FROM comp
"""

THREAD_DEPTH_SQL = "WITH RECURSIVE " + FACTS_CTE_SQL + PARENTS_PART_SQL + """
, all_parents AS (
  SELECT f.message_key, p.parent_key FROM facts f LEFT JOIN parents p USING (message_key)
), tree(id, depth, root) AS (
  SELECT message_key, 0, message_key FROM all_parents WHERE parent_key IS NULL
  UNION ALL
  SELECT a.message_key, t.depth + 1, t.root FROM all_parents a JOIN tree t ON a.parent_key = t.id
)
SELECT a.message_key, a.parent_key, CAST(t.depth AS INTEGER) AS depth, t.root AS root_key
FROM all_parents a LEFT JOIN tree t ON t.id = a.message_key
"""

CORRESPONDENT_COMPONENTS_SQL = "WITH RECURSIVE " + FACTS_CTE_SQL + """
, edges AS (
  SELECT DISTINCT sender AS a, address AS b FROM recips WHERE sender IS NOT NULL AND sender <> address
  UNION SELECT DISTINCT address, sender FROM recips WHERE sender IS NOT NULL AND sender <> address
), nodes AS (SELECT DISTINCT a AS node FROM edges)
, reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION SELECT e.b, r.other FROM reach r JOIN edges e ON e.a = r.node
), comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS address, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


ASSEMBLE_RECORDS_SQL = "WITH " + DUMP_RECORDS_CTE_SQL + """
SELECT dump_path, CAST(record_no AS INTEGER) AS record_no, record FROM r
"""

TRIM_RECORDS_SQL = "WITH " + DUMP_RECORDS_CTE_SQL + """
SELECT dump_path, CAST(record_no AS INTEGER) AS record_no, length(record) AS length, record FROM r
"""

UNWRAP_DUMP_SQL = DUMP_TO_MESSAGE_TABLE_SQL

DROP_PREAMBLE_SQL = """
WITH l AS (SELECT dump_path, line_no, regexp_replace(line, chr(13) || '$', '') AS line FROM dump_lines),
f AS (SELECT dump_path, min(line_no) AS first_line FROM l WHERE regexp_matches(line, '^"[a-z]+-[a-z]+/') GROUP BY dump_path)
SELECT l.dump_path, l.line_no, l.line FROM l JOIN f USING (dump_path) WHERE l.line_no >= f.first_line
"""

FIRST_LINE_HEADER_SQL = """
SELECT export_path, regexp_replace(arg_min(line, line_no), chr(13) || '$', '') AS header FROM export_lines GROUP BY export_path
"""

DROP_REPEATED_HEADERS_SQL = """
WITH l AS (SELECT export_path, line_no, regexp_replace(line, chr(13) || '$', '') AS line FROM export_lines),
h AS (SELECT export_path, arg_min(line, line_no) AS header FROM l GROUP BY export_path)
SELECT l.export_path, l.line_no, l.line FROM l JOIN h USING (export_path) WHERE l.line <> h.header AND l.line <> ''
"""

NORMALIZE_EMPTY_FIELDS_SQL = CLEAN_CSV_JOB_SQL

WRITE_CSV_APPEND_SQL = (
    "SELECT from_list, to_list, cc_list, bcc_list, subject, sent_date FROM (" + CLEAN_CSV_JOB_SQL + ") c "
    "UNION ALL SELECT from_list, to_list, cc_list, bcc_list, subject, sent_date FROM (" + CLEAN_CSV_JOB_SQL + ") d"
)

# Records of each landed file: lines split at \n without a trailing \r, then grouped as in dumps.
_LANDING_RECORDS_SQL = r"""
deliveries AS (
  SELECT row_number() OVER () AS did, path, arrived_at, content
  FROM (SELECT DISTINCT path, arrived_at, content FROM landing_files)
), dl AS (
  SELECT did, unnest(string_split(content, chr(10))) AS line, generate_subscripts(string_split(content, chr(10)), 1) AS idx
  FROM deliveries
), dl2 AS (
  SELECT did, idx, regexp_replace(line, chr(13) || '$', '') AS line FROM dl
), dm AS (
  SELECT *, sum(CASE WHEN regexp_matches(line, '^"[a-z]+-[a-z]+/') THEN 1 ELSE 0 END)
              OVER (PARTITION BY did ORDER BY idx ROWS UNBOUNDED PRECEDING) AS record_no
  FROM dl2
), drec AS (
  SELECT did, record_no,
         regexp_replace(string_agg(line, chr(10) ORDER BY idx), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS record
  FROM dm WHERE record_no > 0 GROUP BY did, record_no
), landing_good AS (
  SELECT row_number() OVER () AS rid, did, record_no,
         replace(regexp_extract(record, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"$', 1), '""', '"') AS file,
         replace(regexp_extract(record, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"$', 2), '""', '"') AS message
  FROM drec WHERE regexp_full_match(record, '"(?:[^"]|"")*","(?:[^"]|"")*"')
),
"""

LANDING_CTE_SQL = _LANDING_RECORDS_SQL + HEADERS_CTE_SQL.replace(
    "SELECT row_number() OVER () AS rid, file, message FROM mail_messages",
    "SELECT rid, file, message FROM landing_good",
)

VALIDATE_DUMP_FILES_SQL = "WITH " + LANDING_CTE_SQL + """
, per_file AS (
  SELECT d.path, d.content,
         (SELECT count(*) FROM drec r WHERE r.did = d.did) AS n_records,
         (SELECT count(*) FROM landing_good g WHERE g.did = d.did) AS n_good,
         (SELECT count(*) FROM landing_good g JOIN errors e USING (rid) WHERE g.did = d.did AND e.parse_error) AS n_errors,
         coalesce((SELECT arg_min(l.line, l.idx) FROM dl2 l WHERE l.did = d.did AND l.line <> '' AND NOT starts_with(l.line, '#'))
                  = '"file","message"', false) AS has_header,
         strpos(d.content, chr(13) || chr(10)) > 0 AS crlf
  FROM deliveries d
), distinct_files AS (
  SELECT DISTINCT path, content, has_header, n_records, n_records - n_good AS n_bad, n_errors, crlf FROM per_file
)
SELECT path, has_header, n_records, n_bad, n_errors, crlf,
       has_header AND n_records > 0 AND n_bad = 0 AS valid
FROM distinct_files
"""

LATE_FILE_REPORT_SQL = "WITH " + LANDING_CTE_SQL + """
, newest AS (
  SELECT g.did, max(t.sent_at) AS newest_sent FROM landing_good g JOIN sent t USING (rid) GROUP BY g.did
), per_delivery AS (
  SELECT DISTINCT d.path, timezone('UTC', d.arrived_at) AS arrived_at, n.newest_sent
  FROM deliveries d JOIN newest n USING (did)
)
SELECT path, arrived_at, newest_sent,
       CAST(floor((epoch_us(arrived_at) - epoch_us(newest_sent)) / 3600000000) AS BIGINT) AS delay_hours
FROM per_delivery
WHERE newest_sent IS NOT NULL AND epoch_us(arrived_at) - epoch_us(newest_sent) > CAST(604800000000 AS BIGINT)
"""

MERGE_CSV_EXPORT_SQL = (
    "SELECT from_list, to_list, cc_list, bcc_list, subject, sent_date FROM (" + CLEAN_CSV_JOB_SQL + ") c"
)

BLANK_ON_ERROR_SQL = "WITH " + HEADERS_CTE_SQL + """
SELECT file, '' AS from_list, '' AS to_list, '' AS cc_list, '' AS bcc_list, '' AS subject, '' AS sent_date,
       true AS parse_error
FROM keyed WHERE parse_error
"""

# Rendered lists without error blanking: address items of every row, parse errors included.
FORMAT_ADDRESS_LIST_SQL = "WITH " + ADDRESSES_CTE_SQL.replace(
    "FROM headers h JOIN errors e USING (rid)\n  WHERE NOT e.parse_error AND h.lname",
    "FROM headers h JOIN errors e USING (rid)\n  WHERE h.lname",
) + """
, lists AS (SELECT rid, lname, string_agg(rendered, '; ' ORDER BY pos) AS l FROM addresses GROUP BY rid, lname)
SELECT s.file,
       coalesce(max(l) FILTER (WHERE lname = 'from'), '') AS from_rendered,
       coalesce(max(l) FILTER (WHERE lname = 'sender'), '') AS sender_rendered,
       coalesce(max(l) FILTER (WHERE lname = 'to'), '') AS to_rendered,
       coalesce(max(l) FILTER (WHERE lname = 'cc'), '') AS cc_rendered,
       coalesce(max(l) FILTER (WHERE lname = 'bcc'), '') AS bcc_rendered
FROM src s LEFT JOIN lists USING (rid) GROUP BY s.rid, s.file
"""

FORMAT_SENT_DATE_SQL = "WITH " + HEADERS_CTE_SQL + """
SELECT s.file, t.sent_at, coalesce(strftime(t.sent_at, '%a %b %d %H:%M:%S UTC %Y'), '') AS sent_date
FROM src s JOIN sent t USING (rid)
"""

SPLIT_CSV_FIELDS_SQL = r"""
WITH l AS (
  SELECT export_path, line_no, regexp_replace(line, chr(13) || '$', '') AS line FROM export_lines
), h AS (
  SELECT export_path, arg_min(line, line_no) AS header FROM l GROUP BY export_path
), d AS (
  SELECT l.export_path, l.line_no,
         regexp_extract_all(l.line, '(?:^|,)("(?:[^"\\]|\\.)*(?:"[^,]*)?|[^,]*)', 1) AS raw
  FROM l JOIN h USING (export_path) WHERE l.line <> h.header AND l.line <> ''
)
SELECT export_path, line_no,
       list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
           THEN regexp_replace(regexp_extract(x, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
           ELSE x END) AS fields,
       len(raw) AS n_fields
FROM d
"""

STREAM_DEDUP_REDELIVERIES_SQL = """
SELECT path, timezone('UTC', min(arrived_at)) AS first_arrival, count(*) AS n_deliveries,
       count(DISTINCT content) > 1 AS changed
FROM landing_files GROUP BY path
"""

# The landing CTE restricted to the earliest delivery of each path (ties: smallest content).
FIRST_DELIVERY_CTE_SQL = LANDING_CTE_SQL.replace(
    "FROM (SELECT DISTINCT path, arrived_at, content FROM landing_files)",
    "FROM (SELECT DISTINCT ON (path) path, arrived_at, content FROM landing_files ORDER BY path, arrived_at, content)",
) + ADDRESS_PART_SQL + """
, counted AS (
  SELECT g.rid, g.did, g.record_no, d.path, timezone('UTC', d.arrived_at) AS arrived_at,
         (SELECT lower(trim(arg_min(a.address, a.pos), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))
          FROM addresses a WHERE a.rid = g.rid
            AND a.lname = CASE WHEN EXISTS (SELECT 1 FROM addresses b WHERE b.rid = g.rid AND b.lname = 'from')
                               THEN 'from' ELSE 'sender' END) AS sender
  FROM landing_good g JOIN deliveries d USING (did) JOIN errors e USING (rid)
  WHERE NOT e.parse_error
)
"""

STREAM_SENDER_COUNTS_SQL = "WITH " + FIRST_DELIVERY_CTE_SQL + """
SELECT sender, count(*) AS n_records, max(arrived_at) AS last_arrival FROM counted WHERE sender IS NOT NULL GROUP BY sender
"""

STREAM_NEW_CORRESPONDENTS_SQL = "WITH " + FIRST_DELIVERY_CTE_SQL + """
, pairs AS (
  SELECT c.sender, lower(trim(a.address, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS recipient,
         c.arrived_at, c.path
  FROM counted c JOIN addresses a ON a.rid = c.rid AND a.lname IN ('to', 'cc', 'bcc')
  WHERE c.sender IS NOT NULL
)
SELECT sender, recipient, min(arrived_at) AS first_arrival, arg_min(path, (arrived_at, path)) AS first_path
FROM pairs GROUP BY sender, recipient
"""

STREAM_DEDUP_MESSAGES_SQL = "WITH " + FIRST_DELIVERY_CTE_SQL + """
, keyed_records AS (
  SELECT coalesce(trim((SELECT arg_min(h.value, h.pos) FROM headers h WHERE h.rid = c.rid AND h.lname = 'message-id'),
                       ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                  c.path || ':' || CAST(c.record_no AS VARCHAR)) AS message_key,
         c.arrived_at, c.path, CAST(c.record_no AS INTEGER) AS record_no
  FROM counted c
)
SELECT message_key, min(arrived_at) AS first_arrival,
       arg_min(path, (arrived_at, path, record_no)) AS first_path,
       arg_min(record_no, (arrived_at, path, record_no)) AS first_record_no,
       count(*) AS n_seen
FROM keyed_records GROUP BY message_key
"""

STREAM_MAILBOX_ARRIVALS_SQL = "WITH " + FIRST_DELIVERY_CTE_SQL + """
SELECT split_part(d.path, '/', 2) AS mailbox, date_trunc('hour', timezone('UTC', d.arrived_at)) AS window_start,
       count(*) AS n_files, sum((SELECT count(*) FROM drec r WHERE r.did = d.did)) AS n_records
FROM deliveries d GROUP BY ALL
"""

# Decoded first Subject of each raw row. Encoded words in UTF-8, ISO-8859-1 or US-ASCII are
# decoded; other charsets, bad base64 and bad bytes keep the word as written. White space
# between two adjacent encoded words is dropped.
SUBJECTS_PART_SQL = r"""
, subj_raw AS (
  SELECT s.rid, (SELECT arg_min(h.value, h.pos) FROM headers h WHERE h.rid = s.rid AND h.lname = 'subject') AS raw
  FROM src s
), subj_tok AS (
  SELECT rid, raw, regexp_extract_all(raw, '=\?[^?\s]+\?[BbQq]\?[^?\s]*\?=|\s+|[^=\s]+|=') AS toks
  FROM subj_raw WHERE raw IS NOT NULL
), subj_words AS (
  SELECT rid, raw, toks,
         list_transform(toks, lambda t: regexp_full_match(t, '=\?[^?\s]+\?[BbQq]\?[^?\s]*\?=')) AS is_word
  FROM subj_tok
), subj_hex AS (
  SELECT rid, raw, toks, is_word,
         list_transform(toks, lambda t:
           CASE WHEN NOT regexp_full_match(t, '=\?[^?\s]+\?[BbQq]\?[^?\s]*\?=') THEN NULL
                WHEN upper(regexp_extract(t, '\?([BbQq])\?[^?\s]*\?=$', 1)) = 'B'
                  THEN try(hex(from_base64(regexp_extract(t, '\?[BbQq]\?([^?\s]*)\?=$', 1))))
                WHEN strpos(regexp_replace(regexp_extract(t, '\?[BbQq]\?([^?\s]*)\?=$', 1), '=[0-9A-Fa-f]{2}', '', 'g'), '=') > 0
                  OR regexp_matches(regexp_extract(t, '\?[BbQq]\?([^?\s]*)\?=$', 1), '[^\x00-\x7F]') THEN NULL
                ELSE array_to_string(list_transform(regexp_extract_all(regexp_extract(t, '\?[BbQq]\?([^?\s]*)\?=$', 1), '=[0-9A-Fa-f]{2}|.'),
                       lambda x: CASE WHEN length(x) = 3 THEN upper(substr(x, 2)) WHEN x = '_' THEN '20' ELSE hex(x) END), '')
           END) AS hexes
  FROM subj_words
), subj_dec AS (
  SELECT rid, raw, toks, is_word,
         list_transform(list_zip(toks, hexes), lambda p:
           CASE WHEN p[2] IS NULL THEN NULL
                WHEN lower(regexp_extract(p[1], '^=\?([^?\s]+)\?', 1)) IN ('utf-8', 'utf8', 'utf_8')
                  THEN try(decode(unhex(p[2])))
                WHEN lower(regexp_extract(p[1], '^=\?([^?\s]+)\?', 1)) IN ('iso-8859-1', 'iso8859-1', 'iso_8859-1', 'latin-1', 'latin1', 'l1')
                  OR (lower(regexp_extract(p[1], '^=\?([^?\s]+)\?', 1)) IN ('us-ascii', 'ascii')
                      AND NOT regexp_matches(p[2], '(?:^(?:..)*)[89A-F].'))
                  THEN array_to_string(list_transform(regexp_extract_all(p[2], '..'),
                         lambda b: chr(CAST((strpos('0123456789ABCDEF', b[1]) - 1) * 16 + strpos('0123456789ABCDEF', b[2]) - 1 AS INTEGER))), '')
           END) AS decoded
  FROM subj_hex
), subjects AS (
  SELECT rid,
         array_to_string(list_transform(list_zip(toks, decoded, is_word, generate_series(1, len(toks))), lambda z:
           CASE WHEN z[3] THEN coalesce(z[2], z[1])
                WHEN regexp_full_match(z[1], '\s+') AND z[4] > 1 AND z[4] < len(toks)
                     AND is_word[z[4] - 1] AND is_word[z[4] + 1] THEN ''
                ELSE z[1] END), '') AS subject
  FROM subj_dec
)
"""

EXTRACT_SUBJECT_SQL = "WITH " + HEADERS_CTE_SQL + SUBJECTS_PART_SQL + """
SELECT s.file, j.subject FROM src s LEFT JOIN subjects j USING (rid)
"""

# The fixed e-mail row of every raw row.
EMAILS_PART_SQL = SUBJECTS_PART_SQL + """
, lists AS (SELECT rid, lname, string_agg(rendered, '; ' ORDER BY pos) AS l FROM addresses GROUP BY rid, lname)
, emails AS (
  SELECT s.rid, s.file, e.parse_error,
         CASE WHEN e.parse_error THEN '' ELSE coalesce(
              (SELECT l FROM lists x WHERE x.rid = s.rid AND x.lname = 'from'),
              (SELECT l FROM lists x WHERE x.rid = s.rid AND x.lname = 'sender'), '') END AS from_list,
         CASE WHEN e.parse_error THEN '' ELSE coalesce((SELECT l FROM lists x WHERE x.rid = s.rid AND x.lname = 'to'), '') END AS to_list,
         CASE WHEN e.parse_error THEN '' ELSE coalesce((SELECT l FROM lists x WHERE x.rid = s.rid AND x.lname = 'cc'), '') END AS cc_list,
         CASE WHEN e.parse_error THEN '' ELSE coalesce((SELECT l FROM lists x WHERE x.rid = s.rid AND x.lname = 'bcc'), '') END AS bcc_list,
         CASE WHEN e.parse_error THEN '' ELSE coalesce(j.subject, '') END AS subject,
         CASE WHEN e.parse_error THEN '' ELSE coalesce(strftime(t.sent_at, '%a %b %d %H:%M:%S UTC %Y'), '') END AS sent_date,
         t.sent_at
  FROM src s JOIN errors e USING (rid) JOIN sent t USING (rid) LEFT JOIN subjects j USING (rid)
)
"""

EXTRACT_EMAILS_SQL = "WITH " + ADDRESSES_CTE_SQL + EMAILS_PART_SQL + """
SELECT file, from_list, to_list, cc_list, bcc_list, subject, sent_date, parse_error FROM emails
"""

EXPORT_PARTITIONED_BY_MONTH_SQL = "WITH " + ADDRESSES_CTE_SQL + EMAILS_PART_SQL + """
SELECT file, from_list, to_list, cc_list, bcc_list, subject, sent_date, parse_error, sent_at,
       coalesce(strftime(sent_at, '%Y-%m'), '__none__') AS month
FROM emails
"""

# Messages with decoded subjects and the normalised subject key and prefix profile.
SUBJECT_FACTS_CTE_SQL = FACTS_CTE_SQL + SUBJECTS_PART_SQL + r"""
, msubj AS (
  SELECT f.message_key, f.rid, f.sender, f.sent_at, j.subject,
         regexp_extract(j.subject, '(?i)^(?:\s*(?:re|fwd|fw) *:\s*)+', 0) AS run
  FROM facts f LEFT JOIN subjects j USING (rid)
), mkeys AS (
  SELECT *, lower(regexp_replace(regexp_replace(substr(subject, length(run) + 1), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS subject_key,
         len(regexp_extract_all(run, '(?i)(?:re|fwd|fw) *:')) AS depth,
         lower(regexp_extract(run, '(?i)^\s*(re|fwd|fw) *:', 1)) AS first_prefix
  FROM msubj
)
"""

SUBJECT_PREFIX_STATS_SQL = "WITH " + SUBJECT_FACTS_CTE_SQL + """
SELECT CASE WHEN subject IS NULL THEN 'missing' WHEN depth = 0 THEN 'none' ELSE first_prefix END AS kind,
       CAST(CASE WHEN subject IS NULL THEN 0 ELSE depth END AS INTEGER) AS depth, count(*) AS n_messages
FROM mkeys GROUP BY ALL
"""

SUBJECT_THREADS_SQL = "WITH " + SUBJECT_FACTS_CTE_SQL + """
SELECT subject_key, count(*) AS n_messages, count(DISTINCT sender) AS n_senders,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM mkeys WHERE subject_key IS NOT NULL AND subject_key <> '' GROUP BY subject_key
"""

SUBJECT_SEARCH_SQL = "WITH " + SUBJECT_FACTS_CTE_SQL + r"""
, b AS (
  SELECT m.message_key, m.subject,
         CASE WHEN strpos(chr(10) || n.t, chr(10) || chr(10)) > 0
              THEN substr(n.t, strpos(chr(10) || n.t, chr(10) || chr(10)) + 1) END AS body
  FROM mkeys m JOIN norm n USING (rid)
), s AS (
  SELECT message_key,
         coalesce(list_contains(regexp_extract_all(lower(subject), '[\p{L}\p{Nd}]+'), 'contract'), false) AS in_subject,
         coalesce(len(list_filter(regexp_extract_all(lower(body), '[\p{L}\p{Nd}]+'), lambda w: w = 'contract')), 0) AS n_body
  FROM b
)
SELECT message_key, in_subject, n_body > 0 AS in_body, n_body FROM s WHERE in_subject OR n_body > 0
"""

BROADCAST_MESSAGES_SQL = "WITH " + SUBJECT_FACTS_CTE_SQL + """
, n AS (SELECT message_key, count(DISTINCT address) AS n_recipients FROM recips GROUP BY message_key)
SELECT m.message_key, m.sender, n.n_recipients, m.subject
FROM mkeys m JOIN n USING (message_key) WHERE n.n_recipients >= 10
"""

PARSE_DUMP_JOB_SQL = "WITH " + DUMP_RECORDS_CTE_SQL + r""",
dump_good AS (
  SELECT row_number() OVER () AS rid, dump_path, CAST(record_no AS INTEGER) AS record_no,
         replace(regexp_extract(record, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"$', 1), '""', '"') AS file,
         replace(regexp_extract(record, '^"((?:[^"]|"")*)","((?:[^"]|"")*)"$', 2), '""', '"') AS message
  FROM r WHERE regexp_full_match(record, '"(?:[^"]|"")*","(?:[^"]|"")*"')
),
""" + HEADERS_CTE_SQL.replace(
    "SELECT row_number() OVER () AS rid, file, message FROM mail_messages",
    "SELECT rid, file, message FROM dump_good",
) + ADDRESS_PART_SQL + EMAILS_PART_SQL + """
SELECT g.dump_path, g.record_no, g.file, e.from_list, e.to_list, e.cc_list, e.bcc_list, e.subject, e.sent_date, e.parse_error
FROM emails e JOIN dump_good g USING (rid)
"""

INCREMENTAL_INGEST_SQL = "WITH " + FIRST_DELIVERY_CTE_SQL + EMAILS_PART_SQL + """
SELECT d.path, CAST(g.record_no AS INTEGER) AS record_no, g.file, e.from_list, e.to_list, e.cc_list, e.bcc_list,
       e.subject, e.sent_date, e.parse_error
FROM emails e JOIN landing_good g USING (rid) JOIN deliveries d USING (did)
"""

UPSERT_MESSAGE_TABLE_SQL = "WITH " + LANDING_CTE_SQL + ADDRESS_PART_SQL + EMAILS_PART_SQL + """
, candidates AS (
  SELECT trim((SELECT arg_min(h.value, h.pos) FROM headers h WHERE h.rid = e.rid AND h.lname = 'message-id'),
              ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS message_id,
         g.file, e.from_list, e.to_list, e.cc_list, e.bcc_list, e.subject, e.sent_date,
         timezone('UTC', d.arrived_at) AS arrived_at, d.path, g.record_no
  FROM emails e JOIN landing_good g USING (rid) JOIN deliveries d USING (did)
  WHERE NOT e.parse_error
)
SELECT message_id,
       arg_max(file, (arrived_at, path, record_no)) AS file,
       arg_max(from_list, (arrived_at, path, record_no)) AS from_list,
       arg_max(to_list, (arrived_at, path, record_no)) AS to_list,
       arg_max(cc_list, (arrived_at, path, record_no)) AS cc_list,
       arg_max(bcc_list, (arrived_at, path, record_no)) AS bcc_list,
       arg_max(subject, (arrived_at, path, record_no)) AS subject,
       arg_max(sent_date, (arrived_at, path, record_no)) AS sent_date,
       max(arrived_at) AS arrived_at
FROM candidates WHERE message_id IS NOT NULL GROUP BY message_id
"""

APPROX_TOP_RECIPIENTS_SQL = "WITH " + FACTS_CTE_SQL + """
SELECT address, CAST(count(DISTINCT message_key) AS DOUBLE) AS n_est
FROM recips GROUP BY address ORDER BY n_est DESC, address LIMIT 20
"""

# Phones are three digits, '-', four digits not touching other digits. RE2 has no
# look-around, so the digit boundary is matched as a character and kept; a second pass
# catches phones whose leading boundary the first pass consumed.
REDACT_BODIES_SQL = "WITH " + BODIES_CTE_SQL + r"""
, e AS (
  SELECT message_key, body,
         regexp_replace(body, '[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}', '[email]', 'g') AS b1,
         len(regexp_extract_all(body, '[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}')) AS n1
  FROM bodies WHERE body IS NOT NULL
), p AS (
  SELECT message_key, b1, n1,
         regexp_replace(regexp_replace(b1, '(^|[^0-9])[0-9]{3}-[0-9]{4}($|[^0-9])', '\1[phone]\2', 'g'),
                        '(^|[^0-9])[0-9]{3}-[0-9]{4}($|[^0-9])', '\1[phone]\2', 'g') AS b2
  FROM e
)
SELECT message_key, b2 AS body, n1 + (length(b1) - length(b2)) AS n_redacted FROM p
"""

NEAR_DUPLICATE_BODIES_SQL = "WITH " + BODIES_CTE_SQL + r"""
, w AS (SELECT message_key, regexp_extract_all(lower(body), '[\p{L}\p{Nd}]+') AS words FROM bodies)
, sh AS (
  SELECT message_key,
         list_distinct(CASE WHEN len(words) >= 5
              THEN list_transform(generate_series(1, len(words) - 4), lambda i: array_to_string(words[i:i + 4], ' '))
              ELSE [array_to_string(words, ' ')] END) AS s
  FROM w WHERE len(words) > 0
), flat AS (SELECT message_key, unnest(s) AS g FROM sh)
, cand AS (
  SELECT DISTINCT x.message_key AS a, y.message_key AS b FROM flat x JOIN flat y ON x.g = y.g AND x.message_key < y.message_key
)
SELECT c.a, c.b,
       len(list_intersect(p.s, q.s)) / (len(p.s) + len(q.s) - len(list_intersect(p.s, q.s))) AS jaccard
FROM cand c JOIN sh p ON p.message_key = c.a JOIN sh q ON q.message_key = c.b
WHERE len(list_intersect(p.s, q.s)) / (len(p.s) + len(q.s) - len(list_intersect(p.s, q.s))) >= 0.7
"""
