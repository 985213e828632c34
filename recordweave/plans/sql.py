"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

The tables are visible as views under their own names. The statements are written for clarity,
not speed: row numbers come from ``row_number()`` over the whole table and components from a
recursive query. The regular expressions use explicit Unicode classes so that RE2 (DuckDB) and
Java (Spark) read them the same way; legal-form words are removed by splitting names into word
and non-word runs, because RE2 has no lookaround.
"""

from __future__ import annotations

import unicodedata

from recordweave.functions.cleanse import LEGAL_SUFFIXES

WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WORD = r"\pL\pM\p{Nd}_"

MASTER_COLUMNS = ["row_no", "first_name", "last_name", "phone", "email", "website", "company",
                  "job_title", "notes", "created_at"]
LEAD_COLUMNS = ["ingest_seq", "submission_id", "fname", "lname", "mobile_phone", "email_address",
                "website_url", "organization", "campaign", "message", "consent", "captured_at", "received_at"]
DERIVED = ["clean_phone", "clean_email", "clean_website", "clean_company", "clean_name",
           "is_valid_phone_length", "is_valid_area_code", "email_domain", "is_valid_phone",
           "is_valid_email", "domain_token"]

# Field -> column per table (each table's own header mapping).
FIELDS = {
    "crm_master": {"phone": "phone", "email": "email", "website": "website", "company": "company",
                   "first": "first_name", "last": "last_name", "order": "row_no", "cols": MASTER_COLUMNS},
    "lead_submissions": {"phone": "mobile_phone", "email": "email_address", "website": "website_url",
                         "company": "organization", "first": "fname", "last": "lname",
                         "order": "ingest_seq", "cols": LEAD_COLUMNS},
}


def _text(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), '')"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def clean_phone(x: str) -> str:
    d = f"regexp_replace({_text(x)}, '[+\\-().\\[\\]{WS}]', '', 'g')"
    return f"(CASE WHEN length({d}) = 11 AND starts_with({d}, '1') THEN substr({d}, 2) ELSE {d} END)"


def clean_email(x: str) -> str:
    return f"regexp_replace({_strip(f'lower({_text(x)})')}, '^([^+]*)\\+[^@]*@', '\\1@')"


def clean_website(x: str) -> str:
    s = _strip(f"lower({_text(x)})")
    s = f"regexp_replace({s}, '^https?://', '')"
    s = f"regexp_replace({s}, '^www\\.', '')"
    return f"regexp_replace({s}, '/.*$', '')"


def clean_company(x: str) -> str:
    s = f"regexp_replace({_strip(f'lower({_text(x)})')}, '[.,\\-_&()\\[\\]\"'']', '', 'g')"
    words = ", ".join(f"'{w}'" for w in LEGAL_SUFFIXES)
    runs = f"regexp_extract_all({s}, '[{WORD}]+|[^{WORD}]+')"
    kept = f"list_transform({runs}, lambda w: CASE WHEN w IN ({words}) THEN '' ELSE w END)"
    return _strip(f"coalesce(array_to_string({kept}, ''), '')")


def clean_name(first: str, last: str) -> str:
    return f"regexp_replace(lower({_text(first)} || {_text(last)}), '[{WS}]+', '', 'g')"


def raw_digits(x: str) -> str:
    return f"regexp_replace({_text(x)}, '[^\\p{{Nd}}]', '', 'g')"


def cleansed(table: str, label: str, offset: str = "0", source: str | None = None) -> str:
    """Raw rows of ``table`` (or of the query ``source`` with its columns) with source, row number
    and every derived column."""
    f = FIELDS[table]
    cols = ", ".join(f"t.{c}" for c in f["cols"])
    inner = (f"SELECT {cols}, '{label}' AS source_file, "
             f"CAST(row_number() OVER (ORDER BY t.{f['order']}) - 1 + {offset} AS BIGINT) AS original_row_index, "
             f"{clean_phone('t.' + f['phone'])} AS clean_phone, {clean_email('t.' + f['email'])} AS clean_email, "
             f"{clean_website('t.' + f['website'])} AS clean_website, "
             f"{clean_company('t.' + f['company'])} AS clean_company, "
             f"{clean_name('t.' + f['first'], 't.' + f['last'])} AS clean_name, "
             f"{raw_digits('t.' + f['phone'])} AS raw_digits FROM {f'({source})' if source else table} t")
    mid = (f"SELECT *, length(clean_phone) = 10 AS is_valid_phone_length, "
           f"coalesce(substr(clean_phone, 1, 3) IN (SELECT code FROM area_code_list), false) AS is_valid_area_code, "
           f"regexp_replace(clean_email, '^[^@]*@', '') AS email_domain FROM ({inner})")
    outer = (f"SELECT *, is_valid_phone_length AND is_valid_area_code AS is_valid_phone, "
             f"regexp_matches(clean_email, '^[^@]+@[^@]+\\.[^@]+$') AS is_valid_email, "
             f"CASE WHEN clean_website <> '' THEN clean_website ELSE email_domain END AS domain_token, "
             f"raw_digits <> clean_phone AS is_altered_phone FROM ({mid})")
    return outer


def _cleansed_cols(table: str) -> str:
    return ", ".join(FIELDS[table]["cols"] + ["source_file", "original_row_index"] + DERIVED)


TOKEN_SQL = {
    "phone": "SELECT original_row_index AS i, 'phone' AS field, clean_phone AS token FROM rows "
             "WHERE is_valid_phone AND clean_phone <> ''",
    "email": "SELECT original_row_index AS i, 'email' AS field, clean_email AS token FROM rows "
             "WHERE is_valid_email AND clean_email <> ''",
    "website": "SELECT original_row_index AS i, 'website' AS field, clean_website AS token FROM rows "
               "WHERE clean_website <> ''",
    "company": "SELECT original_row_index AS i, 'company' AS field, clean_company AS token FROM rows "
               "WHERE clean_company <> ''",
    "name": "SELECT original_row_index AS i, 'name' AS field, clean_name AS token FROM rows WHERE clean_name <> ''",
    "domain": "SELECT original_row_index AS i, 'domain' AS field, domain_token AS token FROM rows "
              "WHERE domain_token <> '' AND domain_token NOT IN (SELECT domain FROM free_mail_domains)",
}
ALL_FIELDS = ["phone", "email", "website", "company", "name", "domain"]


def _tokens(fields: list[str]) -> str:
    return " UNION ALL ".join(TOKEN_SQL[f] for f in ALL_FIELDS if f in fields)


def linkage_ctes(rows_sql: str, fields: list[str]) -> str:
    """CTEs rows, tok, grp, edges, und, lp, comp over a cleansed row set."""
    return (f"rows AS ({rows_sql}), "
            f"tok AS ({_tokens(fields)}), "
            "grp AS (SELECT field, token, count(*) AS n, min(i) AS first FROM tok GROUP BY field, token HAVING count(*) >= 2), "
            "edges AS (SELECT DISTINCT t.i AS src, g.first AS dst FROM tok t JOIN grp g ON t.field = g.field "
            "AND t.token = g.token WHERE t.i <> g.first), "
            "und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges), "
            "lp(v, label) AS (SELECT a, a FROM und UNION SELECT u.b, lp.label FROM lp JOIN und u ON lp.v = u.a "
            "WHERE lp.label < u.b), "
            "comp AS (SELECT v AS original_row_index, min(label) AS label FROM lp GROUP BY v)")


def dedup_sql(tables: list[str], mode: str, fields: list[str], select: str | None = None) -> str:
    """A whole run over one or two tables; ``select`` replaces the final projection."""
    parts = [cleansed(tables[0], "File 1")]
    if len(tables) > 1:
        parts.append(cleansed(tables[1], "File 2", f"(SELECT count(*) FROM {tables[0]})"))
    rows_sql = " UNION ALL BY NAME ".join(f"({p})" for p in parts)
    n1 = f"(SELECT count(*) FROM {tables[0]})" if len(tables) > 1 else "9223372036854775807"
    if mode == "cross":
        qual = (f"SELECT label FROM comp GROUP BY label HAVING label < {n1} "
                f"AND max(original_row_index) >= {n1}")
        dup = f"c.original_row_index >= {n1}"
    else:
        qual = "SELECT DISTINCT label FROM comp"
        dup = "c.original_row_index <> c.label"
    raw_cols = list(FIELDS[tables[0]]["cols"])
    for t in tables[1:]:
        raw_cols += [c for c in FIELDS[t]["cols"] if c not in raw_cols]
    out_cols = ", ".join([f"r.{c}" for c in raw_cols + ["source_file", "original_row_index"] + DERIVED]
                         + ["m.cluster_id", "coalesce(m.is_duplicate, false) AS is_duplicate", "r.is_altered_phone"])
    body = (f"WITH RECURSIVE {linkage_ctes(rows_sql, fields)}, "
            f"num AS (SELECT label, row_number() OVER (ORDER BY label) AS cluster_no FROM ({qual})), "
            f"marks AS (SELECT c.original_row_index, c.label, printf('CLUST_%05d', num.cluster_no) AS cluster_id, "
            f"{dup} AS is_duplicate FROM comp c JOIN num USING (label)), "
            f"result AS (SELECT {out_cols} FROM rows r LEFT JOIN marks m USING (original_row_index)) ")
    return body + (select or "SELECT * FROM result")


MASTER_RUN = dedup_sql(["crm_master"], "internal", ["email", "phone"])
CROSS_RUN = dedup_sql(["crm_master", "lead_submissions"], "cross", ["email", "phone"])
BOTH_RUN = dedup_sql(["crm_master", "lead_submissions"], "internal", ["email", "phone"])
LEADS_RUN = dedup_sql(["lead_submissions"], "internal", ["email", "phone"])


def _on_master_run(select: str) -> str:
    return dedup_sql(["crm_master"], "internal", ["email", "phone"], select)


def _on_run(tables: list[str], mode: str, select: str) -> str:
    return dedup_sql(tables, mode, ["email", "phone"], select)


MASTER_RAW = ", ".join(MASTER_COLUMNS)
LEAD_RAW = ", ".join(LEAD_COLUMNS)
AUDIT_COLS = MASTER_RAW + (", source_file, original_row_index, is_valid_phone, is_valid_email, cluster_id, "
                           "is_duplicate, is_altered_phone")


def _custom_ids(text: str) -> str:
    ids = []
    for item in text.split(","):
        s = item.strip()
        if s and all(unicodedata.decimal(ch, None) is not None for ch in s):
            ids.append(str(int("".join(str(unicodedata.decimal(ch)) for ch in s))))
    return ", ".join(ids) if ids else "NULL"


CUSTOM_TEXT = "0, 5,abc,7.5, 12"

CLEAN_PHONE_VALUES = f"SELECT row_no, phone, {clean_phone('phone')} AS clean_phone FROM crm_master"
CLEAN_EMAIL_VALUES = f"SELECT row_no, email, {clean_email('email')} AS clean_email FROM crm_master"
CLEAN_WEBSITE_VALUES = f"SELECT row_no, website, {clean_website('website')} AS clean_website FROM crm_master"
PAGES_DOMAIN = f"SELECT page_id, url, {clean_website('url')} AS host FROM pages"
CLEAN_COMPANY_VALUES = f"SELECT row_no, company, {clean_company('company')} AS clean_company FROM crm_master"
CLEAN_NAME_VALUES = f"SELECT row_no, {clean_name('first_name', 'last_name')} AS clean_name FROM crm_master"
EMAIL_DOMAINS = (f"SELECT row_no, clean_email, regexp_replace(clean_email, '^[^@]*@', '') AS email_domain "
                 f"FROM (SELECT row_no, {clean_email('email')} AS clean_email FROM crm_master)")
DOMAIN_TOKENS = (f"SELECT row_no, domain_token, is_free_host, domain_token <> '' AND NOT is_free_host AS usable_domain "
                 f"FROM (SELECT row_no, domain_token, domain_token IN (SELECT domain FROM free_mail_domains) AS is_free_host "
                 f"FROM ({cleansed('crm_master', 'File 1')}))")
PHONE_VALIDATION = (f"SELECT row_no, clean_phone, is_valid_phone_length, is_valid_area_code, is_valid_phone, "
                    f"raw_digits, is_altered_phone FROM ({cleansed('crm_master', 'File 1')})")
EMAIL_VALIDATION = f"SELECT row_no, clean_email, is_valid_email FROM ({cleansed('crm_master', 'File 1')})"
CLEANSE_MASTER = f"SELECT {_cleansed_cols('crm_master')} FROM ({cleansed('crm_master', 'File 1')})"
CLEANSE_LEADS = f"SELECT {_cleansed_cols('lead_submissions')} FROM ({cleansed('lead_submissions', 'File 2')})"
INVALID_REASON_BREAKDOWN = (
    "SELECT clean_phone = '' AS phone_missing, NOT is_valid_phone_length AS bad_length, "
    "NOT is_valid_area_code AS bad_area_code, clean_email = '' AS email_missing, NOT is_valid_email AS bad_email, "
    f"CAST(count(*) AS BIGINT) AS rows FROM ({cleansed('crm_master', 'File 1')}) GROUP BY ALL")
UPLOAD_ROW_ESTIMATE = (
    "SELECT 'crm_master' AS table_name, CAST(least(count(*), 1000000) AS BIGINT) AS approx_rows FROM crm_master "
    "UNION ALL SELECT 'lead_submissions', CAST(least(count(*), 1000000) AS BIGINT) FROM lead_submissions")
SCHEMA_UNION = (
    f"SELECT {MASTER_RAW}, {LEAD_RAW}, source_file, original_row_index FROM (("
    f"SELECT *, 'File 1' AS source_file, CAST(row_number() OVER (ORDER BY row_no) - 1 AS BIGINT) AS original_row_index "
    f"FROM crm_master) UNION ALL BY NAME (SELECT *, 'File 2' AS source_file, "
    f"CAST(row_number() OVER (ORDER BY ingest_seq) - 1 + (SELECT count(*) FROM crm_master) AS BIGINT) "
    f"AS original_row_index FROM lead_submissions))")


def _header_mapping() -> str:
    from recordweave.functions.headers import FIELD_KEYWORDS
    kw = " UNION ALL ".join(f"SELECT '{fld}' AS field, {i} AS field_order, '{k}' AS keyword"
                            for i, (fld, ks) in enumerate(FIELD_KEYWORDS.items()) for k in ks)
    cols = ("SELECT table_name, column_name, ordinal_position AS pos, "
            "replace(replace(lower(column_name), '_', ''), ' ', '') AS norm FROM information_schema.columns "
            "WHERE table_name IN ('crm_master', 'lead_submissions')")
    matched = (f"SELECT c.table_name, k.field, c.column_name, c.pos FROM ({cols}) c JOIN ({kw}) k "
               "ON c.norm = k.keyword OR (length(k.keyword) > 3 AND starts_with(c.norm, k.keyword))")
    first = ("SELECT table_name, field, arg_min(column_name, pos) AS source_column FROM matched "
             "GROUP BY table_name, field")
    fallback = ("SELECT table_name, 'first_name' AS field, source_column FROM firsts WHERE field = 'name' "
                "AND table_name NOT IN (SELECT table_name FROM firsts WHERE field = 'first_name')")
    return (f"WITH matched AS ({matched}), firsts AS ({first}) "
            f"SELECT table_name, field, source_column FROM firsts UNION ALL {fallback}")


HEADER_MAPPING = _header_mapping()

DEDUP_MASTER_INTERNAL = MASTER_RUN
DEDUP_CROSS_MASTER_LEADS = CROSS_RUN
DEDUP_INTERNAL_BOTH = BOTH_RUN
DEDUP_LEADS_INTERNAL = LEADS_RUN


def _match(fields: list[str]) -> str:
    return dedup_sql(["crm_master"], "internal", fields,
                     "SELECT row_no, original_row_index, cluster_id, is_duplicate FROM result")


CROSS_ALL_FIELDS = dedup_sql(["crm_master", "lead_submissions"], "cross", ALL_FIELDS,
                             "SELECT source_file, original_row_index, cluster_id, is_duplicate FROM result")
CROSS_SOURCE_CLUSTERS = _on_run(["crm_master", "lead_submissions"], "cross",
                                "SELECT original_row_index, source_file, cluster_id, is_duplicate FROM result "
                                "WHERE cluster_id IS NOT NULL")

_MASTER_ROWS = cleansed("crm_master", "File 1")
MATCH_TOKENS = (f"WITH rows AS ({_MASTER_ROWS}), tok AS ({_tokens(ALL_FIELDS)}) "
                "SELECT i AS original_row_index, field, token FROM tok")
TOKEN_GROUPS = (f"WITH rows AS ({_MASTER_ROWS}), tok AS ({_tokens(ALL_FIELDS)}) "
                "SELECT field, token, CAST(count(*) AS BIGINT) AS rows, min(i) AS first_index FROM tok "
                "GROUP BY field, token HAVING count(*) >= 2")
STAR_EDGES = f"WITH RECURSIVE {linkage_ctes(_MASTER_ROWS, ALL_FIELDS)} SELECT src, dst FROM edges"
CONNECTED_COMPONENTS = f"WITH RECURSIVE {linkage_ctes(_MASTER_ROWS, ALL_FIELDS)} SELECT original_row_index, label FROM comp"
CLUSTER_NUMBERING = (f"WITH RECURSIVE {linkage_ctes(_MASTER_ROWS, ALL_FIELDS)} "
                     "SELECT label, cluster_no, printf('CLUST_%05d', cluster_no) AS cluster_id, size FROM ("
                     "SELECT label, CAST(row_number() OVER (ORDER BY label) AS BIGINT) AS cluster_no, "
                     "CAST(count(*) AS BIGINT) AS size FROM comp GROUP BY label)")
HOT_TOKENS_TOP20 = (f"WITH rows AS ({_MASTER_ROWS}), tok AS ({_tokens(ALL_FIELDS)}) "
                    "SELECT field, CAST(rank AS INTEGER) AS rank, token, rows FROM ("
                    "SELECT field, token, rows, row_number() OVER (PARTITION BY field ORDER BY rows DESC, token) AS rank "
                    "FROM (SELECT field, token, CAST(count(*) AS BIGINT) AS rows FROM tok GROUP BY field, token)) "
                    "WHERE rank <= 20")

EXPORT_CLEAN_KEEP_OLDEST = _on_master_run(f"SELECT {MASTER_RAW} FROM result WHERE NOT is_duplicate")
EXPORT_CLEAN_KEEP_NEWEST = _on_master_run(
    f"SELECT {MASTER_RAW} FROM result WHERE cluster_id IS NULL OR original_row_index IN "
    "(SELECT max(original_row_index) FROM result WHERE cluster_id IS NOT NULL GROUP BY cluster_id)")
EXPORT_CLEAN_KEEP_ALL = _on_master_run(f"SELECT {MASTER_RAW} FROM result")
EXPORT_CLEAN_CUSTOM = _on_master_run(
    f"SELECT {MASTER_RAW} FROM result WHERE original_row_index NOT IN ({_custom_ids(CUSTOM_TEXT)}) "
    "OR original_row_index IS NULL")
DUP_COLS = MASTER_RAW + ", source_file, original_row_index, cluster_id, is_duplicate"
EXPORT_DUPLICATES_KEEP_OLDEST = _on_master_run(f"SELECT {DUP_COLS} FROM result WHERE is_duplicate")
EXPORT_DUPLICATES_KEEP_NEWEST = _on_master_run(
    f"SELECT {DUP_COLS} FROM result WHERE cluster_id IS NOT NULL AND original_row_index NOT IN "
    "(SELECT max(original_row_index) FROM result WHERE cluster_id IS NOT NULL GROUP BY cluster_id)")
EXPORT_DUPLICATES_KEEP_ALL = _on_master_run(f"SELECT {DUP_COLS} FROM result WHERE false")
EXPORT_DUPLICATES_CUSTOM = _on_master_run(
    f"SELECT {DUP_COLS} FROM result WHERE original_row_index IN ({_custom_ids(CUSTOM_TEXT)})")
EXPORT_CLEAN_CROSS = _on_run(["crm_master", "lead_submissions"], "cross",
                             f"SELECT {LEAD_RAW} FROM result WHERE source_file = 'File 2' AND NOT is_duplicate")
EXPORT_CLEAN_CROSS_KEEP_NEWEST = _on_run(
    ["crm_master", "lead_submissions"], "cross",
    f"SELECT {LEAD_RAW} FROM result WHERE source_file = 'File 2' AND (cluster_id IS NULL OR original_row_index IN "
    "(SELECT max(original_row_index) FROM result WHERE cluster_id IS NOT NULL GROUP BY cluster_id))")
EXPORT_DUPLICATES_CROSS = _on_run(["crm_master", "lead_submissions"], "cross",
                                  f"SELECT {LEAD_RAW}, cluster_id, original_row_index, source_file FROM result "
                                  "WHERE source_file = 'File 2' AND is_duplicate")
EXPORT_INVALID_ROWS = _on_master_run(f"SELECT {AUDIT_COLS} FROM result WHERE NOT is_valid_phone OR NOT is_valid_email")
EXPORT_CLUSTER_ROWS = _on_master_run(f"SELECT {AUDIT_COLS} FROM result WHERE cluster_id IS NOT NULL")
EXPORT_FULL_SNAPSHOT = MASTER_RUN
RECORDS_PAGE = _on_master_run(
    "SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM result) AS total_rows, "
    "(SELECT CAST(ceil(count(*) / 100) AS BIGINT) FROM result) AS page_count FROM result "
    "WHERE original_row_index >= 0 AND original_row_index < 100")
REVIEW_GRID = _on_master_run(
    "SELECT original_row_index, source_file, cluster_id, "
    "CASE WHEN is_duplicate THEN 'Duplicate' WHEN cluster_id IS NOT NULL THEN 'Keep Master' ELSE 'Unique' END AS state, "
    "phone, clean_phone, CASE WHEN NOT is_valid_phone AND phone IS NOT NULL AND phone <> '' THEN 'Invalid' "
    "WHEN is_altered_phone AND is_valid_phone THEN 'Cleansed' END AS phone_status, "
    "email, clean_email, CASE WHEN NOT is_valid_email AND email IS NOT NULL AND email <> '' THEN 'Invalid' END "
    "AS email_status, website, clean_website, company, clean_company FROM result")
RUN_METRICS = _on_master_run(
    "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE NOT is_valid_phone) AS BIGINT) "
    "AS invalid_phone_count, CAST(count(*) FILTER (WHERE NOT is_valid_email) AS BIGINT) AS invalid_email_count, "
    "CAST(count(*) FILTER (WHERE is_duplicate) AS BIGINT) AS duplicate_count, "
    "CAST(count(DISTINCT cluster_id) FILTER (WHERE cluster_id <> '') AS BIGINT) AS unique_clusters, "
    "CAST(count(*) FILTER (WHERE NOT is_valid_phone) + count(*) FILTER (WHERE NOT is_valid_email) AS BIGINT) "
    "AS invalid_total, CAST(count(*) FILTER (WHERE NOT is_valid_phone OR NOT is_valid_email) AS BIGINT) "
    "AS invalid_rows FROM result")
QA_CHECKS = _on_master_run(
    "SELECT (SELECT count(*) FROM result) = (SELECT count(*) FROM crm_master) AS rows_match_input, "
    "(SELECT count(*) FILTER (WHERE is_duplicate) >= count(DISTINCT cluster_id) FROM result) "
    "AS duplicates_at_least_clusters, "
    "(SELECT coalesce(bool_and(m = 1), true) FROM (SELECT count(*) FILTER (WHERE NOT is_duplicate) AS m "
    "FROM result WHERE cluster_id IS NOT NULL GROUP BY cluster_id)) AS one_master_per_cluster, "
    "(SELECT coalesce(bool_and(d >= 1), true) FROM (SELECT count(*) FILTER (WHERE is_duplicate) AS d "
    "FROM result WHERE cluster_id IS NOT NULL GROUP BY cluster_id)) AS every_cluster_has_duplicate")
DOMAIN_ROLLUP = _on_master_run(
    "SELECT domain_token, CAST(count(*) AS BIGINT) AS contacts, CAST(count(DISTINCT cluster_id) AS BIGINT) AS clusters, "
    "CAST(count(*) FILTER (WHERE is_duplicate) AS BIGINT) AS duplicates, "
    "CAST(count(*) FILTER (WHERE NOT is_valid_phone) AS BIGINT) AS invalid_phones FROM result "
    "WHERE domain_token <> '' AND domain_token NOT IN (SELECT domain FROM free_mail_domains) GROUP BY domain_token")
METRICS_BY_SOURCE = _on_run(
    ["crm_master", "lead_submissions"], "internal",
    "SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count(*) FILTER (WHERE NOT is_valid_phone) AS BIGINT) AS invalid_phone_count, "
    "CAST(count(*) FILTER (WHERE NOT is_valid_email) AS BIGINT) AS invalid_email_count, "
    "CAST(count(*) FILTER (WHERE is_duplicate) AS BIGINT) AS duplicate_count, "
    "CAST(count(*) FILTER (WHERE cluster_id IS NOT NULL) AS BIGINT) AS clustered_rows FROM result GROUP BY source_file")
CLUSTER_PROFILE = _on_run(
    ["crm_master", "lead_submissions"], "internal",
    "SELECT cluster_id, CAST(count(*) AS BIGINT) AS size, min(original_row_index) AS master_index, "
    "max(original_row_index) AS newest_index, CAST(count(*) FILTER (WHERE source_file = 'File 1') AS BIGINT) "
    "AS master_rows, CAST(count(*) FILTER (WHERE source_file = 'File 2') AS BIGINT) AS lead_rows, "
    "CAST(count(DISTINCT clean_email) FILTER (WHERE is_valid_email AND clean_email <> '') AS BIGINT) AS distinct_emails, "
    "CAST(count(DISTINCT clean_phone) FILTER (WHERE is_valid_phone AND clean_phone <> '') AS BIGINT) AS distinct_phones "
    "FROM result WHERE cluster_id IS NOT NULL GROUP BY cluster_id")
LEAD_MASTER_MATCHES = _on_run(
    ["crm_master", "lead_submissions"], "cross",
    "SELECT l.ingest_seq, l.submission_id, l.cluster_id, m.master_row_no, m.master_rows FROM result l JOIN "
    "(SELECT cluster_id, arg_min(row_no, original_row_index) AS master_row_no, "
    "CAST(count(*) AS BIGINT) AS master_rows FROM result WHERE source_file = 'File 1' AND cluster_id IS NOT NULL "
    "GROUP BY cluster_id) m USING (cluster_id) WHERE l.source_file = 'File 2' AND l.is_duplicate")
LEAD_REDELIVERY_REPORT = (
    "SELECT submission_id, CAST(count(*) AS BIGINT) AS deliveries, min(ingest_seq) AS first_ingest_seq, "
    "max(ingest_seq) AS last_ingest_seq, min(received_at) AS first_received_at, max(received_at) AS last_received_at "
    "FROM lead_submissions GROUP BY submission_id HAVING count(*) >= 2")
LATE_LEAD_REPORT = (
    "SELECT ingest_seq, submission_id, CAST(trunc((epoch_us(received_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) "
    "AS lag_seconds, CASE WHEN captured_at > received_at THEN 'skewed' ELSE 'late' END AS kind FROM lead_submissions "
    "WHERE captured_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(captured_at) >= 3600000000 "
    "OR captured_at > received_at)")
APPEND_NEW_LEADS_TO_MASTER = _on_run(
    ["crm_master", "lead_submissions"], "cross",
    f"SELECT {MASTER_RAW}, false AS is_new FROM crm_master UNION ALL "
    "SELECT CAST((SELECT max(row_no) FROM crm_master) + row_number() OVER (ORDER BY ingest_seq) AS BIGINT) AS row_no, "
    "fname, lname, mobile_phone, email_address, website_url, organization, CAST(NULL AS VARCHAR), "
    "CAST(NULL AS VARCHAR), received_at, true FROM result WHERE source_file = 'File 2' AND NOT is_duplicate "
    "AND ingest_seq IN (SELECT min(ingest_seq) FROM result WHERE source_file = 'File 2' AND NOT is_duplicate "
    "GROUP BY submission_id)")


def _request_validation() -> str:
    chars, digits = [], []
    for code in range(0x80, 0x110000):
        v = unicodedata.decimal(chr(code), None)
        if v is not None:
            chars.append(chr(code))
            digits.append(str(v))
    tr = f"translate({_strip('x')}, '{''.join(chars)}', '{''.join(digits)}')"
    items = f"list_filter(list_transform(string_split(match_fields, ','), lambda x: {_strip('x')}), lambda x: x <> '')"
    fields = f"CASE WHEN match_fields IS NULL THEN ['email', 'phone'] ELSE {items} END"
    custom = "(selection_mode = 'custom' AND exclude_rows IS NOT NULL AND exclude_rows <> '')"
    ids = (f"list_transform(list_filter(list_transform(string_split(exclude_rows, ','), lambda x: {tr}), "
           "lambda x: regexp_matches(x, '^[0-9]+$')), lambda x: CAST(x AS BIGINT))")
    return ("SELECT request_id, mode_ok, fields, list_filter(fields, lambda x: x NOT IN "
            "('email', 'phone', 'website', 'company', 'name', 'domain')) AS unknown_fields, selection, exclude_ids FROM ("
            "SELECT request_id, (mode IS NULL OR mode IN ('internal', 'cross')) AS mode_ok, "
            f"{fields} AS fields, CASE WHEN {custom} THEN 'custom' WHEN selection_mode IN ('keep_all', 'keep_newest') "
            f"THEN selection_mode ELSE 'keep_oldest' END AS selection, "
            f"CASE WHEN {custom} THEN {ids} ELSE CAST([] AS BIGINT[]) END AS exclude_ids "
            "FROM (SELECT DISTINCT ON (request_id) * FROM dedup_requests))")


REQUEST_VALIDATION = _request_validation()

FIRST_DELIVERIES = ("SELECT * FROM lead_submissions WHERE ingest_seq IN "
                    "(SELECT min(ingest_seq) FROM lead_submissions GROUP BY submission_id)")
STREAM_LEAD_CLEANSING = (f"SELECT {_cleansed_cols('lead_submissions')} FROM "
                         f"({cleansed('lead_submissions', 'File 2', source=FIRST_DELIVERIES)})")
STREAM_LEAD_DEDUP = _on_run(
    ["crm_master", "lead_submissions"], "cross",
    "SELECT l.ingest_seq, l.submission_id, l.is_duplicate AS is_known, "
    "CASE WHEN l.is_duplicate THEN m.master_row_no END AS master_row_no FROM result l LEFT JOIN "
    "(SELECT cluster_id, arg_min(row_no, original_row_index) AS master_row_no FROM result "
    "WHERE source_file = 'File 1' AND cluster_id IS NOT NULL GROUP BY cluster_id) m USING (cluster_id) "
    "WHERE l.source_file = 'File 2'")
STREAM_LEAD_QUALITY_HOURLY = (
    "SELECT date_trunc('hour', captured_at) AS window_start, CAST(count(*) AS BIGINT) AS leads, "
    "CAST(count(*) FILTER (WHERE NOT is_valid_phone) AS BIGINT) AS invalid_phones, "
    "CAST(count(*) FILTER (WHERE NOT is_valid_email) AS BIGINT) AS invalid_emails, "
    "CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(captured_at) >= 3600000000) AS BIGINT) "
    f"AS late_leads FROM ({cleansed('lead_submissions', 'File 2', source=FIRST_DELIVERIES)}) "
    "WHERE captured_at IS NOT NULL GROUP BY ALL")

BOTH_TABLES = ["crm_master", "lead_submissions"]
_HELD = ("(SELECT cluster_id, CASE WHEN source_file = 'File 1' THEN 'crm_master' ELSE 'campaign:' || coalesce(campaign, '') END AS list, "
         "count(*) AS n FROM result WHERE cluster_id IS NOT NULL GROUP BY ALL)")
LIST_OVERLAP = _on_run(
    BOTH_TABLES, "internal",
    "SELECT a.list AS list_a, b.list AS list_b, CAST(count(*) AS BIGINT) AS shared_contacts, CAST(sum(a.n) AS BIGINT) AS rows_a, "
    f"CAST(sum(b.n) AS BIGINT) AS rows_b FROM {_HELD} a JOIN {_HELD} b ON a.cluster_id = b.cluster_id AND a.list < b.list GROUP BY ALL")
MAILING_CONSENT_LIST = (
    "SELECT clean_email, arg_max(consent, (received_at, ingest_seq)) FILTER (WHERE consent IS NOT NULL) AS consent, "
    "max(received_at) FILTER (WHERE consent IS NOT NULL) AS decided_at, CAST(count(ingest_seq) AS BIGINT) AS submissions, "
    "CAST(count(row_no) AS BIGINT) AS master_rows FROM ("
    f"SELECT * FROM ({cleansed('lead_submissions', 'File 2', source=FIRST_DELIVERIES)}) UNION ALL BY NAME "
    f"SELECT * FROM ({cleansed('crm_master', 'File 1')})) WHERE is_valid_email GROUP BY clean_email")
_COMPANY_ROWS = (
    "SELECT * REPLACE (CASE WHEN contains(clean_website, '.') THEN clean_website ELSE '' END AS clean_website) FROM ("
    f"SELECT * FROM ({cleansed('crm_master', 'File 1')}) UNION ALL BY NAME "
    f"SELECT * FROM ({cleansed('lead_submissions', 'File 2', '(SELECT count(*) FROM crm_master)')}))")
COMPANY_DIRECTORY = (
    f"WITH RECURSIVE {linkage_ctes(_COMPANY_ROWS, ['company', 'website'])}, "
    "member AS (SELECT r.*, coalesce(c.label, r.original_row_index) AS company_index FROM rows r LEFT JOIN comp c "
    "USING (original_row_index) WHERE clean_company <> '' OR clean_website <> ''), "
    "named AS (SELECT company_index, field, token, count(*) AS n FROM member JOIN tok ON i = original_row_index GROUP BY ALL), "
    "best AS (SELECT company_index, field, token FROM named "
    "QUALIFY row_number() OVER (PARTITION BY company_index, field ORDER BY n DESC, token) = 1) "
    "SELECT m.company_index, any_value(c.token) AS company, any_value(w.token) AS website, "
    "CAST(count(DISTINCT nullif(clean_company, '')) AS BIGINT) AS spellings, CAST(count(DISTINCT nullif(clean_name, '')) AS BIGINT) AS people, "
    "CAST(count(*) FILTER (WHERE source_file = 'File 1') AS BIGINT) AS master_rows, "
    "CAST(count(*) FILTER (WHERE source_file = 'File 2') AS BIGINT) AS lead_rows FROM member m "
    "LEFT JOIN best c ON c.company_index = m.company_index AND c.field = 'company' "
    "LEFT JOIN best w ON w.company_index = m.company_index AND w.field = 'website' GROUP BY m.company_index")
DEDUP_KEEP_EVERY_PERSON = _on_run(
    ["crm_master"], "internal",
    "SELECT r.row_no, r.cluster_id, CASE WHEN r.cluster_id IS NULL THEN r.row_no WHEN r.clean_name = '' THEN s.row_no ELSE p.row_no END AS kept_row_no, "
    "r.is_duplicate AND r.clean_name <> '' AND r.row_no = p.row_no AS restored FROM result r "
    "LEFT JOIN (SELECT cluster_id, row_no FROM result WHERE NOT is_duplicate) s ON s.cluster_id = r.cluster_id "
    "LEFT JOIN (SELECT cluster_id, clean_name, arg_min(row_no, original_row_index) AS row_no FROM result WHERE cluster_id IS NOT NULL "
    "GROUP BY ALL) p ON p.cluster_id = r.cluster_id AND p.clean_name = r.clean_name")

def _newer_values(field: str, usable: str, fills_only: bool) -> str:
    master, lead, clean = FIELDS["crm_master"][field], FIELDS["lead_submissions"][field], f"clean_{field}"
    taken = (f"SELECT row_no, any_value(m.{master}) AS old_value, any_value(m.{clean}) AS old_clean, any_value(m.{usable}) AS old_usable, "
             f"arg_max(l.{lead}, l.ingest_seq) AS new_value, arg_max(l.{clean}, l.ingest_seq) AS new_clean, max(l.ingest_seq) AS ingest_seq "
             f"FROM m JOIN l ON m.clean_name = l.clean_name AND m.clean_name <> '' AND ((m.is_valid_phone AND l.is_valid_phone AND m.clean_phone = l.clean_phone) "
             "OR (m.is_valid_email AND l.is_valid_email AND m.clean_email = l.clean_email)) "
             f"AND (m.created_at IS NULL OR l.received_at > m.created_at) AND l.{usable} GROUP BY row_no")
    return (f"SELECT row_no, '{field}' AS field, old_value, new_value, ingest_seq, NOT old_usable AS gap FROM ({taken}) "
            f"WHERE new_clean <> old_clean{' AND NOT old_usable' if fills_only else ''}")


_WITH_USABLE = "SELECT *, clean_website <> '' AS has_website, clean_company <> '' AS has_company FROM"
MASTER_UPDATES_FROM_LEADS = (
    f"WITH m AS ({_WITH_USABLE} ({cleansed('crm_master', 'File 1')})), "
    f"l AS ({_WITH_USABLE} ({cleansed('lead_submissions', 'File 2', source=FIRST_DELIVERIES)})) " + " UNION ALL ".join([
        _newer_values("phone", "is_valid_phone", False), _newer_values("email", "is_valid_email", False),
        _newer_values("website", "has_website", True), _newer_values("company", "has_company", True)]))

REFERENCE_SQL = {
    "list_overlap": LIST_OVERLAP,
    "mailing_consent_list": MAILING_CONSENT_LIST,
    "company_directory": COMPANY_DIRECTORY,
    "dedup_keep_every_person": DEDUP_KEEP_EVERY_PERSON,
    "clean_phone_values": CLEAN_PHONE_VALUES,
    "clean_email_values": CLEAN_EMAIL_VALUES,
    "clean_website_values": CLEAN_WEBSITE_VALUES,
    "clean_company_values": CLEAN_COMPANY_VALUES,
    "pages_domain": PAGES_DOMAIN,
    "clean_name_values": CLEAN_NAME_VALUES,
    "email_domains": EMAIL_DOMAINS,
    "domain_tokens": DOMAIN_TOKENS,
    "phone_validation": PHONE_VALIDATION,
    "email_validation": EMAIL_VALIDATION,
    "header_mapping": HEADER_MAPPING,
    "cleanse_master": CLEANSE_MASTER,
    "cleanse_leads": CLEANSE_LEADS,
    "invalid_reason_breakdown": INVALID_REASON_BREAKDOWN,
    "upload_row_estimate": UPLOAD_ROW_ESTIMATE,
    "schema_union": SCHEMA_UNION,
    "dedup_master_internal": DEDUP_MASTER_INTERNAL,
    "dedup_cross_master_leads": DEDUP_CROSS_MASTER_LEADS,
    "dedup_internal_both": DEDUP_INTERNAL_BOTH,
    "dedup_leads_internal": DEDUP_LEADS_INTERNAL,
    "dedup_match_email": _match(["email"]),
    "dedup_match_phone": _match(["phone"]),
    "dedup_match_website": _match(["website"]),
    "dedup_match_company": _match(["company"]),
    "dedup_match_name": _match(["name"]),
    "dedup_match_domain": _match(["domain"]),
    "dedup_match_all_fields": _match(ALL_FIELDS),
    "dedup_cross_all_fields": CROSS_ALL_FIELDS,
    "cross_source_clusters": CROSS_SOURCE_CLUSTERS,
    "match_tokens": MATCH_TOKENS,
    "token_groups": TOKEN_GROUPS,
    "star_edges": STAR_EDGES,
    "connected_components": CONNECTED_COMPONENTS,
    "cluster_numbering": CLUSTER_NUMBERING,
    "hot_tokens_top20": HOT_TOKENS_TOP20,
    "export_clean_keep_oldest": EXPORT_CLEAN_KEEP_OLDEST,
    "export_clean_keep_newest": EXPORT_CLEAN_KEEP_NEWEST,
    "export_clean_keep_all": EXPORT_CLEAN_KEEP_ALL,
    "export_clean_custom": EXPORT_CLEAN_CUSTOM,
    "export_clean_cross": EXPORT_CLEAN_CROSS,
    "export_clean_cross_keep_newest": EXPORT_CLEAN_CROSS_KEEP_NEWEST,
    "export_duplicates_keep_oldest": EXPORT_DUPLICATES_KEEP_OLDEST,
    "export_duplicates_keep_newest": EXPORT_DUPLICATES_KEEP_NEWEST,
    "export_duplicates_keep_all": EXPORT_DUPLICATES_KEEP_ALL,
    "export_duplicates_custom": EXPORT_DUPLICATES_CUSTOM,
    "export_duplicates_cross": EXPORT_DUPLICATES_CROSS,
    "export_invalid_rows": EXPORT_INVALID_ROWS,
    "export_cluster_rows": EXPORT_CLUSTER_ROWS,
    "export_full_snapshot": EXPORT_FULL_SNAPSHOT,
    "records_page": RECORDS_PAGE,
    "review_grid": REVIEW_GRID,
}
