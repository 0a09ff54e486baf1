-- Payloads whose body carries a document (not blank and not a falsy JSON value).
SELECT fetch_id, fetched_at, http_status, body FROM feed_payloads
WHERE NOT regexp_full_match(body, '\s*(null|\{\s*\}|\[\s*\]|""|"null"|false|-?0(\.0*)?([eE][+-]?[0-9]+)?)?\s*')
