SELECT doc_id,
       len(list_filter(
           regexp_extract_all(body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
           lambda found: length(found) >= 6)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20)) AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
