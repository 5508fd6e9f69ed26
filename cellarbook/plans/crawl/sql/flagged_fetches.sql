SELECT DISTINCT
    * EXCLUDE (html),
    http_method = 'POST' AND ends_with(url, '/login') AS is_attempt,
    contains(translate(coalesce(html, ''), 'LOGUT', 'logut'), 'logout') AS has_session
FROM crawled_pages
