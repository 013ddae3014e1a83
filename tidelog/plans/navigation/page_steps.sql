-- Each page view with the next page of its session; null for the session's last view.
SELECT seq, session_id, page, lead(page) OVER (PARTITION BY session_id ORDER BY nth) AS next_page
FROM $page_views
