-- The request records with the section of their longest matching prefix.
SELECT *,
       coalesce((SELECT arg_max(section_name, length(url_prefix))
                 FROM url_sections WHERE starts_with(url, url_prefix)), '(none)') AS section_name
FROM $record_requests
