-- The samples with a value and a known tag, each once.
SELECT DISTINCT *
FROM metric_samples
WHERE metric_value IS NOT NULL
  AND metric IN ('ACTIVE_SESSION', 'SUB_PER_SECOND', 'REQUEST_PER_SECOND', 'ERROR_PER_SECOND')
