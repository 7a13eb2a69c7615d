SELECT line AS source_type,
    count(*) FILTER (exception_reason = 'Invalid GST') AS invalid_gst,
    count(*) FILTER (exception_reason = 'Invalid PAN') AS invalid_pan,
    count(*) FILTER (exception_reason = 'Invalid PAN and GST') AS invalid_pan_and_gst,
    count(exception_reason) AS total_exceptions
FROM (VALUES ('Sales Transaction'), ('Customer Record'), ('ALL')) AS lines(line)
LEFT JOIN gold_compliance_exceptions AS found ON line IN (found.source_type, 'ALL')
GROUP BY line
