SELECT event_id, encode(request_body) AS body, CAST(octet_length(encode(request_body)) AS INTEGER) AS n_bytes,
       decode(encode(request_body)) = request_body AS roundtrip_equal
FROM (SELECT DISTINCT event_id, request_body FROM invocations)
