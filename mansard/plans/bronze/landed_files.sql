-- The bytes that each file of the bronze folder should hold.
SELECT filename, any_value(coalesce(body, ''::BLOB)) AS body
FROM ${bronze_land} JOIN source_responses ON sha256 = sha256(coalesce(body, ''::BLOB))
GROUP BY filename
